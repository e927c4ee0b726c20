"""Small tables with odd rows through the scoring and selecting jobs."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultline.llm import fingerprints, importance, language_model, licenses, mixture, pieces, sharding, text_blocks, toxicity

SCHEMA = "doc_id long, text string, source string, score string"
# Made up for the test: missing and blank texts, one long word, repeated rows.
ODD = [(1, None, None, "x"), (2, "", "a", "x"), (3, " \n ", "a", "x"), (4, "w" * 3000, "b", "x"), (5, "One two\nthree.", "b", "x"), (5, "One two\nthree.", "b", "x")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_licences_are_found_at_their_places(spark):
    texts = [
        "Released under the MIT License. Again: under the MIT-License!",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "the mit of license under",
        None,
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    rows = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (2, 1, 6, "mit")
    assert (rows[1].n_base, rows[1].base_labels) == (1, "cc-by-nc")
    assert (rows[2].n_base, rows[2].first_word, rows[2].base_labels, rows[2].labels, rows[2].score) == (0, None, "", "gpl-3", 1.0)
    assert rows[3].labels == "" and rows[4].n_words == 0 and rows[4].score == 0


def test_key_phrases_count_whatever_the_other_texts_hold(spark):
    """Made up for the test: notices cut short or with a word put in, in a corpus without the rest of their words."""
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [
        mit,
        mit + " and its associated documentation files",
        "Free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Permission is hereby granted, free of charge, to any person",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan(docs).collect()} == {0: "mit", 1: "mit", 2: "lgpl", 3: "", 4: "cc-by"}


def test_shards_match_the_mixture(spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 > 0, "b").alias("source"))
    dealt = sharding.interleave(rows, 8).collect()
    sizes = Counter(r.shard for r in dealt)
    assert sorted(r.doc_id for r in dealt) == list(range(1003)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in dealt if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for source in ("a", "b", None):
        spread = Counter(r.shard for r in dealt if r.source == source)
        assert max(spread.values()) - min(spread.values()) <= 2
    again = sharding.interleave(rows.repartition(5), 8).collect()
    assert {r.doc_id: (r.shard, r.slot) for r in again} == {r.doc_id: (r.shard, r.slot) for r in dealt}


def test_shards_keep_all_other_columns(spark, scratch):
    rows = spark.range(40).selectExpr("id AS doc_id", "'a' AS source", "id AS _rank", "id AS row", "id AS `x.y`", "'old' AS Shard", "'old' AS slot", "id AS total")
    dealt = sharding.interleave(rows, 4)
    assert dealt.columns == ["doc_id", "source", "_rank", "row", "x.y", "total", "shard", "slot"]
    assert all(r["doc_id"] == r["_rank"] == r["row"] == r["x.y"] == r["total"] for r in dealt.collect())
    sharding.write_shards(rows, f"{scratch}/shards", 4)
    assert spark.read.parquet(f"{scratch}/shards").groupBy("shard").count().where("count = 10").count() == 4


def test_chance_follows_the_weights(spark):
    """Made up for the test: 5,000 documents at each of four distances; the border lies between two of them."""
    levels = [-0.11, -0.09, -0.07, -0.05]
    scored = spark.range(20000).select(F.col("id").alias("doc_id"), F.get(F.array(*map(F.lit, levels)), (F.col("id") % 4).cast("int")).alias("nearness"))
    found = {r["nearness"]: r["share"] for r in importance.draw(scored, 5).groupBy("nearness").agg(F.avg(F.col("selected").cast("int")).alias("share")).collect()}
    weights = np.exp(importance.SHARPNESS * np.array(levels))
    # A document is taken if its exponential waiting time ends before a common instant.
    instants = np.geomspace(1e-3, 1e6, 200_000)
    taken = sum(1 - np.exp(-instants * w) for w in weights)
    expected = 1 - np.exp(-instants[np.searchsorted(taken, 2)] * weights)
    assert math.isclose(sum(found.values()), 2)
    assert np.allclose([found[n] for n in levels], expected, atol=0.03)


def test_wordless_documents_are_taken_once(spark):
    """Made up for the test: half the documents of a source have one word, the others none."""
    rows = spark.range(400).selectExpr("id AS doc_id", "if(id < 200, 'a', 'b') AS source", "id % 2 AS size")
    assert {r.copies for r in mixture.mix(rows).where("size = 0").collect()} == {1}
    docs = rows.selectExpr("doc_id", "source", "if(size = 1, 'word', ' ') AS text", "1 AS copies", "2 AS _id", "3 AS row")
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("text = ' '").count() == 200


def test_sources_fill_their_targets(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 1500, "a").when(F.col("id") < 2900, "b").when(F.col("id") < 2990, "c").alias("source"),
        (F.col("id") * 7919 % 97 + F.when(F.col("id") % 50 == 0, 900).otherwise(0)).alias("size"),
    )
    taken = mixture.mix(rows).collect()
    assert len(taken) == 3000 and all(0 <= r.copies <= 2 for r in taken)
    for source in ("a", "b", "c", None):
        own = [r for r in taken if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 500
    assert math.isclose(sum({r.source: r.target for r in taken}.values()), 1.5 * sum(r.size for r in taken))


def test_toxic_documents_of_the_held_out_part(spark):
    """Made up for the test: every toxic text has one bad word somewhere."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = [f"w{k}" for k in rng.integers(0, 400, 60)]
        toxic = int(i % 5 == 0)
        if toxic:
            words[int(rng.integers(60))] = str(rng.choice(["nasty", "vile", "rotten"]))
        rows.append((i, ". ".join(" ".join(words[k : k + 10]) for k in range(0, 60, 10)), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, docs.where("doc_id % 3 > 0"))).collect()}
    right = [(scored[i].score >= 0.5) == bool(t) for i, _, t in rows if i % 3 == 0]
    assert np.mean(right) > 0.97
    assert any(w in " ".join(scored[0].offending) for w in ("nasty", "vile", "rotten"))


def test_odd_rows_and_empty_tables(spark, odd_docs):
    labels = spark.createDataFrame([(5, 1), (2, 0), (None, 1)], "doc_id long, toxic int")
    tokenizer = pieces.read_model(spark, pieces.model_path())
    for docs, count in ((odd_docs, 6), (odd_docs.limit(0), 0)):
        assert importance.resample(docs, labels).count() == count
        assert toxicity.score(docs, toxicity.train(docs, labels)).where("score BETWEEN 0 AND 1").count() == count
        assert licenses.scan(docs).count() == count
        assert fingerprints.fingerprints(docs).count() == count
        assert sharding.interleave(docs, 4).columns == [*docs.columns, "shard", "slot"]
        assert mixture.mixed_documents(docs).columns == docs.columns
        scored = language_model.score_texts(docs, F.col("doc_id") > 2, tokenizer).collect()
        assert len(scored) == count and all(r.score < 0 and r.base_score < 0 for r in scored)


def test_every_training_text_is_in_one_round(spark):
    train = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    rounds = [language_model.texts_of_round(train, turn).collect() for turn in range(language_model.ROUNDS)]
    assert sorted(r.doc_id for texts in rounds for r in texts) == list(range(500))


def topical_texts(count):
    """Made up for the test: each text keeps to one of six topics, and "the" stands between its words."""
    rng = np.random.default_rng(8)
    model = language_model.Subwords(open(pieces.model_path(), "rb").read()).model
    words = [w[1:] for w in map(model.id_to_piece, range(model.vocab_size())) if len(w) > 4 and w[0] == "▁" and w[1:].isascii() and w[1:].isalpha() and w[1:].islower()]
    topics = np.array(words[:240]).reshape(6, 40)
    return [" ".join(f"the {w}" for w in rng.choice(topics[i % 6], 120)) for i in range(count)]


def test_a_word_is_cut_into_ids_once(monkeypatch):
    """Made up for the test: three blocks of texts that share words; few words are kept."""
    tokenizer = open(pieces.model_path(), "rb").read()
    subwords, cut = language_model.Subwords(tokenizer), []

    class Listening:
        def encode(self, words, **options):
            cut.extend(words)
            return whole.encode(words, **options)

    whole, subwords.model = subwords.model, Listening()
    blocks = [["one two two", None, "three"], ["two three four", "one"], ["", "four four"]]
    for texts in blocks * 2:
        ids, begin = subwords.ids(text_blocks.words(pa.array(texts, pa.string())))
        expected = [[i for w in (t or "").split() for i in whole.encode(w)] + [subwords.end] for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(begin, begin[1:])] == expected
    assert sorted(cut) == ["four", "one", "three", "two"]
    monkeypatch.setattr(language_model, "KEPT_WORDS", 2)
    assert len(subwords.ids(text_blocks.words(pa.array(["two five"])))[0]) == len(whole.encode("two") + whole.encode("five")) + 1
    assert len(subwords.kept[0]) == 2


def test_attention_helps_on_unseen_texts():
    """The word before is always "the", so only earlier words tell the topic."""
    subwords = language_model.Subwords(open(pieces.model_path(), "rb").read())
    seen, unseen = (subwords.ids(text_blocks.words(pa.array(t))) for t in np.split(np.array(topical_texts(900)), [800]))
    counts = np.bincount(seen[0], minlength=subwords.size).astype(float)
    units = language_model.UNITS
    unit = np.full(subwords.size, units - 1)
    unit[np.argsort(-counts, kind="stable")[: units - 1]] = np.arange(units - 1)
    before, after = unit[subwords.before(seen[0])], unit[seen[0]]
    pairs = np.bincount(before * units + after, minlength=units * units).reshape(units, units).astype(float)
    followers = language_model.Followers(unit, counts, pairs)
    plain = p = language_model.first_parameters()
    for _ in range(3):
        p, _ = language_model.fit(p, followers, iter([(before, after, seen[1])]))
    given = unit[subwords.before(unseen[0])]
    each = (language_model.log_probabilities(q, followers, given, *unseen) for q in (plain, p))
    without, trained = (np.add.reduceat(e, unseen[1][:-1]) for e in each)
    assert len(trained) == 100 and np.mean(trained > without) > 0.95


def test_unseen_texts_score_above_the_word_counts(spark):
    docs = spark.createDataFrame(list(enumerate(topical_texts(300))), "doc_id long, text string").coalesce(1)
    scored = language_model.score_texts(docs, F.col("doc_id") < 240, pieces.read_model(spark, pieces.model_path())).where("doc_id >= 240").collect()
    assert len(scored) == 60 and all(r.score > r.base_score for r in scored)


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(2)
    p = {n: rng.standard_normal(s) * 0.3 for n, s in language_model.SHAPES.items()}
    x, y = rng.integers(0, language_model.UNITS, (2, 6)), rng.integers(0, language_model.CLASSES, (2, 6))
    odds = rng.dirichlet(np.ones(language_model.CLASSES), (2, 6))
    found = language_model.gradients(p, x, odds, y, np.ones((2, 6)))

    def loss():
        z, shares, total = language_model.class_shares(p, language_model.attend(p, x)[0].reshape(12, -1), odds.reshape(12, -1))
        return -np.log(shares[np.arange(12), y.reshape(-1)] / total).mean() + np.log(odds.reshape(12, -1)[np.arange(12), y.reshape(-1)]).mean()

    for name, at in (("embed", (x[0, 0], 3)), ("place", (2, 1)), ("look", (1, 2)), ("value", (5, 6)), ("out", (2, y[0, 1])), ("bias", (0, y[1, 1]))):
        old = p[name][at]
        p[name][at] = old + 1e-5
        up = loss()
        p[name][at] = old - 1e-5
        slope, p[name][at] = (up - loss()) / 2e-5, old
        assert math.isclose(slope, found[name][at], rel_tol=1e-3, abs_tol=1e-7), name


def test_odds_of_the_next_id_sum_to_one():
    """Made up for the test: 1,500 ids with random counts, and a short text followed by every possible id."""
    rng = np.random.default_rng(3)
    size, units = 1500, language_model.UNITS
    unit = np.minimum(np.arange(size), units - 1)
    followers = language_model.Followers(unit, rng.integers(0, 90, size).astype(float), rng.integers(0, 5, (units, units)).astype(float))
    p = {n: (rng.standard_normal(s) * 0.3).astype(np.float32) for n, s in language_model.SHAPES.items()}
    ids = np.stack([np.full(size, 7), np.full(size, 900), np.full(size, 1200), np.arange(size)], axis=1)
    before = np.concatenate([np.zeros((size, 1), np.int64), ids[:, :-1]], axis=1)
    each = language_model.log_probabilities(p, followers, unit[before.reshape(-1)], ids.reshape(-1), np.arange(size + 1) * 4)
    assert math.isclose(np.exp(each.reshape(size, 4)[:, 3].astype(float)).sum(), 1, rel_tol=1e-4)


def test_odds_refined_by_pairs_sum_to_one():
    """Made up for the test: random counts of pairs after a frequent id and after one that shares its unit."""
    rng = np.random.default_rng(4)
    size, units = 1500, language_model.UNITS
    unit = np.minimum(np.arange(size), units - 1)
    n = rng.integers(0, 5, (size, size)).astype(float)
    by_unit = np.add.reduceat(np.add.reduceat(n, np.arange(units), axis=0), np.arange(units), axis=1)
    followers = language_model.Followers(unit, n.sum(axis=1), by_unit)
    ids = np.arange(size)
    for a in (7, 1200):
        each = (followers.log_odds[unit[a], unit] + followers.within).astype(float)
        at, rest, prior = language_model.left_to_pairs(followers, np.full(size, a), ids, each)
        each[at] = rest + np.log(n[a, at] + prior)
        assert math.isclose(np.exp(each).sum(), 1, rel_tol=1e-4)


def test_rare_words_are_expected_after_their_usual_neighbours(spark):
    """Made up for the test: 1,100 frequent words in any order, and four rarer ones that come in fixed pairs."""
    tokenizer = pieces.read_model(spark, pieces.model_path())
    model = language_model.Subwords(tokenizer).model
    words = [w[1:] for w in map(model.id_to_piece, range(model.vocab_size())) if w[0] == "▁" and w[1:].isascii() and w[1:].isalpha() and w[1:].islower()]
    a, b, c, d = words[1100:1104]
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.permutation(words[:1100])) for _ in range(60)] + [f"{a} {b}", f"{c} {d}"] * 30
    texts += [f"{a} {b} {c} {d}", f"{a} {d} {c} {b}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 120, tokenizer).collect()}
    assert scored[120].score > scored[121].score + 0.3
    assert math.isclose(scored[120].base_score, scored[121].base_score)


def test_windows_score_each_id_once():
    begin = np.array([0, 1, 33, 34 + 31, 200, 1000])
    start, length, fresh = language_model.windows(begin)
    scored = np.concatenate([np.arange(s + f, s + n) for s, n, f in zip(start, length, fresh, strict=True)])
    assert sorted(scored.tolist()) == list(range(1000))
