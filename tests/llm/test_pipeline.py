"""All stages in a row over small tables with odd rows, and over empty ones."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _removed string, removed int, kept string, copies int, row string, groups int"


def prose(rng, words):
    """Made up for the test: random words in sentences of ten."""
    return ". ".join(" ".join(f"word{rng.randrange(300)}" for _ in range(10)) for _ in range(words // 10))


def stage_results(spark, folder, texts, good):
    rows = [(i, t, "en", s, len(t or ""), "x", 1, "x", 7, "x", 7) for i, t, s in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in good], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        found.append(docs)
    return found


def test_stages_keep_clean_documents_once(spark, scratch):
    rng = random.Random(9)
    clean = {i: prose(rng, 200) for i in range(1, 41)}
    texts = [(i, t, "a" if i % 3 else None) for i, t in clean.items()]
    texts += [(1, clean[1], "a"), (50, clean[2], "a"), (None, prose(rng, 200), "a"), (51, None, "a"), (52, "", None), (53, "Too short.", "a")]
    texts += [(54, "again and " * 200, "a"), (55, clean[3] + " changed end", "b")]
    results = stage_results(spark, scratch, texts, range(1, 41, 2))
    for docs in results[:-1]:
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    rules, quality, distinct, mixed, encoded = ([r.asDict() for r in docs.collect()] for docs in results)
    assert sorted(str(r["doc_id"]) for r in rules) == sorted(str(i) for i in [*clean, 1, 50, 55, None])
    assert {r["doc_id"] for r in quality} >= set(clean)
    assert {r["doc_id"] for r in distinct} - {None} == set(clean)
    assert all(r["text"] == clean[r["doc_id"]] and r["n_chars"] == len(r["text"]) for r in mixed if r["doc_id"])
    assert 0 < len(mixed) <= 2 * len(distinct)
    assert sorted((str(r["doc_id"]), r["decoded"]) for r in encoded) == sorted((str(r["doc_id"]), r["text"]) for r in mixed)


def test_a_text_longer_than_a_block(spark, scratch):
    rng = random.Random(10)
    texts = [(i, prose(rng, 200), "a") for i in range(1, 20)] + [(20, prose(rng, 600_000), "a")]
    assert len(texts[-1][1]) > 4 << 20
    results = stage_results(spark, scratch, texts, range(1, 21))
    assert [docs.where("doc_id = 20").count() > 0 for docs in results] == [True] * 5
    assert results[-1].where("doc_id = 20").first().decoded == texts[-1][1]


def test_empty_tables(spark, scratch):
    assert [docs.count() for docs in stage_results(spark, scratch, [], [])] == [0] * 5
