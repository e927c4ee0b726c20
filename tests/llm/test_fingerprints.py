"""Fingerprints estimate the generalised Jaccard similarity of texts, and neighbours follow the order."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import fingerprints, ranks


def similarity(a, b):
    """The sum of the smaller word counts over that of the larger ones."""
    a, b = (Counter(re.findall(r"[^\x20\x09-\x0D]+", t.lower())) or Counter([""]) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_places_follow_the_similarity(spark):
    """Made up for the test: pairs of texts that share more and more words, some of them repeated; no two pairs have words in common."""
    draw = np.random.default_rng(4)
    rows = []
    for i in range(800):
        words = [f"w{i}-{k}" for k in draw.integers(0, 60, 80)]
        other = [w if draw.random() < i / 800 else f"v{i}-{draw.integers(0, 60)}" for w in words]
        rows.append((i, " ".join(words), " ".join(other)))
    table = spark.createDataFrame(rows, "row long, one string, two string")
    found = fingerprints.fingerprint_places(table, ["row"], {"one": "a", "two": "b"})
    near = {r["row"]: r["near"] for r in found.select("row", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = np.array([near[i] - similarity(a, b) for i, a, b in rows])
    # The mean of 800 estimates with 32 places each is within a hundredth of the truth.
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.09


def test_a_text_has_one_fingerprint(spark):
    """Whatever version it is sampled with, and whatever the case of A-Z."""
    texts = ["a b c d " * 9, "A b C d " * 9, None, "", " \n", "x y z", "\u00c9a b " * 50]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, places int")
    alone = {r.doc_id: r.places for r in fingerprints.fingerprints(docs).collect()}
    assert alone[0] == alone[1] != alone[5] and alone[2] == alone[3] == alone[4]
    pairs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit("other words").alias("second"))
    for columns in ({"text": "mine", "second": "other"}, {"second": "other", "text": "mine"}):
        both = fingerprints.fingerprint_places(pairs, ["doc_id"], columns).collect()
        assert {r.doc_id: r.mine for r in both} == alone
        assert len({tuple(r.other) for r in both}) == 1
    assert fingerprints.fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 199, 200, 401, 1000])
def test_every_row_finds_the_next(spark, count):
    """Made up for the test: one id lies far from all others."""
    rows = spark.range(count).select(F.when(F.col("id") == 7, F.lit(1 << 60)).otherwise(F.col("id")).alias("v")).repartition(5)
    placed = ranks.numbered(rows.repartitionByRange(4, F.desc("v")).sortWithinPartitions(F.desc("v")))
    found = ranks.with_next(placed, "v", "after").collect()
    order = sorted((r.v for r in found), reverse=True)
    assert len(found) == count and {r.v: r["index"] for r in found} == {v: i for i, v in enumerate(order)}
    assert {r.v: r.after for r in found} == dict(zip(order, order[1:] + order[:1]))
    assert max(Counter(r.slice for r in found).values(), default=0) <= ranks.SLICE_ROWS
