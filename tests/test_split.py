"""Keyed and random splits."""

import hashlib
import math

from pyspark.sql import functions as F

from faultline.operators import split
from faultline.plans import runs


def test_hash_draw_matches_md5(spark):
    keys = [0, 1, 5000006406, 123456789012]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.u for r in df.select("k", split.split_draw([F.col("k")], 6).alias("u")).collect()}
    for k in keys:
        want = int(hashlib.md5(f"6:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert got[k] == want


def test_hash_split_ignores_partitioning(spark, sf001):
    df = runs.runs(spark, sf001).select("run_id")
    a = split.hash_split(df, ["run_id"]).groupBy("part").count().collect()
    b = split.hash_split(df.repartition(13), ["run_id"]).groupBy("part").count().collect()
    assert sorted(a) == sorted(b)


def test_records_of_a_run_share_a_part(spark, sf001):
    parts = runs.labeled_run_examples(spark, sf001).groupBy("run_id").agg(F.countDistinct("part").alias("n"))
    assert parts.where("n > 1").count() == 0


def test_random_split_covers_every_row_once_within_bound(spark, sf001):
    out = runs.random_split_bounded(spark, sf001)
    src = runs.runs(spark, sf001)
    n = src.count()
    assert out.count() == n
    share = out.where("part = 'train'").count() / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)
    again = runs.random_split_bounded(spark, sf001)
    assert out.exceptAll(again).count() == 0
