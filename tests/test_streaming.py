"""Streaming jobs: batching, stops and restarts give exactly the batch result."""

import os

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultline.plans import oracles, runs
from faultline.streaming import clean_runs, param_averaging
from faultline.streaming.common import folder_stream, read_batches, run_to_end
from tests.compare import assert_same_rows


def _split_files(spark, df, folder, n, order_col):
    """Write ``df`` as ``n`` Parquet files in ``order_col`` order, one per arrival."""
    ranked = df.withColumn("__slot", F.ntile(n).over(Window.orderBy(order_col)))
    for i in range(1, n + 1):
        ranked.where(F.col("__slot") == i).drop("__slot").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, n + 1)]


def _arrive(parts, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for p in parts[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, os.path.basename(p) + "-" + name)
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_clean_stream_survives_stop_and_restart(spark, sf001, scratch):
    src = runs.runs(spark, sf001)
    parts = _split_files(spark, src, os.path.join(scratch, "staged"), 4, "uploaded_at")
    inbox, out, ck = os.path.join(scratch, "inbox"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _arrive(parts, inbox, 2)
    run_to_end(clean_runs.start(folder_stream(spark, inbox, src.schema, 1), out, ck))
    _arrive(parts, inbox, 4)
    run_to_end(clean_runs.start(folder_stream(spark, inbox, src.schema, 1), out, ck))
    run_to_end(clean_runs.start(folder_stream(spark, inbox, src.schema, 1), out, ck))
    got = read_batches(spark, f"{out}/clean", clean_runs.CLEAN_SCHEMA)
    assert spark.read.parquet(f"{out}/clean").select("batch").distinct().count() == 4
    assert_same_rows(got.collect(), runs.clean_features_only(spark, sf001).collect())


def test_param_stream_counts_each_report_once(spark, sf001, scratch):
    snaps = spark.read.parquet(f"{sf001}/param_snapshots.parquet")
    parts = _split_files(spark, snaps, os.path.join(scratch, "staged"), 3, "reported_at")
    inbox, out, ck = os.path.join(scratch, "inbox"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _arrive(parts, inbox, 2)
    run_to_end(param_averaging.start(folder_stream(spark, inbox, snaps.schema, 1), out, ck))
    _arrive(parts, inbox, 3)
    run_to_end(param_averaging.start(folder_stream(spark, inbox, snaps.schema, 1), out, ck))
    con = duckdb.connect()
    oracles.register_tables(con, sf001)
    assert_same_rows(param_averaging.current_values(spark, out).collect(), con.execute(oracles.ORACLES["average_parameters"]).fetchall())
