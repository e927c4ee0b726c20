"""One current record per test run, kept up to date by deliveries in any order.

Deliveries go into a record table that only grows: a record that is there already, known by
run and upload time, is not added again. So a repeated, late or retried delivery changes
nothing it should not. The current table is one aggregation over these records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.plans import runs as R
from faultline.session import new_workspace
from faultline.sources.tables import read_if_there

RECORD_KEY = [R.KEY, "uploaded_at"]


def add_delivery(delivery: DataFrame, path: str) -> DataFrame:
    """Appends the cleaned records of ``delivery`` that the table at ``path`` lacks; returns the whole table."""
    spark = delivery.sparkSession
    records = R.cleaned_features(delivery).dropDuplicates(RECORD_KEY)
    known = read_if_there(spark, path, records.schema).select(*RECORD_KEY)
    records.join(known, RECORD_KEY, "left_anti").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def current_runs(records: DataFrame) -> DataFrame:
    """The latest record of every run, the label of its first and the number of its records."""
    values = ("uploaded_at", "label") + R.RUN_FEATURES
    found = records.groupBy(R.KEY).agg(
        F.max_by(F.struct(*values), "uploaded_at").alias("latest"),
        F.min_by("label", "uploaded_at").alias("first_label"),
        F.count(F.lit(1)).alias("records"),
    )
    return found.select(R.KEY, "latest.*", "first_label", "records")


def current_run_table(spark: SparkSession, root: str, workspace: str | None = None, records: str | None = None) -> DataFrame:
    """Takes all of ``test_runs`` as a delivery and writes the table of current records.

    ``records`` names the record table to continue; by default a new one is begun.
    """
    out = new_workspace(spark, "current_run_table", workspace)
    known = add_delivery(R.runs(spark, root), records or f"{out}/records")
    current_runs(known).write.parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current")
