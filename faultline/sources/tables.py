"""Parquet tables of a data folder, read by name, and tables that are updated by key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one of ``schema`` when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def upsert(rows: DataFrame, table: str, keys: list[str], part: str, staging: str) -> None:
    """Puts ``rows`` into ``table`` in place of those with the same ``keys``.

    The table is partitioned by ``part``, a column that the keys decide. Only partitions that
    ``rows`` touch are read, merged in the fresh folder ``staging`` and written back, so an
    update costs what it changes. Doing it again changes nothing.
    """
    spark = rows.sparkSession
    touched = [r[0] for r in rows.select(part).distinct().collect()]
    old = read_if_there(spark, table, rows.schema).where(F.col(part).isin(touched))
    old.join(rows.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(rows).write.parquet(staging)
    merged = spark.read.schema(rows.schema).parquet(staging)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table)
