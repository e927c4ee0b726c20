"""CSV files with a header, read by inference or with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header row.

    Without ``schema`` the types are inferred, which costs an extra pass over
    the files; with it, every run yields the same column types.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)
