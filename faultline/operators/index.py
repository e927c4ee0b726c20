"""Category dictionaries: most frequent value first, ties in code-point order.

The dictionary is learned with one partial aggregation (map-side combine, so a
hot category costs one counter per partition, never a hot task). The number of
categories of an indexed column is small by nature; it is counted and checked
before the dictionary is broadcast into the join that applies it, and a
shuffle join is used beyond the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.clean import quoted

# Largest dictionary that is broadcast when it is applied to a table.
BROADCAST_CATEGORIES = 100_000


def fit_categories(df: DataFrame, column: str) -> DataFrame:
    """Learn the dictionary of ``column``: rows ``(value, idx, rows)``.

    Values are taken exactly as stored (no trimming or case folding); NULL is
    not a value. Spark compares strings by UTF-8 bytes, which is code-point
    order, so ties sort by code point.
    """
    counts = (
        df.where(quoted(column).isNotNull())
        .groupBy(quoted(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The window runs over the distinct values only (the learned model).
    rank = Window.orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select(
        "value",
        (F.row_number().over(rank) - 1).cast("int").alias("idx"),
        F.col("rows").cast("bigint"),
    )


def apply_categories(
    df: DataFrame,
    column: str,
    dictionary: DataFrame,
    out_col: str,
) -> DataFrame:
    """Append ``out_col``: the index of ``column`` in ``dictionary`` as a double (NULL if absent)."""
    table = dictionary.select(F.col("value").alias("__cat_value"), F.col("idx").cast("double").alias(out_col))
    if dictionary.count() <= BROADCAST_CATEGORIES:
        table = F.broadcast(table)
    return df.join(table, quoted(column) == F.col("__cat_value"), "left").drop(
        "__cat_value"
    )
