"""Exact places of rows in a sorted order, and their neighbours there, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.components import saved

#: Slices that a group is cut into; the sums over them are all that one task sees of a group.
SLICES = 4096
#: Neighbouring rows that one task puts beside each other.
SLICE_ROWS = 200


def running_total(rows: DataFrame, group: list[str], order: Column, ties: list[str], size: Column, name: str, width: float = 1 / SLICES) -> DataFrame:
    """``rows`` with ``name``: the sum of ``size`` over the group's rows up to and including this one.

    ``order`` is a number and ``ties`` make the order complete. A group is cut into slices
    of equal ``width`` of ``order``. Their sums give where each slice begins, and only the
    rows of a slice are sorted. The default width suits numbers that spread a group's rows
    about evenly from 0 to 1, such as a hash.
    """
    rows = rows.withColumns({"_order": order, "_size": size})
    rows = rows.withColumn("_slice", F.floor(F.col("_order") / width))
    sums = rows.groupBy(*group, "_slice").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_slice").orderBy("_order", *ties).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn(name, F.sum("_size").over(inside))
    return rows.join(sums, [*group, "_slice"]).withColumn(name, F.col(name) + F.col("_before")).drop("_order", "_size", "_slice", "_before")


def seeded_draw(seed: int, *columns: str) -> Column:
    """A number from 0 up to 1 that only the seed and the columns' values decide."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def numbered(rows: DataFrame) -> DataFrame:
    """Saved ``rows`` with ``index``: 0, 1, 2 and so on without gaps, in the order of their partitions.

    Each partition counts its own rows; where it begins follows from the sizes of those before it.
    """
    rows = saved(rows.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumns({"_part": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))})
    before = Window.partitionBy("_all").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").count().withColumn("_all", F.lit(0))
    begins = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    return rows.join(begins, "_part").withColumn("index", F.col("_begin") + F.col("_place")).drop("_id", "_part", "_place", "_begin")


def with_next(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the ``column`` of the row with the next ``index``; after the last comes the first.

    ``index`` counts from 0 without gaps. Rows are dealt by ``slice``, ``SLICE_ROWS``
    neighbours each. The first row of a slice also goes to the end of the one before it, so
    all that is needed moves once.
    """
    slices = (rows.agg(F.max("index")).first()[0] or 0) // SLICE_ROWS + 1
    own = F.floor(F.col("index") / SLICE_ROWS)
    before = F.pmod(own - 1, F.lit(slices))
    where = [F.struct(own.alias("slice"), F.lit(False).alias("_guest")), F.struct(before.alias("slice"), F.lit(True).alias("_guest"))]
    where = F.when(F.col("index") % SLICE_ROWS == 0, F.array(*where)).otherwise(F.array(where[0]))
    dealt = rows.select("*", F.inline(where))
    after = F.lead(column).over(Window.partitionBy("slice").orderBy("_guest", "index"))
    return dealt.withColumn(name, after).where("NOT _guest").drop("_guest")
