"""Saved intermediate tables and connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import new_workspace


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = new_workspace(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _all_end_in_one_root(edges: DataFrame) -> bool:
    """Whether no ``v`` has two ``u`` and no ``u`` is itself a ``v``; ``edges`` are distinct."""
    if not edges.groupBy("v").count().where("count > 1").isEmpty():
        return False
    return edges.join(edges.select(F.col("v").alias("u")), "u", "left_semi").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Groups of ids that ``links`` (columns ``a``, ``b``) connect: ``(node, root)`` with the least id as root.

    Only nodes other than the root are listed. Every round points the neighbours of each
    node at their common least neighbour, first the larger ones and then the smaller
    ones, until every node has one edge and it ends in a root; the number of rounds grows
    with the logarithm of the longest chain. All work is aggregation and equi-joins, so no
    group meets in one task.
    """
    edges = saved(
        links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v != u").distinct(),
        "components",
    )
    while not _all_end_in_one_root(edges):
        both = edges.select(F.col("v").alias("x"), F.col("u").alias("y")).unionByName(
            edges.select(F.col("u").alias("x"), F.col("v").alias("y"))
        )
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.where("y > x").join(least, "x").select(F.col("y").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array("u", "v")).alias("v"), F.col("m").alias("u"))
        edges = saved(small.where("v != u").distinct(), "components")
    return edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
