"""Mixing sources to target weights by Pareto order sampling.

Each source has a target in words. Its documents share the target by expected copies:
longer documents get somewhat more, since long texts are what a mixture runs short of.
The whole part of the expected copies is certain. The rest is an inclusion probability,
and Pareto sampling (Rosén 1997) decides who gets it: documents are ranked by the odds of
a random number divided by the odds of inclusion, and the first ones are taken until the
source's target is used up. So the sample's size is fixed although the probabilities
differ. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.components import saved
from faultline.llm.line_rules import word_list
from faultline.llm.ranks import running_total, seeded_draw
from faultline.sources.tables import read_table

#: Weights of the sources in code-point order, again and again.
WEIGHTS = (5, 2, 1)
#: Words that the mix takes, as a share of all words.
SHARE = 1.5
#: No document, and so no source, is taken more often than this.
MOST_COPIES = 2


def filled(parts: DataFrame, group: list[str], weight: str, limit: str, total: str, name: str) -> DataFrame:
    """Shares ``total`` among the rows of a group in proportion to ``weight``, none above its ``limit``.

    What a row can't take goes to the others by weight, until none is above. Sorted by
    limit per weight, the rows that end at their limit come first, so running sums tell
    how many they are. ``parts`` has a row for each part of a mixture, not for each document.
    """
    order = Window.partitionBy(*group).orderBy(F.col(limit) / F.col(weight), weight, limit)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col(total) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(weight).over(onwards)
    parts = parts.withColumn("_rate", rate).withColumn("_free", F.col("_rate") * F.col(weight) <= F.col(limit))
    # The first row that isn't at its limit sets the rate for itself and all after it.
    parts = parts.withColumn("_rate", F.first(F.when(F.col("_free"), F.col("_rate")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.withColumn(name, F.coalesce(F.col("_rate") * F.col(weight), F.col(limit))).drop("_rate", "_free")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from rows with ``source`` and ``size``, one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_all", F.lit(0))
    rank = F.row_number().over(Window.partitionBy("_all").orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    sources = sources.withColumns(
        {
            "_weight": F.get(weights, (rank % len(WEIGHTS)).cast("int")),
            "_limit": F.col("source_size") * float(MOST_COPIES),
            "_total": F.sum("source_size").over(Window.partitionBy("_all")) * SHARE,
        }
    )
    return filled(sources, ["_all"], "_weight", "_limit", "_total", "target").select("source", "source_size", "target")


def mix(docs: DataFrame, seed: int = 11) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)``: how often the mix takes each document.

    Takes ``doc_id``, ``source`` and ``size`` in words; other columns are ignored. NULL is
    a source of its own, the last. Documents without words are taken once, as they weigh
    nothing. Seed, ids and sizes decide the result; rows that repeat an id are drawn alike,
    one after the other.
    """
    docs = docs.select("doc_id", "source", "size", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0).alias("level"))
    docs = docs.withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    targets = source_targets(docs).withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    # Expected copies grow with the number of binary digits of the size, and documents of one level get the same.
    levels = docs.where("size > 0").groupBy("source_key", "level").agg(F.sum("size").alias("words")).join(targets, "source_key")
    levels = levels.withColumns({"_weight": (F.col("level") + 8.0) * F.col("words"), "_limit": F.col("words") * float(MOST_COPIES)})
    levels = filled(levels, ["source_key"], "_weight", "_limit", "target", "share").withColumn("expected", F.col("share") / F.col("words"))
    levels = levels.withColumn("certain", F.floor(F.col("expected") + 1e-9)).withColumn("chance", F.greatest(F.col("expected") - F.col("certain"), F.lit(0.0)))
    rest = F.col("target") - F.sum(F.col("certain") * F.col("words")).over(Window.partitionBy("source_key"))
    levels = levels.withColumn("rest", rest).select("source_key", "level", "certain", "chance", "rest")

    drawn = docs.join(levels, ["source_key", "level"], "left").withColumn("draw", seeded_draw(seed, "doc_id"))
    odds = (F.col("draw") / (1 - F.col("draw"))) / (F.col("chance") / (1 - F.col("chance")))
    drawn = drawn.withColumn("odds", F.when(F.col("chance") > 1e-9, odds))
    open_rows = drawn.where("odds IS NOT NULL")
    # odds / (1 + odds) keeps the order and lies between 0 and 1.
    ranked = running_total(open_rows, ["source_key"], F.col("odds") / (1 + F.col("odds")), ["doc_id", "size"], F.col("size"), "upto")
    # A document is taken if its middle lies within the rest: the sum then comes nearest.
    taken = ranked.withColumn("more", (F.col("upto") - F.col("size") / 2 <= F.col("rest")).cast("int"))
    both = taken.select(*drawn.columns, "more").unionByName(drawn.where("odds IS NULL").withColumn("more", F.lit(0)))
    copies = F.coalesce(F.col("certain") + F.col("more"), F.lit(1)).cast("int")
    return both.join(targets, "source_key").select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it; same columns."""
    sizes = saved(docs.select("doc_id", F.col("source").cast("string").alias("source"), F.size(word_list(F.col("text"))).cast("long").alias("size")), "mixture")
    copies = mix(sizes).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    mixed = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, root, "documents")
    sizes = saved(docs.select("doc_id", "source", F.size(word_list(F.col("text"))).cast("long").alias("size")), "mixture")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix(sizes).select("doc_id", "size", "source_size", "target", taken, "source", "copies")
