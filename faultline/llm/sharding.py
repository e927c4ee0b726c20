"""Shards that each hold the corpus's mixture of sources.

The rows of every source are shuffled by a seeded hash and ranked. The middle of a row's
rank interval, as a fraction of its source, is its place between 0 and 1; sorted by that
place, the sources interleave in proportion to their sizes. Cutting this order into equal
runs gives shards that differ by one row at most, and each source's rows are spread over
them as evenly as whole rows allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.components import saved
from faultline.llm.ranks import running_total, seeded_draw
from faultline.operators.clean import quoted
from faultline.sources.tables import read_table

SHARDS = 16


def interleave(rows: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 7) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    The seed and the keys decide the result, not how the rows are partitioned. NULL is a
    stratum of its own. Rows that repeat a key are separate rows and get separate slots.
    Columns of ``rows`` that are called ``shard`` or ``slot`` are replaced.
    """
    stratum_of = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    # The rows travel as one column, so that their names can't clash with those used here.
    whole = F.struct(*(quoted(c) for c in kept)).alias("row")
    rows = rows.select(whole, F.col(key).alias("key"), stratum_of.alias("stratum"), seeded_draw(seed, key).alias("draw"))
    ranked = running_total(rows, ["stratum"], F.col("draw"), ["key"], F.lit(1), "rank")
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("rows"))
    ranked = ranked.join(sizes, "stratum").withColumn("place", (F.col("rank") - 0.5) / F.col("rows"))
    # The places are counted and used again, so repeated keys must keep the rank they got.
    ranked = saved(ranked.withColumn("all", F.lit(0)), "sharding")
    total = ranked.groupBy("all").agg(F.count("*").alias("total"))
    placed = running_total(ranked, ["all"], F.col("place"), ["draw", "stratum", "key", "rank"], F.lit(1), "at").join(total, "all")
    placed = placed.withColumn("shard", F.expr(f"cast((at - 1) * {shards} div total as int)"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("slot", F.col("at") - 1 - first).select("row.*", "shard", "slot")


def write_shards(rows: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Writes ``rows`` as one folder of Parquet files for each shard, each file in slot order."""
    interleave(rows, shards).repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 16 shards, with each text's size in bytes and checksum; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    dealt = interleave(docs, SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
