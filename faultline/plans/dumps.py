"""Jobs over ``vector_dumps``: feature vectors exported as text by an earlier job.

Texts are dense ``[v0,...]`` or sparse ``(n,[i...],[v...])``; some are NULL,
``[null]`` or have an empty field. Parsing and validation are built-in
expressions (see :mod:`faultline.functions.vectors`). Scoring the dumps with
the networks reported in ``param_snapshots`` uses each job's merged last-round
parameters, fetched as model parameters and applied in NumPy over Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import network as netexpr
from faultline.functions import vectors as V
from faultline.plans import networks as N
from faultline.plans import runs as R
from faultline.session import new_workspace, ship_package
from faultline.sources.tables import read_table


def dumps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vector_dumps")


def text_to_vector(spark: SparkSession, root: str) -> DataFrame:
    """Dense and sparse vector text parsed into arrays of doubles."""
    return dumps(spark, root).select("dump_id", "run_ref", V.parse_vector(F.col("features_text")).alias("values"))


def vector_dump_examples(spark: SparkSession, root: str) -> DataFrame:
    """One row per dump and position with the parsed value and the dump's label."""
    df = dumps(spark, root).select(
        "dump_id",
        "run_ref",
        V.parse_vector(F.col("features_text")).alias("values"),
        F.try_element_at(V.parse_dense(F.col("label_text")), F.lit(1)).alias("label"),
    )
    return df.select("dump_id", "run_ref", F.posexplode("values").alias("pos", "value"), "label").select(
        "dump_id", "run_ref", F.col("pos").cast("int"), "value", "label"
    )


def classify(df: DataFrame) -> DataFrame:
    return df.select(
        "dump_id",
        V.vector_kind(F.col("features_text")).alias("kind"),
        F.col("label_text").isin("[0.0]", "[1.0]").alias("labelled"),
        V.vector_width(F.col("features_text")).alias("width"),
    )


def vector_dump_validation(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Counts per kind of text; malformed and missing dumps are written to a quarantine table."""
    out = new_workspace(spark, "vector_dump_validation", workspace)
    kinds = classify(dumps(spark, root))
    kinds.where(F.col("kind").isin("malformed", "missing")).select("dump_id", "kind").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return kinds.groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("dumps"),
        F.sum(F.when(F.coalesce(F.col("labelled"), F.lit(False)), 1).otherwise(0)).cast("bigint").alias("labelled"),
        F.max("width").cast("int").alias("width"),
    )


def vector_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Labelled run examples rendered in the export text format."""
    ship_package(spark)
    ex = R.labeled_examples(R.runs(spark, root))
    return ex.select(
        R.KEY,
        "uploaded_at",
        V.render_vector(F.col("features")).alias("features_text"),
        V.render_scalar(F.col("label")).alias("label_text"),
    )


def complete_vectors(df: DataFrame, width: int) -> DataFrame:
    """Dumps whose parsed vector has exactly ``width`` positions and no NULL value."""
    parsed = df.select("dump_id", V.parse_vector(F.col("features_text")).alias("x"))
    return parsed.where(
        (F.size("x") == width) & F.forall("x", lambda v: v.isNotNull())
    )


def network_score_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Every complete dump scored by every job's merged last-round network.

    The merged networks are model parameters (a few hundred doubles per job);
    they are fetched once and sent to the vectors, which are scanned once and
    never joined against anything.
    """
    nets = N.final_networks(N.snapshots(spark, root)).collect()
    vectors = complete_vectors(dumps(spark, root), N.SNAPSHOT_SIZES[0])
    return netexpr.every_network_output(vectors, "dump_id", "x", [(r["train_id"], r["params"]) for r in nets], N.SNAPSHOT_SIZES)
