"""Arriving test-run records scored by a previously fitted forest.

The model is loaded once before the stream starts. Every record with ten usable
features is scored when it arrives, however late. The score table has one row for each
run id and upload time: repeats within a batch count once, and a record that an earlier
batch has scored is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.operators import clean, features, forest
from faultline.plans import forests
from faultline.plans import runs as R
from faultline.session import new_workspace
from faultline.sources.tables import read_if_there
from faultline.streaming.common import read_batches, run_to_end, table_stream


SCORE_SCHEMA = "run_id bigint, uploaded_at timestamp, score double"


def new_scores(scored: DataFrame, out: str, batch_id: int) -> DataFrame:
    """One row for each record of a batch that no other batch in ``out`` has scored.

    Records arrive about in the order of their upload times, so the earlier scores are read
    only between the batch's first and last one.
    """
    spark = scored.sparkSession
    found = scored.dropDuplicates(forests.SCORE_KEY)
    first, last = scored.agg(F.min("uploaded_at"), F.max("uploaded_at")).first()
    other = read_if_there(spark, out, f"{SCORE_SCHEMA}, batch bigint").where(F.col("batch") != batch_id)
    known = other.where(F.col("uploaded_at").between(F.lit(first), F.lit(last))).select(*forests.SCORE_KEY)
    return found.join(known, forests.SCORE_KEY, "left_anti")


def start(records: DataFrame, model_path: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Scores ``records`` into ``out``, a folder per batch; a replayed batch replaces its own folder."""
    model = forest.load_forest(model_path)
    rows = records.select(R.KEY, "uploaded_at", *clean.clean_columns(records, R.RUN_FEATURES)).where(
        clean.all_good(R.RUN_FEATURES)
    )
    scored = forest.score(
        model, rows.select(R.KEY, "uploaded_at", features.assemble(R.RUN_FEATURES).alias("features")), out_col="score"
    ).select(R.KEY, "uploaded_at", F.col("score").cast("double"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_scores(batch, out, batch_id).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_score_runs(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Fit and save the forest once, then score the whole delivered stream; returns the scores."""
    out = new_workspace(spark, "stream_score_runs", workspace)
    _, model_path = forests.fit_run_forest(spark, root, out)
    run_to_end(start(table_stream(spark, root, R.TABLE), model_path, f"{out}/scores", f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/scores", SCORE_SCHEMA)
