"""Worker parameter reports merged continuously into one network per job and round.

Every batch first stores its reports in a folder of its own, then merges the
rounds that it touched anew from all stored reports, as the batch job does. So a
retried report counts once and a late one still counts, however late it comes,
and a replayed batch only overwrites itself. The current result is the latest
written version of each (job, round, position).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.operators.averaging import average_parameters
from faultline.session import new_workspace
from faultline.streaming.common import run_to_end, table_stream

RESULT_SCHEMA = "train_id bigint, round_no int, pos int, value double, workers bigint, rows bigint"


def start(reports: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out}/reports/batch={batch_id}")
        stored = spark.read.parquet(f"{out}/reports")
        touched = stored.where(F.col("batch") == batch_id).select("train_id", "round_no").distinct()
        merged = average_parameters(stored.drop("batch").join(touched, ["train_id", "round_no"], "left_semi"))
        merged.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    writer = reports.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_values(spark: SparkSession, out: str) -> DataFrame:
    """The latest written version of every (train_id, round_no, pos)."""
    try:
        updates = spark.read.parquet(f"{out}/updates")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RESULT_SCHEMA)
    latest = updates.groupBy("train_id", "round_no", "pos").agg(
        F.max_by(F.struct("value", "workers", "rows"), F.col("batch")).alias("v")
    )
    return latest.select("train_id", "round_no", "pos", "v.value", "v.workers", "v.rows")


def stream_param_averaging(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Merge the whole delivered stream of worker reports; returns the merged parameters."""
    out = new_workspace(spark, "stream_param_averaging", workspace)
    run_to_end(start(table_stream(spark, root, "param_snapshots"), out, f"{out}/checkpoint"))
    return current_values(spark, out)
