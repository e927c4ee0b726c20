"""Stream sources and exactly-once batch sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faultline.sources.tables import read_if_there


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root`` as they appear.

    ``<root>/<name>.parquet`` may be one file or a folder of files. The file
    source needs a folder or a glob, so the path is given as a one-character
    glob that matches exactly itself.
    """
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body writing each named output to ``<out>/<name>/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, make in outputs.items():
                make(batch).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders written by :func:`batch_writer`, without the batch column."""
    return read_if_there(spark, path, schema).drop("batch")
