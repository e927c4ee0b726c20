"""Test-run records cleaned continuously as they are delivered.

Each record is cleaned on its own (features filled and cast, the tag cast
but never filled), so the stream is stateless; invalid records also go to a
quarantine output. Output folders are per batch id (see
:func:`faultline.streaming.common.batch_writer`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faultline.plans import runs as R
from faultline.session import new_workspace
from faultline.streaming.common import batch_writer, read_batches, run_to_end, table_stream

CLEAN_SCHEMA = (
    "run_id bigint, uploaded_at timestamp, label double, supply_v double, load_ma double, temp_c double, "
    "leak_sccm double, vib_g double, cycle_count double, retest_count double, fault_a double, fault_b double, "
    "fault_c double"
)


def start(records: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start cleaning a stream of raw test-run records into ``out/clean`` and ``out/quarantine``."""
    cleaned = R.cleaned_features(records)
    writer = cleaned.writeStream.foreachBatch(
        batch_writer({"clean": lambda b: b, "quarantine": R.quarantine_rows}, out)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_clean_runs(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Clean the whole delivered stream of test runs; returns the cleaned records."""
    out = new_workspace(spark, "stream_clean_runs", workspace)
    run_to_end(start(table_stream(spark, root, R.TABLE), out, f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/clean", CLEAN_SCHEMA)
