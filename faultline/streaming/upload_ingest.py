"""Uploaded CSV lines ingested continuously, in any arrival order, with declared types.

A stateful step per file (``applyInPandasWithState`` keyed by upload id)
remembers which line numbers it has already released (a bitmap, so a file
delivered again later is recognised), and holds a file's lines until its
header has arrived. Released lines are then classified and typed with the
same column expressions as the batch ingest; broken lines and lines of files
with a wrong header go to the quarantine output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from faultline.session import new_workspace, ship_package
from faultline.sources import uploads as U
from faultline.streaming.common import batch_writer, read_batches, run_to_end, table_stream

STATE_SCHEMA = "header_ok boolean, seen binary, pending_no array<int>, pending_line array<string>"
RELEASED_SCHEMA = "upload_id long, line_no int, line string, header_ok boolean"
TYPED_SCHEMA = (
    "upload_id bigint, line_no int, test_tag int, supply_v double, load_ma double, temp_c double, "
    "leak_sccm double, vib_g double, cycle_count int, retest_count int, fault_a int, fault_b int, fault_c int"
)


def _header_ok(line: str) -> bool:
    text = line[:-1] if line.endswith("\r") else line
    if text.startswith(U.BOM):
        text = text[1:]
    return text == U.EXPECTED_HEADER


def release_lines(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Release each new (upload_id, line_no) once, holding lines until the header is known."""
    (upload_id,) = key
    if state.exists:
        header_ok, seen_bytes, pending_no, pending_line = state.get
        seen = np.unpackbits(np.frombuffer(seen_bytes, dtype=np.uint8), bitorder="little").astype(bool)
        pending_no, pending_line = list(pending_no or []), list(pending_line or [])
    else:
        header_ok, seen, pending_no, pending_line = None, np.zeros(0, dtype=bool), [], []
    frame = pd.concat(list(batches), ignore_index=True).drop_duplicates("line_no")
    nos = frame["line_no"].to_numpy(dtype=np.int64)
    if len(nos) and nos.max() >= len(seen):
        grown = np.zeros(int(nos.max()) + 1, dtype=bool)
        grown[: len(seen)] = seen
        seen = grown
    fresh = frame[~seen[nos]] if len(nos) else frame
    seen[fresh["line_no"].to_numpy(dtype=np.int64)] = True
    header = fresh[fresh["line_no"] == 0]
    if header_ok is None and len(header):
        header_ok = _header_ok(header["line"].iloc[0])
    nos_out = pending_no + fresh["line_no"].astype(int).tolist()
    lines_out = pending_line + fresh["line"].tolist()
    if header_ok is None:
        pending_no, pending_line = nos_out, lines_out
        nos_out, lines_out = [], []
    else:
        pending_no, pending_line = [], []
    packed = np.packbits(seen, bitorder="little").tobytes()
    state.update((header_ok, packed, pending_no, pending_line))
    if nos_out:
        yield pd.DataFrame(
            {"upload_id": upload_id, "line_no": nos_out, "line": lines_out, "header_ok": bool(header_ok)}
        )


def typed_and_quarantine(released: DataFrame) -> tuple[DataFrame, DataFrame]:
    classified = U.classify(released, ("header_ok",))
    data = classified.where(F.col("kind") == "data")
    kept = data.where(F.col("header_ok")).select("upload_id", "line_no", "fields")
    typed = U.typed_lines(kept, U.DECLARED_TYPES)
    bad = data.where(~F.col("header_ok")).select("upload_id", "line_no", "text", F.lit("bad_header").alias("reason"))
    broken = classified.where(F.col("kind") == "broken").select(
        "upload_id", "line_no", "text", F.lit("broken").alias("reason")
    )
    return typed, broken.unionByName(bad)


def start(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    released = lines.select("upload_id", "line_no", "line").groupBy("upload_id").applyInPandasWithState(
        release_lines, RELEASED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = released.writeStream.foreachBatch(
        batch_writer(
            {"typed": lambda b: typed_and_quarantine(b)[0], "quarantine": lambda b: typed_and_quarantine(b)[1]}, out
        )
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_upload_ingest(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Ingest the whole delivered stream of upload lines; returns the typed records."""
    ship_package(spark)
    out = new_workspace(spark, "stream_upload_ingest", workspace)
    run_to_end(start(table_stream(spark, root, "upload_lines"), out, f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/typed", TYPED_SCHEMA)
