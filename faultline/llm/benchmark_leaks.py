"""Benchmark passages inside documents: a prefix-filtered join on the rarest shingle.

An item leaks into a document where ten of its words in a row stand there. Every such window
is looked up by a single one of its five-word shingles, the one that is rarest in all
documents: to hold the window, a text has to hold that shingle too. So few places of few
texts enter the join. There, the window must fit into the text around the shingle, and all
its words must agree. Words are compared by their 64-bit hashes.

The shingles that the benchmark has reach the tasks as a bit table of bounded size. It only
spares rows that can't match; the join decides, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import text_blocks
from faultline.llm.components import saved
from faultline.session import ship_package
from faultline.sources.tables import read_table

WINDOW = 10
SHINGLE = 5
#: The bit table has 64 bits for each shingle, and at most this many words of 64 bits (32 MB).
MOST_SLOTS = 1 << 22

_WORD = text_blocks.table_of(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, and where each text's begin; A-Z count as lower case.

    Words are runs of ASCII letters and digits and of anything outside ASCII.
    """
    data, offsets = text_blocks.text_bytes(texts)
    data = text_blocks.mapped(data, text_blocks.LOWER)
    found = text_blocks.spans(data, offsets, text_blocks.mapped(data, _WORD))
    return found.hashes(), found.first


def shingles_at(tokens: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places where ``size`` more words of the same text begin, and their hashes."""
    count = len(tokens) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = text_blocks.mix(out ^ tokens[k : k + count]) + np.uint64(k)
    ends = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + size <= ends)
    return at, out[at]


def _lists(begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """``values[begin:end]`` for each pair, as one list each."""
    length = end - begin
    offsets = np.concatenate([[0], np.cumsum(length)])
    at = np.repeat(begin - offsets[:-1], length) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(text_blocks.signed(values[at])))


def _windows(size: int):
    """Each item's windows of ``size`` words with their shingles; a shorter item is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches, most=text_blocks.BLOCK_BYTES // 8):
            tokens, first = words(block.column("text"))
            count = np.diff(first)
            made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
            begin = np.repeat(first[:-1] - np.cumsum(made) + made, made) + np.arange(made.sum())
            length = np.repeat(np.minimum(count, size), made)
            # The shingle that begins at each word: five words, or all of a shorter item.
            shingle_size = np.repeat(np.minimum(count, SHINGLE), count)
            by_place = np.zeros(len(tokens), np.uint64)
            for k in np.unique(shingle_size).tolist():
                at, shingle = shingles_at(tokens, first, k)
                mine = shingle_size[at] == k
                by_place[at[mine]] = shingle[mine]
            item = block.column("item_id").take(pa.array(np.repeat(np.arange(block.num_rows), made)))
            shingles = _lists(begin, begin + length - np.minimum(length, SHINGLE) + 1, by_place)
            yield pa.RecordBatch.from_arrays([item, _lists(begin, begin + length, tokens), shingles], ["item_id", "words", "shingles"])

    return run


def bit_table(values: DataFrame, column: str) -> np.ndarray:
    """Marks the bit of every number in ``column``; the size follows their count up to ``MOST_SLOTS``."""
    slots = 1024
    count = values.count()
    while slots < min(count, MOST_SLOTS):
        slots *= 2
    slot = F.shiftright(F.col(column), 6).bitwiseAND(F.lit(slots - 1))
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 AS int))")
    found = values.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(slots, np.int64)
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The places in ``values`` whose bit is set."""
    bits = table[(values >> np.uint64(6)) & np.uint64(len(table) - 1)]
    return np.flatnonzero((bits >> (values & np.uint64(63))) & np.uint64(1))


def _counted(sizes: list[int], table):
    """How often the benchmark's shingles stand in a block of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches):
            tokens, first = words(block.column("text"))
            found = [s[marked(table.value, s)] for _, s in (shingles_at(tokens, first, k) for k in sizes)]
            values, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(text_blocks.signed(values)), pa.array(times.astype(np.int64))], ["shingle", "n"])

    return run


def _looked_up(sizes: list[int], size: int, table):
    """The number of words of each text, and the words around every shingle that is looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches):
            tokens, first = words(block.column("text"))
            at, shingle, before, after = (np.zeros(0, k) for k in (np.int64, np.uint64, np.int64, np.int64))
            for k in sizes:
                places, values = shingles_at(tokens, first, k)
                hit = marked(table.value, values)
                # A window of full-sized shingles may begin before this one; a short item is this one.
                reach = (size - k, size) if k == SHINGLE else (0, k)
                at, shingle = np.concatenate([at, places[hit]]), np.concatenate([shingle, values[hit]])
                before = np.concatenate([before, np.full(len(hit), reach[0])])
                after = np.concatenate([after, np.full(len(hit), reach[1])])
            order = np.argsort(at, kind="stable")
            at, shingle, before, after = at[order], shingle[order], before[order], after[order]
            text = np.searchsorted(first, at, side="right") - 1
            begin, end = np.maximum(at - before, first[text]), np.minimum(at + after, first[text + 1])
            places = pa.StructArray.from_arrays(
                [
                    pa.array(text_blocks.signed(shingle)),
                    pa.array(at - first[text]),
                    pa.array(at - begin),
                    _lists(begin, end, tokens),
                ],
                ["shingle", "at", "before", "around"],
            )
            offsets = pa.array(np.searchsorted(at, first), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), block.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(offsets, places)],
                ["row", "doc_id", "n_words", "places"],
            )

    return run


def _covered(spans: str) -> str:
    """SQL for the number of words in an array of ``(first, behind)`` in order, each word counted once."""
    return (
        f"aggregate({spans}, named_struct('n', 0L, 'upto', 0L), (a, s) -> named_struct("
        "'n', a.n + greatest(s.behind - greatest(s.first, a.upto), 0L), 'upto', greatest(a.upto, s.behind)), a -> a.n)"
    )


def leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids, spans``.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    benchmark; other columns are ignored. ``n_hit`` counts the document's words that stand
    inside any ``size`` consecutive words of an item, or inside a whole shorter item.
    ``item_ids`` holds these items as sorted text and ``spans`` the places, each as ``first``
    word and the one ``behind`` it. A NULL text has no words; without words, an item is found
    nowhere. Repeated documents have a row each; items that share an id count as one, and one
    without an id is called 'NULL'.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    owners = saved(
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("NULL")).alias("item_id"), "text").mapInArrow(
            _windows(size), "item_id string, words array<long>, shingles array<long>"
        ),
        "benchmark-windows",
    )
    sizes = [k for (k,) in owners.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")

    asked = owners.select(F.explode("shingles").alias("shingle")).distinct()
    table = context.broadcast(bit_table(asked, "shingle"))
    counts = docs.select("text").mapInArrow(_counted(sizes, table), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # A window with a shingle that stands nowhere is in no text: its rarest one is missing from the counts.
    ranked = owners.select("words", F.posexplode("shingles").alias("place", "shingle")).distinct().join(counts, "shingle", "left")
    rarest = ranked.groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest"))
    wanted = rarest.where("rarest.n > 0").select(F.monotonically_increasing_id().alias("window"), "words", "rarest.shingle", "rarest.place")
    wanted = saved(wanted, "benchmark-windows")

    table = context.broadcast(bit_table(wanted.select("shingle").distinct(), "shingle"))
    kind = "row long, doc_id long, n_words long, places array<struct<shingle: long, at: long, before: long, around: array<long>>>"
    found = saved(docs.mapInArrow(_looked_up(sizes, size, table), kind), "benchmark-leaks")
    places = found.where(F.size("places") > 0).select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*")
    first = F.col("at") - F.col("place")
    fits = (F.col("before") >= F.col("place")) & (first + F.size("words") <= F.col("n_words"))
    equal = F.slice("around", (F.col("before") - F.col("place") + 1).cast("int"), F.size("words")) == F.col("words")
    hits = places.join(wanted, "shingle").where(fits).where(equal)
    hits = saved(hits.select("row", "window", F.struct(first.alias("first"), (first + F.size("words")).alias("behind")).alias("span")), "benchmark-leaks")

    spans = hits.groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    names = wanted.join(owners.select("words", "item_id").distinct(), "words").select("window", "item_id")
    items = hits.select("row", "window").distinct().join(names, "window").groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return (
        found.select("row", "doc_id", "n_words")
        .join(spans.join(items, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.expr(_covered("spans")), F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("spans", F.array().cast(hits.select(F.array("span")).schema[0].dataType)).alias("spans"),
        )
    )


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items."""
    found = leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
