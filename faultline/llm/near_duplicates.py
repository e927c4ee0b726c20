"""Near duplicates: SuperMinHash candidates, exact comparison of full shingle sets, connected groups.

1. Every text becomes its set of five-word shingles and a SuperMinHash signature, cut
   into bands. Texts with equal sets form one class, which goes on as one row.
2. Classes that share a band are candidates. Bands that gather the same classes are
   compared once. With 24 bands of 4 places, a pair at similarity 0.8 is missed with
   probability 3e-6, at 0.85 with 2e-8.
3. The candidates of a band are compared on their full sets, in cells of bounded size. A
   large band is cut into parts; each part is a cell, together with a few texts that all
   parts share. Near copies of one text are linked by then. Only texts outside the band's
   largest group so far go on to meet all other parts, so no link between groups is lost.
   A cell returns a spanning forest of its links, never all its pairs.
4. Links are joined into components; the least id of a component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import superminhash, text_blocks
from faultline.llm.components import components, saved
from faultline.session import ship_package
from faultline.sources.tables import read_table

PLACES = 96
BAND_ROWS = 4
#: A part of the candidates of a band holds about so many texts and shingles; a cell holds two parts at most.
PART_TEXTS = 1000
PART_SHINGLES = 1 << 20
#: About so many texts of a large band stand in all its parts.
SHARED_TEXTS = 8


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = text_blocks.words(texts)
    return text_blocks.distinct_per_text(*text_blocks.shingles(words.hashes(), words.first, size))


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches):
            items, begin = _sets(block.column("text"), size)
            keys = superminhash.bands(superminhash.signatures(items, begin, PLACES), BAND_ROWS)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(text_blocks.mix(items ^ np.uint64(k)))]) for k in (1, 2)]
            flat = pa.array(text_blocks.signed(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(np.diff(begin)),
                    *(pa.array(text_blocks.signed(s[begin[1:]] - s[begin[:-1]])) for s in sums),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), flat),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _deal(size: int):
    """Each text's full set, once for every cell that it is compared in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches):
            items, begin = _sets(block.column("text"), size)
            rows, held = [], 0
            for i, (doc_id, groups) in enumerate(zip(*(block.column(c).to_pylist() for c in ("doc_id", "groups")), strict=True)):
                own = items[begin[i] : begin[i + 1]].tobytes()
                for band, cell in ((g["band"], cell) for g in groups for cell in g["cells"]):
                    rows.append((band, cell, doc_id, own))
                    held += len(own) + 64
                    if held > text_blocks.BLOCK_BYTES:
                        yield _dealt(rows)
                        rows, held = [], 0
            yield _dealt(rows)

    return run


def _dealt(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["band", "cell", "doc_id", "items"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links connect it with; linked is 100 * shared >= percent * union."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    root = np.arange(count)
    if count == 2:
        shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        shared[1, 0] = shared[0, 1]
    else:
        values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(count), sizes)
        common = times > 1  # an item of one set only is in no intersection
        column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
        shared = np.zeros((count, count), np.float32)
        for at in range(0, int(common.sum()), 4096):
            here = (column >= at) & (column < at + 4096)
            table = np.zeros((count, min(4096, int(common.sum()) - at)), np.float32)
            table[owner[here], column[here] - at] = 1
            shared += table @ table.T
        shared = shared.astype(np.int64)
    link = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    waiting = np.ones(count, bool)
    for i in range(count):
        if not waiting[i]:
            continue
        front = np.zeros(count, bool)
        front[i] = True
        while front.any():
            waiting &= ~front
            root[front] = i
            front = link[front].any(axis=0) & waiting
    return root


def _compare(percent: int):
    """Links within each group of rows; the rows of a group follow each other."""

    def links(group: list[tuple[int, bytes]]) -> Iterator[tuple[int, int]]:
        group = sorted(dict(group).items())
        if len(group) > 1:
            ids = [g[0] for g in group]
            for i, r in enumerate(linked_groups([np.frombuffer(g[1], np.uint64) for g in group], percent).tolist()):
                if r != i:
                    yield ids[i], ids[r]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in batches:
            found = []
            for band, cell, doc_id, items in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (band, cell) != key:
                    found += links(group)
                    key, group = (band, cell), []
                group.append((doc_id, items))
            yield _pairs(found)
        yield _pairs(list(links(group)))

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    flat = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["a", "b"])


def _links(docs: DataFrame, placed: DataFrame, percent: int, size: int) -> DataFrame:
    """Links ``(a, b)`` between the texts that share a cell; ``placed`` has ``doc_id``, ``band`` and its ``cells`` there."""
    groups = placed.groupBy("doc_id").agg(F.collect_list(F.struct("band", "cells")).alias("groups"))
    return (
        docs.join(groups.hint("merge"), "doc_id")  # grows with the corpus, so it is never broadcast
        .mapInArrow(_deal(size), "band long, cell long, doc_id long, items binary")
        .repartition("band", "cell")
        .sortWithinPartitions("band", "cell")
        .mapInArrow(_compare(percent), "a long, b long")
    )


def _parts(texts: str, items: str) -> Column:
    return F.expr(f"cast(greatest(ceil({texts} / {PART_TEXTS}), ceil({items} / {PART_SHINGLES})) as int)")


def _first_cells(members: DataFrame) -> DataFrame:
    """Every text in its own part of a band, and about ``SHARED_TEXTS`` texts of a large band in all parts."""
    shared = F.expr(f"pmod(xxhash64(doc_id, 1), greatest(texts div {SHARED_TEXTS}, 1)) = 0")
    own = F.array(F.expr("pmod(xxhash64(doc_id), parts)"))
    every = F.expr("sequence(0L, parts - 1L)")
    return members.select("doc_id", "band", F.when((F.col("parts") > 1) & shared, every).otherwise(own).alias("cells"))


def _cells_of_the_rest(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Cells that bring every text outside a large band's largest group together with all texts of the band."""
    known = members.where("parts > 1").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    known = known.withColumn("root", F.coalesce("root", "doc_id"))
    sizes = known.groupBy("band", "root").agg(F.count("*").alias("texts"), F.sum("n").alias("items"))
    bands = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("texts", "items", "root")).alias("main"), F.sum("texts").alias("texts"), F.sum("items").alias("items"))
        .where("texts > main.texts")
        .select("band", F.col("main.root").alias("main"), _parts("(texts - main.texts)", "(items - main.items)").alias("others"))
    )
    own = known.drop("texts").join(bands, "band").withColumn("own", F.expr("pmod(xxhash64(doc_id), if(root = main, parts, others))"))
    of_main = F.expr("transform(sequence(0L, others - 1L), other -> own * others + other)")
    of_rest = F.expr(
        "concat(transform(sequence(0L, parts - 1L), part -> part * others + own),"
        " transform(filter(sequence(0L, others - 1L), other -> other != own),"
        " other -> (parts + least(own, other)) * others + greatest(own, other)))"
    )
    return own.select("doc_id", "band", F.when(F.col("root") == F.col("main"), of_main).otherwise(of_rest).alias("cells"))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles overlap by ``percent`` percent or more.

    Takes ``doc_id`` (long, one row each) and ``text``; other columns are ignored. Returns
    ``(doc_id, n_shingles, component_id, kept)``: the least id that links reach, and
    whether this document is it. A text shorter than ``size`` words is one shingle. A NULL,
    empty or blank text has no shingles, belongs to no group and is kept, as is a row
    without an id. Rows that repeat an id count as one document.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = saved(
        docs.mapInArrow(_sketch(size), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "near-duplicates"
    )
    same = ["set_a", "set_b"]
    classes = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    members = classes.select(F.col("first_id").alias("doc_id"), "n", F.explode("bands").alias("band"))
    groups = (
        members.groupBy("band")
        .agg(
            F.count("*").alias("texts"),
            F.sum("n").alias("items"),
            F.min("doc_id").alias("low"),
            F.expr("bit_xor(xxhash64(doc_id))").alias("all_ids"),
        )
        .where("texts > 1")
        .groupBy("texts", "items", "low", "all_ids")  # bands that gather the same texts
        .agg(F.min("band").alias("band"))
        .select("band", "texts", _parts("texts", "items").alias("parts"))
    )
    members = saved(members.join(groups, "band"), "candidates")
    roots = components(_links(docs, _first_cells(members), percent, size))
    if not members.where("parts > 1").isEmpty():
        rest = _links(docs, _cells_of_the_rest(members, roots), percent, size)
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(rest))
    named = classes.select(*same, "first_id").join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
    named = named.select(*same, F.coalesce("root", "first_id").alias("root"))
    found = sketches.select("doc_id", "n_shingles", *same).join(named, same, "left")
    group = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", group.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def first_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that nearly repeat one with a smaller id; all columns stay."""
    repeats = near_duplicates(docs, percent).where("NOT kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents: 85 percent of five-word shingles shared."""
    return near_duplicates(read_table(spark, root, "documents"), percent=85)
