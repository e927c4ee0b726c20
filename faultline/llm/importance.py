"""Quality by importance resampling: which documents look drawn from the target text.

Two generative models over hashed n-grams, one of known good text and one of the whole
corpus, give every document a log importance ratio (Xie et al. 2023). The sample keeps as
many documents as the ratio finds near the target, chosen without replacement by adding
Gumbel noise to the log weights and taking the largest.

N-grams are runs of letters or digits, runs of marks, and pairs of neighbours. A token that
repeats its neighbour counts as one special pair, so that stuttering texts are recognised
whatever word they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import text_blocks
from faultline.llm.components import saved
from faultline.llm.ranks import running_total, seeded_draw
from faultline.session import ship_package
from faultline.sources.tables import read_table

BUCKET_BITS = 17
#: The target model learns from so many labelled documents at most; the corpus model from all documents.
TARGET_DOCUMENTS = 50_000
#: What both models add to the count of every bucket, so that rare n-grams tell little, and to the length of every document.
PRIOR = 10.0
PRIOR_IN_TEXT = 20.0
#: Least mean log ratio of an n-gram at which a document counts as near the target.
NEAR = -0.08
#: Log weights are this many times the mean log ratio. Documents within a few hundredths of
#: the border are left to chance, those farther away hardly.
SHARPNESS = 60.0
#: Documents are ranked in slices of this width of the log weight.
SLICE_WIDTH = 0.001

_KIND = bytes(0 if b in text_blocks.WHITE else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256))
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, and the text that each belongs to."""
    data, offsets = text_blocks.text_bytes(texts)
    tokens = text_blocks.spans(data, offsets, text_blocks.mapped(data, _KIND))
    one, owner = tokens.hashes(), tokens.owner()
    two = np.where(one[:-1] == one[1:], _REPEAT, text_blocks.mix(one[:-1] * np.uint64(3) + one[1:]))
    inside = owner[:-1] == owner[1:]
    buckets = np.concatenate([one, two[inside]]) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[:-1][inside]])


def _count(target: np.ndarray):
    """Each task's n-gram counts: over all its texts, and over those whose id is in ``target``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for block in text_blocks.small_blocks(batches):
            buckets, owner = ngrams(block.column("text"))
            ids = block.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            chosen = np.isin(ids, target) & block.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            counts[0] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            counts[1] += np.bincount(buckets[chosen[owner]], minlength=1 << BUCKET_BITS)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["bucket", "n", "good"])

    return run


def _score(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches):
            buckets, owner = ngrams(block.column("text"))
            count = np.bincount(owner, minlength=block.num_rows)
            total = np.bincount(owner, ratio[buckets], minlength=block.num_rows).astype(float)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(count), pa.array(total), pa.array(total / (count + PRIOR_IN_TEXT))],
                ["doc_id", "n_ngrams", "log_ratio", "nearness"],
            )

    return run


def draw(scored: DataFrame, seed: int) -> DataFrame:
    """Saved ``scored`` with ``weight``, the noisy log weight, and ``selected`` for the largest ones.

    Takes ``doc_id`` and ``nearness``, and selects as many rows as have a ``nearness`` of ``NEAR`` or more.
    """
    noise = -F.log(-F.log(F.greatest(seeded_draw(seed, "doc_id"), F.lit(1e-300))))
    scored = saved(scored.withColumns({"weight": F.col("nearness") * SHARPNESS + noise, "_all": F.lit(0)}), "importance")
    wanted = scored.groupBy("_all").agg(F.count_if(F.col("nearness") >= NEAR).alias("_wanted"))
    ranked = running_total(scored, ["_all"], -F.col("weight"), ["doc_id"], F.lit(1), "_rank", SLICE_WIDTH).join(wanted, "_all")
    return ranked.withColumn("selected", F.col("_rank") <= F.col("_wanted")).drop("_all", "_rank", "_wanted")


def resample(docs: DataFrame, target: DataFrame, seed: int = 13) -> DataFrame:
    """``(doc_id, n_ngrams, log_ratio, nearness, weight, selected)`` for every row of ``docs``.

    ``target`` lists the ``doc_id`` of known good documents. ``log_ratio`` is the log
    probability of the text under the target model less that under the corpus model,
    ``nearness`` its mean over n-grams, and ``weight`` the noisy log weight that decides.
    A NULL or empty text has ratio 0. So has every text when no target is known, and then all
    are selected. Other columns are ignored; rows that repeat an id are sampled alike.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    known = target.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS).collect()
    ids = np.array(sorted({r.doc_id for r in known}), np.int64)
    counts = docs.mapInArrow(_count(ids), "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect()
    table = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, n, good in counts:
        table[:, bucket] = n, good
    share = table[1].sum() / max(table[0].sum(), 1)
    ratio = np.log((table[1] + PRIOR) / (table[0] * share + PRIOR))

    scored = docs.mapInArrow(_score(ratio), "doc_id long, n_ngrams long, log_ratio double, nearness double")
    return draw(scored, seed).select("doc_id", "n_ngrams", "log_ratio", "nearness", "weight", "selected")


def selected_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The rows of ``docs`` that importance resampling selects; same columns. Rows that share an id stay or go together."""
    left_out = resample(docs, target).where("NOT selected").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return read_table(spark, root, "labels").where("quality = 1").select("doc_id")


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance ratios of all documents towards those labelled as good, and the sample drawn by them."""
    return resample(read_table(spark, root, "documents"), good_documents(spark, root))
