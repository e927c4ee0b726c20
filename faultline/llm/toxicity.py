"""Toxic documents by multiple-instance learning: labels of documents, scores of sentences.

A document is toxic if at least one of its sentences is. Each sentence gets a probability
from a logistic model over the words and word beginnings in it, and noisy-or joins them:
the document's score is one less the product of what the sentences leave over. Only
documents have labels, so the model is trained through the noisy-or; afterwards the
sentence probabilities show where the offence lies.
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

#: The model is fitted on so many labelled documents at most, and looks at so many words and word beginnings.
LABELLED_DOCUMENTS = 20_000
FEATURES = 1024
#: A feature occurs in so many toxic documents at least, and tells so many nats more than chance.
LEAST_TOXIC = 3
LEAST_TOLD = 10.0
#: Lengths in bytes of the word beginnings that count beside whole words.
BEGINNINGS = (4, 5, 6)
STEPS = 300
#: Logit of a sentence without known features; low enough that thousands of them do not add up to an offence.
BIAS = -10.0
#: Weight that every feature starts with.
START = 4.0
#: Documents' worth of evidence that a feature needs beyond what the others explain.
LEAST_EVIDENCE = 0.5

_WORD = bytes(1 if b >= 128 or chr(b).isalnum() else 0 for b in range(256))
_END = text_blocks.table_of(b".!?\n")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, the sentence of each, the text of each sentence, and where sentences begin.

    Every text has at least one sentence; sentences are numbered over the whole block.
    """
    data, offsets = text_blocks.text_bytes(texts)
    data = text_blocks.mapped(data, text_blocks.LOWER)
    tokens = text_blocks.spans(data, offsets, text_blocks.mapped(data, _WORD))
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(text_blocks.mapped(data, _END)) + 1]))
    starts = starts[starts < len(data)]
    sentence = np.searchsorted(starts, tokens.start, side="right") - 1
    # The kinds are hashed apart, so that the word "lowe" and the beginning "lowe-" differ.
    length = tokens.end - tokens.start
    found, places = [tokens.hashes()], [sentence]
    for k in BEGINNINGS:
        longer = np.flatnonzero(length > k)
        head = text_blocks.hash_spans(data, tokens.start[longer], tokens.start[longer] + k)
        found.append(text_blocks.mix(head + np.uint64(k)))
        places.append(sentence[longer])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return np.concatenate(found), np.concatenate(places), owner, starts


def _lookup(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted ``table``, and where in it."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    coarse = np.zeros(1 << 16, bool)
    coarse[(table >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(coarse[(hashes >> np.uint64(48)).astype(np.int64)])
    place = np.minimum(np.searchsorted(table, hashes[maybe]), len(table) - 1)
    right = table[place] == hashes[maybe]
    return maybe[right], place[right]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, the toxic and the other documents of a block that have it."""
    for block in text_blocks.small_blocks(batches):
        hashes, sentence, owner, _ = features(block.column("text"))
        toxic = block.column("toxic").to_numpy(zero_copy_only=False) > 0
        if not len(hashes):
            continue
        doc = owner[sentence]
        order = np.lexsort((doc, hashes))
        hashes, doc = hashes[order], doc[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))
        hashes, doc = hashes[new], doc[new]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        bad = np.add.reduceat(toxic[doc].astype(np.int64), first)
        every = np.diff(np.append(first, len(hashes)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(text_blocks.signed(hashes[first])), pa.array(bad), pa.array(every - bad)], ["feature", "bad", "fine"]
        )


def _examples(table: np.ndarray):
    """Each labelled document's number of sentences and the known features in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches):
            hashes, sentence, owner, _ = features(block.column("text"))
            which, place = _lookup(table, hashes)
            # A feature counts once in a sentence; sentences follow the order of their texts.
            pairs = np.unique(sentence[which] * FEATURES + place)
            held, place = pairs // FEATURES, pairs % FEATURES
            bounds = np.searchsorted(owner[held], np.arange(block.num_rows + 1)).astype(np.int32)
            lists = (pa.ListArray.from_arrays(pa.array(bounds), pa.array(x.astype(np.int32))) for x in (held, place))
            count = np.maximum(np.bincount(owner, minlength=block.num_rows), 1)
            yield pa.RecordBatch.from_arrays([block.column("toxic"), pa.array(count), *lists], ["toxic", "sentences", "sentence", "feature"])

    return run


class Model:
    """Weights of the known features."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.weights = np.zeros(len(table))

    def fit(self, toxic: np.ndarray, plain: np.ndarray, owner: np.ndarray, sentence: np.ndarray, feature: np.ndarray) -> Model:
        """Descends the mean log loss of the documents' noisy-or, keeping few features.

        ``plain`` is each document's number of sentences without features, which all score
        alike; ``owner`` is the document of each other sentence, and ``sentence`` and
        ``feature`` pair these sentences with what is in them. All features start as
        slightly suspect, and weights with little evidence shrink to nothing, so that
        words which only keep company with offending ones drop out.
        """
        self.weights[:] = START
        speed, rest = np.zeros(len(self.weights)), plain * np.logaddexp(0, BIAS)
        pace = 0.05 / (1 + 0.25 * np.bincount(feature, minlength=len(self.weights)))
        for step in range(STEPS):
            if step == STEPS // 2:  # from here on, only what is left, and without shrinking it
                pace, speed = np.where(self.weights > 0, 4 * pace, 0), speed * (self.weights > 0)
            logit = BIAS + np.bincount(sentence, self.weights[feature], minlength=len(owner))
            left = np.bincount(owner, np.logaddexp(0, logit), minlength=len(toxic)) + rest
            # Slope of the loss by the summed log of what sentences leave over.
            slope = np.where(toxic, -1 / np.expm1(np.clip(left, 1e-9, 500)), 1.0)
            each = slope[owner] / (1 + np.exp(-np.clip(logit, -500, 500)))
            speed = 0.9 * speed - pace * np.bincount(feature, each[sentence], minlength=len(self.weights))
            moved = self.weights + speed
            shrink = 10 * pace * LEAST_EVIDENCE * (step < STEPS // 2)
            self.weights = np.maximum(moved - shrink, 0)
        return self

    def sentence_logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The logit of every sentence, its text, and where it begins in the block."""
        hashes, sentence, owner, starts = features(texts)
        which, place = _lookup(self.table, hashes)
        return BIAS + np.bincount(sentence[which], self.weights[place], minlength=len(starts)), owner, starts


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits the sentence model on up to ``LABELLED_DOCUMENTS`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1)."""
    ship_package(docs.sparkSession)
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = saved(sample.dropDuplicates(["text"]), "toxicity")
    counts = sample.mapInArrow(_document_counts, "feature long, bad long, fine long").groupBy("feature")
    counts = counts.agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine")).where(F.col("bad") >= LEAST_TOXIC)
    totals = chosen.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("f")).first()
    share = ((totals.t or 0) + 1) / ((totals.t or 0) + (totals.f or 0) + 2)
    # Features that toxic documents have more often than chance, by how much that tells.
    told = F.col("bad") * F.log(F.col("bad") / ((F.col("bad") + F.col("fine") + 1) * share))
    best = counts.where(told >= LEAST_TOLD).orderBy(told.desc(), "feature").limit(FEATURES).collect()
    table = np.sort(np.array([r.feature for r in best], np.int64).view(np.uint64))
    rows = sample.mapInArrow(_examples(table), "toxic long, sentences long, sentence array<int>, feature array<int>").toArrow()
    if not rows.num_rows:
        return Model(table)
    sizes = np.diff(rows["sentence"].combine_chunks().offsets.to_numpy())
    sentence = rows["sentence"].combine_chunks().flatten().to_numpy()
    feature = rows["feature"].combine_chunks().flatten().to_numpy()
    doc = np.repeat(np.arange(rows.num_rows, dtype=np.int32), sizes)
    # The features of a sentence follow each other.
    new = np.append(True, (doc[1:] != doc[:-1]) | (sentence[1:] != sentence[:-1]))[: len(doc)]
    owner = doc[new]
    plain = rows["sentences"].to_numpy() - np.bincount(owner, minlength=rows.num_rows)
    return Model(table).fit(rows["toxic"].to_numpy() > 0, plain, owner, np.cumsum(new) - 1, feature)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches):
            texts = block.column("text")
            logits, owner, starts = model.sentence_logits(texts)
            left = np.bincount(owner, np.logaddexp(0, logits), minlength=block.num_rows).astype(float)
            left[np.bincount(owner, minlength=block.num_rows) == 0] = np.logaddexp(0, BIAS)
            data, offsets = text_blocks.text_bytes(texts)
            ends = np.append(starts[1:], len(data))
            found: list[list[str]] = [[] for _ in range(block.num_rows)]
            for k in np.flatnonzero(logits >= 0).tolist():
                found[owner[k]].append(data[starts[k] : min(ends[k], offsets[owner[k] + 1])].tobytes().decode("utf-8", "replace").strip())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(-np.expm1(-left)), pa.array(found, pa.list_(pa.string()))], ["doc_id", "score", "offending"]
            )

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score, offending)`` for every row: the probability that the text is toxic, and its toxic sentences.

    A NULL or empty text scores as one sentence without known words. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double, offending array<string>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them; the last fifth is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
