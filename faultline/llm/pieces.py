"""SentencePiece ids of whole texts through a table of distinct words, and their decoding.

No piece of the model reaches from a word into the white-space marker of the next one, so
a text's ids are the ids of its marked words in a row. Each block of texts is cut before
every marker, its distinct marked words are segmented once, and the ids are joined back
by position. The words stay in Arrow memory; nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from faultline.llm import text_blocks
from faultline.session import ship_package
from faultline.sources.tables import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, from any store that Spark can read."""
    if "://" not in path:
        path = f"file://{os.path.abspath(path)}"
    found = spark.read.format("binaryFile").load(path).select("content").collect()
    return bytes(found[0]["content"])


class Segmenter:
    """Encodes blocks of texts with a model whose pieces never cross a white-space marker."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("this model has pieces that go on after a white-space marker, so words can't be segmented alone")
        if self.model.encode(" a") == self.model.encode("a") or self.model.encode("a")[:1] != self.model.encode("b a")[-1:]:
            raise ValueError("this model drops blanks or does not mark the first word, so words can't be segmented alone")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, with the begin and end ids of each text, and where each text's begin."""
        data, offsets = text_blocks.text_bytes(texts)
        # Each text that is not empty gets a blank in front, as the model marks the first word too.
        filled = np.diff(offsets) > 0
        shift = np.concatenate([[0], np.cumsum(filled)])
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + shift
        blank = data == 0x20
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        cut[offsets[:-1][filled]] = True
        bounds = np.append(np.flatnonzero(cut), len(data))
        chunks = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        table = chunks.dictionary_encode()
        # The model puts the marker of a chunk's first blank back itself, but not for a blank alone.
        made = self.model.encode([chunk[1:] for chunk in table.dictionary.to_pylist()], num_threads=1)
        made = [ids or [self.model.piece_to_id(MARK)] for ids in made]
        size = np.array([len(m) for m in made], np.int64)
        begin = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        flat = np.fromiter((i for m in made for i in m), np.uint32, int(begin[-1]))
        word = table.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.searchsorted(bounds[:-1], offsets)

        here = np.concatenate([[0], np.cumsum(size[word])]).astype(np.int64)
        own = np.diff(here[first]) + 2
        out_begin = np.concatenate([[0], np.cumsum(own)]).astype(np.int64)
        out = np.empty(int(out_begin[-1]), np.uint32)
        out[out_begin[:-1]] = self.model.bos_id()
        out[out_begin[1:] - 1] = self.model.eos_id()
        inside = np.ones(len(out), bool)
        inside[out_begin[:-1]] = False
        inside[out_begin[1:] - 1] = False
        out[inside] = flat[np.repeat(begin[word] - here[:-1], size[word]) + np.arange(here[-1])]
        return out, out_begin

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def _encoded(model: bytes, finish: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, Segmenter], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model)
        for block in text_blocks.small_blocks(batches):
            texts = pc.replace_substring(block.column("text"), MARK, " ")  # the model reads both alike
            yield finish(block, *segmenter.encode(texts), segmenter)

    return run


def _with_ids(block: pa.RecordBatch, ids: np.ndarray, begin: np.ndarray, segmenter: Segmenter) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids.astype(np.int32)))
    decoded = [segmenter.decode(ids[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([block.column("doc_id"), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])


def _with_digests(block: pa.RecordBatch, ids: np.ndarray, begin: np.ndarray, segmenter: Segmenter) -> pa.RecordBatch:
    spans = list(zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True))
    little = ids.astype("<u4")
    return pa.RecordBatch.from_arrays(
        [
            block.column("doc_id"),
            pa.array(np.diff(begin)),
            pa.array([hashlib.sha256(little[a:b]).hexdigest() for a, b in spans]),
            pa.array([hashlib.sha256(segmenter.decode(ids[a:b]).encode()).hexdigest() for a, b in spans]),
        ],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    )


def model_path() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row: the ids of its whole text and the text they stand for.

    The ids are those of the sentencepiece library, with the begin and end ids around
    them. A NULL text counts as empty and has just these two. Rows keep their number and
    may repeat; columns other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    model = read_model(docs.sparkSession, model_file or model_path())
    return docs.select("doc_id", "text").mapInArrow(_encoded(model, _with_ids), "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """As ``encode_texts``, but with the number of ids and SHA-256 digests of both results.

    The ids are digested as little-endian unsigned 32-bit numbers, the decoded text as UTF-8.
    """
    ship_package(docs.sparkSession)
    model = read_model(docs.sparkSession, model_file or model_path())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(_encoded(model, _with_digests), schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the encoded and decoded texts of all documents, with the model that TOKENIZER_DIR holds."""
    return encoding_digests(read_table(spark, root, "documents"))
