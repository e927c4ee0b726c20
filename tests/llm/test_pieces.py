"""Ids of the distinct-word table equal those of the library over whole texts."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from faultline.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)

# Made up for the test: blanks in odd places, markers, control text, bytes outside the vocabulary.
ODD = ["", " ", "  ", "a", " a", "a ", "a  b   c", "\n", "a\n\n b\tc", "▁", "▁a ▁", "a▁b", "<s> </s> <unk>", "<0x0A>", "\x00", "日本 語", "👍🏽 ok", "x" * 5000, " " * 50 + "y", None]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def expected(library, text):
    return [library.bos_id(), *library.encode(text or ""), library.eos_id()]


def test_odd_texts_get_the_ids_of_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(1, " ", "x")], "doc_id long, text string, ids string")
    rows = pieces.encode_texts(docs, MODEL).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        assert row.ids == expected(library, ODD[row.doc_id]), ODD[row.doc_id]
        assert row.decoded == library.decode(row.ids)


def test_digests_of_every_document(spark, library, sf0001):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    rows = pieces.encoded_documents(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        ids = expected(library, texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_empty_block():
    with open(MODEL, "rb") as f:
        ids, begin = pieces.Segmenter(f.read()).encode(pa.array([], pa.string()))
    assert len(ids) == 0 and begin.tolist() == [0]
