"""Leaked benchmark passages against a plain search through every text."""

import hashlib
import re

from faultline.llm import benchmark_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def plain_leaks(text, items, size=10):
    """Words inside leaked windows and the ids of their items."""
    own, hit, found = words(text), set(), set()
    windows = {}
    for item_id, item in items:
        w = words(item)
        for k in range(max(len(w) - size + 1, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(item_id) if item_id is not None else "NULL")
    for length in {len(w) for w in windows}:
        for k in range(len(own) - length + 1):
            ids = windows.get(tuple(own[k : k + length]))
            if ids:
                hit |= set(range(k, k + length))
                found |= ids
    return len(own), len(hit), sorted(found)


def compare(docs, benchmark):
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    found = benchmark_leaks.leaks(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found), key=repr) == sorted(
        ((i, *plain_leaks(t, items)) for i, t in texts), key=repr
    )
    for r in found:
        assert r.n_hit == len({k for s in r.spans for k in range(s.first, s.behind)})


def test_every_document(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    texts = dict(docs.select("doc_id", "text").collect())
    rows = benchmark_leaks.document_leaks(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n_words, n_hit, ids = plain_leaks(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(ids), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()


# Made up for the test: short items, repeated words, shared windows, missing ids and texts.
LONG = " ".join(f"w{k}" for k in range(30))
ITEMS = [(1, "One"), (2, "two words"), (3, "a b c d"), (4, "a b c d e"), (5, "a b c d e f g"), (6, LONG), (7, LONG + " more"), (7, "again 7")]
ITEMS += [(None, "no id here"), (8, None), (9, "..."), (10, "x " * 12), (11, "Ünï-code 42"), (12, "p q p q p q p q p q p q")]
TEXTS = [None, "", "one", "ONE! two, words", "a b c d", "a b c d e f", "z a b c d e f g", LONG, LONG[4:-4], "w3 " + LONG, "x " * 9, "x " * 10]
TEXTS += ["x " * 300, "no id here", "ünï code 42 Ünï", "q p q p q p q p q p q", "... ...", "more again 7", "w1 w2 w3 w4 w5 w6 w7 w8 w9 w11", "b " * 1_500_000 + LONG]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i % 18, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "one", "y", 2)], "doc_id long, text string, row string, places int")
    compare(docs, spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id long, text string, words string"))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    compare(docs, none)
    compare(docs.limit(0), spark.createDataFrame(ITEMS[:2], "item_id long, text string"))
    compare(docs.limit(0), none)
