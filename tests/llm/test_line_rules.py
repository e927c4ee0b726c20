"""Counts against a plain Python version, and lines that many documents of a host repeat."""

import re
from collections import Counter

from faultline.llm import line_rules

SCHEMA = "doc_id long, text string, source string, host string, removed string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


# Made up for the test: odd white space, repeated words and lines, symbols at the ends.
ODD = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a", "a b c a b c", "x y z\u0085w", "#*$%&|<>", "é ü\né ü\n\né ü", "a\x0bb\x0cc\rd"]
ODD += ["tick tock " * 300, "one\ntwo\r\ntwo\r\none", "p q r s p q r t p q"]


def test_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, None, "h", "r") for i, t in enumerate(ODD)], SCHEMA)
    for row in line_rules.verdicts(docs).collect():
        assert tuple(row[c] for c in line_rules.COUNTS) == plain_counts(ODD[row.doc_id]), ODD[row.doc_id]


def test_counts_of_every_document(spark, sf0001):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    rows = line_rules.document_quality(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = plain_counts(texts[row.doc_id])
        assert tuple(row[c] for c in line_rules.COUNTS) == counts
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert row.base_failed == failed
        assert not (failed and row.kept)


LETTERS = str.maketrans("0123456789", "abcdefghij")


def body(seed, words):
    """Made-up words of letters; lines are compared with every number as 0, so digits would make them equal."""
    return " ".join(f"w{(seed * 7919 + k * 104729) % 1000003}" for k in range(words)).translate(LETTERS)


def test_banner_pages_go_and_copies_stay(spark):
    """Made up for the test: 40 pages of mostly banner, 40 texts with it, 40 copies of one text, 40 edited copies."""
    banner = "Home | News " + body(1, 300)
    rows = [(i, f"{banner}\n{body(100 + i, 3 + i)}", "a", "x", "y") for i in range(40)]
    rows += [(100 + i, f"{banner}\n{body(200 + i, 200 + 9 * i)}", "a", "x", "y") for i in range(40)]
    rows += [(200 + i, f"{body(3, 100)}\n{body(4, 100)}", "a", "x", "y") for i in range(40)]
    rows += [(300 + i, f"{body(5, 100)}\n{body(6, 100)}\nedit {i}", "a", "x", "y") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r for r in line_rules.without_rejected(docs).collect()}
    assert set(kept) == {r[0] for r in rows if r[0] >= 100}
    assert kept[100].text == body(200, 200) and kept[100].removed == "y"
    assert kept[200].text == rows[80][1] and kept[300].text == rows[120][1]


def plain_frequent(docs):
    """Lines that 20 or more different documents of a host hold, and a quarter of all that do."""
    holders = {}
    for text, host in docs:
        lines = set(text.split("\n"))
        for line in lines:
            rest = frozenset(lines - {line})
            holders.setdefault((host, line), []).append(rest)
    return {k for k, rests in holders.items() if len(set(rests)) >= max(20, len(rests) / 4)}


def test_pages_of_one_banner(spark):
    """Made up for the test: 2,000 pages of one banner and few own words, among copies of a long text."""
    banner = "Home | News " + body(1, 300)
    rows = [(i, f"{banner}\n{body(1000 + 7 * i, 3 + i % 40)}", "a", "", "") for i in range(2000)]
    rows += [(5000 + i, "\n".join(body(k, 60) for k in range(20, 26)), "a", "", "") for i in range(3000)]
    rows += [(9000 + i, f"{banner}\n{body(50 + i, 90)}", "b", "", "") for i in range(10)]
    verdict = {r.doc_id: r for r in line_rules.verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    frequent = plain_frequent([(r[1], r[2]) for r in rows])
    assert frequent == {("a", banner)}
    for doc_id, text, host, *_ in rows:
        lost = sum(len(line) for line in text.split("\n") if (host, line) in frequent)
        assert verdict[doc_id].kept == (lost <= 0.8 * len(text)), doc_id
        assert (verdict[doc_id].removed is not None) == (lost > 0)


def test_edited_copies_stay(spark):
    """Made up for the test: 400 copies of a text, each with other words in place of a fiftieth."""
    lines = [body(k, 40) for k in range(10)]
    rows = []
    for i in range(400):
        mine = [line.split(" ") for line in lines]
        for k in range(8):
            mine[(i + 3 * k) % 10][(7 * i + k) % 40] = f"new{i}x{k}"
        rows.append((i, "\n".join(" ".join(w) for w in mine), "a", "", ""))
    assert all(r.kept for r in line_rules.verdicts(spark.createDataFrame(rows, SCHEMA)).collect())


def test_rows_that_share_an_id(spark):
    """Made up for the test: two texts under one id lose the lines that either has to lose."""
    first, second = "menu " + body(1, 60), "footer " + body(2, 60)
    rows = [(i, f"{first}\n{body(100 + i, 300)}\n{second}", "a", "", "") for i in range(40)]
    rows += [(77, f"{first}\n{body(900, 300)}", "a", "", ""), (77, f"{second}\n{body(901, 300)}", "a", "", "")]
    kept = line_rules.without_rejected(spark.createDataFrame(rows, SCHEMA))
    assert {r.text for r in kept.where("doc_id = 77").collect()} == {body(900, 300), body(901, 300)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert line_rules.verdicts(docs).count() == 0
    assert line_rules.without_rejected(docs).columns == docs.columns
