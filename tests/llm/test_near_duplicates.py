"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np

from faultline.llm import near_duplicates, superminhash
from faultline.llm.components import components


def shingle_set(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts, percent):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and find(a) != find(b):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited_copies():
    """Made up for the test: originals, copies with a few words changed, short and blank texts, chains of edits."""
    rng = random.Random(5)
    texts = {}
    for group in range(12):
        words = [f"g{group}w{rng.randrange(10**6)}" for _ in range(rng.choice([4, 30, 120, 400]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts[len(texts) * 3 + 1] = " ".join(copy)
            if rng.random() < 0.4:
                words = copy
    texts |= {1000: None, 1001: "", 1002: " \n ", 1003: "One two", 1004: "one TWO", 1005: "one two three", 1006: "É a b c d", 1007: "é a b c d"}
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = edited_copies()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, bands string, component_id int")
    for percent in (80, 85):
        want = all_pairs(texts, percent)
        rows = near_duplicates.near_duplicates(docs.repartition(5), percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    stay = near_duplicates.first_of_each_group(docs, 85)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.collect()} == {i for i, (_, root) in all_pairs(texts, 85).items() if i == root}


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    texts = edited_copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 3)
    rows = near_duplicates.near_duplicates(docs, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: root for i, (_, root) in all_pairs(texts, 85).items()}


def test_work_grows_with_a_large_group(spark, monkeypatch):
    """Made up for the test: 600 different near copies of one text, and a chain to it that only its last copy is part of."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    texts = {}
    for i in range(600):
        copy = list(words)
        copy[rng.randrange(300)] = f"e{i}"
        texts[i + 10] = " ".join(copy)
    for k in range(1, 9):  # about 16 shingles of 296 differ from one link of the chain to the next
        texts[2000 - k] = " ".join(f"c{j}" if j < 12 * k else w for j, w in enumerate(words))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 20)
    members = docs.selectExpr("doc_id", "0L AS band", "300L AS n", "608L AS texts", "31 AS parts")
    first = near_duplicates._first_cells(members).selectExpr("sum(size(cells))").first()[0]
    roots = docs.where("doc_id BETWEEN 11 AND 1980").selectExpr("doc_id AS node", "10L AS root")
    rest = near_duplicates._cells_of_the_rest(members, roots).selectExpr("sum(size(cells))").first()[0]
    assert first < 2 * 608 + 31 * 16 and rest <= 600 + 8 * 31
    rows = near_duplicates.near_duplicates(docs, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: root for i, (_, root) in all_pairs(texts, 85).items()} == dict.fromkeys(texts, 10)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_end_in_their_least_id(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 100), (7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 61)} | {200: 100}


def test_nodes_with_two_lower_neighbours_join_them(spark):
    for links in ([(1, 3), (2, 3)], [(1, 4), (4, 3), (3, 5), (5, 2)], [(1, 3), (2, 3), (10, 11), (11, 12), (12, 13)]):
        found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
        nodes = {i for link in links for i in link}
        assert found == {i: 1 if i < 10 else 10 for i in nodes - {1, 10}}


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(3)
    shared, own_a, own_b = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (600, 200, 200))
    items = np.concatenate([shared, own_a, shared, own_b, own_a[:3]])
    a, b, few = superminhash.signatures(items, np.array([0, 800, 1600, 1603]), 512)
    assert abs((a == b).mean() - 0.6) < 0.08
    assert len(set(few.tolist())) == 512 and (few >> np.uint64(32)).max() < 512
