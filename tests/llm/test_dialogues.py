"""Repairs equal those of a plain search from the end, and undecided paths stay short."""

import hashlib
import itertools
import random
import re
from functools import cache

from faultline.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def plain_repair(turns):
    """Cost and edits of the cheapest repair of ``(role, unwanted, truncated)``, found from the last turn back."""

    @cache
    def after_inserts(at, last, left):
        # No cheapest repair puts more than two empty turns in one place.
        options = [longer(plain(at, last), 0, "")]
        if left:
            options += [longer(after_inserts(at, i, left - 1), 3, "I") for i in dialogues.NEXT[last] if i in "ua"]
        return min(options)

    def plain(at, last):
        if at == len(turns):
            return (0, "") if last in dialogues.ENDS else (10**9, "")
        role, unwanted, truncated = turns[at]
        options = [longer(after_inserts(at + 1, last, 2), 4, "D")]
        for initial in "" if unwanted else dialogues.NEXT[last]:
            if role[:1] == initial:
                options.append(longer(after_inserts(at + 1, initial, 2), 3 * truncated, "K"))
            if initial in "ua":
                options.append(longer(after_inserts(at + 1, initial, 2), 3 + 3 * truncated, "R"))
        return min(options)

    def longer(rest, cost, kind):
        return rest[0] + cost, kind + rest[1]

    return after_inserts(0, "", 2)


def found_repair(turns):
    edits = list(dialogues.cheapest_edits((role, str(k), *flags) for k, (role, *flags) in enumerate(turns)))
    return sum(e.cost for e in edits), "".join(e.kind for e in edits)


KINDS = [(r, *flags) for r in ("user", "assistant", "system", "tool") for flags in ((False, False), (False, True), (True, False))]


def test_every_short_conversation():
    for length in range(4):
        for turns in itertools.product(KINDS, repeat=length):
            assert found_repair(turns) == plain_repair(turns), turns


def test_random_conversations():
    draw = random.Random(5)
    for _ in range(3000):
        turns = tuple(draw.choices(KINDS, [9, 3, 2, 9, 3, 2, 5, 2, 1, 1, 1, 1], k=draw.randrange(4, 25)))
        assert found_repair(turns) == plain_repair(turns), turns


def test_a_long_conversation_keeps_few_edits():
    search, draw, longest = dialogues.Search(), random.Random(1), 0
    for k in range(20000):
        role, *flags = draw.choices(KINDS, [9, 1, 1, 9, 1, 1, 1, 0, 0, 0, 0, 0])[0] if draw.random() < 0.2 else (("user", "assistant")[k % 2], False, False)
        search.add(role, "", *flags)
        list(search.decided())
        longest = max(longest, *(len(dialogues._path(edit)) for _, edit in search.paths.values()))
    assert longest < 100


def fault_of(role, text, seen):
    if not re.search(r"[^\x20\x09-\x0D]", text):
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1] in ".!?" else "truncated"


def plain_report(rows):
    """The report of one conversation from ``(turn, role, text)`` in order."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        faults.append(fault_of(role, text, seen))
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit = plain_repair(tuple((r, f in ("blank", "duplicate"), f == "truncated") for (_, r, _), f in zip(rows, faults, strict=True)))
    made, left = [], iter(rows)
    for kind in audit:
        row = None if kind == "I" else next(left)
        if kind != "D":
            role = row[1] if kind == "K" else "user" if not made or made[-1][:1] in "sa" else "assistant"
            made.append(f"{role}:{row[2] if row else ''}")
    digest = hashlib.sha256("\n".join(made).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def compare(turns):
    """Reports of a table of turns against the plain version."""
    groups = {}
    for row in turns.collect():
        groups.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    reports = {r[0]: tuple(r)[1:] for r in dialogues.repair_reports(turns).collect()}
    assert reports == {k: plain_report(rows) for k, rows in groups.items()}


def test_reports_of_all_conversations(spark, sf0001, odd):
    for folder in (sf0001, odd):
        compare(spark.read.parquet(f"{folder}/conversations.parquet"))


def test_odd_turns(spark):
    """Made up for the test: NULLs everywhere, repeated rows, odd white space and a very long text."""
    rows = [
        (1, None, None, None, "x"),
        (1, None, "user", "Hi.", "x"),
        (2, 5, "user", "Hi.\n\t ", "x"),
        (2, 5, "user", "Hi.\n\t ", "x"),
        (2, 9, "assistant", "So\u00a0", "x"),
        (None, 1, "system", "Be kind!", "x"),
        (None, 2, "user", "é" * 3_000_000, "x"),
        (3, 1, "", "No role.", "x"),
        (4, 1, "assistant", " ", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    compare(turns)
    repaired = dialogues.repaired_turns(turns).where("conv_id = 2").orderBy("turn").collect()
    assert [tuple(r)[1:] for r in repaired] == [(0, "user", "Hi.\n\t ", "K"), (1, "assistant", "So\u00a0", "K")]


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert dialogues.repair_reports(turns).count() == 0
    assert dialogues.repaired_turns(turns).count() == 0
