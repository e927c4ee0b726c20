"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant in turns, ending
with the assistant. Each turn is kept, given another role or deleted, and empty turns can be
put in between. The cheapest edits are found by a Viterbi search over what the last role may
be. Its back pointers form a tree that counts who refers to each edit. As soon as all
surviving paths share an edit, that edit is final and leaves the tree, so a task holds only
the undecided end of one conversation, however long it is. Paths of equal cost are told apart
by their whole undecided ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm import text_blocks
from faultline.session import ship_package

#: Costs of the edits; a turn that is cut off costs extra unless it is deleted.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: Initials of the roles that may follow the last one, and of those that may stand last.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")


class Edit:
    """One edit at the end of a path; ``users`` counts the edits and survivors that build on it."""

    __slots__ = ("before", "kind", "cost", "role", "text", "users")

    def __init__(self, before: Edit | None, kind: str, cost: int, role: str | None = None, text: str = ""):
        self.before, self.kind, self.cost, self.role, self.text, self.users = before, kind, cost, role, text, 0
        if before:
            before.users += 1


def _release(edit: Edit | None) -> None:
    """One user less; an edit without users leaves the tree, and so on towards the root."""
    while edit:
        edit.users -= 1
        if edit.users:
            return
        edit = edit.before


def _path(edit: Edit) -> list[Edit]:
    """The undecided edits up to and including this one, in order; the root is not among them."""
    found = []
    while edit.before:
        found.append(edit)
        edit = edit.before
    return found[::-1]


def _kinds(edit: Edit) -> str:
    return "".join(e.kind for e in _path(edit))


class Search:
    """The cheapest path to every last role, after the turns seen so far."""

    def __init__(self):
        self.root = Edit(None, "", 0)
        self.paths = {"": (0, self.root)}
        self.root.users = 1
        self._insert()

    def _offer(self, paths: dict, state: str, cost: int, before: Edit, kind: str, *rest) -> bool:
        """Takes one more edit as the path to ``state`` if it is cheaper, or as cheap and first in ASCII order."""
        total = cost
        if state in paths:
            known, edit = paths[state]
            if known < total or (known == total and _kinds(edit) <= _kinds(before) + kind):
                return False
        edit = Edit(before, kind, *rest)
        edit.users = 1
        if state in paths:
            _release(paths[state][1])
        paths[state] = (total, edit)
        return True

    def _insert(self) -> None:
        """Offers empty turns until no path gets better."""
        better = True
        while better:
            better = False
            for state, (cost, edit) in list(self.paths.items()):
                for initial in NEXT[state]:
                    if initial in ROLES:
                        better |= self._offer(self.paths, initial, cost + INSERT, edit, "I", INSERT, ROLES[initial])

    def add(self, role: str, text: str, unwanted: bool, truncated: bool) -> None:
        """One more turn; an ``unwanted`` one has to go."""
        old, new = self.paths, {}
        extra = TRUNCATED if truncated else 0
        for state, (cost, edit) in old.items():
            self._offer(new, state, cost + DELETE, edit, "D", DELETE)
            for initial in "" if unwanted else NEXT[state]:
                if role[:1] == initial:
                    self._offer(new, initial, cost + extra, edit, "K", extra, role, text)
                elif initial in ROLES:
                    self._offer(new, initial, cost + REROLE + extra, edit, "R", REROLE + extra, ROLES[initial], text)
        self.paths = new
        for _, edit in old.values():
            _release(edit)
        self._insert()
        self._drop_hopeless()

    def _drop_hopeless(self) -> None:
        """Drops paths that one ending with the assistant beats whatever follows.

        After the assistant, everything is allowed that may follow the start or a system
        turn, but for a system turn right after the start, which can be deleted.
        """
        best, edit = self.paths["a"]
        for state, reserve in (("", DELETE), ("s", 0)):
            if state in self.paths:
                cost, other = self.paths[state]
                if cost > best + reserve or (not reserve and cost == best and _kinds(edit) < _kinds(other)):
                    del self.paths[state]
                    _release(other)

    def decided(self) -> Iterator[Edit]:
        """The edits that all surviving paths share and that were not returned before."""
        if self.root.users > 1 or any(e is self.root for _, e in self.paths.values()):
            return
        for edit in _path(next(iter(self.paths.values()))[1]):
            if self.root.users > 1:
                break
            self.root, edit.before = edit, None
            yield edit
            if any(e is edit for _, e in self.paths.values()):
                break

    def rest(self) -> list[Edit]:
        """The remaining edits at the end of the conversation."""
        ends = [self.paths[state] for state in ENDS if state in self.paths]
        return _path(min(ends, key=lambda end: (end[0], _kinds(end[1])))[1])


def cheapest_edits(turns: Iterable[tuple[str, str, bool, bool]]) -> Iterator[Edit]:
    """The edits of one conversation in order, each as soon as it is certain."""
    search = Search()
    for turn in turns:
        search.add(*turn)
        yield from search.decided()
    yield from search.rest()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``fault``, each conversation in order within one partition.

    The faults are 'blank', 'duplicate' (role and text stand earlier in the conversation),
    'truncated' (the text ends without ``.``, ``!`` or ``?``) or '' for none.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["turn", "role", "text"]
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated")
        .otherwise("")
    )
    # The window keeps the rows where the first exchange put them.
    return turns.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", *order)


class Tally:
    """Counts over the turns of one conversation as they pass by."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.distinct = 0
        self.low = self.high = self.last = None

    def passing(self, rows: Iterable[tuple]) -> Iterator[tuple[str, str, bool, bool]]:
        for _, turn, role, text, fault in rows:
            if fault:
                self.faults[fault] += 1
            if self.last is not None:
                self.illegal += self.last + role[:1] not in LEGAL_PAIRS
            self.last = role[:1]
            if turn is not None and turn != self.high:
                self.low, self.high = turn if self.low is None else self.low, turn
                self.distinct += 1
            yield role, text, fault in ("blank", "duplicate"), fault == "truncated"

    def gaps(self) -> int:
        return self.high - self.low + 1 - self.distinct if self.distinct else 0


def _report(conv_id: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    tally, audit, cost, digest, joint = Tally(), [], 0, hashlib.sha256(), ""
    for edit in cheapest_edits(tally.passing(rows)):
        audit.append(edit.kind)
        cost += edit.cost
        if edit.role is not None:
            digest.update(f"{joint}{edit.role}:{edit.text}".encode())
            joint = "\n"
    yield (conv_id, tally.gaps(), *tally.faults.values(), tally.illegal, cost, "".join(audit), digest.hexdigest())


def _turns(conv_id: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    place = 0
    for edit in cheapest_edits(Tally().passing(rows)):
        if edit.role is not None:
            yield conv_id, place, edit.role, edit.text, edit.kind
            place += 1


def _by_conversation(work: Callable[[int, Iterable[tuple]], Iterator[tuple]], schema: pa.Schema):
    """A task that hands each conversation's turns to ``work`` one after the other."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in text_blocks.small_blocks(batches):
            yield from zip(*(c.to_pylist() for c in block.columns), strict=True)

    def batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for conv_id, turns in groupby(rows(batches), key=itemgetter(0)):
            for row in work(conv_id, turns):
                found.append(row)
                held += 64 + sum(len(v) for v in row if isinstance(v, str))
                if held > text_blocks.BLOCK_BYTES:
                    yield batch(found)
                    found, held = [], 0
        yield batch(found)

    return run


def _schema(**columns: pa.DataType) -> pa.Schema:
    return pa.schema(list(columns.items()))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A NULL role
    or text counts as one blank. Turns follow each other by ``turn``, NULL first; equal ones
    by role and text. ``gaps`` counts the missing numbers between the first and the last
    ``turn``; ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault;
    ``illegal`` the neighbours whose roles may not follow each other. ``audit`` holds the
    edits: K keep, R give another role, D delete, I insert; of equally cheap repairs, the
    first in ASCII order. ``repaired_sha256`` is the digest of the repaired turns, each as
    ``role:text``, on lines of their own.
    """
    ship_package(turns.sparkSession)
    number, text = pa.int64(), pa.string()
    schema = _schema(
        conv_id=number, gaps=number, blank=number, duplicate=number, truncated=number, illegal=number, cost=number, audit=text, repaired_sha256=text
    )
    kinds = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return ordered_turns(turns).mapInArrow(_by_conversation(_report, schema), kinds)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair: ``conv_id, turn, role, text, edit``.

    Turns are numbered from 0 without gaps; ``edit`` is K, R or I as in ``repair_reports``,
    which says how odd rows count. A conversation without a turn worth keeping has no rows.
    """
    ship_package(turns.sparkSession)
    schema = _schema(conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string(), edit=pa.string())
    return ordered_turns(turns).mapInArrow(_by_conversation(_turns, schema), "conv_id long, turn long, role string, text string, edit string")
