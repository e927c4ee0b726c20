"""Licence notices and licence texts, found through a positional index of their rarest words.

1. The words of all templates are counted over the corpus; a rare word has a high IDF.
2. A template needs its key phrases word for word, so a file that has it holds all their
   words. Those with the highest IDF are looked up in the file, and their places are
   intersected by relative position: what is left is where the whole phrase can stand.
3. There the phrase is verified, further key phrases have to follow, and the surroundings
   are compared with the whole template. Words that the file leaves out, puts in or changes
   lower the score. Of the versions of one licence, the one with the most key phrases counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import text_blocks
from faultline.llm.license_texts import NOTICES, PHRASES
from faultline.session import ship_package
from faultline.sources.tables import read_table

#: Least share of a template's words that the file has in runs of three.
LEAST_SHARE = 0.5
#: So many words of a key phrase are looked up and intersected.
LOOKUPS = 3
RUN = 3
#: So many words around the places of a template are compared at once.
COMPARED_WORDS = 1 << 20

_WORD = bytes(1 if b >= 128 or chr(b).isalnum() else 0 for b in range(256))


@dataclass
class Template:
    label: str
    is_phrase: bool
    words: np.ndarray
    keys: list[np.ndarray]
    key_at: int

    @property
    def family(self) -> bytes:
        """Equal for versions of one licence."""
        return self.keys[0].tobytes()


@dataclass
class File:
    """Words of a block of texts, and where those that templates use stand."""

    hashes: np.ndarray
    first: np.ndarray
    at: np.ndarray
    begin: np.ndarray

    def places(self, entry: int) -> np.ndarray:
        return self.at[self.begin[entry] : self.begin[entry + 1]]


def words(texts: pa.Array) -> text_blocks.Spans:
    """Runs of letters and digits, with A-Z lower-cased; all characters beyond ASCII count as letters."""
    data, offsets = text_blocks.text_bytes(texts)
    data = text_blocks.mapped(data, text_blocks.LOWER)
    return text_blocks.spans(data, offsets, text_blocks.mapped(data, _WORD))


def _hashes(text: str) -> np.ndarray:
    return words(pa.array([text])).hashes()


def templates() -> list[Template]:
    made = [Template(label, True, _hashes(phrase), [_hashes(phrase)], 0) for label, phrase in PHRASES.items()]
    for label, keys, text in NOTICES:
        whole, phrases = _hashes(text), [_hashes(k) for k in keys]
        stands = np.lib.stride_tricks.sliding_window_view(whole, len(phrases[0])) == phrases[0]
        made.append(Template(label, False, whole, phrases, int(np.flatnonzero(stands.all(axis=1))[0])))
    return made


def _licence_words() -> np.ndarray:
    return np.unique(np.concatenate([t.words for t in templates()]))


def _place(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that are in the sorted ``table``, and their entries."""
    coarse = np.zeros(1 << 16, bool)
    coarse[(table >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(coarse[(hashes >> np.uint64(48)).astype(np.int64)])
    entry = np.minimum(np.searchsorted(table, hashes[maybe]), len(table) - 1)
    right = table[entry] == hashes[maybe]
    return maybe[right], entry[right]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task hold each licence word."""
    table = _licence_words()
    counts = np.zeros(len(table), np.int64)
    for block in text_blocks.small_blocks(batches):
        found = words(block.column("text"))
        at, entry = _place(table, found.hashes())
        pairs = np.unique(found.owner()[at] * len(table) + entry)
        counts += np.bincount(pairs % len(table), minlength=len(table))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), pa.array(counts)], ["word", "texts"])


def _index(found: text_blocks.Spans, table: np.ndarray) -> File:
    hashes = found.hashes()
    at, entry = _place(table, hashes)
    order = np.argsort(entry, kind="stable")
    return File(hashes, found.first, at[order], np.searchsorted(entry[order], np.arange(len(table) + 1)))


def _phrase_places(file: File, phrase: np.ndarray, table: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The first word of every place where ``phrase`` stands in one text, in order."""
    entries = np.searchsorted(table, phrase)
    rarest = np.argsort(frequency[entries], kind="stable")[:LOOKUPS]
    begin = file.places(entries[rarest[0]]) - rarest[0]
    for k in rarest[1:]:
        begin = np.intersect1d(begin, file.places(entries[k]) - k, assume_unique=True)
    owner = np.searchsorted(file.first, begin, side="right") - 1
    begin = begin[(begin >= 0) & (begin + len(phrase) <= file.first[np.clip(owner + 1, 0, len(file.first) - 1)])]
    return begin[(file.hashes[begin[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)]


def _runs(tokens: np.ndarray) -> np.ndarray:
    """A hash of every ``RUN`` words that follow each other along the last axis."""
    out = tokens[..., : tokens.shape[-1] - RUN + 1]
    for k in range(1, RUN):
        out = text_blocks.mix(out) + tokens[..., k : tokens.shape[-1] - RUN + 1 + k]
    return out


def _shares(file: File, t: Template, begin: np.ndarray) -> np.ndarray:
    """The share of the template's words that stand, in runs of three, around each place of its key phrase."""
    if t.is_phrase:
        return np.ones(len(begin))
    known, which = np.unique(_runs(t.words), return_inverse=True)
    slack = len(t.words) // 4
    around = np.arange(-t.key_at - slack, len(t.words) - t.key_at + slack)
    shares = [np.zeros(0)]
    step = max(1, COMPARED_WORDS // len(around))
    for some in (begin[i : i + step] for i in range(0, len(begin), step)):
        owner = np.searchsorted(file.first, some, side="right") - 1
        spot = some[:, None] + around
        inside = (spot >= file.first[owner][:, None]) & (spot < file.first[owner + 1][:, None])
        runs = _runs(np.where(inside, file.hashes[np.clip(spot, 0, len(file.hashes) - 1)], np.uint64(0)))
        entry = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        row, column = np.nonzero(known[entry] == runs)
        has = np.zeros((len(some), len(known)), bool)
        has[row, entry[row, column]] = True
        covered = np.zeros((len(some), len(t.words)), bool)
        for k in range(RUN):
            covered[:, k : len(t.words) - RUN + 1 + k] |= has[:, which]
        shares.append(covered.mean(axis=1))
    return np.concatenate(shares)


def _template_places(file: File, t: Template, places: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where the template's first key phrase stands with all others after it, and the share of the template there."""
    begin = places[t.family]
    owner = np.searchsorted(file.first, begin, side="right") - 1
    reach = begin + len(t.words) - t.key_at + len(t.words) // 4
    end = np.minimum(np.minimum(reach, file.first[owner + 1]), np.append(begin[1:], len(file.hashes)))
    right, at = np.ones(len(begin), bool), begin + len(t.keys[0])
    for key in t.keys[1:]:
        then = np.append(places[key.tobytes()], np.iinfo(np.int64).max - len(key))
        at = then[np.searchsorted(then, at)] + len(key)
        right &= at <= end
        at = np.where(right, at, 0)
    begin = begin[right]
    share = _shares(file, t, begin)
    return begin[share >= LEAST_SHARE], share[share >= LEAST_SHARE]


def _scan(frequency: np.ndarray):
    """Finds the templates in whole texts; ``frequency`` counts the texts with each licence word."""
    table, known = _licence_words(), templates()
    known.sort(key=lambda t: -len(t.keys))
    phrases = {key.tobytes(): key for t in known for key in t.keys}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.small_blocks(batches):
            file = _index(words(block.column("text")), table)
            first, rows = file.first, block.num_rows
            places = {name: _phrase_places(file, phrase, table, frequency) for name, phrase in phrases.items()}
            count, low, high = np.zeros(rows, np.int64), np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
            score = np.zeros(rows)
            base: list[set[str]] = [set() for _ in range(rows)]
            every: list[set[str]] = [set() for _ in range(rows)]
            versions: dict[bytes, list[tuple[int, np.ndarray]]] = {t.family: [] for t in known}
            for t in known:
                begin, share = _template_places(file, t, places)
                closer = [at for keys, at in versions[t.family] if keys > len(t.keys)]
                left = ~np.isin(begin, np.concatenate([begin[:0], *closer]))
                begin, share = begin[left], share[left]
                versions[t.family].append((len(t.keys), begin))
                doc = np.searchsorted(first, begin, side="right") - 1
                np.maximum.at(score, doc, share)
                if t.is_phrase:
                    count += np.bincount(doc, minlength=rows)
                    np.minimum.at(low, doc, begin - first[doc])
                    np.maximum.at(high, doc, begin - first[doc])
                for d in set(doc.tolist()):
                    every[d].add(t.label)
                    if t.is_phrase:
                        base[d].add(t.label)
            none = count == 0
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(np.diff(first)),
                    pa.array(count),
                    pa.array(np.where(none, 0, low), mask=none),
                    pa.array(np.where(none, 0, high), mask=none),
                    pa.array([",".join(sorted(x)) for x in base]),
                    pa.array([",".join(sorted(x)) for x in every]),
                    pa.array(score),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return run


def scan(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in every row's whole ``text``; a NULL text counts as empty.

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and ``last_word`` are the
    first and last word where one begins (from 0, NULL without any), ``base_labels`` their
    licences; ``labels`` adds those of ``NOTICES``. ``score`` is the largest share of a
    found template that stands in the text. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    counted = docs.mapInArrow(_frequencies, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    frequency = np.zeros(len(_licence_words()), np.int64)
    for row in counted:
        frequency[row.word] = row.texts
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.mapInArrow(_scan(frequency), schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(read_table(spark, root, "documents"))
