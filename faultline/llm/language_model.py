"""Log probabilities of texts under a small causal self-attention model, trained in NumPy.

Texts are lower-cased and cut into subword ids, with an end id after each text. The most
frequent ids are units of their own and all others share one. Counts over the whole
training text say how often a unit follows another. One layer of causal self-attention
over the units so far corrects these odds: it raises or lowers each of a few classes of
units, where a class holds units that follow similar ones. The corrected odds are scaled
to a sum of 1, so a text's probability is a proper one over all ids.

Ids that share a unit are told apart by how often each pair of ids stands in the training
text. These counts stay a Spark table that grows with the text. The more often an id has
been seen, the more its own followers count against what the units say.

A long text is scored in overlapping windows. The first positions of a window repeat the
end of the one before and only lend context, so that each id is scored once.

Training is spread over the cluster: every task trains a replica on its share of the
training texts, and the replicas are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import text_blocks
from faultline.llm.components import saved
from faultline.llm.pieces import model_path, read_model
from faultline.session import ship_package
from faultline.sources.tables import read_table

UNITS = 1024
CLASSES = 64
WIDTH = 16
WINDOW = 32
CONTEXT = 8
#: The training texts are dealt to so many rounds; the replicas are averaged after each.
ROUNDS = 3
RATE = 0.01
BATCH = 64
#: A unit's own followers count in full from about so many occurrences on; before, the general frequencies help out.
PRIOR = 200.0
#: The same for an id's own followers, beside what the units say.
PAIR_PRIOR = 10.0
#: Words whose ids a Python process keeps, about; beyond, it starts anew.
KEPT_WORDS = 500_000
#: Words that each task looks up by itself for the base score; rarer ones are joined by Spark.
FREQUENT_WORDS = 100_000
#: The same for pairs of ids.
FREQUENT_PAIRS = 300_000


class Subwords:
    """Subword ids of whole texts; a word is segmented once and its ids are kept for the next texts."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = self.model.vocab_size()
        self.size = self.end + 1
        self._forget()

    def _forget(self) -> None:
        # Hashes of the words so far in ascending order, where the ids of each begin, and their number.
        self.kept = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _spelled(self, words: text_blocks.Spans, hashes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``self.flat`` the ids of each word begin, and their number; ``which`` words have the distinct ``hashes``."""
        if len(self.kept[0]) > KEPT_WORDS:
            self._forget()
        new = np.flatnonzero(~_entries(self.kept[0], hashes)[1])
        if len(new):
            made = self.model.encode([w.decode("utf-8", "replace") for w in words.strings(which[new])], num_threads=1)
            size = np.fromiter(map(len, made), np.int64, len(made))
            begin = len(self.flat) + np.cumsum(size) - size
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(made), np.int32, int(size.sum()))])
            kept = [np.concatenate(pair) for pair in zip(self.kept, (hashes[new], begin, size))]
            order = np.argsort(kept[0], kind="stable")
            self.kept = tuple(column[order] for column in kept)
        entry, _ = _entries(self.kept[0], hashes)
        return self.kept[1][entry], self.kept[2][entry]

    def ids(self, words: text_blocks.Spans) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text with an end id, and where each text's begin."""
        coded = pa.array(words.hashes()).dictionary_encode()
        entry, hashes = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        which = np.zeros(len(hashes), np.int64)
        which[entry] = np.arange(len(entry))
        begin, size = self._spelled(words, hashes, which)
        begin, size = begin[entry], size[entry]
        before = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        texts = before[words.first] + np.arange(len(words.first))
        out = np.full(int(texts[-1]), self.end, np.int64)
        inside = np.ones(len(out), bool)
        inside[texts[1:] - 1] = False
        out[inside] = self.flat[np.repeat(begin - before[:-1], size) + np.arange(before[-1])]
        return out, texts

    def before(self, ids: np.ndarray) -> np.ndarray:
        """The id before each one; a text follows the end of another."""
        return np.concatenate([[self.end], ids[:-1]])


@lru_cache(maxsize=1)
def subwords_of(model: bytes) -> Subwords:
    """The same :class:`Subwords` for all tasks of a Python process."""
    return Subwords(model)


def windows(begin: np.ndarray, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window starts in the ids, its length, and how many of its ids only lend context."""
    length = np.diff(begin)
    step = WINDOW - context
    count = np.maximum(1, -(-(length - context) // step))
    owner = np.repeat(np.arange(len(length)), count)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = begin[:-1][owner] + k * step
    return start, np.minimum(WINDOW, begin[1:][owner] - start), np.where(k > 0, context, 0)


class Followers:
    """How often units follow each other in the training text, and the classes of units."""

    def __init__(self, unit: np.ndarray, counts: np.ndarray, pairs: np.ndarray):
        """``unit`` and ``counts`` have an entry for each id, ``pairs`` a row for each unit and a column for each follower."""
        self.unit = unit
        smoothed = counts + 0.5
        totals = np.bincount(unit, smoothed, minlength=UNITS)
        self.within = np.log(smoothed / totals[unit]).astype(np.float32)
        self.shares_unit = unit == UNITS - 1
        self.paired = np.where(self.shares_unit, counts, pairs[unit, UNITS - 1])
        general = (totals + 1e-9) / (totals + 1e-9).sum()
        odds = (pairs + PRIOR * general) / (pairs.sum(axis=1, keepdims=True) + PRIOR)
        self.of = self._classes(np.log(odds / general).T * np.sqrt(general))
        self.log_odds = np.log(odds).astype(np.float32)
        self.class_odds = (odds @ np.eye(CLASSES)[self.of]).astype(np.float32)

    @staticmethod
    def _classes(points: np.ndarray) -> np.ndarray:
        """Halves the units again and again along the direction in which they differ most."""
        groups = [np.arange(len(points))]
        while len(groups) < CLASSES:
            halves = []
            for group in groups:
                own = points[group] - points[group].mean(axis=0)
                along = own @ np.linalg.eigh(own.T @ own)[1][:, -1] if len(group) > len(own.T) else np.linalg.eigh(own @ own.T)[1][:, -1]
                order = group[np.argsort(along, kind="stable")]
                halves += [order[: len(order) // 2], order[len(order) // 2 :]]
            groups = halves
        of = np.empty(len(points), np.int64)
        for k, group in enumerate(groups):
            of[group] = k
        return of


SHAPES = {"embed": (UNITS, WIDTH), "place": (WINDOW, WIDTH), "look": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (1, CLASSES)}
_SEEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))
#: Attention scores end here, so that the sum of their exponentials fits into 32 bits.
_STEEPEST = np.float32(80)


def first_parameters(seed: int = 5) -> dict[str, np.ndarray]:
    """Small random numbers, and no correction of any class."""
    rng = np.random.default_rng(seed)
    made = {n: (rng.standard_normal(s) * 0.3).astype(np.float32) for n, s in SHAPES.items()}
    return made | {n: np.zeros(SHAPES[n], np.float32) for n in ("out", "bias")}


def attend(p: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """What each place of the windows ``x`` of units gathers from itself and the places before it."""
    e = p["embed"].take(x, axis=0)
    e += p["place"][: x.shape[1]]
    rows = e.reshape(-1, WIDTH)
    looked, v = (rows @ p["look"]).reshape(e.shape), (rows @ p["value"]).reshape(e.shape)
    a = looked @ e.transpose(0, 2, 1)
    np.minimum(a, _STEEPEST, out=a)
    np.maximum(a, -_STEEPEST, out=a)
    np.exp(a, out=a)
    a *= _SEEN[: x.shape[1], : x.shape[1]]
    a *= (1 / (a @ np.ones(x.shape[1], a.dtype)))[:, :, None]
    h = a @ v
    h += e
    return np.tanh(h, out=h), (e, looked, v, a)


def class_shares(p: dict[str, np.ndarray], h: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of ``h`` and class odds: the corrections, the corrected odds, and their sums."""
    z = h @ p["out"]
    z += p["bias"]
    raised = np.exp(z)
    raised *= odds
    return z, raised, raised @ np.ones(raised.shape[1], raised.dtype)


def gradients(p: dict[str, np.ndarray], x: np.ndarray, odds: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the weighted mean negative log probability of the classes ``y``, given ``odds`` of classes at each place."""
    h, (e, looked, v, a) = attend(p, x)
    rows = h.reshape(-1, WIDTH)
    y = y.reshape(-1)
    _, flat, total = class_shares(p, rows, odds.reshape(len(rows), -1))
    share = (weight / max(weight.sum(), 1)).reshape(-1)
    flat *= (share / total)[:, None]
    flat[np.arange(len(flat)), y] -= share
    g = {"out": rows.T @ flat, "bias": np.ones((1, len(flat)), flat.dtype) @ flat}
    dh = (flat @ p["out"].T).reshape(h.shape) * (1 - h * h)
    da, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
    da *= a
    a *= (da @ np.ones(x.shape[1], da.dtype))[:, :, None]
    da -= a
    dlooked, dv = (da @ e).reshape(-1, WIDTH), dv.reshape(-1, WIDTH)
    inputs = e.reshape(-1, WIDTH)
    g["look"], g["value"] = inputs.T @ dlooked, inputs.T @ dv
    de = dh + da.transpose(0, 2, 1) @ looked + (dlooked @ p["look"].T + dv @ p["value"].T).reshape(h.shape)
    g["place"] = np.zeros_like(p["place"])
    g["place"][: x.shape[1]] = de.sum(axis=0)
    cell = x.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    g["embed"] = np.bincount(cell.reshape(-1), de.reshape(-1), minlength=UNITS * WIDTH).reshape(UNITS, WIDTH).astype(de.dtype)
    return g


def _laid_out(count: int, start: np.ndarray, length: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in each window, one row for each, and which of them count."""
    place = np.arange(WINDOW)
    return np.minimum(start[:, None] + place, count - 1), (place < length[:, None]) & (place >= fresh[:, None])


def fit(p: dict[str, np.ndarray], followers: Followers, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[dict[str, np.ndarray], int]:
    """Parameters after one pass over blocks of units before, units and text bounds, and the number of windows.

    The windows lie side by side here, so that every place teaches once.
    """
    p = {n: a.copy() for n, a in p.items()}
    moments = {n: [np.zeros_like(a), np.zeros_like(a)] for n, a in p.items()}
    seen, steps = 0, 0
    for before, units, begin in blocks:
        classes, parts = followers.of[units], windows(begin, 0)
        order = np.random.default_rng(len(units)).permutation(len(parts[0]))
        for at in range(0, len(order), BATCH):
            place, counted = _laid_out(len(units), *(part[order[at : at + BATCH]] for part in parts))
            x = before[place]
            steps += 1
            for n, g in gradients(p, x, followers.class_odds.take(x, axis=0), classes[place], counted.astype(np.float32)).items():
                m = moments[n]
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                spread = np.sqrt(m[1] / (1 - 0.99**steps))
                spread += 1e-8
                p[n] -= m[0] * (RATE / (1 - 0.9**steps)) / spread
            seen += len(x)
    return p, seen


def log_probabilities(p: dict[str, np.ndarray], followers: Followers, before: np.ndarray, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The natural log probability of every id, given the units before."""
    units = followers.unit[ids]
    classes, parts = followers.of[units], windows(begin)
    each = followers.log_odds[before, units] + followers.within[ids]
    for at in range(0, len(parts[0]), BATCH):
        place, counted = _laid_out(len(ids), *(part[at : at + BATCH] for part in parts))
        x = before[place]
        place = place[counted]
        z, _, total = class_shares(p, attend(p, x)[0][counted], followers.class_odds.take(x[counted], axis=0))
        each[place] += z[np.arange(len(place)), classes[place]] - np.log(total)
    return each


def left_to_pairs(followers: Followers, before: np.ndarray, ids: np.ndarray, each: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where counts of pairs refine the log probabilities ``each``, given the ids before, and two numbers for each place.

    With ``n`` occurrences of the pair, the refined log probability is ``rest + log(n + prior)``.
    After an id that shares its unit, the counts refine the odds of all ids; after another
    one, those among the ids that share a unit. Either way the odds still sum to 1.
    """
    at = np.flatnonzero(followers.shares_unit[before] | followers.shares_unit[ids])
    before, ids, each = before[at], ids[at], each[at].astype(np.float64)
    general = np.where(followers.shares_unit[before], each, followers.within[ids])
    return at, each - general - np.log(followers.paired[before] + PAIR_PRIOR), PAIR_PRIOR * np.exp(general)


def _entries(table: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place in the sorted ``table``, and whether it is there."""
    if not len(table):
        return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
    entry = np.minimum(np.searchsorted(table, tokens), len(table) - 1)
    return entry, table[entry] == tokens


def _token_counts(model: bytes):
    """How often the texts of each block have each word (kind 0) and each pair of ids in a row (kind 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = subwords_of(model)
        for block in text_blocks.small_blocks(batches):
            words = text_blocks.words(block.column("text"))
            ids, _ = subwords.ids(words)
            for kind, tokens in enumerate((text_blocks.signed(words.hashes()), subwords.before(ids) * subwords.size + ids)):
                token, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(token), kind)), pa.array(token), pa.array(n)], ["kind", "token", "n"])

    return run


def _train(model: bytes, followers: Followers, parameters: dict[str, np.ndarray]):
    """Each task's replica after one pass over its texts, as (position, value times windows, windows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = subwords_of(model)

        def blocks():
            for block in text_blocks.small_blocks(batches):
                ids, begin = subwords.ids(text_blocks.words(block.column("text")))
                yield followers.unit[subwords.before(ids)], followers.unit[ids], begin

        p, seen = fit(parameters, followers, blocks())
        flat = np.concatenate([p[n].reshape(-1) for n in SHAPES]).astype(np.float64)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), float(seen)))], ["position", "value", "windows"])

    return run


SCORED = "row long, doc_id long, n_tokens long, n_known long, logs double, score double, kind long, token long, prior double"


def _score(model: bytes, followers: Followers, p: dict[str, np.ndarray], words_n: tuple[np.ndarray, np.ndarray], pairs_n: tuple[np.ndarray, np.ndarray]):
    """A row for each text (kind 2) with its score as far as frequent words and pairs go, and one for each rare word (0) and pair (1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = subwords_of(model)
        schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.float64()) for c in SCORED.split(", ")])

        def batch(**columns) -> pa.RecordBatch:
            count = len(columns["row"])
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in schema], schema=schema)

        for block in text_blocks.small_blocks(batches):
            words, rows = text_blocks.words(block.column("text")), block.num_rows
            row = block.column("row").to_numpy()
            ids, begin = subwords.ids(words)
            before = subwords.before(ids)
            each = log_probabilities(p, followers, followers.unit[before], ids, begin).astype(np.float64)
            at, rest, prior = left_to_pairs(followers, before, ids, each)
            pairs = before[at] * subwords.size + ids[at]
            entry, known = _entries(pairs_n[0], pairs)
            each[at] = rest
            each[at[known]] += np.log(pairs_n[1][entry[known]] + prior[known])
            text = np.searchsorted(begin, at[~known], side="right") - 1
            yield batch(row=row[text], kind=np.ones(len(text), np.int64), token=pairs[~known], prior=prior[~known])

            hashes, owner = text_blocks.signed(words.hashes()), words.owner()
            entry, known = _entries(words_n[0], hashes)
            yield batch(row=row[owner[~known]], kind=np.zeros(int((~known).sum()), np.int64), token=hashes[~known])
            yield batch(
                row=row,
                doc_id=block.column("doc_id").to_pylist(),
                n_tokens=np.diff(words.first) + 1,
                n_known=np.bincount(owner[known], minlength=rows),
                logs=np.bincount(owner[known], np.log10(words_n[1][entry[known]] + 0.5), minlength=rows).astype(float),
                score=np.add.reduceat(each, begin[:-1]) / np.log(10),
                kind=np.full(rows, 2),
                token=row,  # keeps these rows apart in the join
            )

    return run


def _most_frequent(tokens: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` most frequent tokens in ascending order, and how often each occurs."""
    top = tokens.select("token", "n").orderBy(F.col("n").desc(), "token").limit(count).toArrow()
    token, n = top["token"].to_numpy(), top["n"].to_numpy().astype(float)
    order = np.argsort(token)
    return token[order], n[order]


def _followers(pairs: DataFrame, subwords: Subwords) -> Followers:
    """Units and their followers from the counts of pairs of ids; what reaches the driver is bounded by the numbers of ids and units."""
    pairs = pairs.select(F.expr(f"token div {subwords.size}").alias("a"), F.expr(f"token % {subwords.size}").alias("b"), "n")
    counts = np.zeros(subwords.size)
    for r in pairs.groupBy("b").agg(F.sum("n").alias("n")).collect():
        counts[r.b] = r.n
    unit = np.full(subwords.size, UNITS - 1)
    unit[np.argsort(-counts, kind="stable")[: UNITS - 2]] = np.arange(UNITS - 2)
    unit[subwords.end] = UNITS - 2
    of = pairs.sparkSession.createDataFrame(list(enumerate(unit.tolist())), "id long, unit long")
    joined = pairs.join(F.broadcast(of.toDF("a", "x")), "a").join(F.broadcast(of.toDF("b", "y")), "b").groupBy("x", "y").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((UNITS, UNITS))
    table[joined["x"].to_numpy(), joined["y"].to_numpy()] = joined["n"].to_numpy()
    return Followers(unit, counts, table)


def texts_of_round(train: DataFrame, turn: int) -> DataFrame:
    """The texts that round ``turn`` trains on; every text is in one round."""
    return train.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn)


def score_texts(docs: DataFrame, training: Column, tokenizer: bytes) -> DataFrame:
    """Scores every row's whole ``text`` with a model and word counts learned from the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    the training texts), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts) and ``score`` (log10 probability by the attention model and the counts of pairs). A NULL text
    counts as empty and consists of the end. ``tokenizer`` is the content of a SentencePiece model file.
    """
    ship_package(docs.sparkSession)
    train = docs.where(training).select("doc_id", "text")
    tokens = saved(train.mapInArrow(_token_counts(tokenizer), "kind long, token long, n long").groupBy("kind", "token").agg(F.sum("n").alias("n")), "language-model")
    subwords = Subwords(tokenizer)
    followers = _followers(tokens.where("kind = 1"), subwords)

    words = tokens.where("kind = 0")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    ends = train.count()
    all_tokens, distinct = totals.n + ends, totals.v + (ends > 0)
    own_unit = np.flatnonzero(~followers.shares_unit).tolist()
    in_units = F.expr(f"token div {subwords.size}").isin(own_unit) & F.expr(f"token % {subwords.size}").isin(own_unit)
    frequent = _most_frequent(words, FREQUENT_WORDS), _most_frequent(tokens.where("kind = 1").where(~in_units), FREQUENT_PAIRS)

    p = first_parameters()
    for turn in range(ROUNDS):
        share = texts_of_round(train, turn)
        merged = share.mapInArrow(_train(tokenizer, followers, p), "position long, value double, windows double").groupBy("position")
        merged = merged.agg((F.sum("value") / F.sum("windows")).alias("value")).orderBy("position").collect()
        if merged:
            flat, at = np.array([r.value for r in merged], np.float32), 0
            for n, shape in SHAPES.items():
                p[n] = flat[at : at + shape[0] * shape[1]].reshape(shape)
                at += shape[0] * shape[1]

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    found = rows.mapInArrow(_score(tokenizer, followers, p, *frequent), SCORED).join(tokens, ["kind", "token"], "left")
    n = F.coalesce("n", F.lit(0))
    found = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count(F.when(F.col("kind") == 0, F.col("n")))).alias("n_known"),
        F.sum(F.when(F.col("kind") == 0, F.log10(n + 0.5)).otherwise(F.col("logs"))).alias("logs"),
        F.sum(F.when(F.col("kind") == 1, F.log10(n + F.col("prior"))).otherwise(F.col("score"))).alias("score"),
    )
    base = F.col("logs") + float(np.log10(ends + 0.5)) - F.col("n_tokens") * float(np.log10(all_tokens + 0.5 * (distinct + 1)))
    known = F.col("n_known") + (1 if ends else 0)
    return found.select("doc_id", "n_tokens", known.alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them is held out from training."""
    tokenizer = read_model(spark, model_path())
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(read_table(spark, root, "documents"), ~held_out, tokenizer)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
