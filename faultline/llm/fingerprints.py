"""Document fingerprints by consistent weighted sampling (Ioffe 2010).

A text is a bag of words with their counts as weights. For every place of the fingerprint
and every word, random numbers that only the word and the place decide (two drawn from a
gamma distribution, one uniform) turn the word's weight into a level and a rank; the word
of least rank, with its level, is the sample. Two texts agree in a place with a
probability equal to their generalised Jaccard similarity, the sum of the smaller weights
over the sum of the larger ones, so the share of equal places estimates it.

Two versions of a text are sampled together: they share most words, and the random numbers
of a word serve both. Everything runs as DataFrame expressions. A rank is kept in the upper
half of a long number and a hash of the sample in the lower half, so that all places are
plain minima of one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.line_rules import LOWER, UPPER, word_list

PLACES = 32
#: Places that are sampled together in one row.
GROUP = 2


def _uniform(bits: str, shift: int) -> str:
    """SQL for 21 bits of a hash as a number above 0 and below 1."""
    return f"(((shiftrightunsigned({bits}, {shift}) & 2097151L) + 0.5D) / 2097152D)"


def _samples(rows: DataFrame, keys: list[str], versions: int) -> DataFrame:
    """The least packed rank of each place over the hashed words of each key, ``GROUP`` places to a row.

    A row for each group of places keeps the generated code small enough to be compiled.
    """
    groups = F.explode(F.sequence(F.lit(0), F.lit(PLACES // GROUP - 1)))
    weights = [f"w{v}" for v in range(versions)]
    rows = rows.select(*keys, *weights, "word", groups.alias("group"))
    keys = [*keys, "group"]
    each = range(GROUP)
    rows = rows.selectExpr(*keys, *weights, *(f"xxhash64(word, group * {GROUP} + {k}) AS a{k}" for k in each))
    gamma = (f"-ln({_uniform(f'a{k}', 0)} * {_uniform(f'a{k}', 21)}) AS r{k}" for k in each)
    rows = rows.selectExpr("*", *(f"xxhash64(a{k}) AS b{k}" for k in each), *gamma)
    # The log of c / (y * exp(r)), where ln y = r * (t - beta), is m - r * t with m the same for every weight.
    second = (f"-ln({_uniform(f'b{k}', 0)} * {_uniform(f'b{k}', 21)})" for k in each)
    rows = rows.selectExpr("*", *(f"ln({c}) - r{k} * (1D - {_uniform(f'a{k}', 42)}) AS m{k}" for k, c in zip(each, second)))
    levels = (f"floor(w{v} / r{k} + {_uniform(f'a{k}', 42)}) AS t{k}_{v}" for k in each for v in range(versions))
    rows = rows.selectExpr("*", *levels)

    def packed(k: int, v: int) -> Column:
        # Ranks lie between -150 and 4, whatever the hashes are; they are kept in steps of a ten-millionth. A word
        # that the version lacks has no rank.
        steps = f"floor((m{k} - r{k} * t{k}_{v} + 150D) * 10000000D)"
        return F.expr(f"shiftleft({steps}, 32) | ((b{k} ^ t{k}_{v}) & 4294967295L)")

    return rows.groupBy(*keys).agg(*(F.min(packed(k, v)).alias(f"p{k}_{v}") for k in each for v in range(versions)))


def fingerprint_places(texts: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """``keys`` and the ``PLACES`` numbers of one or two texts of every row.

    ``columns`` names the text columns and what to call their fingerprints. The keys tell
    rows apart. Words are lower-cased runs of anything but white space; a text without words
    counts as one empty word.
    """

    def hashed(text: str, version: int) -> Column:
        words = word_list(F.translate(text, UPPER, LOWER))
        words = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))
        # The last bit of a hash tells the version, so that equal words of both stand together in order.
        return F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(-2)).bitwiseOR(F.lit(version)))

    hashes = [hashed(text, v) for v, text in enumerate(columns)]
    rows = texts.select(*keys, F.sort_array(F.concat(*hashes)).alias("words"))
    starts = "filter(sequence(0, size(words) - 1), i -> i = 0 OR (words[i] & -2L) != (words[greatest(i - 1, 0)] & -2L))"
    rows = rows.select(*keys, "words", F.expr(starts).alias("starts"))
    ends = "concat(slice(starts, 2, size(starts)), array(size(words)))"
    # Each word with its count in all versions and in the second one.
    second = "aggregate(slice(words, i + 1, j - i), 0L, (n, x) -> n + (x & 1L))"
    run = f"zip_with(starts, {ends}, (i, j) -> struct(words[i] & -2L AS word, j - i AS n, {second} AS n1))"
    runs = rows.selectExpr(*keys, f"explode({run}) AS run").selectExpr(*keys, "run.*")
    counts = ["n - n1", "n1"][: len(columns)]
    weights = [f"CASE WHEN {n} > 0 THEN ln({n}) END AS w{v}" for v, n in enumerate(counts)]
    sampled = _samples(runs.selectExpr(*keys, "word", *weights), keys, len(columns))

    def parts(version: int) -> Column:
        # The lower half as a signed number of 32 bits, which takes half the room.
        part = F.array(*(F.shiftright(F.shiftleft(f"p{k}_{version}", 32), 32).cast("int") for k in range(GROUP)))
        return F.array_sort(F.collect_list(F.struct("group", part.alias("places"))))

    return sampled.groupBy(*keys).agg(
        *(F.flatten(F.transform(parts(v), lambda p: p["places"])).alias(name) for v, name in enumerate(columns.values()))
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``places`` for every row; equal texts get equal fingerprints, and a NULL text counts as empty."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    return fingerprint_places(rows, ["row", "doc_id"], {"text": "places"}).drop("row")


def as_text(places: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits for each place."""
    return F.lower(F.array_join(F.transform(places, lambda p: F.lpad(F.hex(p.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal places, an estimate of the generalised Jaccard similarity."""
    equal = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p["a"] == p["b"])
    return F.size(equal) / float(PLACES)
