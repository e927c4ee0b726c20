"""Rules for document quality: lines that many documents of a host repeat, and plain text counts.

A line that returns in many documents of one host is a menu, banner or footer rather than
text. Each line is normalised and hashed, the different documents that hold it are counted
per host, lines above the limit are removed, and a document that loses too much is
rejected. Documents are told apart by what they hold besides the line: its word pair of least
hash. Copies and edited copies mostly agree in it, so they never push their own text over the
limit, while pages that merely share a banner differ. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.components import saved
from faultline.sources.tables import read_table

#: A line is frequent when so many different documents of its host hold it, and they are this share of all that do.
LEAST_DOCUMENTS = 20
LEAST_DIFFERENT = 0.25
#: A document is depleted when a smaller share of its text is left.
SHARE_LEFT = 0.2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def word_list(text: Column) -> Column:
    """The words of a text: runs of anything but blank, tab, line feed, vertical tab, form feed and carriage return."""
    text = F.coalesce(text, F.lit(""))
    for white in "\t\n\v\f\r":
        text = F.replace(text, F.lit(white), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _lines_with_a_word(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def _normal(text: Column) -> Column:
    """A text as its lines are compared: lower-cased, with every number as 0."""
    return F.regexp_replace(F.lower(text), "[0-9]+", "0")


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over each whole ``text``; a NULL text has no words.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    of ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal an earlier line;
    ``n_repeat_words``, the words in three-word windows that occur twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({"_words": word_list(text), "_lines": _lines_with_a_word(text)})
    windows = F.expr(
        "CASE WHEN size(_words) < 3 THEN array() ELSE sort_array(transform(sequence(0, size(_words) - 3),"
        " i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS h, i AS i))) END"
    )
    docs = docs.withColumn("_windows", windows)
    # Equal windows are neighbours after the sort; the places of those that have an equal one, in text order.
    again = F.expr(
        "sort_array(transform(filter(_windows, (w, k) -> get(_windows, k - 1).h <=> w.h OR get(_windows, k + 1).h <=> w.h), w -> w.i))"
    )
    docs = docs.withColumn("_again", again)
    covered = F.expr(
        "aggregate(_again, named_struct('n', 0L, 'upto', 0), (a, i) -> named_struct("
        "'n', a.n + i + 3 - greatest(i, a.upto), 'upto', i + 3), a -> a.n)"
    )
    return docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": covered,
        }
    ).drop("_words", "_lines", "_windows", "_again")


def _least_pair(line: Column) -> Column:
    """The least hash of two neighbouring words of a line."""
    # The words are bound to a name, so that they are not split again for every pair.
    words = F.array(word_list(line))
    return F.transform(words, lambda w: F.array_min(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))))[0]


def held_lines(measured: DataFrame) -> DataFrame:
    """``doc_id, host, line, besides``: each line of a document once, with the least pair of its other lines."""
    least = F.array_min(F.transform("lines", lambda x: F.struct(x["least"], x["line"])))
    rows = measured.select("doc_id", "host", "lines", least.alias("first"))
    others = F.filter("lines", lambda x: x["line"] != F.col("first.line"))
    rows = rows.withColumn("second", F.array_min(F.transform(others, lambda x: x["least"])))
    rows = rows.select("doc_id", "host", "first", "second", F.explode(F.array_distinct("lines.line")).alias("line"))
    besides = F.when(F.col("line") == F.col("first.line"), F.col("second")).otherwise(F.col("first.least"))
    return rows.select("doc_id", "host", "line", F.coalesce(besides, F.lit(0)).alias("besides"))


def frequent_lines(held: DataFrame) -> DataFrame:
    """``(host, line)``: the lines that too many different documents of a host hold.

    An edited copy differs from the others besides a line only where the edit has the least
    pair, which is rare; hence the least share. The limit is the same for hosts of any size.
    """
    counted = held.groupBy("host", "line").agg(F.count("*").alias("n"), F.count_distinct("besides").alias("different"))
    enough = (F.col("different") >= LEAST_DOCUMENTS) & (F.col("different") >= LEAST_DIFFERENT * F.col("n"))
    return counted.where(enough).select("host", "line")


def verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts of ``text_counts``, ``base_failed``, ``kept`` and ``removed``.

    Takes ``doc_id``, ``text`` and ``source``, the host (NULL is a host of its own); other
    columns are ignored. ``base_failed``: fewer than 50 words, or more than half of them in
    repeated three-word windows. ``removed``: hashes of the text's lines that are frequent
    in its host, or NULL. ``kept`` is false where ``base_failed`` is true or less than a
    fifth of the text is left. A NULL text has no words and fails.

    Every text is read once; hosts are compared on a saved table of counts and line hashes.
    """
    host = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(
        _lines_with_a_word(text),
        lambda line: F.struct(
            F.xxhash64(F.trim(_normal(line))).alias("line"), F.length(line).alias("chars"), _least_pair(line).alias("least")
        ),
    )
    measured = text_counts(docs.select("doc_id", "text", host.alias("host"))).select("doc_id", "host", *COUNTS, lines.alias("lines"))
    measured = saved(measured, "line-rules")
    held = held_lines(measured)
    removed = held.join(frequent_lines(held), ["host", "line"]).groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    left = F.expr("aggregate(filter(lines, l -> NOT array_contains(removed, l.line)), 0L, (n, l) -> n + l.chars)")
    whole = F.expr("aggregate(lines, 0L, (n, l) -> n + l.chars)")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.join(removed, "doc_id", "left").select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & (F.col("removed").isNull() | (left >= SHARE_LEFT * whole))).alias("kept"),
        "removed",
    )


def without_rejected(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, without their hosts' frequent lines; same columns as ``docs``.

    Rows that share an id stay or go together.
    """
    found = verdicts(docs).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.flatten(F.collect_set("removed")).alias("removed"))
    # A document stays in one column, so that no name of its own can clash.
    kept = docs.select(F.struct("*").alias("row")).join(found.where("kept"), F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    rest = F.array_join(
        F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("removed", F.xxhash64(F.trim(_normal(line))))), "\n"
    )
    kept = kept.select("row", F.when(F.size("removed") == 0, F.col("row.text")).otherwise(rest).alias("text"))
    columns = {name: F.col("row")[name] for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(column.alias(name) for name, column in columns.items()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return verdicts(read_table(spark, root, "documents")).drop("removed")
