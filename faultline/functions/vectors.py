"""Vector text: the bracketed export format, rendered and parsed.

Dense text is ``[v0,v1,...]``; sparse text is ``(n,[i1,i2,...],[v1,v2,...])``
with 0-based indices. Parsing is built-in string and array expressions
(regular expressions, ``split``, ``transform``), so it runs in the JVM.
Rendering needs the shortest digits that read back to the same double. The
JVM's text has them whenever it holds at most 15 digits, because no two such
numbers share a double. For longer ones Java 17 may print too many
(2.0E23 as 1.9999999999999998E23), so only vectors with such a value pass
through an Arrow-batched pandas UDF around Python's shortest ``repr``.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.numbers import DECIMAL_TEXT

# A decimal number without blanks, as it appears inside vector text.
NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
DENSE_TEXT = rf"^\[{NUMBER}(,{NUMBER})*\]$"
SPARSE_TEXT = rf"^\((\d+),\[(\d+(,\d+)*)?\],\[({NUMBER}(,{NUMBER})*)?\]\)$"
#: In vector text, numbers that may have more digits than they need: those of more than 16
#: characters, so perhaps 16 digits, and the smallest doubles, which hold fewer than 15.
LONG_NUMBER = re.compile(r"[^\[,\]]{17,}|[^\[,\]]+E-3\d\d")
SPARSE_PARTS = r"^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$"


def format_double(x: float | None) -> str:
    """Shortest round-trip digits in the export layout.

    Plain notation with at least one digit after the point when
    1e-3 <= |x| < 1e7 (``412.37``, ``-0.0196``, ``1.0``); otherwise
    ``d.dddE<exp>`` (``2.5E-4``, ``1.0E7``). Zero is ``0.0`` or ``-0.0``.
    """
    if x is None or (isinstance(x, float) and x != x):
        return "null" if x is None else "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign, digits, exponent = Decimal(repr(float(x))).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    # Scientific exponent of the leading digit.
    sci = len(digits) + exponent - 1
    neg = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if sci >= 0:
            whole = ds[: sci + 1].ljust(sci + 1, "0")
            frac = ds[sci + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-sci - 1) + ds
        return f"{neg}{whole}.{frac}"
    frac = ds[1:] or "0"
    return f"{neg}{ds[0]}.{frac}E{sci}"


@F.pandas_udf(T.StringType())
def _shortest_texts(texts: pd.Series) -> pd.Series:
    def shortest(number: re.Match) -> str:
        return format_double(float(number[0]))

    return texts.map(lambda text: LONG_NUMBER.sub(shortest, text) if text else text)


def render_vector(vector: Column) -> Column:
    """``[v0,...]`` text of an ``array<double>`` column (NULL array gives NULL)."""
    text = F.concat(F.lit("["), F.array_join(vector.cast("array<string>"), ",", "null"), F.lit("]"))
    long = text.rlike(r"[\[,][^,\]]{17}") | text.contains("E-3")
    # Other rows send an empty text, not NULL: Spark sizes the Arrow batch at every row, and
    # for texts and arrays that walks over all NULLs since the last value.
    shortest = _shortest_texts(F.when(long, text).otherwise(""))
    return F.when(shortest != "", shortest).otherwise(text)


def render_scalar(x: Column) -> Column:
    """``[x]`` text of a double column."""
    return render_vector(F.array(x.cast("double")))


def _parse_field(field: Column) -> Column:
    """One dense field: empty or 'null' gives NULL, otherwise the decimal number."""
    return F.when((field == F.lit("")) | (F.lower(F.trim(field)) == F.lit("null")), F.lit(None).cast("double")).otherwise(
        F.when(field.rlike(DECIMAL_TEXT), F.trim(field).try_cast("double"))
    )


def parse_dense(text: Column) -> Column:
    """Array of doubles from dense text; brackets are stripped, fields split on commas."""
    inner = F.translate(text, "[]", "")
    return F.when(inner == F.lit(""), F.array().cast("array<double>")).otherwise(
        F.transform(F.split(inner, ",", -1), _parse_field)
    )


def parse_sparse(text: Column) -> Column:
    """Array of doubles of length n from sparse text; unlisted positions are 0.0."""
    n = F.regexp_extract(text, SPARSE_PARTS, 1).try_cast("int")
    idx_text = F.regexp_extract(text, SPARSE_PARTS, 2)
    val_text = F.regexp_extract(text, SPARSE_PARTS, 3)
    idx = F.when(idx_text == F.lit(""), F.array().cast("array<int>")).otherwise(
        F.transform(F.split(idx_text, ","), lambda s: F.trim(s).try_cast("int"))
    )
    vals = F.when(val_text == F.lit(""), F.array().cast("array<double>")).otherwise(
        F.transform(F.split(val_text, ",", -1), _parse_field)
    )

    # One pass over the listed (index, value) pairs, last pair first, so the
    # first listing of a repeated index wins; the index and value text are
    # parsed once per row rather than once per position.
    def place(acc: Column, pair: Column) -> Column:
        return F.transform(acc, lambda x, j: F.when(j == pair["i"], pair["v"]).otherwise(x))

    pairs = F.reverse(F.arrays_zip(idx.alias("i"), vals.alias("v")))
    return F.when(n <= 0, F.array().cast("array<double>")).otherwise(
        F.aggregate(pairs, F.array_repeat(F.lit(0.0), n), place)
    )


def is_sparse_text(text: Column) -> Column:
    return text.rlike(SPARSE_PARTS)


def parse_vector(text: Column) -> Column:
    """Parse dense or sparse vector text; NULL text or unrecognized text gives NULL."""
    return (
        F.when(text.isNull(), F.lit(None).cast("array<double>"))
        .when(is_sparse_text(text), parse_sparse(text))
        .when(F.trim(text).startswith("[") & F.trim(text).endswith("]"), parse_dense(F.trim(text)))
        .otherwise(F.lit(None).cast("array<double>"))
    )


def vector_kind(text: Column) -> Column:
    """'missing', 'sparse', 'dense' or 'malformed' (empty fields and '[null]' are malformed)."""
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(text.rlike(SPARSE_TEXT), F.lit("sparse"))
        .when(text.rlike(DENSE_TEXT), F.lit("dense"))
        .otherwise(F.lit("malformed"))
    )


def vector_width(text: Column) -> Column:
    """Length of a well-formed vector text: n for sparse, field count for dense."""
    return (
        F.when(text.rlike(SPARSE_TEXT), F.regexp_extract(text, SPARSE_PARTS, 1).try_cast("int"))
        .when(text.rlike(DENSE_TEXT), F.size(F.split(F.translate(text, "[]", ""), ",", -1)))
        .otherwise(F.lit(None).cast("int"))
    )
