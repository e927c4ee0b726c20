"""Cleaning of dirty tables before training.

Every operator here is one projection (or one projection plus a filter), so
Catalyst fuses a whole cleaning chain into a single whole-stage-codegen span
over the scan, and pushes column pruning into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.numbers import to_double

MISSING_TOKEN = "Null"
FILL_TEXT = "0"


def quoted(name: str) -> Column:
    """A column by exact name, even if the name holds dots, spaces or commas."""
    return F.col("`" + name.replace("`", "``") + "`")


def _string_columns(df: DataFrame, subset: Iterable[str] | None) -> set[str]:
    wanted = set(subset) if subset is not None else None
    return {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and (wanted is None or f.name in wanted)
    }


def fill_null_strings(df: DataFrame, value: str = FILL_TEXT, subset: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL by ``value`` in string columns only; other columns keep NULLs and NaNs."""
    strings = _string_columns(df, subset)
    return df.select(
        *[
            F.coalesce(quoted(c), F.lit(value)).alias(c) if c in strings else quoted(c)
            for c in df.columns
        ]
    )


def replace_tokens(
    df: DataFrame,
    token: str = MISSING_TOKEN,
    value: str = FILL_TEXT,
    subset: Iterable[str] | None = None,
) -> DataFrame:
    """Replace cells exactly equal to ``token`` (case-sensitive, whole cell) in string columns."""
    strings = _string_columns(df, subset)
    return df.select(
        *[
            F.when(quoted(c) == F.lit(token), F.lit(value)).otherwise(quoted(c)).alias(c)
            if c in strings
            else quoted(c)
            for c in df.columns
        ]
    )


def cast_all_double(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Cast every column except those in ``keep`` to double, keeping names and order.

    Unparseable text becomes NULL (see :func:`faultline.functions.numbers.to_double`).
    """
    kept = set(keep)
    return df.select(
        *[
            quoted(f.name) if f.name in kept else to_double(quoted(f.name), f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )


def clean_value(col: Column, dtype: T.DataType) -> Column:
    """The full cleaning of one value: string NULL and ``Null`` become 0.0, then cast to double."""
    if isinstance(dtype, T.StringType):
        filled = F.when(col.isNull() | (col == F.lit(MISSING_TOKEN)), F.lit(FILL_TEXT)).otherwise(col)
        return to_double(filled, dtype)
    return to_double(col, dtype)


def clean_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Cleaned double expressions for ``names``, aliased to the same names."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [clean_value(quoted(n), types[n]).alias(n) for n in names]


def is_bad(col: Column) -> Column:
    """True when a double value is NULL or NaN."""
    return col.isNull() | F.isnan(col)


def bad_columns(names: Sequence[str]) -> Column:
    """Array of the names in ``names`` whose value is NULL or NaN, in the given order."""
    return F.filter(
        F.array(*[F.when(is_bad(quoted(n)), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )


def all_good(names: Sequence[str]) -> Column:
    """True when none of ``names`` is NULL or NaN."""
    cond = F.lit(True)
    for n in names:
        cond = cond & ~is_bad(quoted(n))
    return cond


def zero_fill(names: Sequence[str]) -> list[Column]:
    """Expressions that set NULL or NaN values of ``names`` to 0.0."""
    return [F.when(is_bad(quoted(n)), F.lit(0.0)).otherwise(quoted(n)).alias(n) for n in names]


def invalid_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per column of ``names``: position, NULL rows, NaN rows and all rows, in one pass.

    One global aggregate (partial sums on every partition, a single tiny merge),
    then the wide result row is turned into one row per column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, n in enumerate(names):
        c = quoted(n)
        aggs.append(F.sum(F.when(c.isNull(), 1).otherwise(0)).cast("bigint").alias(f"__null_{i}"))
        aggs.append(F.sum(F.when(c.isNotNull() & F.isnan(c), 1).otherwise(0)).cast("bigint").alias(f"__nan_{i}"))
    wide = df.agg(*aggs)
    parts = []
    for i, n in enumerate(names):
        literal = n.replace("'", "\\'")
        parts.append(f"'{literal}', {i}, coalesce(__null_{i}, 0L), coalesce(__nan_{i}, 0L)")
    stacked = wide.selectExpr(
        f"stack({len(names)}, {', '.join(parts)}) as (column_name, position, null_rows, nan_rows)",
        "__rows as rows",
    )
    return stacked.select(
        F.col("column_name").cast("string"),
        F.col("position").cast("int"),
        F.col("null_rows").cast("bigint"),
        F.col("nan_rows").cast("bigint"),
        F.col("rows").cast("bigint"),
    )
