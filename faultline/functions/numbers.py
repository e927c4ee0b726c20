"""Strict numeric text parsing and conversion of any column to double.

Spark's own string-to-double cast also accepts forms such as ``1d``,
``Infinity`` or ``NaN``. Test-floor exports only ever hold plain decimal
numbers, so text is first checked against a decimal-number pattern and
anything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number, optionally signed, with an optional exponent, optionally
# surrounded by blanks: "412.37", "415", "-0.5", ".5", "4.1237E+02", " 7 ".
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# An integer, optionally signed and surrounded by blanks.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def parse_double(text: Column) -> Column:
    """Text that is a decimal number becomes that double; any other text becomes NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def parse_int(text: Column, bits: int = 32) -> Column:
    """Text that is an integer within ``bits`` bits becomes that integer; other text NULL."""
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(target))


def to_double(col: Column, dtype: T.DataType) -> Column:
    """Convert a column of type ``dtype`` to double.

    Numbers keep their value (NULL and NaN included), booleans become 0/1,
    timestamps become seconds since 1970-01-01 UTC with microseconds as
    fraction, dates become seconds at midnight UTC, text is parsed with
    :func:`parse_double`, and other types become NULL.
    """
    if isinstance(dtype, T.StringType):
        return parse_double(col)
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return col.cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col) / F.lit(1_000_000.0)
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(F.to_utc_timestamp(col.cast("timestamp"), F.current_timezone())) / F.lit(1_000_000.0)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("double") * F.lit(86400.0)
    return F.lit(None).cast("double")
