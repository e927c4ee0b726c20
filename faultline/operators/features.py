"""Feature vectors: columns packed, in order, into one array per row.

Vectors are ``array<double>`` columns, always dense, so that label and
features stay in the same row and every downstream step (standardizing,
network scoring, text export) is a built-in array expression. MLlib stages
get an ``ml`` vector through :func:`to_ml_vector`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.operators.clean import quoted


def assemble(names: Sequence[str]) -> Column:
    """A dense ``array<double>`` of the columns ``names``, in order (zeros written out)."""
    return F.array(*[quoted(n).cast("double") for n in names])


def to_ml_vector(col: Column) -> Column:
    """An MLlib dense vector from an array of doubles."""
    return array_to_vector(col)
