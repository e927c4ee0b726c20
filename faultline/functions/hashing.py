"""Seeded, partition-independent uniform draws from a row key.

``u = first 8 hex digits of md5('<seed>:<key text>') / 2^32`` gives every key a
number in [0, 1) that does not depend on row order, partitioning or engine, so
a train/test split made from it is stable across runs and clusters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_text(*keys: Column) -> Column:
    """The decimal text of one or more key columns, joined by ':'."""
    return F.concat_ws(":", *[k.cast("string") for k in keys])


def unit_draw(seed: int, *keys: Column) -> Column:
    """Uniform draw in [0, 1) from md5 of ``'<seed>:' + key text``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text(*keys)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
