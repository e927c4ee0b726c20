"""Train/test splits.

``hash_split`` is the default: a seeded hash of the row key decides the part,
so all records of one key share a part and the split needs no shuffle, no
sort and no knowledge of partitioning. ``random_split`` reproduces an unkeyed
split by independent per-row draws (sizes approximate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.hashing import unit_draw

DEFAULT_SEED = 6
TRAIN_SHARE = 0.7


def split_draw(keys: Sequence[Column], seed: int = DEFAULT_SEED) -> Column:
    """The uniform draw ``u`` of a key (see :mod:`faultline.functions.hashing`)."""
    return unit_draw(seed, *keys)


def part_of(u: Column, train_share: float = TRAIN_SHARE) -> Column:
    """'train' when ``u < train_share``, else 'test'."""
    return F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def hash_split(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    train_share: float = TRAIN_SHARE,
    part_col: str = "part",
) -> DataFrame:
    """Append ``part`` ('train' or 'test') from a seeded hash of ``keys``."""
    u = split_draw([F.col(k) for k in keys], seed)
    return df.withColumn(part_col, part_of(u, train_share))


def random_split(
    df: DataFrame,
    weights: Sequence[float] = (TRAIN_SHARE, 1 - TRAIN_SHARE),
    names: Sequence[str] = ("train", "test"),
    seed: int = DEFAULT_SEED,
    part_col: str = "part",
) -> DataFrame:
    """Append ``part`` by an independent seeded draw per row, weighted by ``weights``.

    Like ``DataFrame.randomSplit`` each row lands in exactly one part and the
    same seed on the same input and partitioning repeats the result; unlike it,
    the parts come from one pass as a column rather than several sampled plans.
    """
    total = float(sum(weights))
    draw = F.rand(seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(draw < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(part_col, expr)
