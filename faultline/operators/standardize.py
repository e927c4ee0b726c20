"""Standardization of feature vectors with statistics from training rows only.

Fitting is one global aggregate over the training part (partial aggregation on
every partition, a single tiny merge): for a vector of known width ``d`` it
computes ``avg`` and ``stddev_pop`` of each element directly, without
exploding rows. The d means and deviations are model statistics; applying
them is a built-in array ``transform`` with the statistics as literals, so it
stays inside whole-stage code generation and needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Per-position training statistics."""

    names: tuple[str, ...]
    mean: tuple[float | None, ...]
    std: tuple[float | None, ...]
    n: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, self.names[i], self.mean[i], self.std[i], self.n) for i in range(len(self.names))]
        return spark.createDataFrame(rows, "pos int, name string, mean double, std double, n bigint")


def load_scaling(saved: DataFrame) -> Scaling:
    """The statistics that :meth:`Scaling.to_frame` gave."""
    rows = saved.orderBy("pos").collect()
    name, mean, std = (tuple(r[c] for r in rows) for c in ("name", "mean", "std"))
    return Scaling(name, mean, std, rows[0]["n"] if rows else 0)


def fit_statistics(df: DataFrame, vector_col: str, width: int, ddof: int = 0) -> DataFrame:
    """One row per position: ``pos``, ``mean``, ``std`` (population when ``ddof=0``) and ``n``."""
    dev = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(width):
        x = F.col(vector_col)[i]
        aggs.append(F.avg(x).alias(f"m{i}"))
        aggs.append(dev(x).alias(f"s{i}"))
    wide = df.agg(*aggs)
    parts = ", ".join(f"{i}, m{i}, s{i}" for i in range(width))
    return wide.selectExpr(f"stack({width}, {parts}) as (pos, mean, std)", "n").select(
        F.col("pos").cast("int"), F.col("mean").cast("double"), F.col("std").cast("double"), F.col("n").cast("bigint")
    )


def fit_scaling(df: DataFrame, vector_col: str, names: Sequence[str], ddof: int = 0) -> Scaling:
    """Fit and fetch the statistics (2·d doubles) as a :class:`Scaling`."""
    rows = sorted(fit_statistics(df, vector_col, len(names), ddof).collect(), key=lambda r: r["pos"])
    n = rows[0]["n"] if rows else 0
    return Scaling(tuple(names), tuple(r["mean"] for r in rows), tuple(r["std"] for r in rows), int(n or 0))


def standardize(vector: Column, scaling: Scaling) -> Column:
    """``(x - mean) / std`` per position, 0.0 where ``std`` is 0 (a constant feature)."""
    means = F.array(*[F.lit(m if m is not None else 0.0).cast("double") for m in scaling.mean])
    stds = F.array(*[F.lit(s if s is not None else 0.0).cast("double") for s in scaling.std])
    return F.transform(
        vector,
        lambda x, i: F.when(stds[i] == F.lit(0.0), F.lit(0.0)).otherwise((x - means[i]) / stds[i]),
    )
