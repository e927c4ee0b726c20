"""Gaussian classifiers for every fold of a table, from one aggregation.

Counts, sums and products per fold and class are all that the models need. What a fold's
model learns from is the total less the fold's own part, so no row is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Gaussian:
    """Classes in alphabetical order with their log share, mean and covariance."""

    names: list[str]
    log_share: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """The probability of every class for each row of ``x``."""
        away = x[None] - self.mean[:, None]
        distance = np.einsum("cni,cij,cnj->nc", away, np.linalg.inv(self.covariance), away)
        log = self.log_share - (distance + np.linalg.slogdet(self.covariance)[1]) / 2
        odds = np.exp(log - log.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_without_fold(rows: DataFrame, label: str, names: Sequence[str], noise: float) -> dict[int, Gaussian]:
    """For each ``fold`` of ``rows`` the model of all other folds; none where these are empty.

    ``noise`` is the measuring error. Its square is added to the variances, which keeps
    classes with few or equal rows usable. Only the sums per fold and class are collected.
    """
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = [F.sum(F.col(n)) for n in names] + [F.sum(F.col(a) * F.col(b)) for a, b in pairs]
    found = rows.groupBy("fold", label).agg(F.array(F.count(F.lit(1)).cast("double"), *sums).alias("sums")).collect()
    folds, classes = sorted({r["fold"] for r in found}), sorted({r[label] for r in found})
    table = np.zeros((len(folds), len(classes), 1 + len(sums)))
    for r in found:
        table[folds.index(r["fold"]), classes.index(r[label])] = r["sums"]
    upper = np.triu_indices(len(names))
    models = {}
    for fold, rest in zip(folds, table.sum(axis=0) - table):
        known = rest[:, 0] > 0
        if not known.any():
            continue
        n, rest = rest[known, :1], rest[known, 1:]
        mean = rest[:, : len(names)] / n
        square = np.zeros((len(n), len(names), len(names)))
        square[:, upper[0], upper[1]] = square[:, upper[1], upper[0]] = rest[:, len(names) :] / n
        covariance = square - mean[:, :, None] * mean[:, None] + np.eye(len(names)) * noise**2
        models[fold] = Gaussian([c for c, k in zip(classes, known) if k], np.log(n[:, 0] / n.sum()), mean, covariance)
    return models


def contradicted(rows: DataFrame, models: dict[int, Gaussian], key: str, label: str, names: Sequence[str]) -> DataFrame:
    """``(key, label, suggested, confidence)`` of the rows whose ``label`` isn't the most probable class.

    Each row is judged by its ``fold``'s model. On a tie the row's own label wins, then the
    alphabetically first class.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, own in batch.groupby("fold"):
                if fold not in models:
                    continue
                model = models[fold]
                chance = model.probabilities(own[list(names)].to_numpy(float))
                best = chance.max(axis=1)
                recorded = own[label].to_numpy()[:, None] == np.array(model.names, object)
                wrong = ~(recorded & (chance == best[:, None])).any(axis=1)
                suggested = np.array(model.names, object)[chance.argmax(axis=1)]
                yield own[[key, label]].assign(suggested=suggested, confidence=best)[wrong]

    types = dict(rows.dtypes)
    schema = f"{key} {types[key]}, {label} {types[label]}, suggested string, confidence double"
    return rows.select(key, label, "fold", *names).mapInPandas(judge, schema)
