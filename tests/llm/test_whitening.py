"""Whitened vectors against NumPy over the same vectors."""

import numpy as np
import pytest

from faultline.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string, component int"


def plain_whitening(vectors):
    """Coordinates, squared deviations and shares of the variance of all ``vectors``."""
    x = np.floor(np.array(vectors, float) * 256)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    exact = [sum((len(fit) * int(v) - int(s)) ** 2 for v, s in zip(row, fit.sum(axis=0), strict=True)) for row in x]
    return (x - fit.mean(axis=0)) @ directions / np.sqrt(values), exact, values / centred.var(axis=0).sum(), len(fit)


def compare(rows, vectors):
    """``vectors`` by id, each id once."""
    wide, exact, explained, n = plain_whitening(list(vectors.values()))
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(found) == len(rows) == 4 * len(vectors)
    for k in range(4):
        mine = np.array([found[i, k + 1].whitened for i in vectors])
        turned = np.sign(mine @ wide[:, k])
        assert np.abs(mine - turned * wide[:, k]).max() < 1e-9
        assert all(found[i, k + 1].explained == pytest.approx(explained[k]) for i in vectors)
    for i, e in zip(vectors, exact, strict=True):
        assert (found[i, 1].deviation, found[i, 1].n) == (e, n)
        assert found[i, 1].identity_error < 1e-9


def usable(table):
    return {r.vec_id: r.embedding for r in table.collect() if r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding)}


def test_all_embeddings(spark, sf001, odd):
    for folder in (sf001, odd):
        compare(whitening.whitened_embeddings(spark, folder).collect(), usable(spark.read.parquet(f"{folder}/embeddings.parquet")))


def test_blocks_and_repeated_vectors(spark, monkeypatch):
    """Many small blocks, equal vectors and unusable rows; clashing column names are ignored."""
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(120, 6)))}
    vectors |= {200 + i: vectors[5] for i in range(80)}
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in [*vectors.items(), *odd]], SCHEMA)
    compare(whitening.whitened_vectors(table).collect(), vectors)


def test_vectors_without_variance(spark):
    def whitened(*vectors):
        rows = whitening.whitened_vectors(spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(vectors)], SCHEMA)).collect()
        return sorted((r.vec_id, r.component, r.deviation, r.whitened and round(abs(r.whitened), 9)) for r in rows)

    assert whitened() == whitened(None) == []
    assert whitened([]) == [(0, 1, 0, None)]
    assert whitened([0.5], [0.5]) == [(0, 1, 0, None), (1, 1, 0, None)]
    # The shorter vector ends in a zero; the second direction has no variance.
    assert whitened([1.0], [3.0, 1.0]) == [(0, 1, 327680, 1.0), (0, 2, 327680, None), (1, 1, 327680, 1.0), (1, 2, 327680, None)]
    # Squared deviations beyond 64 bits are NULL.
    assert whitened([1e300], [-1e300]) == [(0, 1, None, 1.0), (1, 1, None, 1.0)]
