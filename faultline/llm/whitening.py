"""Whitening of embeddings: rotated onto their main directions, with unit variance in each.

1. Vectors are taken in whole steps of 1/256, so that counts and sums are exact and a rerun
   gives the same numbers. Each different vector counts once: a text that stands in the
   corpus a thousand times doesn't bend the statistics.
2. The centred vectors become the blocks of an MLlib ``BlockMatrix``. Its transpose times
   itself is the scatter matrix, summed from many tasks; only that matrix, with one row for
   each dimension, reaches the driver for its eigenvectors.
3. The same blocks times the whitening matrix are the whitened vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.components import saved
from faultline.llm.ranks import numbered
from faultline.sources.tables import read_table

STEPS = 256
COMPONENTS = 4
#: Vectors in one block, and blocks that one task of the scatter matrix multiplies.
BLOCK_ROWS = 4096
BLOCKS_IN_TASK = 4


def in_steps(vector: Column, steps: int = STEPS) -> Column:
    """Each entry as the whole number of steps of ``1 / steps`` below it."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """The arrays ``row`` as matrix rows at their ``index``, in blocks of ``BLOCK_ROWS`` rows."""
    vectors = rows.select("index", array_to_vector("row").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(BLOCK_ROWS, width)


def scatter_matrix(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``, summed over groups of blocks.

    ``BlockMatrix.multiply`` brings all blocks that add to one result block into one task.
    MLlib can split them, but only its JVM method takes the number of splits.
    """
    blocks = -(-matrix.numRows() // BLOCK_ROWS)
    turned, plain = (m._java_matrix_wrapper for m in (matrix.transpose(), matrix))
    product = turned.call("multiply", plain._java_model, -(-blocks // BLOCKS_IN_TASK))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def main_directions(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``most`` eigenvalues, falling, and their unit eigenvectors as columns.

    An eigenvalue within the rounding error of zero is returned as 0.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    noise = max(float(values[0]), 0.0) * len(values) * np.finfo(float).eps
    return np.where(values > noise, values, 0.0)[:most], vectors[:, :most]


def _identity_error(whitened: DataFrame, live: list[int]) -> float:
    """The largest distance of an entry of the covariance of ``whitened`` from the identity."""
    pairs = [(i, j) for i in live for j in live if i <= j]
    if not pairs:
        return 0.0
    value = F.col("whitened")
    found = whitened.agg(*(F.covar_pop(value[i], value[j]).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))


OUTPUT = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def whitened_vectors(vectors: DataFrame, most: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Each vector on the ``most`` main directions of all different vectors, one row for each direction.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Rows whose vector is NULL
    or holds a NULL, NaN or infinite entry are left out. A shorter vector counts as ending
    in zeros. Repeated rows are returned as often as they come, and count once in the
    statistics; so do equal vectors of different ids.

    ``component`` counts from 1 by falling variance, ``n`` is the number of different
    vectors, ``deviation`` the exact squared distance from the mean in steps, times ``n``
    squared (NULL beyond 64 bits), ``whitened`` the coordinate with variance 1 (NULL where
    the vectors do not vary), ``explained`` the share of the variance, and
    ``identity_error`` the largest error of the whitened coordinates' covariance.
    """
    spark = vectors.sparkSession
    rows = saved(vectors.where(_usable(F.col("embedding"))).select("vec_id", in_steps(F.col("embedding"), steps).alias("x")), "whitening")
    width = rows.agg(F.max(F.greatest(F.size("x"), F.lit(1)))).first()[0]
    if width is None:
        return rows.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in OUTPUT.items()))
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    fit = numbered(rows.select("x").distinct())
    n = fit.count()
    exact = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(20,0)")))
    sums = [int(s) for _, s in sorted(exact.collect())]
    means = F.array(*(F.lit(s / n) for s in sums))
    centred = fit.select("index", F.transform("x", lambda v, i: v.cast("double") - means[i]).alias("row"))
    matrix = block_matrix(centred, width)
    covariance = scatter_matrix(matrix) / n
    values, directions = main_directions(covariance, min(most, width))
    live = [k for k, e in enumerate(values) if e > 0]
    scaled = directions / np.sqrt(np.where(values > 0, values, np.inf))
    onto = DenseMatrix(*scaled.shape, scaled.ravel(order="F"))
    onto = BlockMatrix(spark.sparkContext.parallelize([((0, 0), onto)], 1), width, len(values))
    projected = matrix.multiply(onto).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    whitened = saved(spark.createDataFrame(projected, "index long, whitened array<double>"), "whitening")
    error = _identity_error(whitened, live)

    total = float(np.trace(covariance))
    limit = (1 << 63) - 1
    offsets = F.array(*(F.lit(s if abs(s) <= limit else None).cast("long") for s in sums))
    away = F.transform("x", lambda v, i: F.try_subtract(F.try_multiply(F.lit(n).cast("long"), v), offsets[i]))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    parts = F.array(
        *(
            F.struct(
                F.lit(k + 1).alias("component"),
                (F.col("whitened")[k] if e > 0 else F.lit(None).cast("double")).alias("whitened"),
                F.lit(float(e) / total if total > 0 else 0.0).alias("explained"),
            )
            for k, e in enumerate(values)
        )
    )
    fit = fit.join(whitened, "index").select("x", deviation.alias("deviation"), parts.alias("parts"))
    return rows.join(fit, "x").select("vec_id", "deviation", F.explode("parts").alias("p")).select(
        "vec_id",
        "p.component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "p.whitened",
        "p.explained",
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All usable embeddings on their four main directions."""
    return whitened_vectors(read_table(spark, root, "embeddings"))
