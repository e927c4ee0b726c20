"""Random-forest regression with MLlib: fit, persist, describe, score.

Tree growth is MLlib's distributed algorithm: binned features are cached once
and every tree level is one aggregation of split statistics per node, so the
data never leaves the executors; only the trees reach the driver. The input
is persisted (memory and disk) for the fit and released after it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.features import to_ml_vector


@dataclass(frozen=True)
class ForestSettings:
    """Forest parameters; the defaults are MLlib's regression defaults with a fixed seed."""

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "variance"
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    feature_subset: str = "onethird"
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    seed: int = 6


DEFAULT = ForestSettings()
# A fit gives a task at most about so many rows; fewer, but at least so many, if that keeps more cores busy.
ROWS_PER_TASK, LEAST_ROWS = 500_000, 20_000


def regressor(settings: ForestSettings = DEFAULT, features_col: str = "mlvec", label_col: str = "label") -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=features_col,
        labelCol=label_col,
        predictionCol="prediction",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        impurity=settings.impurity,
        bootstrap=settings.bootstrap,
        subsamplingRate=settings.subsampling_rate,
        featureSubsetStrategy=settings.feature_subset,
        minInstancesPerNode=settings.min_instances_per_node,
        minInfoGain=settings.min_info_gain,
        seed=settings.seed,
    )


def learnable(rows: DataFrame, *more: str, vector_col: str = "features", label_col: str = "label") -> DataFrame:
    """``mlvec``, ``label`` and the columns ``more``, dealt evenly to tasks and in a fixed order.

    A tree level takes one task per partition. As files are cut, a few tasks may get all rows.
    """
    values = rows.select(F.col(vector_col).alias("values"), F.col(label_col).cast("double").alias("label"), *more)
    found, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, found // LEAST_ROWS + 1), found // ROWS_PER_TASK + 1)
    dealt = values.repartition(tasks).sortWithinPartitions("values", "label", *more)
    return dealt.select(to_ml_vector(F.col("values")).alias("mlvec"), "label", *more)


def fit_forest(train: DataFrame, vector_col: str = "features", label_col: str = "label", settings: ForestSettings = DEFAULT) -> RandomForestRegressionModel:
    """Fit on an ``array<double>`` feature column; the input is cached for the fit only."""
    data = learnable(train, vector_col=vector_col, label_col=label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return regressor(settings).fit(data)
    finally:
        data.unpersist()


def score(model: RandomForestRegressionModel, df: DataFrame, vector_col: str = "features", out_col: str = "prediction") -> DataFrame:
    """Append ``out_col``: the mean tree output for the row's feature vector."""
    scored = model.transform(df.withColumn("mlvec", to_ml_vector(F.col(vector_col))))
    return scored.drop("mlvec").withColumnRenamed("prediction", out_col) if out_col != "prediction" else scored.drop("mlvec")


def save_model(model, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_forest(path: str) -> RandomForestRegressionModel:
    return RandomForestRegressionModel.load(path)


def describe_trees(spark: SparkSession, model: RandomForestRegressionModel) -> DataFrame:
    """One row per tree: ``tree``, ``depth``, ``nodes`` and ``weight`` (model metadata)."""
    rows = [
        (i, int(t.depth), int(t.numNodes), float(w))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int, weight double")


def _ways(spark: SparkSession, path: str) -> list[list[list]]:
    """By tree and leaf, the nodes from the root to the leaf, of the forest saved at ``path``.

    Leaves are numbered from the left, as the model numbers them. Reads only the trees' nodes.
    """
    trees = defaultdict(dict)
    for node in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():
        trees[node.treeID][node.id] = node
    ways = [[] for _ in trees]
    for tree, nodes in trees.items():
        open_ways = [[nodes[0]]]
        while open_ways:
            way = open_ways.pop()
            if way[-1].leftChild < 0:
                ways[tree].append(way)
            else:
                open_ways += [way + [nodes[child]] for child in (way[-1].rightChild, way[-1].leftChild)]
    return ways


def leaf_credits(spark: SparkSession, path: str, n_features: int) -> tuple[float, np.ndarray]:
    """What each feature adds on the way to every leaf of the forest saved at ``path``.

    Returns the mean value of the roots, and credits by tree, leaf and feature: a split
    credits its feature with the value of the node below less that of the node above.
    """
    ways = _ways(spark, path)
    credits = np.zeros((len(ways), max(map(len, ways)), n_features))
    for tree, leaves in enumerate(ways):
        for leaf, way in enumerate(leaves):
            for node, child in zip(way, way[1:]):
                credits[tree, leaf, node.split.featureIndex] += child.prediction - node.prediction
    return float(np.mean([leaves[0][0].prediction for leaves in ways])), credits


def leaf_values(spark: SparkSession, path: str, depths: Sequence[int]) -> np.ndarray:
    """What the forest saved at ``path`` would predict if it had been grown to each of ``depths`` only.

    Values by depth, tree and leaf. Trees grow level by level, so a shallower forest with the
    same seed is the top of a deeper one.
    """
    ways = _ways(spark, path)
    values = np.zeros((len(depths), len(ways), max(map(len, ways))))
    for tree, leaves in enumerate(ways):
        for leaf, way in enumerate(leaves):
            values[:, tree, leaf] = [way[min(depth, len(way) - 1)].prediction for depth in depths]
    return values


def staged_pipeline(feature_cols: Sequence[str], settings: ForestSettings = DEFAULT, label_col: str = "label") -> Pipeline:
    """Assembly of separate feature columns and the forest, fitted as one model."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="mlvec", handleInvalid="error")
    return Pipeline(stages=[assembler, regressor(settings, "mlvec", label_col)])


def fit_pipeline(train: DataFrame, pipeline: Pipeline) -> PipelineModel:
    data = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()
