"""Baselines every model must beat, over both learning tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.plans import runs, specimens


def majority_baseline_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of always predicting the most frequent training class, per data set."""
    return runs.majority_runs(spark, root).unionByName(specimens.majority_specimens(spark, root))
