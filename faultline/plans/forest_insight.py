"""What lies behind the forest's failure scores: reasons, errors by segment, and the worth of context."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import features, forest
from faultline.operators.features import to_ml_vector
from faultline.plans import forests
from faultline.plans import runs as R
from faultline.session import new_workspace, ship_package
from faultline.sources.tables import read_table

#: What is known of a run besides its measurements; the last three belong to its station.
CONTEXT = ("product_code", "firmware", "site", "line_name", "kind")
#: A category's fail share is drawn towards that of all runs as if it had so many average runs more.
AVERAGE_RUNS = 20.0


# --- reasons -----------------------------------------------------------------------


def score_reasons(rows: DataFrame, path: str, names: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``score``, ``base``, ``credits`` and ``main_feature`` by the forest saved at ``path``.

    Every leaf has one way from its root, so its credits are worked out once from the saved
    nodes; a row only looks up its leaf in each tree.
    """
    ship_package(rows.sparkSession)
    base, credits = forest.leaf_credits(rows.sparkSession, path, len(names))
    trees = np.arange(len(credits))

    @F.pandas_udf("array<double>")
    def mean_credits(leaves: pd.Series) -> pd.Series:
        found = np.stack(leaves.to_list()).astype(int) if len(leaves) else np.empty((0, len(trees)), int)
        return pd.Series(list(credits[trees, found].mean(axis=1)))

    model = forest.load_forest(path)
    scored = model.transform(rows.withColumn("mlvec", to_ml_vector(F.col("features"))), {model.leafCol: "leaves"})
    scored = scored.withColumn("credits", mean_credits(vector_to_array("leaves")))
    largest = F.array_max("credits")
    first = F.array_position("credits", largest).cast("int")
    main = F.when(largest > 0, F.element_at(F.array(*map(F.lit, names)), first))
    return scored.select(*rows.columns, F.col("prediction").alias("score"), F.lit(base).alias("base"), "credits", main.alias("main_feature"))


def forest_score_reasons(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """For every scorable record, how much each measurement raised or lowered its failure score."""
    _, path = forests.fit_run_forest(spark, root, new_workspace(spark, "forest_score_reasons", workspace))
    reasons = score_reasons(forests.scorable_runs(R.runs(spark, root)), path, R.RUN_FEATURES)
    return reasons.drop("part", "features")


# --- errors by segment ---------------------------------------------------------------


def segment_errors(scored: DataFrame, stations: DataFrame) -> DataFrame:
    """Counts, mean score and RMSE per station, site, kind of station and product, and of all rows.

    ``scored`` holds ``station_id``, ``product_code``, ``label`` and ``prediction``. It is summed
    once per station and product; all segments are sums of these few rows.
    """
    error = F.col("prediction") - F.col("label")
    sums = {"n_test": F.count(F.lit(1)), "fails": F.sum(F.col("label").cast("long")), "scores": F.sum("prediction"), "squares": F.sum(error * error)}
    cells = scored.groupBy("station_id", "product_code").agg(*(total.alias(name) for name, total in sums.items()))
    cells = cells.join(stations.select("station_id", "site", "kind"), "station_id", "left")
    values = {"all": F.lit("all"), "station": F.col("station_id").cast("string"), "site": F.col("site"), "kind": F.col("kind"), "product": F.col("product_code")}
    segments = F.array(*(F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in values.items()))
    totals = cells.select(F.inline(segments), *sums).groupBy("dimension", "value").agg(*(F.sum(name).alias(name) for name in sums))
    return totals.select(
        "dimension",
        "value",
        "n_test",
        "fails",
        (F.col("scores") / F.col("n_test")).alias("mean_score"),
        F.sqrt(F.col("squares") / F.col("n_test")).alias("rmse"),
    )


def forest_error_by_segment(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Where the forest's failure score can be trusted on held-out runs, and where it is too high or low."""
    model, _ = forests.fit_run_forest(spark, root, new_workspace(spark, "forest_error_by_segment", workspace))
    rows = R.usable_rows(R.runs(spark, root), keep=("station_id", "product_code"))
    test = rows.where(R.split.part_of(R.run_draw(F.col(R.KEY))) == "test")
    scored = forest.score(model, test.withColumn("features", features.assemble(R.RUN_FEATURES)))
    return segment_errors(scored, read_table(spark, root, "stations"))


# --- context -----------------------------------------------------------------------


def with_fail_share(rows: DataFrame, column: str, mean: float) -> DataFrame:
    """``rows`` with the category in ``column`` replaced by its fail share among the training rows.

    NULL is a category of its own. One that no training row has gets ``mean``, the share of all.
    """
    share = (F.sum("label") + AVERAGE_RUNS * mean) / (F.count(F.lit(1)) + AVERAGE_RUNS)
    learned = rows.where("part = 'train'").groupBy(F.col(column).alias("_category")).agg(share.alias("_share"))
    # Few values hold most rows, so the rows stay where they are and the shares are sent to them.
    joined = rows.join(F.broadcast(learned), F.col(column).eqNullSafe(F.col("_category")), "left")
    return joined.withColumn(column, F.coalesce("_share", F.lit(mean))).drop("_category", "_share")


def context_forest_workflow(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The forest job with and without product, firmware and station, on the same records."""
    out = new_workspace(spark, "context_forest_workflow", workspace)
    rows = R.usable_rows(R.runs(spark, root), keep=("station_id", "product_code", "firmware"))
    rows = rows.withColumn("part", R.split.part_of(R.run_draw(F.col(R.KEY))))
    rows = rows.join(read_table(spark, root, "stations").select("station_id", "site", "line_name", "kind"), "station_id", "left")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        baseline = R.constant_baseline(rows).first()
        encoded = rows
        for column in CONTEXT:
            encoded = with_fail_share(encoded, column, baseline["train_mean"])
        found = []
        for name, table, columns in (("measurements", rows, R.RUN_FEATURES), ("context", encoded, R.RUN_FEATURES + CONTEXT)):
            examples = table.select(R.KEY, "uploaded_at", "part", features.assemble(columns).alias("features"), "label")
            examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
            result = forests.run_forest_job(spark, examples, f"{out}/{name}", (R.KEY, "uploaded_at")).first()
            examples.unpersist()
            found.append((name, *result, baseline["rmse"]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "feature_set string, n_train bigint, n_test bigint, rmse double, baseline_rmse double")
