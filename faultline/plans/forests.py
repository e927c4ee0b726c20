"""Forest jobs on the test runs: fit, describe, score, report.

The forest predicts the pass/fail tag (0.0 OK, 1.0 fail) as a regression, so
its output is a failure score in [0, 1]. Rows, cleaning and the keyed split
come from :mod:`faultline.plans.runs`. Every job persists the fitted model in
its work folder (below ``spark.checkpoint.dir``) so scoring jobs can load it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.weeks import week_start
from faultline.operators import clean, features, forest, metrics
from faultline.plans import runs as R
from faultline.session import checkpoint_root, new_workspace
from faultline.sources.tables import upsert

CELL_SETTINGS = forest.ForestSettings(max_depth=2, bootstrap=False, feature_subset="all")


def _train_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return examples.where(F.col("part") == "train"), examples.where(F.col("part") == "test")


def fit_run_forest(spark: SparkSession, root: str, workspace: str | None = None) -> tuple[object, str]:
    """Fit the default forest on the training runs and save it; returns (model, path)."""
    out = new_workspace(spark, "run_forest", workspace)
    train, _ = _train_test(R.labeled_examples(R.runs(spark, root)))
    model = forest.fit_forest(train)
    forest.save_model(model, f"{out}/model")
    return model, f"{out}/model"


def forest_fit(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Fit and persist the forest; one row per tree with depth, nodes and weight."""
    model, path = fit_run_forest(spark, root, workspace)
    return forest.describe_trees(spark, forest.load_forest(path))


def forest_predict(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Test rows with their feature vector and the forest's failure prediction."""
    _, path = fit_run_forest(spark, root, workspace)
    model = forest.load_forest(path)
    _, test = _train_test(R.labeled_examples(R.runs(spark, root)))
    scored = forest.score(model, test)
    return scored.select(R.KEY, "uploaded_at", "label", "features", "prediction")


def preview(predictions: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` predictions by run id and upload time: a repeatable preview."""
    return predictions.orderBy(R.KEY, "uploaded_at").limit(rows).select(
        "prediction", "label", "features", R.KEY, "uploaded_at"
    )


def preview_predictions(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    return preview(forest_predict(spark, root, workspace))


def dropped_counts(df: DataFrame) -> DataFrame:
    """Rows the forest job drops, by reason ('bad_label' first, then 'bad_feature')."""
    cleaned = df.select(F.col("test_tag"), *clean.clean_columns(df, R.RUN_FEATURES))
    bad_label = ~F.coalesce(F.col("test_tag").isin(*R.GOOD_TAGS), F.lit(False))
    reason = F.when(bad_label, F.lit("bad_label")).when(~clean.all_good(R.RUN_FEATURES), F.lit("bad_feature"))
    return cleaned.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").count()


def run_forest_job(
    spark: SparkSession,
    examples: DataFrame,
    out: str,
    key_cols: tuple[str, ...],
    settings: forest.ForestSettings = forest.DEFAULT,
) -> DataFrame:
    """Fit on 'train', persist the model, write test predictions and a preview; return the summary.

    Each step reads ``examples`` anew, and the fit caches what it needs. Callers whose examples
    are costly to work out cache them.
    """
    train, test = _train_test(examples)
    model = forest.fit_forest(train, settings=settings)
    forest.save_model(model, f"{out}/model")
    scored = forest.score(forest.load_forest(f"{out}/model"), test)
    scored.select(*key_cols, "label", "prediction").write.mode("overwrite").parquet(f"{out}/test_predictions")
    preds = spark.read.parquet(f"{out}/test_predictions")
    preds.orderBy(*key_cols).limit(5).write.mode("overwrite").parquet(f"{out}/preview")
    n_train = train.count()
    summary = metrics.rmse(preds, F.col("prediction"), F.col("label")).collect()[0]
    return spark.createDataFrame(
        [(int(n_train), int(summary["rows"]), summary["rmse"])], "n_train bigint, n_test bigint, rmse double"
    )


def forest_workflow(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Clean features (never the tag), split by run, fit, score the test part; one summary row.

    Also writes the counts of rows dropped for a bad tag or feature, the
    model, the test predictions with run id and a five-row preview.
    """
    out = new_workspace(spark, "forest_workflow", workspace)
    df = R.runs(spark, root)
    dropped_counts(df).write.mode("overwrite").parquet(f"{out}/dropped")
    return run_forest_job(spark, R.labeled_examples(df), out, (R.KEY, "uploaded_at"))


def zero_filled_examples(df: DataFrame) -> DataFrame:
    """Rows with tag '0' or '1'; NULL or NaN features set to 0.0."""
    rows = df.where(F.col("test_tag").isin(*R.GOOD_TAGS)).select(
        R.KEY, "uploaded_at", F.col("test_tag").cast("double").alias("label"), *clean.clean_columns(df, R.RUN_FEATURES)
    )
    return rows.select(
        R.KEY,
        "uploaded_at",
        R.split.part_of(R.run_draw(F.col(R.KEY))).alias("part"),
        F.array(*[c for c in clean.zero_fill(R.RUN_FEATURES)]).alias("features"),
        "label",
    )


def forest_workflow_zero_fill(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The forest job keeping rows with unusable features, those features set to 0.0."""
    out = new_workspace(spark, "forest_workflow_zero_fill", workspace)
    return run_forest_job(spark, zero_filled_examples(R.runs(spark, root)), out, (R.KEY, "uploaded_at"))


def forest_cell_means(spark: SparkSession, root: str) -> DataFrame:
    """A depth-2 forest on two yes/no features without bootstrap: each cell predicts its mean tag."""
    rows = R.usable_rows(R.runs(spark, root)).select(
        F.when(F.col("fault_a") > 0, 1.0).otherwise(0.0).alias("a"),
        F.when(F.col("retest_count") > 0, 1.0).otherwise(0.0).alias("b"),
        "label",
    )
    train = rows.select(F.array("a", "b").alias("features"), "label")
    model = forest.fit_forest(train, settings=CELL_SETTINGS)
    cells = rows.groupBy("a", "b").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    scored = forest.score(model, cells.withColumn("features", F.array("a", "b")))
    return scored.select("a", "b", "rows", "prediction")


def staged_model_fit(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Assembly and forest fitted as one saved pipeline; the reloaded whole scores separate columns."""
    from pyspark.ml import PipelineModel

    out = new_workspace(spark, "staged_model_fit", workspace)
    rows = R.usable_rows(R.runs(spark, root)).withColumn("part", R.split.part_of(R.run_draw(F.col(R.KEY))))
    train = rows.where(F.col("part") == "train")
    model = forest.fit_pipeline(train, forest.staged_pipeline(R.RUN_FEATURES))
    model.write().overwrite().save(f"{out}/pipeline")
    reloaded = PipelineModel.load(f"{out}/pipeline")
    test = rows.where(F.col("part") == "test")
    return reloaded.transform(test).select(R.KEY, "uploaded_at", "label", "prediction")


def scorable_runs(df: DataFrame) -> DataFrame:
    """Distinct (run_id, uploaded_at) records with ten usable features, whatever the tag."""
    rows = df.select(R.KEY, "uploaded_at", *clean.clean_columns(df, R.RUN_FEATURES)).where(
        clean.all_good(R.RUN_FEATURES)
    )
    rows = rows.dropDuplicates([R.KEY, "uploaded_at"])
    return rows.select(
        R.KEY,
        "uploaded_at",
        R.split.part_of(R.run_draw(F.col(R.KEY))).alias("part"),
        features.assemble(R.RUN_FEATURES).alias("features"),
    )


SCORE_KEY = [R.KEY, "uploaded_at"]


def score_table(spark: SparkSession, root: str) -> str:
    """The lasting score table of the data in ``root``, below the cluster's shared folder."""
    return f"{checkpoint_root(spark)}/run_scores/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def forest_score_runs(
    spark: SparkSession, root: str, workspace: str | None = None, table: str | None = None
) -> DataFrame:
    """Fit, persist, then score every scorable record once; returns the scores.

    They also replace earlier scores of the same records in ``table``, by default the one
    that :func:`score_table` names. It is partitioned by the week of the upload.
    """
    out = new_workspace(spark, "forest_score_runs", workspace)
    df = R.runs(spark, root)
    train, _ = _train_test(R.labeled_examples(df))
    model = forest.fit_forest(train)
    forest.save_model(model, f"{out}/model")
    scored = forest.score(forest.load_forest(f"{out}/model"), scorable_runs(df), out_col="score")
    scored.select(*SCORE_KEY, "part", "score").write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    dated = scores.withColumn("uploaded_week", week_start(F.col("uploaded_at")))
    upsert(dated, table or score_table(spark, root), SCORE_KEY, "uploaded_week", f"{out}/merged")
    return scores


# --- unusable records --------------------------------------------------------------


class UnusableRecords(ValueError):
    """Records that training can't use, under the policy that allows none."""

    def __init__(self, bad_labels: int, bad_features: int):
        super().__init__(f"{bad_labels} records with a bad label and {bad_features} with a bad feature")
        self.bad_labels, self.bad_features = bad_labels, bad_features


def forest_job(df: DataFrame, out: str, on_invalid: str = "error") -> DataFrame:
    """The forest job on test-run records, with a choice of what unusable ones do.

    'error' stops before training with :class:`UnusableRecords`, 'skip' leaves them out, and
    'zero' sets unusable features to 0.0 and leaves out only records without a usable tag.
    """
    examples = {"error": R.labeled_examples, "skip": R.labeled_examples, "zero": zero_filled_examples}[on_invalid](df)
    if on_invalid == "error":
        bad = {r["reason"]: r["count"] for r in dropped_counts(df).collect()}
        if bad:
            raise UnusableRecords(bad.get("bad_label", 0), bad.get("bad_feature", 0))
    return run_forest_job(df.sparkSession, examples, out, (R.KEY, "uploaded_at"))


def forest_invalid_policy(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The forest job under each choice for unusable records, with the numbers of these records."""
    out = new_workspace(spark, "forest_invalid_policy", workspace)
    df = R.runs(spark, root)
    bad = {r["reason"]: r["count"] for r in dropped_counts(df).collect()}
    counts = bad.get("bad_label", 0), bad.get("bad_feature", 0)
    rows = []
    for choice in ("error", "skip", "zero"):
        try:
            rows.append((choice, True, *counts, *forest_job(df, f"{out}/{choice}", choice).first()))
        except UnusableRecords as found:
            rows.append((choice, False, found.bad_labels, found.bad_features, None, None, None))
    return spark.createDataFrame(
        rows, "on_invalid string, trained boolean, bad_labels bigint, bad_features bigint, n_train bigint, n_test bigint, rmse double"
    )
