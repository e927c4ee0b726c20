"""Jobs over ``test_runs``: cleaning, validation, splitting, features, baselines.

A test run carries a pass/fail tag (``test_tag``: '0' OK, '1' fail) and ten
measurements that arrive as numbers or numeric text with missing-value tokens.
All jobs here are narrow projections and filters over one scan plus, where a
result is per key or per group, one partial aggregation. None collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import clean, features, index, metrics, split, standardize
from faultline.session import new_workspace
from faultline.sources.tables import read_table

TABLE = "test_runs"
KEY = "run_id"
# The ten measurement features, in vector order.
RUN_FEATURES = (
    "supply_v",
    "load_ma",
    "temp_c",
    "leak_sccm",
    "vib_g",
    "cycle_count",
    "retest_count",
    "fault_a",
    "fault_b",
    "fault_c",
)
# Tags that carry a label: '0' = OK, '1' = fail.
GOOD_TAGS = ("0", "1")
SPLIT_SEED = 6


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


# --- cleaning -----------------------------------------------------------------


def fill_null_strings(spark: SparkSession, root: str) -> DataFrame:
    """NULL becomes '0' in the string columns of the test runs; nothing else changes."""
    return clean.fill_null_strings(runs(spark, root))


def replace_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Whole-cell 'Null' becomes '0' in the string columns of the test runs."""
    return clean.replace_tokens(runs(spark, root))


def cast_all_double(spark: SparkSession, root: str) -> DataFrame:
    """Every column but ``run_id`` as double; unparseable text is NULL."""
    return clean.cast_all_double(runs(spark, root), keep=[KEY])


def clean_runs(spark: SparkSession, root: str) -> DataFrame:
    """Fill, replace and cast in sequence: the label is cleaned like any column."""
    df = runs(spark, root)
    return clean.cast_all_double(clean.replace_tokens(clean.fill_null_strings(df)), keep=[KEY])


def cleaned_features(df: DataFrame) -> DataFrame:
    """``run_id, uploaded_at, label`` (tag cast, never filled) and the ten cleaned features.

    Only the features are filled and cast, so a missing tag stays NULL and
    never turns into 'OK'.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    label = clean.to_double(F.col("test_tag"), types["test_tag"]).alias("label")
    return df.select(F.col(KEY), F.col("uploaded_at"), label, *clean.clean_columns(df, RUN_FEATURES))


def clean_features_only(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_features(runs(spark, root))


def invalid_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL and NaN counts of the label and each feature, in one pass."""
    return clean.invalid_counts(clean_features_only(spark, root), ("label",) + RUN_FEATURES)


def quarantine_rows(cleaned: DataFrame) -> DataFrame:
    """Rows training cannot use, with ``reason`` and the offending columns."""
    names = ("label",) + RUN_FEATURES
    bad = ~clean.all_good(names) | F.col("label").isNull()
    return cleaned.where(bad).select(
        KEY,
        "uploaded_at",
        F.when(F.col("label").isNull(), F.lit("bad_label")).otherwise(F.lit("bad_feature")).alias("reason"),
        clean.bad_columns(names).alias("bad_columns"),
    )


def valid_rows(cleaned: DataFrame) -> DataFrame:
    """Rows with a label and no NULL or NaN feature."""
    return cleaned.where(F.col("label").isNotNull() & clean.all_good(RUN_FEATURES))


def quarantine_invalid_runs(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Write the quarantine table and the valid rows; return the quarantine table.

    Both tables are written from one cached pass of the cleaned rows.
    """
    out = new_workspace(spark, "quarantine_invalid_runs", workspace)
    cleaned = clean_features_only(spark, root)
    quarantine_rows(cleaned).write.mode("overwrite").parquet(f"{out}/quarantine")
    valid_rows(cleaned).write.mode("overwrite").parquet(f"{out}/valid")
    return spark.read.parquet(f"{out}/quarantine")


def zero_fill_rows(cleaned: DataFrame) -> DataFrame:
    """Drop rows without a label; NULL or NaN features become 0.0."""
    return cleaned.where(F.col("label").isNotNull()).select(
        KEY, "uploaded_at", "label", *clean.zero_fill(RUN_FEATURES)
    )


def zero_fill_features(spark: SparkSession, root: str) -> DataFrame:
    return zero_fill_rows(clean_features_only(spark, root))


# --- usable rows, split, features ------------------------------------------------


def usable_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows the workflows keep: tag '0' or '1' and ten clean, finite-or-not-NaN features.

    Output ``run_id, uploaded_at, label`` (1.0 for '1', 0.0 for '0'), the ten
    features and the columns ``keep`` as they are. Repeated records are kept.
    """
    cleaned = df.where(F.col("test_tag").isin(*GOOD_TAGS)).select(
        F.col(KEY),
        F.col("uploaded_at"),
        F.col("test_tag").cast("double").alias("label"),
        *clean.clean_columns(df, RUN_FEATURES),
        *keep,
    )
    return cleaned.where(clean.all_good(RUN_FEATURES))


def run_draw(run_id: Column) -> Column:
    return split.split_draw([run_id], SPLIT_SEED)


def split_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct run: ``u`` and ``part`` from the seeded hash of the run id."""
    ids = runs(spark, root).select(KEY).distinct()
    u = run_draw(F.col(KEY))
    return ids.select(KEY, u.alias("u"), split.part_of(u).alias("part"))


def random_split_bounded(spark: SparkSession, root: str) -> DataFrame:
    """Each record independently to 'train' (probability 0.7) or 'test', seeded."""
    df = runs(spark, root).select(KEY, "uploaded_at")
    return split.random_split(df, seed=SPLIT_SEED).select(KEY, "uploaded_at", "part")


def labeled_examples(df: DataFrame) -> DataFrame:
    """``run_id, uploaded_at, part, features, label`` of every usable record."""
    rows = usable_rows(df)
    return rows.select(
        KEY,
        "uploaded_at",
        split.part_of(run_draw(F.col(KEY))).alias("part"),
        features.assemble(RUN_FEATURES).alias("features"),
        "label",
    )


def split_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usable records and fails per part; both parts always appear."""
    ex = labeled_examples(runs(spark, root))
    counts = ex.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("f")
    )
    parts = spark.createDataFrame([("train",), ("test",)], "part string")
    return parts.join(F.broadcast(counts), "part", "left").select(
        "part",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("f", F.lit(0)).cast("bigint").alias("fails"),
    )


def assemble_run_features(spark: SparkSession, root: str) -> DataFrame:
    rows = usable_rows(runs(spark, root))
    return rows.select(KEY, "uploaded_at", features.assemble(RUN_FEATURES).alias("features"))


def labeled_run_examples(spark: SparkSession, root: str) -> DataFrame:
    return labeled_examples(runs(spark, root))


# --- product dictionary ------------------------------------------------------


def index_product_codes(spark: SparkSession, root: str) -> DataFrame:
    """The product-code dictionary: value, idx (most rows first), rows."""
    return index.fit_categories(runs(spark, root), "product_code")


def index_runs_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Every record with the dictionary index of its product code, as a double."""
    df = runs(spark, root)
    dictionary = index.fit_categories(df, "product_code")
    out = index.apply_categories(df.select(KEY, "uploaded_at", "product_code"), "product_code", dictionary, "product_idx")
    return out.select(KEY, "uploaded_at", "product_code", "product_idx")


# --- standardization -------------------------------------------------------


def fit_run_scaling(examples: DataFrame) -> standardize.Scaling:
    train = examples.where(F.col("part") == "train")
    return standardize.fit_scaling(train, "features", RUN_FEATURES)


def standardize_fit_runs(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation per feature over the training rows."""
    ex = labeled_examples(runs(spark, root)).where(F.col("part") == "train")
    stats = standardize.fit_statistics(ex, "features", len(RUN_FEATURES))
    names = F.element_at(F.array(*[F.lit(n) for n in RUN_FEATURES]), F.col("pos") + 1)
    return stats.select("pos", names.alias("name"), "mean", "std", "n")


def standardized_examples(examples: DataFrame, scaling: standardize.Scaling) -> DataFrame:
    return examples.select(
        KEY,
        "uploaded_at",
        "part",
        standardize.standardize(F.col("features"), scaling).alias("features"),
        "label",
    )


def standardize_apply_runs(spark: SparkSession, root: str) -> DataFrame:
    ex = labeled_examples(runs(spark, root))
    return standardized_examples(ex, fit_run_scaling(ex))


# --- baselines -----------------------------------------------------------------


def test_examples(spark: SparkSession, root: str) -> DataFrame:
    """The 'test' rows of the labelled run examples, each copy kept."""
    return labeled_examples(runs(spark, root)).where(F.col("part") == "test")


def feature(name: str) -> Column:
    """One cleaned feature of the assembled ``features`` vector, by name."""
    return F.col("features")[RUN_FEATURES.index(name)]


def constant_baseline(examples: DataFrame) -> DataFrame:
    """Training mean tag and the test RMSE of always predicting it, in one pass.

    One aggregate gives the training sum and count and the test moments
    (count, sum, sum of squares); the RMSE follows from the expansion
    mean((m - y)^2) = m^2 - 2 m mean(y) + mean(y^2).
    """
    is_train = F.col("part") == "train"
    is_test = F.col("part") == "test"
    y = F.col("label")
    agg = examples.agg(
        F.avg(F.when(is_train, y)).alias("train_mean"),
        F.sum(F.when(is_test, 1).otherwise(0)).cast("bigint").alias("test_rows"),
        F.avg(F.when(is_test, y)).alias("ty"),
        F.avg(F.when(is_test, y * y)).alias("tyy"),
    )
    m = F.col("train_mean")
    mse = m * m - F.lit(2.0) * m * F.col("ty") + F.col("tyy")
    return agg.select("train_mean", "test_rows", F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse"))


def constant_baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    return constant_baseline(labeled_examples(runs(spark, root)))


def majority_runs(spark: SparkSession, root: str) -> DataFrame:
    ex = labeled_examples(runs(spark, root))
    cls = F.col("label").cast("int")
    return metrics.majority_accuracy(ex, cls, cls, F.col("part"), "test_runs")
