"""Reports on the stations that deliver test runs: fail shares and drifting measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions.weeks import week_start
from faultline.operators import clean, standardize
from faultline.plans import runs as R


def fail_rates(rows: DataFrame) -> DataFrame:
    """Fail share per station and product, beside that of all other stations for the product.

    The rest is the product's total less the station's own part, taken over the grouped
    counts: a busy station costs no more than its counters.
    """
    counts = rows.groupBy("station_id", "product_code").agg(
        F.count(F.lit(1)).alias("usable_records"), F.sum(F.col("label").cast("long")).alias("fails")
    )
    product = Window.partitionBy("product_code")

    def rest(name: str) -> Column:
        return F.sum(name).over(product) - F.col(name)

    return counts.select(
        "station_id",
        "product_code",
        "usable_records",
        "fails",
        (F.col("fails") / F.col("usable_records")).alias("fail_share"),
        F.try_divide(rest("fails"), rest("usable_records")).alias("rest_share"),
    )


def station_fail_rates(spark: SparkSession, root: str) -> DataFrame:
    return fail_rates(R.usable_rows(R.runs(spark, root), keep=("station_id", "product_code")))


def drift(df: DataFrame, scaling: standardize.Scaling) -> DataFrame:
    """How far each feature's weekly mean lies from training, in training deviations, per station.

    One aggregation holds the counts and means of all features; its rows are then turned
    into one row per feature.
    """
    rows = df.select("station_id", week_start(F.col("tested_at")).alias("week_start"), *clean.clean_columns(df, R.RUN_FEATURES))
    usable = [F.when(~clean.is_bad(F.col(n)), F.col(n)) for n in R.RUN_FEATURES]
    grouped = rows.groupBy("station_id", "week_start").agg(
        F.count(F.lit(1)).alias("records"),
        *(F.struct(F.count(u).alias("usable"), F.avg(u).alias("mean")).alias(n) for n, u in zip(R.RUN_FEATURES, usable)),
    )
    parts = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.col("records") - F.col(name)["usable"]).alias("unusable"),
            F.try_divide(F.col(name)["mean"] - F.lit(mean), F.lit(std)).alias("shift"),
        )
        for name, mean, std in zip(R.RUN_FEATURES, scaling.mean, scaling.std)
    ]
    return grouped.select("station_id", "week_start", "records", F.explode(F.array(*parts)).alias("f")).select(
        "station_id", "week_start", "f.feature", "records", "f.unusable", "f.shift"
    )


def station_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly shift of every measurement of every station against the training statistics."""
    df = R.runs(spark, root)
    return drift(df, R.fit_run_scaling(R.labeled_examples(df)))
