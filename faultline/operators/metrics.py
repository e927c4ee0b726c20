"""Evaluation measures as small DataFrames.

Every measure is a partial aggregation: counts and sums are combined on each
partition and merged once, so evaluation of any number of rows moves only a
handful of numbers. Class grids are built from ``sequence`` and the k x k
count table (k known, tiny) is the only side ever broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rmse(df: DataFrame, prediction: Column, label: Column) -> DataFrame:
    """One row: ``rows`` and ``rmse = sqrt(mean((prediction - label)^2))``."""
    err = prediction - label
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def threshold_class(output: Column, cut: float = 0.5) -> Column:
    """Class 1.0 when ``output`` is above ``cut``, else 0.0 (exactly ``cut`` is 0.0)."""
    return F.when(output > F.lit(cut), F.lit(1.0)).otherwise(F.lit(0.0))


def argmax_class(scores: Column) -> Column:
    """0-based index of the largest score as a double; the lowest index wins a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("double")


def confusion_matrix(df: DataFrame, label: Column, prediction: Column, k: int) -> DataFrame:
    """All k x k cells ``(label, prediction, rows)``, empty cells with 0."""
    spark = df.sparkSession
    counts = df.groupBy(label.cast("double").alias("l"), prediction.cast("double").alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("a"))
        .select("a", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("b"))
        .select(F.col("a").cast("double").alias("label"), F.col("b").cast("double").alias("prediction"))
    )
    joined = grid.join(
        F.broadcast(counts),
        (F.col("label") == F.col("l")) & (F.col("prediction") == F.col("p")),
        "left",
    )
    return joined.select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows")
    )


def classification_report(
    confusion: DataFrame,
    class_names: Sequence[str] | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Per-class and macro precision, recall and F1 from a confusion table.

    tp, fp and fn per class; precision tp/(tp+fp), recall tp/(tp+fn),
    F1 2tp/(2tp+fp+fn), with 0/0 as NULL. The 'macro' row has NULL counts
    and the mean of the non-NULL class measures. ``accuracy`` (and the total,
    as ``count_name``, when given) repeats on every row. Class names come from
    ``class_names`` by index, else the index as text.
    """
    c = confusion
    actual = c.groupBy(F.col("label").alias("cls")).agg(
        F.sum("rows").alias("actual"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp"),
    )
    predicted = c.groupBy(F.col("prediction").alias("cls")).agg(F.sum("rows").alias("predicted"))
    per = actual.join(predicted, "cls", "full").select(
        "cls",
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        (F.coalesce("predicted", F.lit(0)) - F.coalesce("tp", F.lit(0))).cast("bigint").alias("fp"),
        (F.coalesce("actual", F.lit(0)) - F.coalesce("tp", F.lit(0))).cast("bigint").alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    per = per.select(
        "cls",
        "tp",
        "fp",
        "fn",
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        F.try_divide((2 * tp).cast("double"), (2 * tp + fp + fn).cast("double")).alias("f1"),
    )
    if class_names is not None:
        names = F.element_at(F.array(*[F.lit(n) for n in class_names]), F.col("cls").cast("int") + 1)
    else:
        names = F.col("cls").cast("int").cast("string")
    # Windows below run over the k class rows only.
    whole = Window.partitionBy()
    per = per.select(
        names.alias("class"),
        F.col("cls").alias("__order"),
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "f1",
        F.sum("tp").over(whole).alias("__correct"),
        F.sum(F.col("tp") + F.col("fn")).over(whole).alias("__total"),
    )
    macro = per.agg(
        F.lit("macro").alias("class"),
        F.lit(None).cast("double").alias("__order"),
        F.lit(None).cast("bigint").alias("tp"),
        F.lit(None).cast("bigint").alias("fp"),
        F.lit(None).cast("bigint").alias("fn"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.max("__correct").alias("__correct"),
        F.max("__total").alias("__total"),
    )
    report = per.unionByName(macro)
    cols = [F.col("class")]
    if count_name:
        cols.append(F.col("__total").cast("bigint").alias(count_name))
    cols += [F.col(x) for x in ("tp", "fp", "fn", "precision", "recall", "f1")]
    cols.append(F.try_divide(F.col("__correct").cast("double"), F.col("__total").cast("double")).alias("accuracy"))
    return report.orderBy(F.col("__order").asc_nulls_last()).select(*cols)


def majority_accuracy(df: DataFrame, class_col: Column, order_col: Column, part_col: Column, dataset: str) -> DataFrame:
    """Accuracy on 'test' rows of always predicting the class with most 'train' rows.

    Ties go to the lower ``order_col``. One row: ``dataset``, ``majority_class``, ``accuracy``.
    """
    counts = df.groupBy(class_col.cast("string").alias("cls"), order_col.alias("ord")).agg(
        F.sum(F.when(part_col == "train", 1).otherwise(0)).alias("train_rows"),
        F.sum(F.when(part_col == "test", 1).otherwise(0)).alias("test_rows"),
    )
    # The window runs over the classes only.
    ranked = counts.withColumn(
        "rk", F.row_number().over(Window.orderBy(F.col("train_rows").desc(), F.col("ord").asc()))
    )
    return ranked.agg(
        F.lit(dataset).alias("dataset"),
        F.max(F.when(F.col("rk") == 1, F.col("cls"))).alias("majority_class"),
        F.try_divide(
            F.sum(F.when(F.col("rk") == 1, F.col("test_rows")).otherwise(0)).cast("double"),
            F.sum("test_rows").cast("double"),
        ).alias("accuracy"),
    )


def cutoff_counts(scored: DataFrame, group: str, cutoffs: Sequence[int]) -> DataFrame:
    """Alarms at every cut-off, in percent of a score of 1, from one pass over ``score`` and ``label``.

    One row per ``group`` and cut-off: ``n_test``, ``fails`` (label 1.0), ``tp`` and ``fp`` (flagged
    fails and others; a row is flagged when its score exceeds the cut-off), ``precision`` and ``recall``.
    """
    fail = F.col("label") == 1.0

    def flagged(pct: int, kind: Column) -> Column:
        return F.count_if((F.col("score") > F.lit(pct / 100)) & kind)

    counts = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(fail).alias("fails"),
        F.array(
            *(F.struct(F.lit(c).alias("cutoff_pct"), flagged(c, fail).alias("tp"), flagged(c, ~fail).alias("fp")) for c in cutoffs)
        ).alias("steps"),
    )
    tp, fp = F.col("tp"), F.col("fp")
    return counts.select(group, "n_test", "fails", F.explode("steps").alias("s")).select(group, "s.cutoff_pct", "n_test", "fails", "s.tp", "s.fp").withColumns(
        {"precision": F.try_divide(tp, tp + fp), "recall": F.try_divide(tp, F.col("fails"))}
    )
