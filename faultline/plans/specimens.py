"""Jobs over ``specimens``: species indexing, keyed split, standardization, baselines.

Four plant measurements predict one of a few species names. The species
dictionary (most frequent first, ties alphabetical) turns names into class
indices; the split hashes the specimen id, so identical measurements of
different specimens may land in different parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.hashing import unit_draw
from faultline.operators import clean, discriminant, features, index, metrics, split, standardize
from faultline.session import ship_package
from faultline.sources.tables import read_table

TABLE = "specimens"
KEY = "specimen_id"
LABEL = "species"
# The four measurements, in vector order.
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SPLIT_SEED = 6
FOLDS, FOLD_SEED = 5, 7
# Measurements are rounded to this many cm.
RESOLUTION = 0.1


def specimens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def specimen_part(key: Column) -> Column:
    return split.part_of(split.split_draw([key], SPLIT_SEED))


def split_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Each specimen with its species and part ('train' when u < 0.7)."""
    df = specimens(spark, root)
    return df.select(KEY, LABEL, specimen_part(F.col(KEY)).alias("part"))


def species_dictionary(df: DataFrame) -> DataFrame:
    """``(value, idx, rows)`` over all rows; species names as stored."""
    return index.fit_categories(df, LABEL)


def species_names(dictionary: DataFrame) -> list[str]:
    """The class names in index order (a handful of values: the learned model)."""
    return [r["value"] for r in dictionary.orderBy("idx").collect()]


def with_class(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    return index.apply_categories(df, LABEL, dictionary, "class")


def index_species(spark: SparkSession, root: str) -> DataFrame:
    """Each specimen with its species' dictionary index as a double."""
    df = specimens(spark, root)
    return with_class(df.select(KEY, LABEL), species_dictionary(df)).select(KEY, LABEL, "class")


def measured_examples(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Specimens with four usable measurements: id, part, raw features, class, species."""
    kept = df.where(clean.all_good(MEASUREMENTS)).select(
        KEY,
        LABEL,
        specimen_part(F.col(KEY)).alias("part"),
        features.assemble(MEASUREMENTS).alias("raw"),
        *[F.col(m) for m in MEASUREMENTS],
    )
    return with_class(kept, dictionary)


def fit_specimen_scaling(examples: DataFrame) -> standardize.Scaling:
    train = examples.where(F.col("part") == "train")
    return standardize.fit_scaling(train, "raw", MEASUREMENTS)


def standardized(examples: DataFrame, scaling: standardize.Scaling) -> DataFrame:
    return examples.select(
        KEY,
        "part",
        standardize.standardize(F.col("raw"), scaling).alias("features"),
        "class",
        LABEL,
        "petal_length",
    )


def standardized_specimens(df: DataFrame) -> DataFrame:
    ex = measured_examples(df, species_dictionary(df))
    return standardized(ex, fit_specimen_scaling(ex))


def standardize_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Measurements standardized with training mean and population deviation."""
    return standardized_specimens(specimens(spark, root)).select(KEY, "part", "features", "class")


def species_confusion(df: DataFrame, scores: Column) -> tuple[DataFrame, list[str]]:
    """Confusion table of held-out specimens for per-class ``scores`` (largest wins), and the class names.

    ``scores`` is an array expression over the standardized specimen rows
    (which keep ``petal_length`` and the other raw columns for scoring rules).
    """
    names = species_names(species_dictionary(df))
    test = standardized_specimens(df).where(F.col("part") == "test")
    scored = test.select(F.col("class").alias("label"), metrics.argmax_class(scores).alias("prediction"))
    return metrics.confusion_matrix(scored, F.col("label"), F.col("prediction"), len(names)), names


def majority_specimens(spark: SparkSession, root: str) -> DataFrame:
    ex = standardized_specimens(specimens(spark, root))
    return metrics.majority_accuracy(ex, F.col(LABEL), F.col("class"), F.col("part"), "specimens")


def doubtful_labels(df: DataFrame) -> DataFrame:
    """Specimens whose measurements speak for another species than the recorded one.

    A model of the other folds judges each specimen, so its own label has no say.
    """
    ship_package(df.sparkSession)
    fold = F.floor(unit_draw(FOLD_SEED, F.col(KEY)) * FOLDS).cast("int")
    rows = df.where(clean.all_good(MEASUREMENTS)).select(KEY, LABEL, fold.alias("fold"), *MEASUREMENTS)
    models = discriminant.fit_without_fold(rows, LABEL, MEASUREMENTS, RESOLUTION)
    return discriminant.contradicted(rows, models, KEY, LABEL, MEASUREMENTS)


def specimen_label_review(spark: SparkSession, root: str) -> DataFrame:
    """Specimens to check again in the lab, with the species that their measurements suggest."""
    return doubtful_labels(specimens(spark, root))
