"""Train and assess a model on any CSV file or table, whatever its columns are.

The header of a file decides: the first column is the label, all others are features. A
table may name its label and features instead. Fitted models are saved together with these
names, so that later data can be brought into the same order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import network as netexpr
from faultline.functions.numbers import to_double
from faultline.operators import clean, forest, index, metrics, split, standardize, trainer
from faultline.operators.network import NetworkSpec
from faultline.plans import networks, specimens, uploads
from faultline.session import at_once, new_workspace
from faultline.sources import uploads as U
from faultline.sources.csv_files import csv_scan

SPLIT_SEED = 6


@dataclass(frozen=True)
class Assessment:
    """What a model trained on one table achieves on its held-out rows."""

    model: str
    label_name: str
    n_features: int
    n_rows: int
    n_test: int
    error: float | None
    baseline: float | None


def _examples(df: DataFrame, label: Column, names: Sequence[str], out: str) -> DataFrame:
    """Rows with a label and usable features, split at random once and written, so that all steps see the same parts."""
    types = {f.name: f.dataType for f in df.schema.fields}
    vector = F.array(*(clean.clean_value(clean.quoted(n), types[n]) for n in names))
    rows = df.select(label.alias("label"), vector.alias("features"))
    rows = rows.where(F.col("label").isNotNull() & F.forall("features", lambda v: ~clean.is_bad(v)))
    split.random_split(rows, seed=SPLIT_SEED).write.parquet(f"{out}/examples")
    return df.sparkSession.read.parquet(f"{out}/examples")


def _forest(df: DataFrame, label: str, names: Sequence[str], out: str) -> tuple[DataFrame, Column, Column]:
    value = to_double(clean.quoted(label), df.schema[label].dataType)
    rows = _examples(df, F.when(~F.isnan(value), value), names, out)
    train = rows.where("part = 'train'")
    forest.save_model(forest.fit_forest(train), f"{out}/model")
    mean = train.agg(F.avg("label")).first()[0]
    test = forest.score(forest.load_forest(f"{out}/model"), rows.where("part = 'test'"))

    def rmse(guess: Column) -> Column:
        return F.sqrt(F.avg((guess - F.col("label")) * (guess - F.col("label"))))

    return test, rmse(F.col("prediction")), rmse(F.lit(mean))


def _network(df: DataFrame, label: str, names: Sequence[str], out: str) -> tuple[DataFrame, Column, Column]:
    spark = df.sparkSession
    rows = _examples(df, clean.quoted(label).cast("string"), names, out)
    index.fit_categories(rows, "label").write.parquet(f"{out}/classes")
    classes = spark.read.parquet(f"{out}/classes")
    rows = index.apply_categories(rows, "label", classes, "class")
    scaling = standardize.fit_scaling(rows.where("part = 'train'"), "features", names)
    scaling.to_frame(spark).write.parquet(f"{out}/scaling")
    rows = rows.withColumn("features", standardize.standardize(F.col("features"), scaling))
    train = rows.where("part = 'train'")
    settings = networks.SPECIES_SETTINGS
    shards = trainer.prepare_shards(train, [], f"{out}/shards", settings, label_col="class")
    spec = NetworkSpec((len(names), *networks.HIDDEN, classes.count()), "softmax_xent")
    params = trainer.train(spark, shards, spec, settings, f"{out}/state").theta
    networks.save_parameters(spark, params, f"{out}/parameters")
    common = train.groupBy("class").count().orderBy(F.desc("count"), "class").first()["class"]
    test = netexpr.network_output(rows.where("part = 'test'"), "features", params.tolist(), spec.sizes, head="softmax", out="probs")

    def wrong(guess: Column) -> Column:
        return F.avg((guess != F.col("class")).cast("double"))

    return test, wrong(metrics.argmax_class(F.col("probs"))), wrong(F.lit(common))


MODELS = {"forest": _forest, "network": _network}


def learn_from_table(df: DataFrame, label: str, names: Sequence[str], model: str, out: str) -> Assessment:
    """Trains ``model`` on the columns ``names`` of ``df`` and assesses it on 30 percent of the rows.

    'forest' predicts a numeric label; its error is the RMSE. 'network' predicts the text of
    the label as a class; its error is the share of wrong rows. ``baseline`` is the error
    of always predicting the training mean or the most frequent class. The model and its
    columns are saved below ``out``.
    """
    columns = [(i, name, "feature" if i else "label") for i, name in enumerate([label, *names])]
    df.sparkSession.createDataFrame(columns, "position int, name string, role string").coalesce(1).write.parquet(f"{out}/columns")
    test, error, baseline = MODELS[model](df, label, names, out)
    n_test, error, baseline = test.agg(F.count(F.lit(1)), error, baseline).first()
    n_rows = df.sparkSession.read.parquet(f"{out}/examples").count()
    return Assessment(model, label, len(names), n_rows, n_test, error, baseline)


def learn_from_file(spark: SparkSession, path: str, model: str, out: str) -> Assessment:
    """As :func:`learn_from_table` for CSV files with a header, whose first column is the label."""
    df = csv_scan(spark, path)
    label, *names = df.columns
    return learn_from_table(df, label, names, model, out)


def write_csv(df: DataFrame, path: str) -> str:
    """CSV files with a header below ``path``; NULL is an empty field and blanks are kept."""
    keep_blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(header=True, **keep_blanks).csv(path)
    return path


def csv_file_workflow(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Exports uploaded records and specimens as CSV files and trains on each, given only file and model."""
    out = new_workspace(spark, "csv_file_workflow", workspace)
    kept, _ = U.kept_and_quarantine(U.classify_lines(uploads.upload_lines(spark, root)))
    tables = {
        "uploads": ("forest", kept.select(*(U.field(i).alias(name) for i, name in enumerate(U.HEADER_NAMES)))),
        "specimens": ("network", specimens.specimens(spark, root).select(specimens.LABEL, *specimens.MEASUREMENTS)),
    }

    def learn(name: str) -> tuple:
        model, table = tables[name]
        learned = learn_from_file(spark, write_csv(table, f"{out}/{name}.csv"), model, f"{out}/{name}")
        return name, *vars(learned).values()

    # The network keeps one task busy; the forest is grown beside it.
    found = at_once(spark, *(partial(learn, name) for name in tables))
    return spark.createDataFrame(
        found,
        "file string, model string, label_name string, n_features int, n_rows bigint, n_test bigint, error double, baseline double",
    )
