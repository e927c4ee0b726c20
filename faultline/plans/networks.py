"""Network jobs: scoring with given weights, training by parameter averaging, reports.

Binary job: the ten standardized test-run features feed a 10 -> 10 -> 6 -> 1
tanh network trained on mean absolute error; class 1 when the output exceeds
0.5. Species job: four standardized measurements feed a 4 -> 10 -> 6 -> k
network with a softmax head trained on cross-entropy; the class is the
largest output. Both train by SGD (learning rate 0.06, Nesterov momentum 0.9,
L2 1e-4 on weights) on W data shards, averaging the replicas every 5 local
mini-batch steps, for 15 epochs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import network as netexpr
from faultline.operators import averaging, clean, features, metrics, standardize, trainer
from faultline.operators import network as net
from faultline.plans import runs as R
from faultline.plans import specimens as S
from faultline.session import at_once, new_workspace, ship_package
from faultline.sources.tables import read_table

BINARY_SIZES = (10, 10, 6, 1)
HIDDEN = (10, 6)
BINARY_SETTINGS = trainer.TrainSettings(epochs=15, batch_size=10, averaging_frequency=5, workers=4, seed=6)
SPECIES_SETTINGS = trainer.TrainSettings(epochs=15, batch_size=2, averaging_frequency=5, workers=4, seed=6)
# Networks reported in param_snapshots: 12 inputs -> 10 -> 6 -> 1 (203 parameters).
SNAPSHOT_SIZES = (12, 10, 6, 1)


def binary_spec() -> net.NetworkSpec:
    return net.NetworkSpec(BINARY_SIZES, "tanh_mae")


def species_spec(k: int) -> net.NetworkSpec:
    return net.NetworkSpec((len(S.MEASUREMENTS),) + HIDDEN + (k,), "softmax_xent")


# --- scoring with given weights --------------------------------------------------


def standardized_runs(spark: SparkSession, root: str) -> DataFrame:
    ex = R.labeled_examples(R.runs(spark, root))
    return R.standardized_examples(ex, R.fit_run_scaling(ex))


def score_runs(standardized: DataFrame, params) -> DataFrame:
    """``run_id, uploaded_at, part, output`` of a given binary network on standardized run records."""
    out = netexpr.tanh_output(F.col("features"), list(params), BINARY_SIZES)
    return standardized.select(R.KEY, "uploaded_at", "part", out.alias("output"))


def score_specimens(standardized: DataFrame, params, k: int) -> DataFrame:
    """``specimen_id, part, probs, prediction`` of a given k-class network on standardized specimens."""
    rows = standardized.select(S.KEY, "part", "features")
    scored = netexpr.network_output(rows, "features", list(params), species_spec(k).sizes, head="softmax", out="probs")
    return scored.select(S.KEY, "part", "probs", metrics.argmax_class(F.col("probs")).alias("prediction"))


def binary_confusion(scored: DataFrame) -> DataFrame:
    """All four (label, prediction) cells of network outputs; class 1 when ``output`` exceeds 0.5."""
    classes = scored.select("label", metrics.threshold_class(F.col("output")).alias("prediction"))
    return metrics.confusion_matrix(classes, F.col("label"), F.col("prediction"), 2)


def score_test_runs(spark: SparkSession, root: str, params) -> DataFrame:
    """Test-part records with their label and the output of a given binary network."""
    st = standardized_runs(spark, root).where(F.col("part") == "test")
    out = netexpr.tanh_output(F.col("features"), list(params), BINARY_SIZES)
    return st.select("label", out.alias("output"))


# --- training ---------------------------------------------------------------------------


def binary_shards(standardized: DataFrame, out: str, settings: trainer.TrainSettings = BINARY_SETTINGS) -> str:
    """The training table of the binary job, written below ``out``."""
    train = standardized.where(F.col("part") == "train")
    return trainer.prepare_shards(train, [R.KEY, "uploaded_at"], f"{out}/shards", settings)


def train_binary(
    spark: SparkSession,
    root: str,
    out: str,
    settings: trainer.TrainSettings = BINARY_SETTINGS,
    stop_after_epoch: int | None = None,
    shards_path: str | None = None,
):
    """Standardize with training statistics, shard, train; statistics and parameters are saved."""
    ex = R.labeled_examples(R.runs(spark, root))
    scaling = R.fit_run_scaling(ex)
    scaling.to_frame(spark).write.mode("overwrite").parquet(f"{out}/scaling")
    st = R.standardized_examples(ex, scaling)
    if shards_path is None:
        shards_path = binary_shards(st, out, settings)
    result = trainer.train(spark, shards_path, binary_spec(), settings, f"{out}/state", stop_after_epoch=stop_after_epoch)
    return result, st, scaling, shards_path


def save_parameters(spark: SparkSession, theta: np.ndarray, path: str) -> None:
    rows = [(i, float(v)) for i, v in enumerate(theta)]
    spark.createDataFrame(rows, "pos int, value double").coalesce(1).write.mode("overwrite").parquet(path)


def mlp_fit(spark: SparkSession, root: str, workspace: str | None = None, workers: int = BINARY_SETTINGS.workers) -> DataFrame:
    """Train the binary network; one row per epoch with the training MAE after it."""
    out = new_workspace(spark, "mlp_fit", workspace)
    settings = trainer.TrainSettings(**{**BINARY_SETTINGS.__dict__, "workers": workers})
    result, _, _, _ = train_binary(spark, root, out, settings)
    save_parameters(spark, result.theta, f"{out}/parameters")
    rows = [(int(e["epoch"]), float(e["measure"])) for e in result.epochs]
    return spark.createDataFrame(rows, "epoch int, train_mae double")


def report_binary(scored: DataFrame, count_name: str = "n_test") -> DataFrame:
    conf = metrics.confusion_matrix(scored, F.col("label"), F.col("prediction"), 2)
    return metrics.classification_report(conf, count_name=count_name)


def binary_mlp_workflow(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Standardize, train by parameter averaging, report on the test part."""
    return train_and_report(spark, root, new_workspace(spark, "binary_mlp_workflow", workspace))


def train_and_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The binary job in the folder ``out``, which then holds the network for :func:`score_with_saved`."""
    result, st, _, _ = train_binary(spark, root, out)
    save_parameters(spark, result.theta, f"{out}/parameters")
    spark.createDataFrame(
        [(int(e["epoch"]), e["train_loss"]) for e in result.epochs], "epoch int, train_loss double"
    ).coalesce(1).write.mode("overwrite").parquet(f"{out}/epoch_loss")
    test = st.where(F.col("part") == "test")
    output = netexpr.tanh_output(F.col("features"), result.theta.tolist(), BINARY_SIZES)
    scored = test.select("label", metrics.threshold_class(output).alias("prediction"))
    return report_binary(scored)


def score_with_saved(df: DataFrame, saved: str) -> DataFrame:
    """Test-run records scored by the network that a binary job left in the folder ``saved``.

    Only the saved parameters and training statistics are used, so a record's output does
    not depend on the others. The tag plays no role; records without ten usable features
    are left out. ``run_id, uploaded_at, output`` and ``prediction`` (1.0 above 0.5).
    """
    spark = df.sparkSession
    params = [r["value"] for r in spark.read.parquet(f"{saved}/parameters").orderBy("pos").collect()]
    scaling = standardize.load_scaling(spark.read.parquet(f"{saved}/scaling"))
    rows = df.select(R.KEY, "uploaded_at", *clean.clean_columns(df, scaling.names)).where(clean.all_good(scaling.names))
    vector = standardize.standardize(features.assemble(scaling.names), scaling)
    scored = rows.select(R.KEY, "uploaded_at", netexpr.tanh_output(vector, params, BINARY_SIZES).alias("output"))
    return scored.withColumn("prediction", metrics.threshold_class(F.col("output")))


def mlp_score_saved_network(spark: SparkSession, root: str, workspace: str | None = None, saved: str | None = None) -> DataFrame:
    """Scores all test runs with the network in ``saved``; without one, the binary job is run first to leave one."""
    if saved is None:
        saved = new_workspace(spark, "binary_mlp_workflow", workspace)
        train_and_report(spark, root, saved)
    return score_with_saved(R.runs(spark, root), saved)


def mlp_resume_after_stop(
    spark: SparkSession, root: str, workspace: str | None = None, stop_after: int = 7
) -> DataFrame:
    """Run A trains straight through; run B stops after ``stop_after`` epochs and resumes.

    Both start from the same shard table and run at the same time, since each keeps only
    one task busy; run B's restart reads only what run B saved. One row per parameter
    position with both final values.
    """
    out = new_workspace(spark, "mlp_resume_after_stop", workspace)
    shards = binary_shards(standardized_runs(spark, root), out)

    def uninterrupted() -> np.ndarray:
        return train_binary(spark, root, f"{out}/a", shards_path=shards)[0].theta

    def resumed() -> np.ndarray:
        train_binary(spark, root, f"{out}/b", stop_after_epoch=stop_after, shards_path=shards)
        return train_binary(spark, root, f"{out}/b", shards_path=shards)[0].theta

    a, b = at_once(spark, uninterrupted, resumed)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))]
    return spark.createDataFrame(rows, "pos int, uninterrupted double, resumed double")


def one_round(spark: SparkSession, root: str, theta, workspace: str | None = None) -> DataFrame:
    """One averaging round from ``theta``: per-shard local steps, then the weighted merge.

    The shard replicas are merged by the same Spark aggregation that merges
    reported replicas (:func:`faultline.operators.averaging.weighted_merge`).
    One row per position: ``value``, ``workers`` and ``rows``.
    """
    out = new_workspace(spark, "one_round", workspace)
    ship_package(spark)
    st = standardized_runs(spark, root)
    settings = BINARY_SETTINGS
    path = trainer.write_shards(st.where(F.col("part") == "train"), [R.KEY, "uploaded_at"], f"{out}/shards", settings)
    spec = binary_spec()
    theta = np.asarray(theta, dtype=float)
    fn = trainer.shard_function(theta, np.zeros_like(theta), spec, settings.batch_size)
    replicas = (
        spark.read.parquet(path)
        .where(F.col("round") == 0)
        .repartition(settings.workers, "shard")
        .sortWithinPartitions("shard", "rn")
        .select("shard", "rn", "features", "label")
        .mapInArrow(fn, trainer.ROUND_SCHEMA)
    )
    reports = replicas.select(F.lit(0).alias("round_no"), F.col("rows").alias("rows_seen"), "params")
    return averaging.weighted_merge(reports, ("round_no",)).select("pos", "value", "workers", "rows")


# --- species ---------------------------------------------------------------------------


def train_species(spark: SparkSession, root: str, out: str, settings: trainer.TrainSettings = SPECIES_SETTINGS):
    df = S.specimens(spark, root)
    dictionary = S.species_dictionary(df)
    dictionary.coalesce(1).write.mode("overwrite").parquet(f"{out}/species_dictionary")
    dictionary = spark.read.parquet(f"{out}/species_dictionary")
    names = S.species_names(dictionary)
    ex = S.measured_examples(df, dictionary)
    scaling = S.fit_specimen_scaling(ex)
    scaling.to_frame(spark).write.mode("overwrite").parquet(f"{out}/scaling")
    st = S.standardized(ex, scaling)
    path = trainer.prepare_shards(
        st.where(F.col("part") == "train"), [S.KEY], f"{out}/shards", settings, label_col="class"
    )
    spec = species_spec(len(names))
    result = trainer.train(spark, path, spec, settings, f"{out}/state")
    save_parameters(spark, result.theta, f"{out}/parameters")
    return result, st, names, spec


def mlp_fit_species(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Train the species network; one row per epoch with the mean cross-entropy after it."""
    out = new_workspace(spark, "mlp_fit_species", workspace)
    result, _, _, _ = train_species(spark, root, out)
    return spark.createDataFrame([(int(e["epoch"]), float(e["measure"])) for e in result.epochs], "epoch int, train_loss double")


def _species_report(spark: SparkSession, root: str, part: str, count_name: str, job: str, workspace: str | None) -> DataFrame:
    out = new_workspace(spark, job, workspace)
    result, st, names, spec = train_species(spark, root, out)
    rows = st.where(F.col("part") == part).select("features", "class")
    probs = netexpr.network_output(rows, "features", result.theta.tolist(), spec.sizes, head="softmax", out="probs")
    scored = probs.select(F.col("class").alias("label"), metrics.argmax_class(F.col("probs")).alias("prediction"))
    conf = metrics.confusion_matrix(scored, F.col("label"), F.col("prediction"), len(names))
    return metrics.classification_report(conf, names, count_name=count_name)


def multiclass_mlp_workflow(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Index species, standardize, train the softmax network, report on held-out specimens."""
    return _species_report(spark, root, "test", "n_test", "multiclass_mlp_workflow", workspace)


def species_report_on_train(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The species job evaluated on its own training specimens."""
    return _species_report(spark, root, "train", "n_rows", "species_report_on_train", workspace)


# --- worker reports ---------------------------------------------------------------------------


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "param_snapshots")


def average_parameters(spark: SparkSession, root: str) -> DataFrame:
    """The merged network of every training job and round, one row per position."""
    return averaging.average_parameters(snapshots(spark, root))


def round_loss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Progress per job and round: workers, rows, weighted mean loss, late reports."""
    return averaging.round_summary(snapshots(spark, root))


def final_networks(reports: DataFrame) -> DataFrame:
    """Per train_id: the merged parameter array of its last round, positions in order."""
    first = averaging.first_reports(reports)
    last = first.groupBy("train_id").agg(F.max("round_no").alias("round_no"))
    merged = averaging.weighted_merge(first.join(last, ["train_id", "round_no"], "left_semi"))
    return merged.groupBy("train_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda s: s["value"]).alias("params")
    )
