"""Laws of the jobs that train models, on whole tables and on small made-up ones."""

import math
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from faultline.operators import forest, metrics
from faultline.plans import files, forests, networks
from faultline.plans import runs as R


def beats_the_mean(examples, predictions):
    """Whether the test RMSE is at most 0.9 times that of the training mean."""
    baseline = R.constant_baseline(examples).first()
    found = metrics.rmse(predictions, F.col("prediction"), F.col("label")).first()
    return found["rows"] == baseline["test_rows"] and found["rmse"] <= 0.9 * baseline["rmse"]


@pytest.fixture(scope="module")
def examples(spark, sf001):
    return R.labeled_examples(R.runs(spark, sf001)).persist()


def test_forest_jobs_agree(spark, sf001, examples, scratch):
    """Counts, error bound, and equal scores from the saved forest and the saved pipeline."""
    (row,) = forests.forest_workflow(spark, sf001, scratch).collect()
    parts = {r["part"]: r["rows"] for r in R.split_row_counts(spark, sf001).collect()}
    assert (row["n_train"], row["n_test"]) == (parts["train"], parts["test"])
    predicted = forests.forest_predict(spark, sf001, scratch).persist()
    assert beats_the_mean(examples, predicted)
    assert row["rmse"] == pytest.approx(metrics.rmse(predicted, F.col("prediction"), F.col("label")).first()["rmse"], rel=0.02)
    staged = forests.staged_model_fit(spark, sf001, scratch)
    assert staged.count() == predicted.count() and beats_the_mean(examples, staged)
    first = forests.preview(predicted).collect()
    assert [r["run_id"] for r in first] == sorted(r["run_id"] for r in predicted.select("run_id").collect())[:5]


def test_every_tree_is_described(spark, sf0001, scratch):
    trees = forests.forest_fit(spark, sf0001, scratch).collect()
    assert [t["tree"] for t in trees] == list(range(20))
    assert all(t["depth"] <= 5 and t["nodes"] % 2 == 1 and t["weight"] == 1.0 for t in trees)


def test_scores_replace_earlier_ones(spark, sf0001, scratch):
    table = f"{scratch}/table"
    first = forests.forest_score_runs(spark, sf0001, scratch, table).count()
    stored = spark.read.parquet(table)
    assert stored.count() == first == stored.select(*forests.SCORE_KEY).distinct().count()
    # Made up for the test: an old score of a known record and one of a record that is not scored again.
    old = stored.limit(1).withColumn("score", F.lit(7.0))
    other = old.withColumn("run_id", F.lit(-1).cast("long"))
    old.unionByName(other).write.partitionBy("uploaded_week").parquet(f"{scratch}/old")
    again = forests.forest_score_runs(spark, sf0001, scratch, f"{scratch}/old")
    merged = spark.read.parquet(f"{scratch}/old")
    assert merged.count() == again.count() + 1
    assert [r["run_id"] for r in merged.where("score = 7").collect()] == [-1]


def test_unusable_records(spark, sf0001, scratch):
    rows = {r["on_invalid"]: r for r in forests.forest_invalid_policy(spark, sf0001, scratch).collect()}
    everything = R.runs(spark, sf0001).count()
    assert not rows["error"]["trained"] and rows["error"]["n_train"] is None
    for choice, dropped in (("skip", ("bad_labels", "bad_features")), ("zero", ("bad_labels",))):
        row = rows[choice]
        assert row["n_train"] + row["n_test"] == everything - sum(row[d] for d in dropped)
    usable = R.runs(spark, sf0001).join(R.usable_rows(R.runs(spark, sf0001)), ["run_id", "uploaded_at"], "left_semi")
    assert forests.forest_job(usable, f"{scratch}/usable").first()["n_train"] == rows["skip"]["n_train"]


def test_tasks_of_a_fit_get_equal_shares(spark):
    # Made-up rows that all lie in one partition, most of them alike.
    rows = spark.range(0, 400000, 1, 1).selectExpr("array(double(id div 350000)) AS features", "id % 2 AS label")
    sizes = [r["count"] for r in forest.learnable(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= 1


def test_cutoff_counts(spark):
    scores = [("a", 0.05, 0.0), ("a", 0.1, 1.0), ("a", 0.95, 1.0), ("a", 0.55, 0.0), ("b", -1.0, 0.0)]
    found = metrics.cutoff_counts(spark.createDataFrame(scores, "model string, score double, label double"), "model", (10, 50, 90))
    for r in found.collect():
        mine = [(s, y) for m, s, y in scores if m == r["model"]]
        flagged = [y for s, y in mine if s > r["cutoff_pct"] / 100]
        fails = sum(y for _, y in mine)
        assert (r["n_test"], r["fails"], r["tp"], r["fp"]) == (len(mine), fails, sum(flagged), len(flagged) - sum(flagged))
        assert r["precision"] == (sum(flagged) / len(flagged) if flagged else None)
        assert r["recall"] == (sum(flagged) / fails if fails else None)


def test_models_learn_from_any_columns(spark, scratch):
    """Made up for the test: two files with other names, types and numbers of columns."""
    colours = spark.range(1500).selectExpr("if(id % 3 = 0, 'red', 'blue') AS `what, exactly`", "id % 3 + rand(1) / 2 AS `a.b`", "rand(2) AS `c d`")
    sizes = spark.range(1500).selectExpr("2 * (id % 9) + rand(1) AS size", "id % 9 AS steps", "string(id % 4) AS other", "'Null' AS none")
    found = files.learn_from_file(spark, files.write_csv(colours, f"{scratch}/colours.csv"), "network", f"{scratch}/colours")
    assert (found.label_name, found.n_features, found.n_rows) == ("what, exactly", 2, 1500)
    assert found.error <= 0.2 * found.baseline and abs(found.n_test - 450) < 4 * math.sqrt(0.21 * 1500)
    assert [r["name"] for r in spark.read.parquet(f"{scratch}/colours/scaling").orderBy("pos").collect()] == ["a.b", "c d"]
    found = files.learn_from_file(spark, files.write_csv(sizes, f"{scratch}/sizes.csv"), "forest", f"{scratch}/sizes")
    assert (found.label_name, found.n_features, found.n_rows) == ("size", 3, 1500) and found.error <= 0.9 * found.baseline
    assert forest.load_forest(f"{scratch}/sizes/model").numFeatures == 3
    # A table may name its label and features itself.
    found = files.learn_from_table(sizes, "size", ["steps"], "forest", f"{scratch}/table")
    assert (found.n_features, found.n_rows) == (1, 1500) and found.error <= 0.5 * found.baseline


def test_a_saved_network_repeats_its_report(spark, sf0001, scratch):
    report = {r["class"]: r for r in networks.train_and_report(spark, sf0001, f"{scratch}/saved").collect()}
    scored = networks.mlp_score_saved_network(spark, sf0001, saved=f"{scratch}/saved")
    assert scored.count() == R.runs(spark, sf0001).select(*R.clean.clean_columns(R.runs(spark, sf0001), R.RUN_FEATURES)).where(
        R.clean.all_good(R.RUN_FEATURES)
    ).count()
    test = R.test_examples(spark, sf0001).select("run_id", "uploaded_at", "label")
    rows = test.join(scored.dropDuplicates(["run_id", "uploaded_at"]), ["run_id", "uploaded_at"]).groupBy("label", "prediction").count()
    cells = {(r["label"], r["prediction"]): r["count"] for r in rows.collect()}
    found = report["1"]
    assert (cells.get((1.0, 1.0), 0), cells.get((0.0, 1.0), 0), cells.get((1.0, 0.0), 0)) == (found["tp"], found["fp"], found["fn"])
