"""Laws of the jobs that look behind labels and scores: reasons, segments, context, history, doubtful labels."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from faultline.operators import forest
from faultline.plans import forest_insight, forests, history, specimens
from faultline.plans import runs as R


def test_credits_add_up_to_the_score(spark, sf0001, scratch):
    rows = forest_insight.forest_score_reasons(spark, sf0001, scratch).collect()
    assert len(rows) == forests.scorable_runs(R.runs(spark, sf0001)).count()
    assert len({r["base"] for r in rows}) == 1 and len({r["main_feature"] for r in rows}) > 2
    for r in rows:
        assert r["base"] + sum(r["credits"]) == pytest.approx(r["score"], abs=1e-9)
        largest = max(r["credits"])
        assert r["main_feature"] == (R.RUN_FEATURES[r["credits"].index(largest)] if largest > 0 else None)


def test_credits_of_a_single_split(spark, scratch):
    """Made up for the test: only b decides, a never varies."""
    rows = spark.range(100).select(F.array(F.lit(1.0), (F.col("id") % 4).cast("double")).alias("features"), (F.col("id") % 4 == 3).cast("double").alias("label"))
    path = forest.save_model(forest.fit_forest(rows, settings=forests.CELL_SETTINGS), f"{scratch}/model")
    found = {(r["label"], r["base"], tuple(r["credits"]), r["main_feature"]) for r in forest_insight.score_reasons(rows, path, ("a", "b")).collect()}
    assert found == {(0.0, 0.25, (0.0, -0.25), None), (1.0, 0.25, (0.0, 0.75), "b")}


def test_segments_add_up(spark):
    """Made up for the test: five scored runs, one at a station that is not listed and one without a product."""
    runs = [(1, "p", 1.0, 0.5), (1, "P", 0.0, 0.25), (2, None, 1.0, 1.0), (3, "p", 0.0, 0.75), (1, "p", 0.0, 0.0)]
    stations = spark.createDataFrame([(1, "north", "leak"), (2, "south", "leak")], "station_id long, site string, kind string")
    scored = spark.createDataFrame(runs, "station_id long, product_code string, label double, prediction double")
    found = {(r["dimension"], r["value"]): r for r in forest_insight.segment_errors(scored, stations).collect()}
    members = {("all", "all"): runs, ("station", "1"): [r for r in runs if r[0] == 1], ("site", None): [runs[3]], ("kind", None): [runs[3]]}
    members |= {("kind", "leak"): [r for r in runs if r[0] < 3], ("product", "p"): [r for r in runs if r[1] == "p"], ("product", None): [runs[2]]}
    assert len(found) == 1 + 3 + 3 + 2 + 3
    for segment, own in members.items():
        r = found[segment]
        assert (r["n_test"], r["fails"]) == (len(own), sum(x[2] for x in own))
        assert r["mean_score"] == pytest.approx(sum(x[3] for x in own) / len(own))
        assert r["rmse"] == pytest.approx((sum((x[3] - x[2]) ** 2 for x in own) / len(own)) ** 0.5)


def test_segments_hold_all_test_runs(spark, sf0001, scratch):
    rows = forest_insight.forest_error_by_segment(spark, sf0001, scratch).collect()
    (everything,) = [r for r in rows if r["dimension"] == "all"]
    assert everything["n_test"] == R.test_examples(spark, sf0001).count()
    for dimension in ("station", "site", "kind", "product"):
        assert sum(r["n_test"] for r in rows if r["dimension"] == dimension) == everything["n_test"]


def test_context_helps_where_it_decides(spark, sf0001, scratch):
    before = {r["feature_set"]: r for r in forest_insight.context_forest_workflow(spark, sf0001, f"{scratch}/a").collect()}
    parts = {r["part"]: r["rows"] for r in R.split_row_counts(spark, sf0001).collect()}
    assert all((r["n_train"], r["n_test"]) == (parts["train"], parts["test"]) for r in before.values())
    # Made up for the test: runs fail exactly at the stations of one kind, and one firmware is new in the test part.
    stations = spark.read.parquet(f"{sf0001}/stations.parquet")
    kinds = stations.select("station_id", F.when(F.col("kind") == "leak", "1").otherwise("0").alias("tag"))
    runs = R.runs(spark, sf0001).join(kinds, "station_id").withColumn("test_tag", F.col("tag")).drop("tag")
    new = (R.split.part_of(R.run_draw(F.col("run_id"))) == "test") & (F.col("run_id") % 9 == 0)
    runs.withColumn("firmware", F.when(new, "new").otherwise(F.col("firmware"))).write.parquet(f"{scratch}/test_runs.parquet")
    stations.write.parquet(f"{scratch}/stations.parquet")
    after = {r["feature_set"]: r for r in forest_insight.context_forest_workflow(spark, scratch, f"{scratch}/b").collect()}
    assert after["context"]["rmse"] <= 0.5 * after["measurements"]["rmse"]
    assert after["context"]["n_test"] == after["measurements"]["n_test"]


def test_history_equals_a_plain_count(spark):
    """Made up for the test: few runs, stations and hours, with many corrections, ties, repeats and missing tags."""
    rng, begin = random.Random(5), datetime(2026, 3, 27)
    rows = {}
    for _ in range(700):
        tested = begin + timedelta(hours=rng.randrange(300))
        uploaded = tested + timedelta(hours=rng.choice([-5, 0, 1, 9, 200]))
        run = rng.randrange(250)
        rows[run, uploaded] = (run, uploaded, rng.choice([1, 1, 2]), rng.choice(["0", "1", "Null", None]), tested)
    rows = list(rows.values())
    df = spark.createDataFrame(rows + rows[:50], "run_id long, uploaded_at timestamp, station_id long, test_tag string, tested_at timestamp")
    found = {(r["run_id"], r["uploaded_at"]): (r["known_runs"], r["known_fails"], r["fail_share"]) for r in history.known_failures(df).collect()}
    assert len(found) == len(rows) == history.known_failures(df).count()
    for run, uploaded, station, _, at in rows:
        known = {}
        for other in sorted(rows, key=lambda r: r[1]):
            if other[0] != run and other[1] < at:
                known[other[0]] = other
        tags = [o[3] for o in known.values() if o[2] == station and o[3] in ("0", "1") and at - timedelta(days=7) <= o[4] < at]
        fails = tags.count("1")
        assert found[run, uploaded] == (len(tags), fails, fails / len(tags) if tags else None)


def test_history_of_records_with_missing_values(spark):
    """Made up for the test: records without a test time or a station get no row, one without an upload time counts from its test on."""
    noon = datetime(2026, 3, 27, 12)
    rows = [(1, -2, 1, "1", None), (2, -1, None, "1", -2), (3, 0, 1, "0", -1), (4, None, 1, "1", 0), (5, 2, 1, None, 1), (6, 3, 1, "0", 2)]
    rows = [(run, *(None if h is None else noon + timedelta(hours=h) for h in (uploaded, tested)), station, tag) for run, uploaded, station, tag, tested in rows]
    df = spark.createDataFrame(rows, "run_id long, uploaded_at timestamp, tested_at timestamp, station_id long, test_tag string")
    found = {r["run_id"]: (r["known_runs"], r["known_fails"], r["fail_share"]) for r in history.known_failures(df).collect()}
    assert found == {3: (0, 0, None), 4: (0, 0, None), 5: (2, 1, 0.5), 6: (2, 1, 0.5)}


def test_history_sorts_and_moves_its_steps_once(spark, sf0001):
    """What earlier hours left arrives with the steps of an hour, not by a join after them."""
    plan = history.known_failures(R.runs(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    # For each of the two uses of the records one sort by run, which also serves their corrections.
    assert len(re.findall(r"Sort \[run_id#\d+L ASC NULLS FIRST, uploaded_at#\d+ ASC NULLS FIRST\]", plan)) == 2
    assert len(re.findall(r"Sort \[run_id", plan)) == 3


def test_history_of_more_records_takes_more_tasks(spark, sf0001):
    df = R.runs(spark, sf0001)
    tasks = df.count() // 100
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = history.known_failures(df, rows_per_task=100)
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(rf"RepartitionByExpression \[(.*)\], {tasks}$", plan, re.MULTILINE)
    assert {re.sub(r"#\d+L?", "", key) for key in keys} == {"run_id", "station_id, hour"}
    assert sorted(spread.collect()) == sorted(history.known_failures(df).collect())


def test_wrong_species_are_found(spark, sf001):
    rows = specimens.specimens(spark, sf001).persist()
    usable = rows.where(specimens.clean.all_good(specimens.MEASUREMENTS))
    names = sorted(r[0] for r in rows.select("species").distinct().collect())
    first = specimens.doubtful_labels(rows).collect()
    assert len(first) <= 0.1 * usable.count()
    assert all(r["suggested"] in names and r["suggested"] != r["species"] and 0 < r["confidence"] <= 1 for r in first)
    # Made up for the test: one specimen in a hundred is recorded under the next species.
    following = F.create_map(*(F.lit(x) for pair in zip(names, names[1:] + names[:1]) for x in pair))
    chosen = F.pmod(F.xxhash64(F.lit(3), "specimen_id"), F.lit(100)) == 0
    wrong = {r[0] for r in usable.where(chosen).select("specimen_id").collect()}
    found = {r["specimen_id"] for r in specimens.doubtful_labels(rows.withColumn("species", F.when(chosen, following[F.col("species")]).otherwise(F.col("species")))).collect()}
    assert len(wrong & found) >= 0.85 * len(wrong)


def test_few_specimens(spark):
    """Made up for the test: no rows, one row, and equal rows under two names."""
    schema = "specimen_id long, species string, sepal_length double, sepal_width double, petal_length double, petal_width double"
    rows = [(i, "ab"[i % 2], 1.0, 1.0, 1.0, None if i == 9 else 1.0) for i in range(12)]
    for n in (0, 1, 12):
        found = specimens.doubtful_labels(spark.createDataFrame(rows[:n], schema)).collect()
        assert len(found) < max(n, 1) and all(r["suggested"] != r["species"] for r in found)


def test_rows_stay_in_place_when_shares_are_added(spark):
    rows = spark.createDataFrame([("a", "train", 1.0), ("a", "train", 0.0), (None, "train", 1.0), ("b", "test", 0.0)], "c string, part string, label double")
    # As with a table too large to be broadcast by its size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = forest_insight.with_fail_share(rows, "c", 0.5)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        shares = sorted(r.c for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert shares == sorted([11 / 22, 11 / 22, 11 / 21, 0.5])
