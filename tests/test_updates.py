"""Tables that deliveries update: repeated, late and retried rows change nothing they should not."""

from pyspark.sql import functions as F

from faultline.plans import current_runs, dumps, forests
from faultline.plans import runs as R
from faultline.streaming import score_runs
from faultline.streaming.common import folder_stream, read_batches, run_to_end
from tests.compare import assert_same_rows


def test_current_runs_do_not_depend_on_deliveries(spark, sf0001, scratch):
    source = R.runs(spark, sf0001).persist()
    want = current_runs.current_run_table(spark, sf0001, scratch).collect()
    # Made up for the test: the rows arrive in three deliveries by a hash, some of them twice.
    slot = F.xxhash64("run_id", "uploaded_at") % 3
    for wanted in ((0, 1), (1, 0), (2, -1, -2), (0, -2)):
        records = current_runs.add_delivery(source.where(slot.isin(*wanted)), f"{scratch}/records")
    assert_same_rows(current_runs.current_runs(records).collect(), want)
    assert records.count() == source.select("run_id", "uploaded_at").distinct().count()


def test_streamed_scores_have_one_row_per_record(spark, sf0001, scratch):
    source = R.runs(spark, sf0001)
    _, model = forests.fit_run_forest(spark, sf0001, scratch)
    # Made up for the test: three deliveries, the last of them much older records and repeats.
    for part in (source.where("day_no > 50"), source.where("day_no > 80"), source.where("day_no < 60")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = folder_stream(spark, f"{scratch}/in", source.schema)
        run_to_end(score_runs.start(stream, model, f"{scratch}/out", f"{scratch}/checkpoint"))
    found = read_batches(spark, f"{scratch}/out", score_runs.SCORE_SCHEMA)
    want = forests.forest.score(forests.forest.load_forest(model), forests.scorable_runs(source), out_col="score")
    assert sorted(found.collect()) == sorted(want.select(*found.columns).collect())


def test_dumps_with_an_empty_label(spark, scratch):
    rows = [(1, 1, "[1.0,2.0]", "[]"), (2, 1, "[3.0]", "[1.0]"), (3, 1, "[4.0]", None)]
    spark.createDataFrame(rows, "dump_id long, run_ref long, features_text string, label_text string").write.parquet(f"{scratch}/vector_dumps.parquet")
    found = dumps.vector_dump_examples(spark, scratch).collect()
    assert sorted((r["dump_id"], r["pos"], r["label"]) for r in found if r["label"]) == [(2, 0, 1.0)] and len(found) == 4
