"""Category dictionary, standardization and classification measures on small exact cases."""

import math

from pyspark.sql import functions as F

from faultline.operators import index, metrics, standardize


def test_frequency_dictionary_ties_in_code_point_order(spark):
    values = ["c", "c", "b", "b", "a", "a", "z", "z", "z", None, "A", "a "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    d = {r.value: (r.idx, r.rows) for r in index.fit_categories(df, "v").collect()}
    assert d["z"] == (0, 3)
    assert [d[k][0] for k in ("a", "b", "c")] == [1, 2, 3]
    assert d["A"][0] < d["a "][0]
    assert None not in d
    applied = index.apply_categories(df, "v", index.fit_categories(df, "v"), "idx").collect()
    assert all(r.idx is None for r in applied if r.v is None)


def test_standardize_fixture(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "x array<double>")
    s = standardize.fit_scaling(df, "x", ["a", "b"])
    assert math.isclose(s.mean[0], 2.0) and math.isclose(s.std[0], 0.816496580927726)
    assert s.std[1] == 0.0 and s.n == 3
    out = [r.z for r in df.select(standardize.standardize(F.col("x"), s).alias("z")).collect()]
    assert [round(v[0], 6) for v in out] == [-1.224745, 0.0, 1.224745]
    assert all(v[1] == 0.0 for v in out)
    sample = standardize.fit_scaling(df, "x", ["a", "b"], ddof=1)
    assert math.isclose(sample.std[0], 1.0)


def test_report_fixture(spark):
    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    conf = metrics.confusion_matrix(df, F.col("label"), F.col("prediction"), 3)
    cells = {(r.label, r.prediction): r.rows for r in conf.collect()}
    assert len(cells) == 9 and sum(cells.values()) == 6 and cells[(2.0, 2.0)] == 0
    rep = {r["class"]: r for r in metrics.classification_report(conf, count_name="n_test").collect()}
    assert (rep["0"].tp, rep["0"].fp, rep["0"].fn) == (2, 0, 1)
    assert math.isclose(rep["0"].recall, 2 / 3) and math.isclose(rep["0"].f1, 0.8)
    assert (rep["1"].tp, rep["1"].fp, rep["1"].fn) == (2, 2, 0) and math.isclose(rep["1"].precision, 0.5)
    assert rep["2"].precision is None and rep["2"].recall == 0.0 and rep["2"].f1 == 0.0
    m = rep["macro"]
    assert m.tp is None and math.isclose(m.precision, 0.75)
    assert math.isclose(m.recall, 0.555556, rel_tol=1e-5) and math.isclose(m.f1, 0.488889, rel_tol=1e-5)
    assert all(math.isclose(r.accuracy, 4 / 6) and r.n_test == 6 for r in rep.values())


def test_rmse_matches_mllib(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.rmse(df, F.col("prediction"), F.col("label")).collect()[0].rmse
    theirs = RegressionEvaluator(metricName="rmse").evaluate(df)
    assert math.isclose(ours, theirs) and math.isclose(ours, 0.57735, rel_tol=1e-5)


def test_argmax_lowest_index_on_tie(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([2.0, 2.0, 2.0],), ([0.0, -1.0, 5.0],)], "s array<double>")
    assert [r.p for r in df.select(metrics.argmax_class(F.col("s")).alias("p")).collect()] == [1.0, 0.0, 2.0]
