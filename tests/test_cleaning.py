"""Cleaning of a dirty CSV: fill string NULLs, replace 'Null', cast everything to double."""

import math
import os

from pyspark.sql import functions as F

from faultline.functions.numbers import parse_double
from faultline.operators import clean
from faultline.sources.csv_files import csv_scan

# Made-up rows for the test: a pass/fail tag and three awkward columns.
DIRTY_CSV = """"Test_Tag (0-OK, 1-Fail)",s_num,s_dirty,s.dot
0,1.5,2.5,1
1,,Null,2
0,3.0,,3
1,4.5,null,4
0,6.0,abc,5
"""


def test_dirty_csv_fill_replace_cast(spark, scratch):
    path = os.path.join(scratch, "dirty.csv")
    with open(path, "w") as f:
        f.write(DIRTY_CSV)
    df = csv_scan(spark, path)
    assert [t for _, t in df.dtypes] == ["int", "double", "string", "int"]
    out = clean.cast_all_double(clean.replace_tokens(clean.fill_null_strings(df)))
    assert out.columns == ["Test_Tag (0-OK, 1-Fail)", "s_num", "s_dirty", "s.dot"]
    rows = [tuple(r) for r in out.orderBy(clean.quoted("s.dot")).collect()]
    assert rows == [
        (0.0, 1.5, 2.5, 1.0),
        (1.0, None, 0.0, 2.0),
        (0.0, 3.0, 0.0, 3.0),
        (1.0, 4.5, None, 4.0),
        (0.0, 6.0, None, 5.0),
    ]


def test_declared_schema_skips_inference(spark, scratch):
    path = os.path.join(scratch, "dirty.csv")
    with open(path, "w") as f:
        f.write(DIRTY_CSV)
    schema = "tag int, s_num double, s_dirty string, s_dot int"
    df = csv_scan(spark, path, schema)
    assert df.dtypes == [("tag", "int"), ("s_num", "double"), ("s_dirty", "string"), ("s_dot", "int")]
    assert df.count() == 5


def test_number_text_rules(spark):
    cases = [
        ("412.37", 412.37), ("415", 415.0), (" 415 ", 415.0), ("4.1237E+02", 412.37), ("-0.5", -0.5),
        (".5", 0.5), ("+7", 7.0), ("", None), ("Null", None), ("null", None), ("ERR", None),
        ("3.2.1", None), ("1d", None), ("NaN", None), ("Infinity", None), ("1_000", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want double")
    got = df.select("want", parse_double(F.col("t")).alias("got")).collect()
    for r in got:
        assert (r.got is None and r.want is None) or math.isclose(r.got, r.want), r


def test_fill_and_replace_only_touch_string_columns(spark):
    df = spark.createDataFrame(
        [(None, None, float("nan")), ("Null", 1, None), (" Null", 2, 1.0)], "s string, i int, d double"
    )
    filled = clean.fill_null_strings(df).collect()
    assert filled[0].s == "0" and filled[0].i is None and math.isnan(filled[0].d)
    replaced = clean.replace_tokens(df).collect()
    assert [r.s for r in replaced] == [None, "0", " Null"]


def test_invalid_counts_one_pass(spark):
    df = spark.createDataFrame([(1.0, float("nan")), (None, 2.0), (3.0, None)], "a double, b double")
    rows = {r.column_name: r for r in clean.invalid_counts(df, ["a", "b"]).collect()}
    assert (rows["a"].null_rows, rows["a"].nan_rows, rows["a"].rows) == (1, 0, 3)
    assert (rows["b"].null_rows, rows["b"].nan_rows, rows["b"].position) == (1, 1, 1)
