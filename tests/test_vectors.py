"""Vector text: parsing dense and sparse forms, shortest-digit rendering, round trips."""

import random
import struct

from pyspark.sql import functions as F

from faultline.functions import vectors as V


def test_format_double_layout():
    assert V.format_double(412.37) == "412.37"
    assert V.format_double(1.0) == "1.0"
    assert V.format_double(-0.0196) == "-0.0196"
    assert V.format_double(2.5e-4) == "2.5E-4"
    assert V.format_double(1e7) == "1.0E7"
    assert V.format_double(2e23) == "2.0E23"
    assert V.format_double(0.001) == "0.001"
    assert V.format_double(9999999.0) == "9999999.0"
    assert V.format_double(-893000.0) == "-893000.0"
    assert V.format_double(1.3453e-4) == "1.3453E-4"
    assert V.format_double(0.0) == "0.0"
    assert V.format_double(-0.0) == "-0.0"
    assert V.format_double(100.0) == "100.0"


def test_parse_fixture_texts(spark):
    texts = [
        (1, "[[1.0,2.5E-4]]"),
        (2, "(4,[3],[1.0])"),
        (3, "(4,[],[])"),
        (4, "[null]"),
        (5, None),
        (6, "[1.0,,2.0]"),
        (7, "(3,[0,2],[-1.5,2.0E3])"),
        (8, "(0,[],[])"),
    ]
    df = spark.createDataFrame(texts, "id int, t string")
    got = {r.id: r.v for r in df.select("id", V.parse_vector(F.col("t")).alias("v")).collect()}
    assert got[1] == [1.0, 0.00025]
    assert got[2] == [0.0, 0.0, 0.0, 1.0]
    assert got[3] == [0.0, 0.0, 0.0, 0.0]
    assert got[4] == [None]
    assert got[5] is None
    assert got[6] == [1.0, None, 2.0]
    assert got[7] == [-1.5, 0.0, 2000.0]
    assert got[8] == []


def test_kinds(spark):
    texts = ["[1.0,2.0]", "(12,[5,6],[1.26,1.975])", "(12,[],[])", None, "[null]", "[1.0,,2.0]", "junk", "[]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kinds = [r.k for r in df.select(V.vector_kind(F.col("t")).alias("k")).collect()]
    assert kinds == ["dense", "sparse", "sparse", "missing", "malformed", "malformed", "malformed", "malformed"]


def test_render_then_parse_round_trips(spark):
    rng = random.Random(6)
    values = []
    for _ in range(300):
        bits = rng.getrandbits(64)
        x = struct.unpack("<d", struct.pack("<Q", bits))[0]
        if x == x and abs(x) != float("inf"):
            values.append(x)
    values += [0.1, 1e-3, 9.999e-4, 1e7, 9999999.999, 2e23, 5e-324, -0.0, 412.37]
    rows = [(i, values[i : i + 10]) for i in range(0, len(values), 10)]
    df = spark.createDataFrame(rows, "i int, v array<double>")
    out = df.select("i", "v", V.render_vector(F.col("v")).alias("t")).select(
        "i", "v", "t", V.parse_vector(F.col("t")).alias("back")
    )
    for r in out.collect():
        assert r.back == r.v, r.t
        assert r.t == "[" + ",".join(V.format_double(x) for x in r.v) + "]"


def test_short_numbers_have_the_shortest_digits(spark):
    """Made up for the test: numbers of 1 to 17 digits and every size, with missing values between them."""
    rng = random.Random(7)
    values = [float(f"{rng.choice(['', '-'])}{rng.randrange(10**rng.randint(1, 17))}e{rng.randint(-30, 12)}") for _ in range(6000)]
    values += [float(f"{m}e{e}") for m in range(1, 10) for e in range(-320, 308, 3)]
    values += [float("nan"), float("inf"), float("-inf"), 0.0, -0.0]
    rows = [(i, [values[i], None]) for i in range(len(values))] + [(-1, None), (-2, [])]
    out = spark.createDataFrame(rows, "i int, v array<double>").select("i", V.render_vector(F.col("v")).alias("t"))
    got = {r.i: r.t for r in out.collect()}
    assert (got[-1], got[-2]) == (None, "[]")
    assert [got[i] for i in range(len(values))] == [f"[{V.format_double(x)},null]" for x in values]


def test_only_long_numbers_are_sent_to_python(spark, monkeypatch):
    """The other rows send an empty text and never NULL, which makes every further row of a batch slower."""
    sent = []
    monkeypatch.setattr(V, "_shortest_texts", lambda texts: sent.append(texts) or texts)
    vectors = [[412.37, None], [0.1 + 0.2, None], None, [], [5e-324, -2.5e-4], [float("nan"), -123456789012345.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i int, v array<double>").coalesce(1)
    V.render_vector(F.col("v"))
    assert [r[0] for r in df.select(*sent).collect()] == ["", "[0.30000000000000004,null]", "", "", "[4.9E-324,-2.5E-4]", "[NaN,-1.23456789012345E14]"]
