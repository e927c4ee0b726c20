"""Recent failures of a station, as they were known when a test began.

A record is known from its upload until a correction of the same run arrives, and it
matters for a week after its test. So it adds to its station's counts from one instant to
another, and the counts at any instant are running sums of these steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.plans import runs as R
from faultline.session import spread

MICROS_PER_HOUR = 3_600_000_000
#: How long after its test a record matters.
PERIOD = 7 * 24 * MICROS_PER_HOUR
#: About so many records are sorted in one task, so that more records take more tasks, not more memory.
ROWS_PER_TASK = 500_000
#: The steps of one instant, in their order: what earlier hours left, questions, changes. So only what was known earlier counts.
START, QUESTION, CHANGE = range(3)


def known_failures(df: DataFrame, period: int = PERIOD, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``(run_id, uploaded_at, known_runs, known_fails, fail_share)`` for every distinct record.

    Counts the other runs of the record's station that were tested within ``period``
    microseconds before its test, by the tag known at that time; missing tags don't count.
    Only the hours of a station are summed in a row, and each hour's steps by themselves, so
    a busy station is spread over many tasks.
    """
    arrived, none = F.unix_micros("uploaded_at"), F.lit(0).cast("long")
    records = df.select(R.KEY, "uploaded_at", "station_id", "test_tag", F.unix_micros("tested_at").alias("began"))
    # Partitioned and sorted by run once, for the repeats, the corrections and the run's own share below.
    tasks = df.count() // rows_per_task
    records = spread(records, tasks, R.KEY).dropDuplicates([R.KEY, "uploaded_at"])
    corrected = F.lead(arrived).over(Window.partitionBy(R.KEY).orderBy("uploaded_at"))
    records = records.withColumns({"since": F.greatest("began", arrived), "until": F.least(F.col("began") + period, corrected)})

    def step(kind: int, at: str, runs, fails):
        return F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), runs.alias("runs"), fails.alias("fails"))

    fail = (F.col("test_tag") == "1").cast("long")
    question = step(QUESTION, "began", none, none)
    counted = F.col("test_tag").isin(*R.GOOD_TAGS) & (F.col("since") < F.col("until"))
    steps = F.when(counted, F.array(question, step(CHANGE, "since", none + 1, fail), step(CHANGE, "until", none - 1, -fail)))
    steps = records.select(R.KEY, "uploaded_at", "station_id", F.inline(F.coalesce(steps, F.array(question))))
    steps = steps.where("station_id IS NOT NULL AND at IS NOT NULL").withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))

    earlier = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("station_id", "hour").agg(F.sum("runs").alias("runs"), F.sum("fails").alias("fails"))
    start = {"at": F.col("hour") * MICROS_PER_HOUR, "kind": F.lit(START)}
    starts = hours.withColumns(start | {n: F.coalesce(F.sum(n).over(earlier), none) for n in ("runs", "fails")})

    def so_far(*group: str):
        return Window.partitionBy(*group).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)

    # Only questions need to know their record, and what to leave out as the run's own.
    asks, own, inside = F.col("kind") == QUESTION, so_far(R.KEY, "station_id"), so_far("station_id", "hour")
    steps = steps.withColumns({n: F.when(asks, -F.sum(n).over(own)).otherwise(F.col(n)) for n in ("runs", "fails")})
    steps = steps.withColumns({n: F.when(asks, F.col(n)) for n in (R.KEY, "uploaded_at")})
    steps = spread(steps.unionByName(starts, allowMissingColumns=True), tasks, "station_id", "hour")
    known = {f"known_{n}": F.sum(F.when(~asks, F.col(n))).over(inside) + F.col(n) for n in ("runs", "fails")}
    answers = steps.withColumns(known).where(asks).select(R.KEY, "uploaded_at", *known)
    return answers.withColumn("fail_share", F.try_divide("known_fails", "known_runs"))


def run_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Every test record with its station's failures of the week before, free of later knowledge."""
    return known_failures(R.runs(spark, root))
