"""Bucketed ordered scans and day-split windows against plain whole-group windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridrev.operators.ordered import ordered_scan, with_day_context


def _frame(spark, n=400, groups=3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = f"g{rnd.randrange(groups)}"
        t = rnd.randrange(0, 10 * 86_400) * 1_000_000
        rows.append((g, i, t, rnd.choice([0, 1]), rnd.choice([None, 1.0, 2.0])))
    return spark.createDataFrame(rows, "g string, id long, t long, flag int, v double").withColumn(
        "ts", F.timestamp_micros("t")
    )


def test_scan_matches_whole_group_window(spark):
    df = _frame(spark)
    scanned = ordered_scan(
        df, ["g"], ["ts", "id"], F.to_date("ts"), carry=["v"], prev=True, next_=True,
        running_sum="flag", running_max_before="t",
    ).select("id", F.col("_prev.id").alias("p"), F.col("_next.id").alias("n"), "_running", "_max_before")
    w = Window.partitionBy("g").orderBy("ts", "id")
    brute = df.select(
        "id",
        F.lag("id").over(w).alias("p"),
        F.lead("id").over(w).alias("n"),
        F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_running"),
        F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_max_before"),
    )
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, brute.collect()))


def test_day_context_matches_trailing_range(spark):
    df = _frame(spark)
    day = 86_400_000_000
    ctx = with_day_context(df, "ts", lookback_seconds=86_400)
    w = Window.partitionBy("g", "_day").orderBy("t").rangeBetween(-day + 1, 0)
    split = ctx.withColumn("c", F.count("v").over(w)).where("_home").select("id", "c")
    whole = df.withColumn("c", F.count("v").over(Window.partitionBy("g").orderBy("t").rangeBetween(-day + 1, 0)))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.select("id", "c").collect()))


def test_change_count_matches_whole_group_window(spark):
    df = _frame(spark).withColumn("v2", F.when(F.col("v") == 2.0, F.lit(float("nan"))).otherwise(F.col("v")))
    scanned = ordered_scan(df, ["g"], ["ts", "id"], F.to_date("ts"), changes=["v2"]).select(
        "id", "_changed", "_changes"
    )
    w = Window.partitionBy("g").orderBy("ts", "id")
    flagged = df.withColumn("_p", F.lag(F.struct("v2")).over(w)).withColumn(
        "_changed", F.col("_p").isNull() | ~F.col("v2").eqNullSafe(F.col("_p.v2"))
    )
    brute = flagged.withColumn(
        "_changes", F.sum(F.col("_changed").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).select("id", "_changed", "_changes")
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, brute.collect()))
