"""Arrival watermark, allowed lateness and the late output on small traces."""

import datetime as dt

from pyspark.sql import functions as F

from skein.operators import scan
from skein.operators.eventtime import arrival_watermark, event_window_aggregate, late_rows, window_starts
from skein.plans.event_windows import window_emissions


def _readings(spark, times, key="sensor_1"):
    return spark.createDataFrame([(i + 1, key, t, 1.0) for i, t in enumerate(times)],
                                 "seq long, id string, ts long, temp double")


def test_window_starts(spark):
    df = spark.createDataFrame([(7,), (10,)], "ts long")
    got = [r.s for r in df.select(window_starts(F.col("ts"), 6, 2).alias("s")).collect()]
    assert got == [[2, 4, 6], [6, 8, 10]]


def test_watermark_is_prefix_max(spark):
    df = _readings(spark, [5, 9, 3, 12, 1])
    got = [r.wm for r in arrival_watermark(df, delay=2).orderBy("seq").collect()]
    assert got == [None, 3, 7, 7, 10]


def test_five_second_window_with_lateness(spark):
    # window [8195, 8200): fires when 8202 arrives, takes late rows until 8204 arrives
    times = [8199, 8202, 8197, 8203, 8198, 8204, 8196]
    df = _readings(spark, times)
    counts = event_window_aggregate(df, ["id"], [F.count(F.lit(1)).alias("ct")], size=5, delay=2, lateness=2)
    ct = {r.window_start.replace(tzinfo=dt.timezone.utc).timestamp(): r.ct for r in counts.collect()}
    assert ct[8195] == 3          # 8199, 8197, 8198; 8196 meets wm 8202 = end + lateness
    assert ct[8200] == 3
    late = [r.ts for r in late_rows(df, size=5, delay=2, lateness=2).collect()]
    assert late == [8196]


def test_emissions_trace(spark):
    times = [8199, 8202, 8197, 8203, 8198, 8204, 8196]
    df = _readings(spark, times)
    got = sorted((r.window_start.replace(tzinfo=dt.timezone.utc).timestamp(), r.trigger_seq or 0, r.ct)
                 for r in window_emissions(df, size=5, delay=2, lateness=2).collect())
    # [8195,8200): first firing at seq 2 (8202 arrives, count 1), late updates at seq 3 and seq 5
    assert [g for g in got if g[0] == 8195] == [(8195, 2, 1), (8195, 3, 2), (8195, 5, 3)]


def test_emissions_shuffle_readings_only_twice(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 500)
    # made-up readings: one sensor sends half of them, and every ninth comes late
    df = spark.range(5_000).selectExpr("id as seq", "if(id % 2 = 0, 'busy', 's' || id % 40) as id",
                                       "1000 + id div 10 - if(id % 9 = 0, 8, 0) as ts")
    out = window_emissions(df, size=5, delay=2, lateness=2)
    plan = out._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "REPARTITION" in line]
    assert sum("id#" in line for line in dealt) == 1
    assert "SortMergeJoin [id" not in plan and "BroadcastHashJoin [id" not in plan


def test_emissions_of_repeated_rows_and_unknown_sensors(spark):
    # made-up readings: each comes twice with its number, two are late, and one sensor is unknown
    times = [(1, "a", 100), (2, "b", 122), (3, "a", 117), (4, "a", 118), (5, None, 126), (6, "a", 140), (7, None, 141)]
    df = spark.createDataFrame([row for row in times for _ in range(2)], "seq long, id string, ts long")
    got = sorted((r.id or "", int(r.window_start.timestamp()), r.trigger_seq or 0, r.ct)
                 for r in window_emissions(df, size=5, delay=2, lateness=2).collect())
    assert got == [("", 140, 0, 2), ("a", 100, 2, 2), ("a", 115, 3, 2), ("a", 115, 4, 3), ("a", 115, 4, 4),
                   ("a", 140, 0, 2), ("b", 120, 6, 2)]
