"""The bucketed running scan equals a plain window, for hot keys and no key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skein.operators import scan
from skein.operators.scan import Agg, bucket_plan, last_value, running
from skein.operators.sessions import sessionize


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        # made-up readings: one hot key holding about a third of the rows, null temps
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(40)}"
        temp = None if rnd.random() < 0.05 else round(rnd.uniform(-10, 40), 1)
        rows.append((seq * 3 + rnd.randrange(3), key, temp, rnd.randrange(100)))
    return rows


def test_keyed_scan_matches_window(spark):
    df = spark.createDataFrame(_rows(), "seq long, id string, temp double, ts long")
    got = running(df, ["id"], ["seq"], [
        Agg("ct", "count", F.lit(1)),
        Agg("mx", "max", F.col("temp")),
        Agg("sm", "sum", F.col("temp")),
        Agg("prev", "max", last_value("temp", "seq"), inclusive=False),
        Agg("first", "min", F.struct("seq", "ts")),
    ], rows_per_bucket=100)
    w = Window.partitionBy("id").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "seq", "id", "temp", "ts",
        F.count(F.lit(1)).over(upto).alias("ct"), F.max("temp").over(upto).alias("mx"),
        F.sum("temp").over(upto).alias("sm"),
        F.max(last_value("temp", "seq")).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev"),
        F.min(F.struct("seq", "ts")).over(upto).alias("first"))
    a = {r.seq: r for r in got.collect()}
    b = {r.seq: r for r in want.collect()}
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert (x.ct, x.mx, x.prev, x.first) == (y.ct, y.mx, y.prev, y.first)
        assert (x.sm is None and y.sm is None) or abs(x.sm - y.sm) < 1e-6


def test_global_scan_uses_several_buckets(spark):
    df = spark.createDataFrame(_rows(), "seq long, id string, temp double, ts long")
    lo, width, n = bucket_plan(df, "seq", 1_000_000, 8)
    assert n == 8
    got = running(df, [], ["seq"], [Agg("wm", "max", F.col("ts"), inclusive=False)])
    rows = sorted(df.collect(), key=lambda r: r.seq)
    best, expect = None, {}
    for r in rows:
        expect[r.seq] = best
        best = r.ts if best is None else max(best, r.ts)
    assert {r.seq: r.wm for r in got.collect()} == expect


def test_scan_of_empty_input(spark):
    df = spark.createDataFrame([], "seq long, id string, temp double")
    assert running(df, ["id"], ["seq"], [Agg("ct", "count", F.lit(1))]).count() == 0


def test_first_and_last_kinds(spark):
    df = spark.createDataFrame(_rows(), "seq long, id string, temp double, ts long")
    got = running(df, ["id"], ["seq"], [
        Agg("prev", "last", F.col("temp"), inclusive=False, by=F.col("seq")),
        Agg("first_temp", "first", F.col("temp"), by=F.col("seq")),
    ], rows_per_bucket=100)
    model, prev, first = {}, {}, {}
    for seq, key, temp, _ in sorted(_rows()):
        if key not in first and temp is not None:
            first[key] = temp
        model[seq] = (prev.get(key), first.get(key))
        if temp is not None:
            prev[key] = temp
    assert {r.seq: (r.prev, r.first_temp) for r in got.collect()} == model


def test_wrong_bounds_only_change_balance(spark):
    df = spark.createDataFrame(_rows(), "seq long, id string, temp double, ts long")
    right = running(df, ["id"], ["seq"], [Agg("ct", "count", F.lit(1))], rows_per_bucket=100)
    wrong = running(df, ["id"], ["seq"], [Agg("ct", "count", F.lit(1))], rows_per_bucket=100,
                    bounds=(5000, 6000, 3000))
    assert sorted(map(tuple, right.collect())) == sorted(map(tuple, wrong.collect()))


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_rows_of_a_task_do_not_grow_with_the_input(spark, monkeypatch, keys):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 500)
    rows = spark.range(10_000).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("k"))
    out = scan.running(rows, keys, ["seq"], [scan.Agg("n", "count", F.lit(1))])
    tasks = out.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 10_000 and max(t["count"] for t in tasks) <= 2_500


def test_only_busy_keys_are_cut_into_buckets(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 500)
    rows = spark.range(10_000).selectExpr("id as seq", "if(id % 2 = 0, 'busy', 'k' || id % 97) as k")
    out = scan.running(rows, ["k"], ["seq"], [scan.Agg("n", "count", F.lit(1))])
    found = out.select("k", "n", F.spark_partition_id().alias("task")).groupBy("k").agg(
        F.countDistinct("task").alias("tasks"), F.max("n").alias("last"), F.count("*").alias("rows")).collect()
    assert all(r.last == r.rows for r in found)
    assert all((r.tasks > 1) == (r.k == "busy") for r in found)


def test_rows_without_busy_keys_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 500)
    rows = spark.range(10_000).selectExpr("id as seq", "'k' || id % 97 as k", "id % 5 as v")
    out = scan.running(rows, ["k"], ["seq"], [scan.Agg("best", "max", F.col("v")), scan.Agg("n", "count", F.lit(1))])
    last = out.groupBy("k", "best").agg(F.max("n"))
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert {r.k: r[2] for r in last.where("best = 4").collect()} == {f"k{i}": len(range(i, 10_000, 97)) for i in range(97)}


def test_sessions_go_on_across_buckets_and_each_row_is_dealt_out_once(spark):
    rnd = random.Random(5)
    # made-up times: a busy key with long sessions, one without gaps, and rare ones
    rows = [(rnd.choice(["busy", "busy", "busy", f"k{i % 50}"]), rnd.randrange(9_000)) for i in range(2_000)]
    rows += [("steady", t) for t in range(0, 9_000, 5)]
    expected, open_spans = [], {}
    for key, t in sorted(rows):
        span = open_spans.get(key)
        if span and t - span[1] <= 5:
            span[1:] = [t, span[2] + 1]
        else:
            open_spans[key] = span = [t, t, 1]
            expected.append((key, span))
    found = sessionize(spark.createDataFrame(rows, "k string, t long"), ["k"], "t", 5, rows_per_bucket=100)
    assert sorted(map(tuple, found.collect())) == sorted((key, *span) for key, span in expected)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
