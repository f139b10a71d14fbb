"""No-drop alerts equal a plain per-sensor fold; follow-up timers fire once."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from skein.operators.alerts import delayed_followups, no_drop_alerts

EPOCH = dt.datetime(2025, 6, 2, 8, 0, tzinfo=dt.timezone.utc)


def fold(rows, interval=10_000_000):
    """Plain model: rows are (seq, id, temp, micros) in any order."""
    out = []
    state = {}
    for seq, key, temp, t in sorted(rows):
        if temp is None:
            continue
        last, due = state.get(key, (None, None))
        if due is not None and due <= t:
            out.append((key, due - interval))
            due = None
        if last is None or (temp > last and due is None):
            due = t + interval
        elif temp < last:
            due = None
        state[key] = (temp, due)
    out.extend((k, due - interval) for k, (_, due) in state.items() if due is not None)
    return sorted(out)


def run(spark, rows, **opts):
    df = spark.createDataFrame(
        [(s, k, tmp, EPOCH + dt.timedelta(microseconds=t)) for s, k, tmp, t in rows],
        "seq long, id string, temp double, pt timestamp")
    got = no_drop_alerts(df, **opts).collect()
    base = int(EPOCH.timestamp() * 1_000_000)
    for r in got:
        assert r.fired_at - r.armed_at == dt.timedelta(seconds=10)
    return sorted((r.id, int(r.armed_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) - base)
                  for r in got)


def test_rise_then_quiet_fires(spark):
    # made-up readings of one sensor: the first arms at 0 s; a rise while pending and an
    # equal reading change nothing; the fall at 12 s comes after the due time
    rows = [(1, "s", 10.0, 0), (2, "s", 12.0, 1_000_000), (3, "s", 12.0, 5_000_000), (4, "s", 11.0, 12_000_000)]
    assert run(spark, rows) == fold(rows) == [("s", 0)]


def test_fall_cancels(spark):
    rows = [(1, "s", 10.0, 0), (2, "s", 9.0, 5_000_000), (3, "s", 9.0, 30_000_000)]
    assert run(spark, rows) == fold(rows) == []


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]),
                          st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0])),
                          st.integers(0, 6_000_000)), min_size=1, max_size=60))
def test_matches_fold(spark, steps):
    rows, t = [], 0
    for i, (key, temp, gap) in enumerate(steps):
        t += gap
        rows.append((i * 2, key, temp, t))
    assert run(spark, rows, rows_per_bucket=7) == fold(rows)


def test_hot_sensor_many_buckets(spark):
    rnd = random.Random(3)
    rows, t = [], 0
    for i in range(2000):
        t += rnd.randrange(0, 4_000_000)
        rows.append((i, "hot" if rnd.random() < 0.4 else f"s{rnd.randrange(5)}",
                     None if rnd.random() < 0.02 else float(rnd.randrange(5)), t))
    assert run(spark, rows, rows_per_bucket=50) == fold(rows)


def test_readings_are_shuffled_once(spark):
    df = spark.range(1000).selectExpr("id as seq", "concat('s', id % 9) as id", "double(id % 5) as temp",
                                      "timestamp_seconds(id) as pt")
    plan = no_drop_alerts(df)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    assert no_drop_alerts(df)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_followups_fire_once_per_key_and_time(spark):
    rows = [(1, "s", EPOCH), (2, "s", EPOCH), (3, "t", EPOCH + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "seq long, id string, pt timestamp")
    got = delayed_followups(df).collect()
    timers = sorted((r.id, r.at.replace(tzinfo=dt.timezone.utc)) for r in got if r.kind == "timer")
    assert timers == [("s", EPOCH + dt.timedelta(seconds=2)), ("t", EPOCH + dt.timedelta(seconds=3))]
    assert sum(1 for r in got if r.kind == "row") == 3
