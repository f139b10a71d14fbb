"""Small worked cases for the order, window, lateness, count-window, alert,
threshold and top-n rules.  All readings here are made up for the tests."""

import datetime as dt

import pytest

from skein.plans import alerts, event_windows, rolling, routing
from skein.sources.tables import READINGS

T0 = dt.datetime(2025, 6, 2, 8, 0, tzinfo=dt.timezone.utc)


@pytest.fixture
def table(spark, tmp_path):
    """Write readings (seq, id, ts, temp) as a readings table; returns its folder."""
    def write(rows):
        full = [(seq, key, ts, temp, T0 + dt.timedelta(seconds=ts)) for seq, key, ts, temp in rows]
        spark.createDataFrame(full, READINGS).coalesce(1).write.parquet(str(tmp_path / "readings.parquet"))
        return str(tmp_path)
    return write


def _one_key(pairs, key="s"):
    return [(i + 1, key, ts, temp) for i, (ts, temp) in enumerate(pairs)]


def test_three_kinds_of_maximum(spark, table):
    d = table(_one_key([(1, 10.0), (4, 30.0), (5, 30.0), (3, 20.0)]))

    def last(df):
        return df.orderBy("seq").collect()[-1]

    assert (last(rolling.rolling_max(spark, d)).first_ts, last(rolling.rolling_max(spark, d)).max_temp) == (1, 30.0)
    by = last(rolling.rolling_max_by(spark, d))
    assert (by.best_ts, by.best_temp, by.best_seq) == (4, 30.0, 2)
    red = last(rolling.rolling_reduce(spark, d))
    assert (red.ts, red.max_temp) == (3, 30.0)


def test_sessions_close_on_gap(spark, table):
    d = table(_one_key([(0, 1.0), (5, 1.0), (11, 1.0)]))
    got = sorted((r.window_start.replace(tzinfo=dt.timezone.utc).timestamp(),
                  r.window_end.replace(tzinfo=dt.timezone.utc).timestamp(), r.ct)
                 for r in event_windows.session_event_count(spark, d).collect())
    assert got == [(0, 10, 2), (11, 16, 1)]


def test_lateness_trace(spark, table):
    d = table(_one_key([(199, 1.0), (202, 1.0), (198, 1.0), (204, 1.0), (197, 1.0)]))
    emitted = sorted((r.trigger_seq, r.ct) for r in event_windows.late_window_emissions(spark, d).collect()
                     if r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() == 195)
    assert emitted == [(2, 1), (3, 2)]
    from skein.operators.eventtime import late_rows
    from skein.sources.tables import readings
    assert [r.ts for r in late_rows(readings(spark, d), size=5, delay=2, lateness=2).collect()] == [197]


def test_watermark_is_shared_by_keys(spark, table):
    d = table([(1, "a", 199, 1.0), (2, "b", 204, 1.0), (3, "a", 198, 1.0)])
    counts = {(r.id, r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): r.ct for r in event_windows.lateness_tumble_counts(spark, d).collect()}
    assert counts[("a", 195)] == 1


def test_sliding_lateness(spark, table):
    d = table(_one_key([(210, 1.0), (199, 1.0), (170, 1.0)]))
    counts = {r.window_end.replace(tzinfo=dt.timezone.utc).timestamp(): r.ct for r in event_windows.late_window_counts(spark, d).collect()}
    assert all(counts.get(end, 0) >= 1 for end in (210, 215, 220, 225))
    assert counts.get(205) is None and counts.get(200) is None
    assert [r.ts for r in event_windows.late_rows_diverted(spark, d).collect()] == [170]


def test_count_windows(spark, table):
    d = table(_one_key([(i, 1.0) for i in range(12)]))
    assert [r.sum_temp for r in rolling.count_tumble_sum(spark, d).orderBy("window_no").collect()] == [5.0, 5.0]


def test_count_slide(spark, tmp_path):
    rows = [(i + 1, "s", i, 1.0, T0) for i in range(9)]
    spark.createDataFrame(rows, READINGS).write.parquet(str(tmp_path / "readings.parquet"))
    got = [r.ct for r in rolling.count_slide_sum(spark, str(tmp_path)).orderBy("row_no").collect()]
    assert got == [2, 4, 5, 5]


@pytest.mark.parametrize("pairs,fired", [
    ([(0, 20.0)], [10]),
    ([(0, 20.0), (4, 19.0), (6, 19.0)], []),
    ([(0, 20.0), (5, 21.0), (12, 21.0), (13, 22.0)], [10, 23]),
    ([(0, 20.0), (10, 5.0)], [10]),
])
def test_no_drop_cases(spark, table, pairs, fired):
    d = table(_one_key(pairs))
    got = sorted(int((r.fired_at.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())
                 for r in alerts.no_drop_alert_rows(spark, d).collect())
    assert got == fired


def test_jump_threshold_and_tags(spark, table):
    d = table(_one_key([(0, 10.0), (1, 40.0), (2, 70.5), (3, 30.0)]))
    jumps = [r.jump for r in rolling.jump_alert(spark, d).orderBy("seq").collect()]
    assert jumps == [False, False, True, True]
    tags = [r.tag for r in routing.split_high_low(spark, d).orderBy("seq").collect()]
    assert tags == ["low", "high", "high", "low"]


@pytest.mark.parametrize("temps,expected", [
    ([5.0, 5.0, 3.0], [(5.0, 1), (5.0, 2)]),
    ([-3.0, -1.0], [(-1.0, 1), (-3.0, 2)]),
    ([None, 7.0], [(7.0, 1)]),
])
def test_top_two(spark, table, temps, expected):
    d = table(_one_key([(i, t) for i, t in enumerate(temps)]))
    got = sorted(((r.temp, r.rank) for r in rolling.top2_per_sensor(spark, d).collect()), key=lambda x: x[1])
    assert got == expected
