"""Event-time window jobs over the reading stream.

All of them take event time from ``ts`` (epoch seconds) and arrival order from
``seq``; see ``skein.operators.eventtime`` for the watermark rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.numbers import exact_sum
from skein.operators.eventtime import (
    SIZES_PER_BLOCK,
    arrival_watermark,
    assign_windows,
    counted_window_rows,
    event_window_aggregate,
    in_window_blocks,
    late_rows,
    window_columns,
)
from skein.operators.scan import Agg, column_bounds, running
from skein.operators.sessions import sessionize
from skein.sources.tables import readings


def slide_event_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature per sensor over 30 s of event time, every 5 s (2 s delay),
    with the ts of the window's first counted arrival."""
    return event_window_aggregate(
        readings(spark, data_dir).select("seq", "id", "ts", "temp"), ["id"],
        [F.min_by("ts", "seq").alias("ts"), F.max("temp").alias("max_temp")],
        size=30, slide=5, delay=2)


def tumble_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor per 10 s event-time window, 2 s delay, late rows dropped."""
    return event_window_aggregate(
        readings(spark, data_dir).select("seq", "id", "ts"), ["id"],
        [F.count(F.lit(1)).alias("ct")], size=10, delay=2)


def tumble_event_temp_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sum per sensor per 5 s event-time window, stamped with the ts of
    the window's first counted arrival."""
    return event_window_aggregate(
        readings(spark, data_dir).select("seq", "id", "ts", "temp"), ["id"],
        [F.min_by("ts", "seq").alias("ts"), exact_sum("temp").alias("sum_temp")],
        size=5, delay=2)


def slide_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor over 6 s of event time every 2 s, 2 s delay; a late row can
    still count in the windows of its three that are open."""
    return event_window_aggregate(
        readings(spark, data_dir).select("seq", "id", "ts"), ["id"],
        [F.count(F.lit(1)).alias("ct")], size=6, slide=2, delay=2)


#: The hop count written in SQL; ``{rows}`` is a reading view that carries each
#: row's arrival watermark ``wm`` and a ``__block`` of window starts.  The windows are listed
#: by their starts: rows that ``window(time, size, slide)`` makes are shuffled once more.
SQL_HOP_EVENT_COUNT = """
SELECT id, timestamp_seconds(s) AS window_start, timestamp_seconds(s + 10) AS window_end, count(*) AS ct
FROM {rows} LATERAL VIEW explode(sequence(ts - pmod(ts, 2) - 8, ts - pmod(ts, 2), 2L)) AS s
WHERE (wm IS NULL OR wm < s + 10) AND s - pmod(s, {length}) = __block
GROUP BY id, __block, s
"""


def sql_hop_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL count per sensor over 10 s of event time every 2 s, with a 2 s delay."""
    r = readings(spark, data_dir).select("seq", "id", "ts")
    count, ranges = column_bounds(r, "seq")
    rows = in_window_blocks(arrival_watermark(r, delay=2, bounds=(*ranges["seq"], count)), ["id"], count, size=10, slide=2)
    return spark.sql(SQL_HOP_EVENT_COUNT, rows=rows, length=10 * SIZES_PER_BLOCK)


#: The tumbling count written in SQL over a reading view with ``wm`` and ``rt``.
SQL_TUMBLE_EVENT_COUNT = """
SELECT id, window.start AS window_start, window.end AS window_end, count(*) AS ct
FROM (
  SELECT id, wm, window(rt, '10 seconds') AS window
  FROM {rows}
)
WHERE wm IS NULL OR wm < unix_seconds(window.end)
GROUP BY id, window
"""


def sql_tumble_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL count per sensor per 10 s event-time window with a 2 s delay; the same
    rows as ``tumble_event_count``."""
    rows = arrival_watermark(readings(spark, data_dir).select("seq", "id", "ts"), delay=2)
    return spark.sql(SQL_TUMBLE_EVENT_COUNT, rows=rows.withColumn("rt", F.timestamp_seconds("ts")))


def lateness_tumble_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts per sensor per 5 s window with 2 s delay and 2 s allowed lateness."""
    return event_window_aggregate(
        readings(spark, data_dir).select("seq", "id", "ts"), ["id"],
        [F.count(F.lit(1)).alias("ct")], size=5, delay=2, lateness=2)


def ascending_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per sensor per 5 s window under an ascending watermark (no delay) with
    2 s of allowed lateness."""
    return event_window_aggregate(
        readings(spark, data_dir).select("seq", "id", "ts"), ["id"],
        [F.count(F.lit(1)).alias("ct")], size=5, delay=0, lateness=2)


def late_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per sensor in 30 s windows every 5 s with 2 s delay and 2 s lateness:
    each window's last emitted value."""
    return event_window_aggregate(
        readings(spark, data_dir).select("seq", "id", "ts"), ["id"],
        [F.count(F.lit(1)).alias("ct")], size=30, slide=5, delay=2, lateness=2)


def late_rows_diverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late output of ``late_window_counts``: rows all of whose windows expired."""
    return late_rows(readings(spark, data_dir), size=30, slide=5, delay=2, lateness=2)


def window_emissions(df: DataFrame, size: int, delay: int, lateness: int) -> DataFrame:
    """Every result a tumbling window with allowed lateness emits.

    A window fires at the first arrival, at or after its first counted row, whose
    inclusive watermark reaches the window end; it then re-emits on every further
    counted row.  A window the watermark never reaches fires once at end of input
    (``trigger_seq`` null).
    """
    base = df.select("seq", "id", "ts")
    count, ranges = column_bounds(base, "seq", "ts")
    (seq_lo, seq_hi), (ts_lo, ts_hi) = ranges["seq"], ranges["ts"]
    by_seq = (seq_lo, seq_hi, count)
    span = None if ts_lo is None else (-ts_hi - 1, -ts_lo + size + delay + 1, 2 * (ts_hi - ts_lo + size + delay + 2))
    fire = _first_reach(base.groupBy("ts").agg(F.min("seq").alias("first_seq")), size, delay, span)
    rows = counted_window_rows(base, size, None, delay, lateness, bounds=by_seq)
    passed = F.coalesce(F.col("wm") >= F.col("w_start") + F.lit(size), F.lit(False))
    # running count of counted rows within each (id, window)
    rows = running(rows.select("seq", "id", "w_start", passed.alias("passed")), ["w_start", "id"], ["seq"],
                   [Agg("n", "count", F.lit(1)), Agg("c1", "min", F.col("seq"))],
                   bounds=by_seq, counted=assign_windows(base, "ts", size))
    # each update is a group of its own; the rows before the updates are counted by the first firing
    update = F.when(F.col("passed") & (F.col("seq") > F.col("c1")), F.col("n"))
    out = rows.groupBy("id", "w_start", update.alias("update")).agg(F.min("seq").alias("seq"), F.max("n").alias("ct"))
    out = out.join(fire, "w_start", "left").withColumn(
        "trigger_seq", F.when(F.col("reach_seq").isNotNull(), F.greatest("reach_seq", "seq")))
    # windows without an id give a result only at end of input
    out = out.where("id is not null or trigger_seq is null")
    return out.select("id", *window_columns("w_start", size), "trigger_seq", "ct")


def _first_reach(first_at: DataFrame, size: int, delay: int, span: tuple[int, int, int] | None = None) -> DataFrame:
    """For each window start s: the first arrival after which the watermark has passed its end.

    ``first_at`` has each event time and the first arrival carrying it.  The window
    starting at s is passed by times of at least s + size + delay, so a suffix minimum over
    the times answers every s at once; it runs as a bucketed scan in descending order over
    each time twice, as one that passes windows and as one that lies in a window.
    """
    both = first_at.withColumn("is_bound", F.explode(F.array(F.lit(0), F.lit(1))))
    start = F.when(F.col("is_bound") == 1, F.col("ts") - F.pmod("ts", F.lit(size))).otherwise(F.col("ts") - F.lit(delay + size))
    scanned = running(both.select((-start).alias("k"), "is_bound", "first_seq"), [], ["k", "is_bound"],
                      [Agg("best", "min", F.when(F.col("is_bound") == 0, F.col("first_seq")))], bounds=span)
    return scanned.where(F.col("is_bound") == 1).select(
        (-F.col("k")).alias("w_start"), F.col("best").alias("reach_seq")).distinct()


def late_window_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every emission of the 5 s windows with 2 s delay and 2 s allowed lateness."""
    return window_emissions(readings(spark, data_dir), size=5, delay=2, lateness=2)


def eventtime_peer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative count per sensor in event-time order under an ascending watermark;
    rows with equal ts share one count and late rows give no row."""
    r = readings(spark, data_dir).select("seq", "id", "ts")
    count, ranges = column_bounds(r, "seq", "ts")
    base = arrival_watermark(r, delay=0, bounds=(*ranges["seq"], count))
    kept = base.where(F.col("wm").isNull() | (F.col("ts") >= F.col("wm"))).select("seq", "id", "ts")
    per_ts = kept.groupBy("id", "ts").agg(F.count(F.lit(1)).alias("c"))
    cum = running(per_ts, ["id"], ["ts"], [Agg("ct", "sum", F.col("c"))], bounds=(*ranges["ts"], count), counted=r)
    return kept.join(cum.select("id", "ts", "ct"), ["id", "ts"]).select("seq", "id", "ts", "ct")


def session_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor per event-time session (5 s gap) under a 2 s watermark.

    A row is dropped as late when the watermark it meets has passed the end of
    the session it would open (``ts + gap <= wm``); the rest form sessions per
    sensor, a new session starting where the event-time gap exceeds 5 s.
    """
    gap = 5
    r = readings(spark, data_dir).select("seq", "id", "ts")
    count, ranges = column_bounds(r, "seq", "ts")
    base = arrival_watermark(r, delay=2, bounds=(*ranges["seq"], count))
    kept = base.where(F.col("wm").isNull() | (F.col("ts") + F.lit(gap) > F.col("wm")))
    per_ts = kept.groupBy("id", "ts").agg(F.count(F.lit(1)).alias("c"))
    sessions = sessionize(per_ts, ["id"], "ts", gap, weight="c", bounds=(*ranges["ts"], count))
    return sessions.select(
        "id", F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("last") + F.lit(gap)).alias("window_end"), "ct")


#: Event-time sessions written in SQL over a reading view carrying ``wm`` and ``rt``.
SQL_SESSION_EVENT_COUNT = """
SELECT id, session_window.start AS window_start, session_window.end AS window_end, count(*) AS ct
FROM {rows}
WHERE wm IS NULL OR ts + 5 > wm
GROUP BY id, session_window(rt, '5 seconds')
"""


def sql_session_event_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``session_event_count`` as SQL text with ``session_window``.

    Spark plans it by sorting all rows of a sensor in one task, so the
    registered job uses the bucketed session operator instead."""
    rows = arrival_watermark(readings(spark, data_dir).select("seq", "id", "ts"), delay=2)
    return spark.sql(SQL_SESSION_EVENT_COUNT, rows=rows.withColumn("rt", F.timestamp_seconds("ts")))


def late_window_counts_cheap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate form of ``late_window_counts`` with one combined threshold.

    As a stream with ``withWatermark(delay + lateness)`` in update mode would:
    a row counts in a window while the watermark (greatest earlier ts minus 4 s)
    is still before the window end, and nothing is diverted.
    """
    return event_window_aggregate(
        readings(spark, data_dir).select("seq", "id", "ts"), ["id"],
        [F.count(F.lit(1)).alias("ct")], size=30, slide=5, delay=4, lateness=0)


def sensor_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and minute of event time: count, min/max/mean temperature and
    first/last arrival; every row counts."""
    r = readings(spark, data_dir).select("id", "ts", "temp", "pt")
    w = r.withColumn("w_start", F.col("ts") - F.pmod("ts", F.lit(60)))
    g = w.groupBy("id", "w_start").agg(
        F.count(F.lit(1)).alias("ct"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"), F.min("pt").alias("first_pt"), F.max("pt").alias("last_pt"))
    return g.select("id", *window_columns("w_start", 60), "ct", "min_temp", "max_temp", "avg_temp", "first_pt", "last_pt")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
# Each states the result directly with an unpartitioned running maximum; tests
# compare the jobs with them.

SLIDE_EVENT_MAX_SQL = """
WITH r AS (
  SELECT seq, id, ts, temp,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings),
w AS (SELECT r.*, unnest(range(ts - ts % 5 - 25, ts - ts % 5 + 1, 5)) AS s FROM r)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end,
       arg_min(ts, seq) AS ts, max(temp) AS max_temp
FROM w WHERE wm IS NULL OR wm < s + 30
GROUP BY id, s
"""

TUMBLE_EVENT_COUNT_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings)
SELECT id, to_timestamp(ts - ts % 10) AS window_start, to_timestamp(ts - ts % 10 + 10) AS window_end,
       count(*) AS ct
FROM r WHERE wm IS NULL OR wm < ts - ts % 10 + 10
GROUP BY id, ts - ts % 10
"""

TUMBLE_EVENT_TEMP_SUM_SQL = """
WITH r AS (
  SELECT seq, id, ts, temp,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings)
SELECT id, to_timestamp(ts - ts % 5) AS window_start, to_timestamp(ts - ts % 5 + 5) AS window_end,
       arg_min(ts, seq) AS ts, sum(temp::DECIMAL(38, 10))::DOUBLE AS sum_temp
FROM r WHERE wm IS NULL OR wm < ts - ts % 5 + 5
GROUP BY id, ts - ts % 5
"""

SQL_TUMBLE_EVENT_COUNT_SQL = TUMBLE_EVENT_COUNT_SQL

SLIDE_EVENT_COUNT_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings),
w AS (SELECT r.*, unnest(range(ts - ts % 2 - 4, ts - ts % 2 + 1, 2)) AS s FROM r)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 6) AS window_end, count(*) AS ct
FROM w WHERE wm IS NULL OR wm < s + 6
GROUP BY id, s
"""

SQL_HOP_EVENT_COUNT_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings),
w AS (SELECT r.*, unnest(range(ts - ts % 2 - 8, ts - ts % 2 + 1, 2)) AS s FROM r)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS ct
FROM w WHERE wm IS NULL OR wm < s + 10
GROUP BY id, s
"""

LATENESS_TUMBLE_COUNTS_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings)
SELECT id, to_timestamp(ts - ts % 5) AS window_start, to_timestamp(ts - ts % 5 + 5) AS window_end,
       count(*) AS ct
FROM r WHERE wm IS NULL OR wm < ts - ts % 5 + 5 + 2
GROUP BY id, ts - ts % 5
"""

ASCENDING_WINDOW_COUNTS_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM readings)
SELECT id, to_timestamp(ts - ts % 5) AS window_start, to_timestamp(ts - ts % 5 + 5) AS window_end,
       count(*) AS ct
FROM r WHERE wm IS NULL OR wm < ts - ts % 5 + 5 + 2
GROUP BY id, ts - ts % 5
"""

LATE_WINDOW_COUNTS_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings),
w AS (SELECT r.*, unnest(range(ts - ts % 5 - 25, ts - ts % 5 + 1, 5)) AS s FROM r)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, count(*) AS ct
FROM w WHERE wm IS NULL OR wm < s + 30 + 2
GROUP BY id, s
"""

LATE_ROWS_DIVERTED_SQL = """
WITH r AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings)
SELECT seq, id, ts, temp, pt FROM r WHERE wm >= ts - ts % 5 + 32
"""

LATE_WINDOW_EMISSIONS_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2 AS wm_after
  FROM readings),
c AS (
  SELECT id, ts - ts % 5 AS s, seq,
         count(*) OVER (PARTITION BY id, ts - ts % 5 ORDER BY seq) AS n
  FROM r WHERE wm IS NULL OR wm < ts - ts % 5 + 7),
win AS (SELECT id, s, min(seq) AS c1, count(*) AS total FROM c GROUP BY id, s),
fire AS (
  SELECT win.*, (SELECT min(seq) FROM r WHERE r.seq >= win.c1 AND r.wm_after >= win.s + 5) AS f
  FROM win),
e AS (
  SELECT fire.id, fire.s, fire.f AS trigger_seq, max(c.n) AS ct
  FROM fire JOIN c ON c.id = fire.id AND c.s = fire.s AND c.seq <= fire.f
  WHERE fire.f IS NOT NULL GROUP BY fire.id, fire.s, fire.f
  UNION ALL
  SELECT c.id, c.s, c.seq, c.n FROM c JOIN fire ON c.id = fire.id AND c.s = fire.s
  WHERE fire.f IS NOT NULL AND c.seq > fire.f
  UNION ALL
  SELECT id, s, NULL, total FROM fire WHERE f IS NULL)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, trigger_seq, ct FROM e
"""

EVENTTIME_PEER_COUNT_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM readings),
k AS (SELECT * FROM r WHERE wm IS NULL OR ts >= wm)
SELECT seq, id, ts, count(*) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ct
FROM k
"""

LATE_WINDOW_COUNTS_CHEAP_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 4 AS wm
  FROM readings),
w AS (SELECT r.*, unnest(range(ts - ts % 5 - 25, ts - ts % 5 + 1, 5)) AS s FROM r)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, count(*) AS ct
FROM w WHERE wm IS NULL OR wm < s + 30
GROUP BY id, s
"""

SENSOR_MINUTE_SUMMARY_SQL = """
SELECT id, to_timestamp(ts - ts % 60) AS window_start, to_timestamp(ts - ts % 60 + 60) AS window_end,
       count(*) AS ct, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp,
       min(pt) AS first_pt, max(pt) AS last_pt
FROM readings
GROUP BY id, ts - ts % 60
"""

SESSION_EVENT_COUNT_SQL = """
WITH r AS (
  SELECT seq, id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings),
k AS (SELECT id, ts FROM r WHERE wm IS NULL OR ts + 5 > wm),
g AS (SELECT id, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 5 THEN 0 ELSE 1 END AS new FROM k),
n AS (SELECT id, ts, sum(new) OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT id, to_timestamp(min(ts)) AS window_start, to_timestamp(max(ts) + 5) AS window_end, count(*) AS ct
FROM n GROUP BY id, sn
"""

SQL_SESSION_EVENT_COUNT_TEXT_SQL = SESSION_EVENT_COUNT_SQL
