"""Alert jobs: timer alerts per sensor, alert logs, monitors and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.alerts import delayed_followups, no_drop_alerts
from skein.plans.rolling import jump_flags
from skein.sources.messages import parse_sensor_csv
from skein.sources.tables import readings, topic


def no_drop_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor's temperature rose and did not fall within 10 s: one row
    per fired alert (id, armed_at, fired_at), clock pt."""
    return no_drop_alerts(readings(spark, data_dir).select("seq", "id", "temp", "pt"))


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-drop alerts on the sensor-csv topic, clock msg_ts, records of a sensor in
    (msg_ts, kafka_partition, msg_offset) order; one log row per fired alert."""
    msgs = topic(spark, data_dir, "sensor-csv").select("kafka_partition", "msg_offset", "value", "msg_ts")
    good = parse_sensor_csv(msgs, keep=("kafka_partition", "msg_offset", "msg_ts")).where(~F.col("is_bad"))
    ordered = good.withColumn("t", F.unix_micros("msg_ts"))
    return no_drop_alerts(ordered, key="id", order=["t", "kafka_partition", "msg_offset"], clock="msg_ts",
                          value="temp")


def sensor_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed pass giving each sensor's reading count and whether a no-drop alert
    fired; both are tables upserted by sensor id."""
    r = readings(spark, data_dir).select("seq", "id", "temp", "pt")
    counts = r.groupBy("id").agg(F.count(F.lit(1)).alias("reading_count"))
    alerted = no_drop_alerts(r).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(alerted, "id", "left").select(
        "id", "reading_count", F.coalesce(F.col("n") > 0, F.lit(False)).alias("alerted"))


def sensor_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, high readings (> 30), jump alerts and no-drop alerts."""
    r = readings(spark, data_dir).select("seq", "id", "temp", "pt")
    base = r.groupBy("id").agg(F.count(F.lit(1)).alias("reading_count"),
                               F.count(F.when(F.col("temp") > 30.0, 1)).alias("high_count"))
    jumps = jump_flags(r.where(F.col("temp").isNotNull()).select("seq", "id", "temp")).groupBy("id").agg(
        F.count(F.when(F.col("jump"), 1)).alias("jump_count"))
    drops = no_drop_alerts(r).groupBy("id").agg(F.count(F.lit(1)).alias("no_drop_count"))
    out = base.join(jumps, "id", "left").join(drops, "id", "left")
    return out.select("id", "reading_count", "high_count", F.coalesce("jump_count", F.lit(0)).alias("jump_count"),
                      F.coalesce("no_drop_count", F.lit(0)).alias("no_drop_count"))


def delayed_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading passed on plus a follow-up row per sensor 2 s of processing time later."""
    return delayed_followups(readings(spark, data_dir).select("seq", "id", "pt"))


# Reference SQL (DuckDB).  The no-drop rule is a fold over each sensor's rows; it
# is stated here as a recursive query over the rows in order, one step per row.

NO_DROP_ALERT_ROWS_SQL = """
WITH RECURSIVE r AS (
  SELECT id, epoch_us(pt) AS t, temp, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
  FROM readings WHERE temp IS NOT NULL),
steps(id, n, last, due, fired) AS (
  SELECT id, n, temp, t + 10000000, NULL::BIGINT FROM r WHERE n = 1
  UNION ALL
  SELECT r.id, r.n, r.temp,
         CASE
           WHEN (s.due IS NULL OR s.due <= r.t) AND r.temp > s.last THEN r.t + 10000000
           WHEN s.due IS NOT NULL AND s.due <= r.t THEN NULL
           WHEN r.temp < s.last THEN NULL
           ELSE s.due END,
         CASE WHEN s.due IS NOT NULL AND s.due <= r.t THEN s.due END
  FROM steps s JOIN r ON r.id = s.id AND r.n = s.n + 1),
last_step AS (SELECT id, max(n) AS n FROM r GROUP BY id),
fired AS (
  SELECT id, fired AS due FROM steps WHERE fired IS NOT NULL
  UNION ALL
  SELECT s.id, s.due FROM steps s JOIN last_step l ON s.id = l.id AND s.n = l.n WHERE s.due IS NOT NULL)
SELECT id, make_timestamptz(due - 10000000) AS armed_at, make_timestamptz(due) AS fired_at FROM fired
"""

ALERT_LOG_SQL = r"""
WITH RECURSIVE m AS (
  SELECT kafka_partition, msg_offset, msg_ts, value, string_split(value, ',') AS f
  FROM messages WHERE topic = 'sensor-csv'),
p AS (
  SELECT *, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_v,
         regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t3 FROM m),
q AS (
  SELECT *, CASE WHEN regexp_full_match(t3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(t3 AS DOUBLE) END AS temp_v FROM p),
g AS (
  SELECT f[1] AS id, msg_ts, kafka_partition, msg_offset, temp_v AS temp FROM q
  WHERE value IS NOT NULL AND len(f) >= 3 AND ts_v IS NOT NULL AND temp_v IS NOT NULL AND isfinite(temp_v)),
r AS (
  SELECT id, epoch_us(msg_ts) AS t, temp,
         row_number() OVER (PARTITION BY id ORDER BY msg_ts, kafka_partition, msg_offset) AS n
  FROM g),
steps(id, n, last, due, fired) AS (
  SELECT id, n, temp, t + 10000000, NULL::BIGINT FROM r WHERE n = 1
  UNION ALL
  SELECT r.id, r.n, r.temp,
         CASE
           WHEN (s.due IS NULL OR s.due <= r.t) AND r.temp > s.last THEN r.t + 10000000
           WHEN s.due IS NOT NULL AND s.due <= r.t THEN NULL
           WHEN r.temp < s.last THEN NULL
           ELSE s.due END,
         CASE WHEN s.due IS NOT NULL AND s.due <= r.t THEN s.due END
  FROM steps s JOIN r ON r.id = s.id AND r.n = s.n + 1),
last_step AS (SELECT id, max(n) AS n FROM r GROUP BY id),
fired AS (
  SELECT id, fired AS due FROM steps WHERE fired IS NOT NULL
  UNION ALL
  SELECT s.id, s.due FROM steps s JOIN last_step l ON s.id = l.id AND s.n = l.n WHERE s.due IS NOT NULL)
SELECT id, make_timestamptz(due - 10000000) AS armed_at, make_timestamptz(due) AS fired_at FROM fired
"""

SENSOR_MONITOR_SQL = """
WITH a AS (""" + NO_DROP_ALERT_ROWS_SQL + """)
SELECT r.id, count(*) AS reading_count, bool_or(a.n > 0) IS TRUE AS alerted
FROM readings r LEFT JOIN (SELECT id, count(*) AS n FROM a GROUP BY id) a ON a.id = r.id
GROUP BY r.id
"""

SENSOR_ALERT_SUMMARY_SQL = """
WITH a AS (""" + NO_DROP_ALERT_ROWS_SQL + """),
j AS (SELECT id, coalesce(abs(temp - lag(temp) OVER (PARTITION BY id ORDER BY seq)) > 30.0, false) AS jump
      FROM readings WHERE temp IS NOT NULL),
b AS (SELECT id, count(*) AS reading_count, count(*) FILTER (WHERE temp > 30.0) AS high_count
      FROM readings GROUP BY id)
SELECT b.id, b.reading_count, b.high_count,
       coalesce((SELECT count(*) FILTER (WHERE jump) FROM j WHERE j.id = b.id), 0) AS jump_count,
       coalesce((SELECT count(*) FROM a WHERE a.id = b.id), 0) AS no_drop_count
FROM b
"""

DELAYED_FOLLOWUP_SQL = """
SELECT 'row' AS kind, seq, id, pt AS at FROM readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, NULL::BIGINT AS seq, id, pt + INTERVAL 2 SECOND AS at FROM readings
"""
