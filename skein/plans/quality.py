"""Data-quality reports on the reading stream: late arrivals and silent sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.eventtime import arrival_watermark
from skein.operators.scan import Agg, column_bounds, running
from skein.sources.messages import decode_json_readings, parse_sensor_csv
from skein.sources.tables import messages, readings


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, readings that arrived behind the stream's event-time
    frontier (ts smaller than the greatest ts of all earlier arrivals), and the
    largest such lag in seconds (null when none was late).

    This is what a watermark delay has to cover: with a delay below a sensor's
    max_lag_seconds some of its readings meet an expired window."""
    r = readings(spark, data_dir).select("seq", "id", "ts")
    with_front = arrival_watermark(r, delay=0, name="front")
    lag = F.col("front") - F.col("ts")
    return with_front.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(lag > 0, 1)).alias("late_readings"),
        F.max(F.when(lag > 0, lag)).alias("max_lag_seconds"))


def sensor_silences(spark: SparkSession, data_dir: str, min_gap_seconds: int = 60) -> DataFrame:
    """Stretches of event time longer than ``min_gap_seconds`` in which a sensor
    sent nothing: id, silent_from (ts of the reading before the gap), silent_to
    (ts of the next reading) and seconds."""
    r = readings(spark, data_dir).select("id", "ts")
    count, ranges = column_bounds(r, "ts")
    per_ts = r.groupBy("id", "ts").agg(F.count(F.lit(1)).alias("c"))
    prev = running(per_ts, ["id"], ["ts"], [Agg("prev", "max", F.col("ts"), inclusive=False)],
                   bounds=(*ranges["ts"], count), counted=r)
    gaps = prev.where(F.col("ts") - F.col("prev") > F.lit(min_gap_seconds))
    return gaps.select("id", F.col("prev").alias("silent_from"), F.col("ts").alias("silent_to"),
                       (F.col("ts") - F.col("prev")).alias("seconds"))


def message_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition of the message log: records, records with a null
    value, producer retries (records repeating the key and value of an earlier
    record of the same partition) and records that do not decode (sensor topics;
    word lines always decode)."""
    keep = ("topic", "kafka_partition", "msg_offset", "key", "value")
    m = messages(spark, data_dir).select(*keep)
    csv = parse_sensor_csv(m.where(F.col("topic") == "sensor-csv"), keep=keep)
    js = decode_json_readings(m.where(F.col("topic") == "sensor-json"), keep=keep)
    words = m.where(~F.col("topic").isin("sensor-csv", "sensor-json")).withColumn("is_bad", F.lit(False))
    decoded = csv.select(*keep, "is_bad").unionByName(js.select(*keep, "is_bad")).unionByName(words)
    copies = decoded.groupBy("topic", "kafka_partition", "key", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_bad").cast("int")).alias("bad"))
    return copies.groupBy("topic", "kafka_partition").agg(
        F.sum("n").alias("records"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_values"),
        F.sum(F.col("n") - 1).alias("retries"), F.sum("bad").alias("bad_records"))


# Reference SQL (DuckDB) for the reports above.

LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (
  SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS lag
  FROM readings)
SELECT id, count(*) AS readings, count(*) FILTER (WHERE lag > 0) AS late_readings,
       max(lag) FILTER (WHERE lag > 0) AS max_lag_seconds
FROM r GROUP BY id
"""

SENSOR_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT id, ts FROM readings),
g AS (SELECT id, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS prev, ts FROM t)
SELECT id, prev AS silent_from, ts AS silent_to, ts - prev AS seconds FROM g WHERE ts - prev > 60
"""

MESSAGE_LOG_HEALTH_SQL = r"""
WITH c AS (
  SELECT kafka_partition, msg_offset, value, string_split(value, ',') AS f
  FROM messages WHERE topic = 'sensor-csv'),
cb AS (
  SELECT kafka_partition, msg_offset,
         NOT coalesce(value IS NOT NULL AND len(f) >= 3
           AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
           AND regexp_full_match(regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)), false) AS bad
  FROM c),
j AS (
  SELECT kafka_partition, msg_offset, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND try(json_type(value, '$.id')) = 'VARCHAR' THEN value END AS obj
  FROM messages WHERE topic = 'sensor-json'),
jf AS (
  SELECT kafka_partition, msg_offset, try(json_extract_string(obj, '$.id')) AS id,
         try(json_extract_string(obj, '$.ts')) AS ts_text, try(json_extract_string(obj, '$.temp')) AS temp_text, obj
  FROM j),
jb AS (
  SELECT kafka_partition, msg_offset,
         NOT coalesce(obj IS NOT NULL AND id IS NOT NULL AND regexp_full_match(ts_text, '-?[0-9]+')
           AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
           AND (temp_text IS NULL OR (regexp_full_match(temp_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(temp_text AS DOUBLE)))), false) AS bad
  FROM jf),
b AS (SELECT 'sensor-csv' AS topic, * FROM cb UNION ALL SELECT 'sensor-json' AS topic, * FROM jb),
m AS (
  SELECT m.topic, m.kafka_partition, m.key, m.value, coalesce(b.bad, false) AS bad
  FROM messages m LEFT JOIN b ON b.topic = m.topic AND b.kafka_partition = m.kafka_partition
                              AND b.msg_offset = m.msg_offset),
g AS (SELECT topic, kafka_partition, key, value, count(*) AS n, sum(bad::INT) AS bad
      FROM m GROUP BY topic, kafka_partition, key, value)
SELECT topic, kafka_partition, sum(n)::BIGINT AS records,
       sum(CASE WHEN value IS NULL THEN n ELSE 0 END)::BIGINT AS null_values,
       sum(n - 1)::BIGINT AS retries, sum(bad)::BIGINT AS bad_records
FROM g GROUP BY topic, kafka_partition
"""
