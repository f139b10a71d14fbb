"""Parsing, filtering, routing and merging of readings and sensor topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.routing import high_low_tag
from skein.sources.messages import decode_json_readings, parse_sensor_csv
from skein.sources.tables import messages, readings, topic


def parse_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor-csv record with ``is_bad`` and the parsed id, ts and temp."""
    return parse_sensor_csv(topic(spark, data_dir, "sensor-csv"))


def sensor_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad sensor-csv records with their partition, offset and raw value."""
    msgs = topic(spark, data_dir, "sensor-csv")
    parsed = parse_sensor_csv(msgs, keep=("kafka_partition", "msg_offset", "value"))
    return parsed.where(F.col("is_bad")).select("kafka_partition", "msg_offset", "value")


def sensor_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-json records that do not decode, with their partition, offset and raw value."""
    decoded = decode_json_readings(topic(spark, data_dir, "sensor-json"), keep=("kafka_partition", "msg_offset", "value"))
    return decoded.where(F.col("is_bad")).select("kafka_partition", "msg_offset", "value")


def good_csv_readings(spark: SparkSession, data_dir: str, keep=("kafka_partition", "msg_offset")) -> DataFrame:
    parsed = parse_sensor_csv(topic(spark, data_dir, "sensor-csv"), keep=keep)
    return parsed.where(~F.col("is_bad")).drop("is_bad")


def route_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good sensor-csv readings tagged 'high' (temp > 30) or 'low'; write with
    ``write_branches`` to get one output per branch in a single pass."""
    good = good_csv_readings(spark, data_dir)
    return good.select("kafka_partition", "msg_offset", "id", "ts", "temp", high_low_tag("temp").alias("tag"))


def side_output_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """High sensor-csv lines pass on as raw text (branch 'main'); the rest go to the
    side output as (id, temp) pairs (branch 'side')."""
    good = good_csv_readings(spark, data_dir, keep=("kafka_partition", "msg_offset", "value"))
    high = F.col("temp") > F.lit(30.0)
    return good.select(
        "kafka_partition", "msg_offset",
        F.when(high, F.lit("main")).otherwise(F.lit("side")).alias("branch"),
        F.when(high, F.col("value")).alias("line"),
        F.when(~high, F.col("id")).alias("id"),
        F.when(~high, F.col("temp")).alias("temp"))


def decode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sensor-json records as typed readings (numbers may be quoted)."""
    decoded = decode_json_readings(topic(spark, data_dir, "sensor-json"))
    return decoded.where(~F.col("is_bad")).drop("is_bad")


def unified_reading_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sensor topics decoded into one typed feed; bad records are left out and
    producer retries (same topic, partition, key and value) collapse to the record
    with the smallest offset."""
    msgs = messages(spark, data_dir).where(F.col("topic").isin("sensor-csv", "sensor-json"))
    # offsets are unique within a topic partition, so min_by is exact (and a hash aggregate)
    first = msgs.groupBy("topic", "kafka_partition", "key", "value").agg(
        F.min("msg_offset").alias("msg_offset"), F.min_by("msg_ts", "msg_offset").alias("msg_ts"))
    first = first.select("topic", "kafka_partition", "value", "msg_offset", "msg_ts")
    keep = ("topic", "kafka_partition", "msg_offset", "msg_ts")
    csv = parse_sensor_csv(first.where(F.col("topic") == "sensor-csv"), keep=keep)
    js = decode_json_readings(first.where(F.col("topic") == "sensor-json"), keep=keep)
    both = csv.unionByName(js).where(~F.col("is_bad"))
    return both.select("topic", "kafka_partition", "msg_offset", "id", "ts", "temp", "msg_ts")


def filter_hot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with temp strictly above 30 degrees (the filter reaches the scan)."""
    return readings(spark, data_dir).where(F.col("temp") > F.lit(30.0))


def split_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged high or low at 30 degrees; ``select_tags`` picks branches."""
    r = readings(spark, data_dir)
    return r.select("seq", "id", "ts", "temp", high_low_tag("temp").alias("tag"))


def connect_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as (id, temp) pairs and whole low readings merged into one
    output with a common schema (ts null on high rows)."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "temp")
    high = r.where(F.col("temp") > 30.0).select("seq", F.lit("high").alias("tag"), "id", "temp")
    low = r.where(~(F.col("temp") > 30.0) | F.col("temp").isNull()).select(
        "seq", F.lit("low").alias("tag"), "id", "ts", "temp")
    return high.unionByName(low, allowMissingColumns=True).select("seq", "tag", "id", "ts", "temp")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings and good sensor-csv readings in one stream, duplicates kept."""
    typed = readings(spark, data_dir).select("id", "ts", "temp")
    parsed = good_csv_readings(spark, data_dir, keep=()).select("id", "ts", "temp")
    return typed.unionByName(parsed)


def dedup_redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated deliveries (equal id, ts and temp; null equals null), keeping
    the first arrival.  A hash aggregate with map-side partial results."""
    r = readings(spark, data_dir)
    first = r.groupBy("id", "ts", "temp").agg(F.min("seq").alias("seq"), F.min_by("pt", "seq").alias("pt"))
    return first.select("seq", "id", "ts", "temp", "pt")


# Reference SQL (DuckDB) for the jobs above.

PARSE_SENSOR_LINES_SQL = r"""
WITH m AS (
  SELECT kafka_partition, msg_offset, value, string_split(value, ',') AS f
  FROM messages WHERE topic = 'sensor-csv'),
p AS (
  SELECT *, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_v,
         regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t3
  FROM m),
q AS (
  SELECT *, CASE WHEN regexp_full_match(t3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(t3 AS DOUBLE) END AS temp_v
  FROM p),
g AS (
  SELECT *, coalesce(value IS NOT NULL AND len(f) >= 3 AND ts_v IS NOT NULL AND temp_v IS NOT NULL
                     AND isfinite(temp_v), false) AS good
  FROM q)
SELECT kafka_partition, msg_offset, NOT good AS is_bad,
       CASE WHEN good THEN f[1] END AS id, CASE WHEN good THEN ts_v END AS ts,
       CASE WHEN good THEN temp_v END AS temp
FROM g
"""

ROUTE_HIGH_LOW_SQL = r"""
WITH p AS (""" + PARSE_SENSOR_LINES_SQL + r""")
SELECT kafka_partition, msg_offset, id, ts, temp, CASE WHEN temp > 30.0 THEN 'high' ELSE 'low' END AS tag
FROM p WHERE NOT is_bad
"""

SIDE_OUTPUT_SPLIT_SQL = r"""
WITH p AS (""" + PARSE_SENSOR_LINES_SQL + r""")
SELECT p.kafka_partition, p.msg_offset,
       CASE WHEN temp > 30.0 THEN 'main' ELSE 'side' END AS branch,
       CASE WHEN temp > 30.0 THEN m.value END AS line,
       CASE WHEN temp > 30.0 THEN NULL ELSE id END AS id,
       CASE WHEN temp > 30.0 THEN NULL ELSE temp END AS temp
FROM p JOIN messages m ON m.topic = 'sensor-csv' AND m.kafka_partition = p.kafka_partition
                       AND m.msg_offset = p.msg_offset
WHERE NOT is_bad
"""

DECODE_JSON_MESSAGES_SQL = r"""
WITH m AS (
  SELECT kafka_partition, msg_offset,
         try(json_extract_string(value, '$.id')) AS id,
         try(json_type(value, '$.id')) AS id_type,
         try(json_extract_string(value, '$.ts')) AS ts_text,
         try(json_extract_string(value, '$.temp')) AS temp_text
  FROM messages WHERE topic = 'sensor-json' AND json_valid(value) AND json_type(value) = 'OBJECT'),
d AS (
  SELECT kafka_partition, msg_offset, id, TRY_CAST(ts_text AS BIGINT) AS ts,
         TRY_CAST(CASE WHEN regexp_full_match(temp_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN temp_text END AS DOUBLE) AS temp,
         temp_text
  FROM m
  WHERE id IS NOT NULL AND id_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+'))
SELECT kafka_partition, msg_offset, id, ts, temp FROM d
WHERE ts IS NOT NULL AND (temp_text IS NULL OR (temp IS NOT NULL AND isfinite(temp)))
"""

SENSOR_JSON_QUARANTINE_SQL = """
WITH good AS (""" + DECODE_JSON_MESSAGES_SQL + """)
SELECT kafka_partition, msg_offset, value
FROM (SELECT * FROM messages WHERE topic = 'sensor-json') ANTI JOIN good USING (kafka_partition, msg_offset)
"""

UNIFIED_READING_FEED_SQL = r"""
WITH first AS (
  SELECT topic, kafka_partition, key, value, min(msg_offset) AS msg_offset
  FROM messages WHERE topic IN ('sensor-csv', 'sensor-json')
  GROUP BY topic, kafka_partition, key, value),
kept AS (
  SELECT m.* FROM messages m JOIN first f
    ON m.topic = f.topic AND m.kafka_partition = f.kafka_partition AND m.msg_offset = f.msg_offset),
c AS (
  SELECT topic, kafka_partition, msg_offset, msg_ts, value, string_split(value, ',') AS f
  FROM kept WHERE topic = 'sensor-csv'),
cp AS (
  SELECT *, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
         regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t3
  FROM c),
cq AS (
  SELECT topic, kafka_partition, msg_offset, f[1] AS id, ts,
         CASE WHEN regexp_full_match(t3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(t3 AS DOUBLE) END AS temp, msg_ts, value, len(f) AS nf
  FROM cp),
j AS (
  SELECT topic, kafka_partition, msg_offset, msg_ts,
         try(json_extract_string(value, '$.id')) AS id,
         try(json_extract_string(value, '$.ts')) AS ts_text,
         try(json_extract_string(value, '$.temp')) AS temp_text
  FROM kept WHERE topic = 'sensor-json' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND try(json_type(value, '$.id')) = 'VARCHAR'),
jd AS (
  SELECT topic, kafka_partition, msg_offset, id, TRY_CAST(ts_text AS BIGINT) AS ts,
         TRY_CAST(CASE WHEN regexp_full_match(temp_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN temp_text END AS DOUBLE) AS temp, temp_text, msg_ts
  FROM j WHERE id IS NOT NULL AND regexp_full_match(ts_text, '-?[0-9]+'))
SELECT topic, kafka_partition, msg_offset, id, ts, temp, msg_ts FROM cq
WHERE value IS NOT NULL AND nf >= 3 AND ts IS NOT NULL AND temp IS NOT NULL AND isfinite(temp)
UNION ALL
SELECT topic, kafka_partition, msg_offset, id, ts, temp, msg_ts FROM jd
WHERE ts IS NOT NULL AND (temp_text IS NULL OR (temp IS NOT NULL AND isfinite(temp)))
"""

FILTER_HOT_READINGS_SQL = """
SELECT seq, id, ts, temp, pt FROM readings WHERE temp > 30.0
"""

SPLIT_HIGH_LOW_SQL = """
SELECT seq, id, ts, temp, CASE WHEN temp > 30.0 THEN 'high' ELSE 'low' END AS tag FROM readings
"""

CONNECT_HIGH_LOW_SQL = """
SELECT seq, 'high' AS tag, id, NULL::BIGINT AS ts, temp FROM readings WHERE temp > 30.0
UNION ALL
SELECT seq, 'low' AS tag, id, ts, temp FROM readings WHERE temp IS NULL OR temp <= 30.0
"""

UNION_SOURCES_SQL = r"""
WITH p AS (""" + PARSE_SENSOR_LINES_SQL + r""")
SELECT id, ts, temp FROM readings
UNION ALL
SELECT id, ts, temp FROM p WHERE NOT is_bad
"""

DEDUP_REDELIVERED_READINGS_SQL = """
SELECT seq, id, ts, temp, pt FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts, temp ORDER BY seq) AS n FROM readings)
WHERE n = 1
"""

SENSOR_CSV_QUARANTINE_SQL = r"""
WITH p AS (""" + PARSE_SENSOR_LINES_SQL + r""")
SELECT p.kafka_partition, p.msg_offset, m.value
FROM p JOIN messages m ON m.topic = 'sensor-csv' AND m.kafka_partition = p.kafka_partition
                       AND m.msg_offset = p.msg_offset
WHERE p.is_bad
"""
