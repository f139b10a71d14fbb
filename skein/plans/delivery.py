"""Delivery jobs: upserts into relational tables, search indexes and key-value
hashes; appends to tables, topics and files.

Each returns what the target holds after the job (or the rows it receives),
computed so that repeating a batch changes nothing: upserts first reduce to one
row per key, and appends carry ids derived from the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.numbers import double_text
from skein.sinks.documents import document_id, json_value
from skein.sinks.jdbc import mysql_upserts
from skein.sinks.upsert import latest_per_key, upsert_image
from skein.sources.messages import parse_sensor_csv
from skein.sources.tables import read_table, readings, topic


def latest_temp_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest_temp table after upserting, per sensor, the temperature text of
    its latest sensor-csv record (greatest msg_ts, partition, offset)."""
    msgs = topic(spark, data_dir, "sensor-csv").select("kafka_partition", "msg_offset", "value", "msg_ts")
    good = parse_sensor_csv(msgs, keep=("kafka_partition", "msg_offset", "msg_ts")).where(~F.col("is_bad"))
    latest = latest_per_key(good, ["id"], F.struct("msg_ts", "kafka_partition", "msg_offset"), ["temp"])
    updates = latest.select("id", double_text("temp").alias("temp"))
    return upsert_image(read_table(spark, data_dir, "latest_temp"), updates, ["id"])


def latest_temp_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hash field per sensor: the text of its latest non-null temperature."""
    r = readings(spark, data_dir).select("seq", "id", "temp").where(F.col("temp").isNotNull())
    latest = latest_per_key(r, ["id"], "seq", ["temp"])
    return latest.select("id", double_text("temp").alias("temp"))


def latest_temp_mysql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same as upsert statements for MySQL, one per sensor.

    They can run in any order and again, to load or repair the table ``sensor_id``.
    """
    return latest_temp_hash(spark, data_dir).select("id", mysql_upserts("sensor_id", "id", "temp").alias("statement"))


def sensor_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count table keyed by sensor after the input is consumed."""
    return readings(spark, data_dir).groupBy("id").agg(F.count("id").alias("ct"))


def max_per_second_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature per sensor and second as index documents keyed id_ts."""
    g = readings(spark, data_dir).groupBy("id", "ts").agg(F.max("temp").alias("max_temp"))
    return g.select(F.concat_ws("_", "id", F.col("ts").cast("string")).alias("doc_id"), "id", "ts", "max_temp")


def projection_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, temp) of every reading, as appended to the declared table."""
    return readings(spark, data_dir).select("id", "temp")


#: The SQL half of ``double_insert``.
PROJECT_ID_TEMP = "SELECT id, temp FROM {rows}"


def double_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two equivalent queries -- columns and SQL -- written into one sink."""
    r = readings(spark, data_dir)
    return r.select("id", "temp").unionByName(spark.sql(PROJECT_ID_TEMP, rows=r))


def json_topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message {id, temp} per reading, with the reading's seq."""
    return readings(spark, data_dir).select("seq", json_value("id", "temp").alias("value"))


def reading_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per reading with id, ts and temp as text and no document id."""
    r = readings(spark, data_dir)
    return r.select("id", F.col("ts").cast("string").alias("ts"), double_text("temp").alias("temp"))


def typed_documents_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (id, temp) documents whose ids come from the job name and seq, so a
    retried batch overwrites its own documents."""
    r = readings(spark, data_dir)
    return r.select("seq", document_id("typed_documents_append", "seq").alias("doc_id"), "id", "temp")


# Reference SQL (DuckDB) for the jobs above.

LATEST_TEMP_UPSERT_SQL = r"""
WITH m AS (
  SELECT kafka_partition, msg_offset, msg_ts, value, string_split(value, ',') AS f
  FROM messages WHERE topic = 'sensor-csv'),
p AS (
  SELECT *, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_v,
         regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t3 FROM m),
q AS (
  SELECT *, CASE WHEN regexp_full_match(t3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(t3 AS DOUBLE) END AS temp_v FROM p),
g AS (
  SELECT f[1] AS id, temp_v, msg_ts, kafka_partition, msg_offset FROM q
  WHERE value IS NOT NULL AND len(f) >= 3 AND ts_v IS NOT NULL AND temp_v IS NOT NULL AND isfinite(temp_v)),
u AS (SELECT id, CAST(arg_max(temp_v, (msg_ts, kafka_partition, msg_offset)) AS VARCHAR) AS temp FROM g GROUP BY id)
SELECT id, temp FROM latest_temp WHERE id NOT IN (SELECT id FROM u)
UNION ALL
SELECT id, temp FROM u
"""

LATEST_TEMP_HASH_SQL = """
SELECT id, CAST(arg_max(temp, seq) AS VARCHAR) AS temp FROM readings WHERE temp IS NOT NULL GROUP BY id
"""

LATEST_TEMP_MYSQL_SCRIPT_SQL = r"""
WITH l AS (SELECT id, CAST(arg_max(temp, seq) AS VARCHAR) AS temp FROM readings WHERE temp IS NOT NULL GROUP BY id)
SELECT id, format('INSERT INTO sensor_id(id,temp) VALUE({2}{0}{2},{2}{1}{2}) ON DUPLICATE KEY UPDATE temp={2}{1}{2};',
                  replace(replace(id, '\', '\\'), chr(39), chr(39) || chr(39)), temp, chr(39)) AS statement
FROM l
"""

SENSOR_COUNT_UPSERT_SQL = "SELECT id, count(id) AS ct FROM readings GROUP BY id"

MAX_PER_SECOND_UPSERT_SQL = """
SELECT id || '_' || CAST(ts AS VARCHAR) AS doc_id, id, ts, max(temp) AS max_temp FROM readings GROUP BY id, ts
"""

PROJECTION_APPEND_SQL = "SELECT id, temp FROM readings"

DOUBLE_INSERT_SQL = "SELECT id, temp FROM readings UNION ALL SELECT id, temp FROM readings"

READING_DOCUMENTS_SQL = "SELECT id, CAST(ts AS VARCHAR) AS ts, CAST(temp AS VARCHAR) AS temp FROM readings"
