"""Per-sensor running results in arrival order, one output row per reading.

Each is a running aggregate over the sensor's rows up to the current one,
computed with the bucketed scan (``skein.operators.scan``), so a sensor that
sends a large share of all readings is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.numbers import exact_sum
from skein.operators.changelog import retract_log
from skein.operators.scan import Agg, block_of, column_bounds, in_blocks, running
from skein.operators.table_aggregate import Extremes, aggregate_table
from skein.operators.topn import top_n_per_key
from skein.sources.messages import decode_json_readings
from skein.sources.tables import readings, topic

#: Count windows are summed up in blocks of so many.
COUNTS_PER_BLOCK = 10_000


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum temperature per sensor; the other field (ts) keeps the
    sensor's first record."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "temp")
    out = running(r, ["id"], ["seq"], [
        Agg("first_ts", "first", F.col("ts"), by=F.col("seq")),
        Agg("max_temp", "max", F.col("temp")),
    ])
    return out.select("seq", "id", "first_ts", "max_temp")


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running whole record with the highest temperature per sensor; among equal
    temperatures the earliest arrival wins, and null temperatures never win."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "temp")
    best = F.when(F.col("temp").isNotNull(),
                  F.struct(F.col("temp").alias("t"), (-F.col("seq")).alias("neg_seq"), F.col("ts").alias("ts")))
    out = running(r, ["id"], ["seq"], [Agg("best", "max", best)])
    return out.select("seq", "id", (-F.col("best.neg_seq")).alias("best_seq"), F.col("best.ts").alias("best_ts"),
                      F.col("best.t").alias("best_temp"))


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fold per sensor: the latest arrival's ts and the highest temperature so far."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "temp")
    out = running(r, ["id"], ["seq"], [Agg("max_temp", "max", F.col("temp"))])
    return out.select("seq", "id", "ts", "max_temp")


def arrival_count_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative count and maximum temperature per sensor in arrival order (an OVER
    window on a ROWS frame ordered by seq)."""
    r = readings(spark, data_dir).select("seq", "id", "temp")
    out = running(r, ["id"], ["seq"], [Agg("ct", "count", F.lit(1)), Agg("max_temp", "max", F.col("temp"))])
    return out.select("seq", "id", "ct", "max_temp")


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per sensor as a retract changelog of (is_add, row) records."""
    r = readings(spark, data_dir).select("seq", "id")
    out = running(r, ["id"], ["seq"], [Agg("ct", "count", F.lit(1))])
    return retract_log(out, ["seq"], ["id"], [F.col("ct") - 1], [F.col("ct")], ["ct"], F.col("ct") == 1)


def json_minmax_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running min and max temperature per sensor from JSON messages, in
    (msg_ts, kafka_partition, msg_offset) order, as a retract changelog."""
    msgs = topic(spark, data_dir, "sensor-json").select(
        "kafka_partition", "msg_offset", "value", F.unix_micros("msg_ts").alias("t"))
    decoded = decode_json_readings(msgs, keep=("kafka_partition", "msg_offset", "t")).where(~F.col("is_bad"))
    order = ["t", "kafka_partition", "msg_offset"]
    out = running(decoded, ["id"], order, [
        Agg("n_before", "count", F.lit(1), inclusive=False),
        Agg("old_min", "min", F.col("temp"), inclusive=False),
        Agg("old_max", "max", F.col("temp"), inclusive=False),
        Agg("min_temp", "min", F.col("temp")),
        Agg("max_temp", "max", F.col("temp")),
    ])
    return retract_log(out, ["kafka_partition", "msg_offset"], ["id"],
                       [F.col("old_min"), F.col("old_max")], [F.col("min_temp"), F.col("max_temp")],
                       ["min_temp", "max_temp"], F.col("n_before") == 0)


def sensor_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final minimum and maximum temperature per sensor."""
    return readings(spark, data_dir).groupBy("id").agg(F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))


def top2_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two highest temperatures per sensor with rank 1 and 2; equal values take
    both ranks and null temperatures are ignored."""
    r = readings(spark, data_dir).select("seq", "id", "temp").where(F.col("temp").isNotNull())
    top = top_n_per_key(r, ["id"], [F.col("temp").desc(), F.col("seq")], 2,
                        salt=F.pmod(F.xxhash64("seq"), F.lit(64)))
    return top.select("id", "temp", "rank")


def extreme_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's two hottest and two coldest readings, by an aggregate written in Python."""
    r = readings(spark, data_dir).select("id", "temp", "seq", "ts").where("temp is not null and not isnan(temp)")
    found = aggregate_table(r, "id", Extremes(2, ["temp", "seq", "ts"]),
                            "kind string, rank int, temp double, seq bigint, ts bigint")
    return found.select("id", "kind", "rank", "seq", "ts", "temp")


def count_tumble_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of temperatures over each full group of 5 consecutive readings of a sensor."""
    r = readings(spark, data_dir).select("seq", "id", "temp")
    numbered = running(r, ["id"], ["seq"], [Agg("n", "count", F.lit(1))])
    grouped = numbered.groupBy("id", F.expr("(n - 1) div 5 + 1").alias("window_no")).agg(
        F.count(F.lit(1)).alias("ct"), exact_sum("temp").alias("sum_temp"))
    return grouped.where(F.col("ct") == 5)


def count_slide_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every second reading n of a sensor, the sum over rows max(1, n-4)..n.

    Each row is sent to the (at most three) firings that cover it and summed
    there, so no per-sensor state or self-join is needed."""
    r = readings(spark, data_dir).select("seq", "id", "temp")
    count, ranges = column_bounds(r, "seq")
    numbered = running(r, ["id"], ["seq"], [Agg("n", "count", F.lit(1))], bounds=(*ranges["seq"], count))
    dealt = in_blocks(numbered, ["id"], F.col("n"), F.col("n") + 4, COUNTS_PER_BLOCK, count)
    targets = F.filter(F.sequence(F.col("n"), F.col("n") + 4),
                       lambda m: (m % 2 == 0) & (block_of(m, COUNTS_PER_BLOCK) == F.col("__block")))
    spread = dealt.select("id", "__block", "n", "temp", F.explode(targets).alias("row_no"))
    grouped = spread.groupBy("id", "__block", "row_no").agg(
        F.count(F.lit(1)).alias("ct"), F.max("n").alias("last_n"), exact_sum("temp").alias("sum_temp"))
    return grouped.where(F.col("last_n") == F.col("row_no")).select("id", "row_no", "ct", "sum_temp")


def jump_alert(spark: SparkSession, data_dir: str, max_diff: float = 30.0) -> DataFrame:
    """Flag readings whose temperature differs from the sensor's previous non-null
    temperature by strictly more than ``max_diff``."""
    r = readings(spark, data_dir).select("seq", "id", "temp").where(F.col("temp").isNotNull())
    return jump_flags(r, max_diff)


def jump_flags(r: DataFrame, max_diff: float = 30.0) -> DataFrame:
    """seq, id, prev_temp, temp, jump for rows with a non-null temp."""
    out = running(r, ["id"], ["seq"], [Agg("prev", "last", F.col("temp"), inclusive=False, by=F.col("seq"))])
    prev = F.col("prev")
    return out.select("seq", "id", prev.alias("prev_temp"), "temp",
                      F.coalesce(F.abs(F.col("temp") - prev) > F.lit(max_diff), F.lit(False)).alias("jump"))


# Reference SQL (DuckDB) for the jobs above.

ROLLING_MAX_SQL = """
SELECT seq, id, first_value(ts) OVER w AS first_ts, max(temp) OVER w AS max_temp
FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_MAX_BY_SQL = """
WITH b AS (
  SELECT seq, id,
         max(CASE WHEN temp IS NOT NULL THEN {'t': temp, 'neg_seq': -seq, 'ts': ts} END)
           OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM readings)
SELECT seq, id, -best.neg_seq AS best_seq, best.ts AS best_ts, best.t AS best_temp FROM b
"""

ROLLING_REDUCE_SQL = """
SELECT seq, id, ts, max(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
FROM readings
"""

ARRIVAL_COUNT_MAX_SQL = """
SELECT seq, id, count(*) OVER w AS ct, max(temp) OVER w AS max_temp
FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS ct FROM readings)
SELECT seq, true AS is_add, id, ct FROM c
UNION ALL
SELECT seq, false AS is_add, id, ct - 1 FROM c WHERE ct > 1
"""

JSON_MINMAX_CHANGELOG_SQL = """
WITH m AS (
  SELECT kafka_partition, msg_offset, msg_ts, value,
         try(json_extract_string(value, '$.id')) AS id,
         try(json_extract_string(value, '$.ts')) AS ts_text,
         try(json_extract_string(value, '$.temp')) AS temp_text
  FROM messages WHERE topic = 'sensor-json' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND try(json_type(value, '$.id')) = 'VARCHAR'),
d AS (
  SELECT kafka_partition, msg_offset, msg_ts, id,
         TRY_CAST(CASE WHEN regexp_full_match(temp_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN temp_text END AS DOUBLE) AS temp,
         temp_text
  FROM m
  WHERE id IS NOT NULL AND regexp_full_match(ts_text, '-?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL),
g AS (SELECT * FROM d WHERE temp_text IS NULL OR (temp IS NOT NULL AND isfinite(temp))),
r AS (
  SELECT kafka_partition, msg_offset, id,
         count(*) OVER before AS n_before,
         min(temp) OVER before AS old_min, max(temp) OVER before AS old_max,
         min(temp) OVER upto AS min_temp, max(temp) OVER upto AS max_temp
  FROM g
  WINDOW before AS (PARTITION BY id ORDER BY msg_ts, kafka_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         upto AS (PARTITION BY id ORDER BY msg_ts, kafka_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT kafka_partition, msg_offset, true AS is_add, id, min_temp, max_temp FROM r
WHERE n_before = 0 OR old_min IS DISTINCT FROM min_temp OR old_max IS DISTINCT FROM max_temp
UNION ALL
SELECT kafka_partition, msg_offset, false AS is_add, id, old_min, old_max FROM r
WHERE n_before > 0 AND (old_min IS DISTINCT FROM min_temp OR old_max IS DISTINCT FROM max_temp)
"""

SENSOR_MIN_MAX_SQL = """
SELECT id, min(temp) AS min_temp, max(temp) AS max_temp FROM readings GROUP BY id
"""

TOP2_PER_SENSOR_SQL = """
SELECT id, temp, rank FROM (
  SELECT id, temp, CAST(row_number() OVER (PARTITION BY id ORDER BY temp DESC, seq) AS INTEGER) AS rank
  FROM readings WHERE temp IS NOT NULL)
WHERE rank <= 2
"""

COUNT_TUMBLE_SUM_SQL = """
WITH n AS (SELECT id, temp, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM readings)
SELECT id, (n - 1) // 5 + 1 AS window_no, count(*) AS ct, sum(temp::DECIMAL(38, 10))::DOUBLE AS sum_temp
FROM n GROUP BY id, (n - 1) // 5 + 1 HAVING count(*) = 5
"""

COUNT_SLIDE_SUM_SQL = """
WITH n AS (
  SELECT id, row_number() OVER w AS row_no,
         count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ct,
         sum(temp::DECIMAL(38, 10)) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)::DOUBLE AS sum_temp
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, row_no, ct, sum_temp FROM n WHERE row_no % 2 = 0
"""

JUMP_ALERT_SQL = """
WITH r AS (
  SELECT seq, id, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS prev_temp, temp
  FROM readings WHERE temp IS NOT NULL)
SELECT seq, id, prev_temp, temp, coalesce(abs(temp - prev_temp) > 30.0, false) AS jump FROM r
"""

EXTREME_READINGS_SQL = """
WITH r AS (SELECT * FROM readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
n AS (SELECT id, seq, ts, temp, row_number() OVER (PARTITION BY id ORDER BY temp DESC, seq)::INT AS high,
             row_number() OVER (PARTITION BY id ORDER BY temp, seq)::INT AS low FROM r)
SELECT id, 'high' AS kind, high AS rank, seq, ts, temp FROM n WHERE high <= 2
UNION ALL
SELECT id, 'low', low, seq, ts, temp FROM n WHERE low <= 2
"""
