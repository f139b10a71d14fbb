"""SQL over readings: declared views, processing-time group windows, string
functions, a lateral table function and a user aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.tokens import count_parts
from skein.functions.udf import mean_aggregate, register_id_functions
from skein.operators.scan import column_bounds
from skein.operators.sessions import sessionize
from skein.sources.tables import readings, table_path

#: Declares the stored readings as a table with a fixed schema.
READINGS_DDL = """
CREATE OR REPLACE TEMPORARY VIEW readings_declared
  (seq BIGINT, id STRING, ts BIGINT, temp DOUBLE, pt TIMESTAMP)
USING parquet OPTIONS (path '{path}')
"""

#: Adds the event-time attribute; pt is the processing-time attribute.
READINGS_TIMED_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW readings_timed AS
SELECT seq, id, ts, temp, pt, timestamp_seconds(ts) AS rt FROM readings_declared
"""


def ddl_reading_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings declared in DDL with a fixed schema plus ``rt``, the event-time
    attribute, carrying a watermark 1 s behind the greatest rt."""
    spark.sql(READINGS_DDL.format(path=table_path(data_dir, "readings").replace("'", "\\'")))
    spark.sql(READINGS_TIMED_VIEW)
    return spark.table("readings_timed").withWatermark("rt", "1 second")


#: An insert-only selection of one sensor's rows.
APPEND_ONLY_SELECT = "SELECT seq, id, temp FROM {rows} WHERE id = :sensor"


def append_only_select(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """One sensor's (seq, id, temp) rows selected in SQL; exact id match.  Every row
    is final, so a stream of it runs in append mode."""
    return spark.sql(APPEND_ONLY_SELECT, args={"sensor": sensor}, rows=readings(spark, data_dir))


SQL_TUMBLE_PROCTIME_COUNT = """
SELECT id, window.start AS window_start, window.end AS window_end, count(*) AS ct
FROM {rows} GROUP BY id, window(pt, '10 seconds')
"""

SQL_HOP_PROCTIME_COUNT = """
SELECT id, window.start AS window_start, window.end AS window_end, count(*) AS ct
FROM {rows} GROUP BY id, window(pt, '10 seconds', '5 seconds')
"""

SQL_SESSION_PROCTIME_COUNT = """
SELECT id, session_window.start AS window_start, session_window.end AS window_end, count(*) AS ct
FROM {rows} GROUP BY id, session_window(pt, '5 seconds')
"""


def sql_tumble_proctime_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL count per sensor per 10 s processing-time window."""
    return spark.sql(SQL_TUMBLE_PROCTIME_COUNT, rows=readings(spark, data_dir).select("id", "pt"))


def sql_hop_proctime_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL count per sensor over 10 s of processing time every 5 s (size first)."""
    return spark.sql(SQL_HOP_PROCTIME_COUNT, rows=readings(spark, data_dir).select("id", "pt"))


def sql_session_proctime_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per sensor per processing-time session (5 s gap), as SQL text with
    ``session_window``; the same rows as ``sql_session_proctime_count``."""
    return spark.sql(SQL_SESSION_PROCTIME_COUNT, rows=readings(spark, data_dir).select("id", "pt"))


def sql_session_proctime_count(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Count per sensor per processing-time session with a 5 s gap.

    Spark plans the SQL form (``sql_session_proctime_count_text``) by sorting all
    rows of a sensor in one task, so a sensor sending a large share of the
    readings would hold up the job.  This runs the same grouping through the
    bucketed session operator, which splits a busy sensor across tasks."""
    r = readings(spark, data_dir).select("id", F.unix_micros("pt").alias("t"))
    count, ranges = column_bounds(r, "t")
    per_t = r.groupBy("id", "t").agg(F.count(F.lit(1)).alias("c"))
    gap = gap_seconds * 1_000_000
    s = sessionize(per_t, ["id"], "t", gap, weight="c", bounds=(*ranges["t"], count))
    return s.select("id", F.timestamp_micros("start").alias("window_start"),
                    F.timestamp_micros(F.col("last") + F.lit(gap)).alias("window_end"), "ct")


def window_apply_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's 10 s processing-time windows with all their rows handed to a
    window function: the count and the temperatures in arrival order."""
    r = readings(spark, data_dir).select("seq", "id", "temp", "pt")
    g = r.groupBy("id", F.window("pt", "10 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("ct"), F.array_sort(F.collect_list(F.struct("seq", "temp"))).alias("rows"))
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct",
                    F.transform("rows", lambda x: x["temp"]).alias("temps"))


def id_string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in code points, the part before the first '_', and the number of
    '_'-separated parts of every reading's id."""
    register_id_functions(spark)
    r = readings(spark, data_dir).select("seq", "id")
    return r.select("seq", "id", F.call_function("id_length", F.col("id")).alias("id_len"),
                    F.substring_index("id", "_", 1).alias("head"), count_parts("id", "_").alias("parts"))


ID_SPLIT_LATERAL = "SELECT r.seq, s.pos, s.word, s.len FROM {rows} r, LATERAL split_id(r.id) s"


def id_split_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading joined with the (word, length) rows the table function makes by
    splitting its id on underscores."""
    register_id_functions(spark)
    return spark.sql(ID_SPLIT_LATERAL, rows=readings(spark, data_dir).select("seq", "id"))


def avg_temp_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor through a (sum, count) accumulator aggregate."""
    agg = mean_aggregate("temp")
    merged = readings(spark, data_dir).groupBy("id").agg(*agg.merged())
    return merged.select("id", agg.finish.alias("avg_temp"))


# Reference SQL (DuckDB) for the jobs above.

DDL_READING_VIEW_SQL = "SELECT seq, id, ts, temp, pt, to_timestamp(ts) AS rt FROM readings"

APPEND_ONLY_SELECT_SQL = "SELECT seq, id, temp FROM readings WHERE id = 'sensor_1'"

SQL_TUMBLE_PROCTIME_COUNT_SQL = """
SELECT id, make_timestamptz(epoch_us(pt) // 10000000 * 10000000) AS window_start,
       make_timestamptz(epoch_us(pt) // 10000000 * 10000000 + 10000000) AS window_end, count(*) AS ct
FROM readings GROUP BY ALL
"""

SQL_HOP_PROCTIME_COUNT_SQL = """
WITH x AS (SELECT id, unnest(range(epoch_us(pt) // 5000000 * 5 - 5, epoch_us(pt) // 5000000 * 5 + 1, 5)) AS s
           FROM readings)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS ct
FROM x GROUP BY id, s
"""

SQL_SESSION_PROCTIME_COUNT_SQL = """
WITH g AS (SELECT id, epoch_us(pt) AS t,
                  CASE WHEN epoch_us(pt) - lag(epoch_us(pt)) OVER (PARTITION BY id ORDER BY pt) <= 5000000
                       THEN 0 ELSE 1 END AS new FROM readings),
n AS (SELECT id, t, sum(new) OVER (PARTITION BY id ORDER BY t, new DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT id, make_timestamptz(min(t)) AS window_start, make_timestamptz(max(t) + 5000000) AS window_end,
       count(*) AS ct
FROM n GROUP BY id, sn
"""

WINDOW_APPLY_TEMPS_SQL = """
SELECT id, make_timestamptz(epoch_us(pt) // 10000000 * 10000000) AS window_start,
       make_timestamptz(epoch_us(pt) // 10000000 * 10000000 + 10000000) AS window_end, count(*) AS ct,
       list(temp ORDER BY seq) AS temps
FROM readings GROUP BY ALL
"""

ID_STRING_FUNCTIONS_SQL = """
SELECT seq, id, CAST(length(id) AS INTEGER) AS id_len, split_part(id, '_', 1) AS head,
       CAST(CASE WHEN id = '' THEN 1 WHEN regexp_replace(id, '_+$', '') = '' THEN 0
            ELSE len(string_split(regexp_replace(id, '_+$', ''), '_')) END AS INTEGER) AS parts
FROM readings
"""

ID_SPLIT_LATERAL_SQL = """
WITH t AS (SELECT seq, CASE WHEN id = '' THEN [''] WHEN regexp_replace(id, '_+$', '') = '' THEN []::VARCHAR[]
                            ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS ws FROM readings),
u AS (SELECT seq, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word FROM t)
SELECT seq, pos, word, CAST(length(word) AS INTEGER) AS len FROM u
"""

AVG_TEMP_PER_SENSOR_SQL = "SELECT id, avg(temp) AS avg_temp FROM readings GROUP BY id"

SQL_SESSION_PROCTIME_COUNT_TEXT_SQL = SQL_SESSION_PROCTIME_COUNT_SQL
