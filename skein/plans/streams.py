"""Stored tables run through the streaming jobs, as if their rows were just arriving.

Each job is stopped and restarted on its checkpoint between slices of its input, and gives
the rows of one run over the whole table.  A deployment runs the same writers on a live
source (``skein.streaming.sources``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.scan import Agg, running
from skein.plans.alerts import DELAYED_FOLLOWUP_SQL
from skein.plans.words import WORDCOUNT_ROLLING_SQL, wordcount_rolling
from skein.session import scratch_path
from skein.sources.tables import readings, text_lines
from skein.streaming.batches import BatchLog
from skein.streaming.carried import EXTREMES, CarriedJob, CarriedWriter, count_windows, jumps, word_counts
from skein.streaming.replay import even_cuts, replay
from skein.streaming.waiting import Followups, OrderedAlerts
from skein.streaming.windows import combined_threshold_counts

SLICES = 2
#: Slices by which two tables are compared.
COMPARED_SLICES = 1024


def _carried(table: DataFrame, job: CarriedJob) -> DataFrame:
    root = scratch_path(table.sparkSession, "carried")
    writer = CarriedWriter(table.sparkSession, root, job)
    replay(table, "seq", even_cuts(table, "seq", SLICES), root, lambda rows, _: rows.writeStream.foreachBatch(writer))
    return writer.output.read()


def rolling_extremes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's highest temperature so far, at each reading of the stream."""
    return _carried(readings(spark, data_dir).select("seq", "id", "ts", "temp"), EXTREMES)


def jump_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the stream more than 30 degrees off the sensor's previous one."""
    return _carried(readings(spark, data_dir).select("seq", "id", "temp"), jumps(30.0))


def count_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sums over five readings of a sensor, back to back and sliding by two."""
    return _carried(readings(spark, data_dir).select("seq", "id", "temp"), count_windows())


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """The rows of both tables, dealt into slices by a hash of all their columns."""
    both = a.withColumn("_side", F.lit(1)).union(b.withColumn("_side", F.lit(-1)))
    # a hash skips nulls, so it also gets which columns are null
    both = both.withColumn("_hash", F.xxhash64(*a.columns, *[F.isnull(c) for c in a.columns]))
    return both.withColumn("_slice", F.pmod("_hash", F.lit(COMPARED_SLICES)))


def unequal_slices(both: DataFrame) -> list[int]:
    """The slices in which the two tables have other numbers of rows or other sums of hashes."""
    # the halves of the hashes are summed up apart, so that the sums fit
    parts = {"_rows": F.lit(1), "_high": F.shiftright("_hash", 32), "_low": F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))}
    sums = both.groupBy("_slice").agg(*[F.sum(F.col("_side") * part).alias(name) for name, part in parts.items()])
    return [row[0] for row in sums.where("_rows <> 0 or _high <> 0 or _low <> 0").select("_slice").collect()]


def differing_rows(a: DataFrame, b: DataFrame) -> int:
    """The number of rows that only one of two tables has, repeats counted.

    Rows are shuffled and compared one by one only in slices whose sums of 64-bit hashes differ.
    """
    both = _side_by_side(a, b)
    slices = unequal_slices(both)
    if not slices:
        return 0
    surplus = (both.where(F.col("_slice").isin(slices)).groupBy(*a.columns)
               .agg(F.abs(F.sum("_side")).alias("_surplus")).where("_surplus > 0"))
    return surplus.agg(F.coalesce(F.sum("_surplus"), F.lit(0))).first()[0]


def rolling_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per word, stopped after half of the lines and restarted for the rest.

    Differences from the counts over the stored table are logged as an error.
    """
    lines = text_lines(spark, data_dir).select("seq", "line")
    places = running(lines.select("seq"), [], ["seq"], [Agg("n", "count", F.lit(1))])
    stop_seq = places.where(F.col("n") * 2 >= lines.count()).agg(F.min("seq")).first()[0]
    root = scratch_path(spark, "word-count")

    def start(rows: DataFrame, number: int):
        return rows.writeStream.foreachBatch(CarriedWriter(spark, root, word_counts(number + 1)))

    replay(lines, "seq", [] if stop_seq is None else [stop_seq], root, start)
    counts = CarriedWriter(spark, root, word_counts()).output.read()
    want = wordcount_rolling(spark, data_dir)
    wrong = differing_rows(counts.select(*want.columns), want)
    if wrong:
        logging.getLogger(__name__).error("%d rows differ between the restarted count and the stored table", wrong)
    return counts


def delayed_followup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading passed on, and a follow-up for its sensor two seconds later."""
    rows = readings(spark, data_dir).select("seq", "id", F.col("pt").alias("at"))
    root = scratch_path(spark, "followups")
    writer = Followups(spark, root)
    replay(rows, "seq", even_cuts(rows, "seq", SLICES), root, lambda new, _: new.writeStream.foreachBatch(writer))
    return writer.output(ended=True)


def event_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-drop alerts in the order of measurement, and the readings over two seconds late."""
    rows = readings(spark, data_dir).select("seq", "id", (F.col("ts") * 1_000_000).alias("t"), "temp")
    root = scratch_path(spark, "event-time-alerts")
    writer = OrderedAlerts(spark, root, delay_seconds=2)
    replay(rows, "seq", even_cuts(rows, "seq", SLICES), root, lambda new, _: new.writeStream.foreachBatch(writer))
    found = writer.output(ended=True)
    return found.select("kind", "seq", "id", *[F.expr(f"{column} div 1000000").alias(name)
                                               for column, name in (("t", "ts"), ("fired", "fired_ts"))])


def late_window_counts_cheap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per sensor and 30 s window, updated after each half hour of arrivals.

    One threshold of four seconds stands for both the watermark's delay and the lateness.
    """
    rows = readings(spark, data_dir).select("id", "ts", "pt")
    half_hour = F.timestamp_seconds(F.unix_seconds("pt") - F.pmod(F.unix_seconds("pt"), F.lit(1800)))
    ends = [row.last for row in rows.groupBy(half_hour).agg(F.max("pt").alias("last")).collect()]
    root = scratch_path(spark, "window-counts")
    updates = BatchLog(spark, f"{root}/updates", "batch_start timestamp, id string, window_start timestamp, "
                                                 "window_end timestamp, ct bigint")

    def start(new: DataFrame, _: int):
        counts = combined_threshold_counts(new, newest=F.max(half_hour).alias("batch_start"))
        return counts.writeStream.outputMode("update").foreachBatch(updates.write)

    replay(rows, "pt", sorted(ends)[:-1], root, start)
    return updates.read()


ROLLING_EXTREMES_STREAM_SQL = """
WITH r AS (
  SELECT seq, id, ts, max(temp) OVER w AS max_temp, first_value(ts) OVER w AS first_ts
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)),
holders AS (SELECT id, temp, min(seq) AS seq FROM readings WHERE temp IS NOT NULL GROUP BY id, temp)
SELECT r.seq, r.id, r.max_temp, r.first_ts, b.ts AS best_ts, r.ts AS last_ts
FROM r LEFT JOIN holders h ON h.id = r.id AND h.temp = r.max_temp LEFT JOIN readings b ON b.seq = h.seq
"""

JUMP_ALERT_STREAM_SQL = """
WITH r AS (
  SELECT seq, id, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS prev_temp, temp
  FROM readings WHERE temp IS NOT NULL)
SELECT * FROM r WHERE abs(temp - prev_temp) > 30.0
"""

COUNT_WINDOWS_STREAM_SQL = """
WITH r AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS row_no, count(*) OVER w AS ct, sum(temp) OVER w AS sum_temp
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS 4 PRECEDING))
SELECT 'tumble' AS kind, * FROM r WHERE row_no % 5 = 0
UNION ALL
SELECT 'slide' AS kind, * FROM r WHERE row_no % 2 = 0
"""

ROLLING_WORD_COUNT_STREAM_SQL = WORDCOUNT_ROLLING_SQL.replace("SELECT seq, pos, word,", """SELECT seq, pos, word,
  CASE WHEN seq <= (SELECT quantile_disc(seq, 0.5) FROM text_lines) THEN 1 ELSE 2 END AS run,""")

DELAYED_FOLLOWUP_STREAM_SQL = DELAYED_FOLLOWUP_SQL

EVENT_TIME_ALERTS_SQL = """
WITH RECURSIVE a AS (
  SELECT *, coalesce(ts < max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2, false) AS late
  FROM readings),
r AS (
  SELECT id, seq, ts, temp, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS n
  FROM a WHERE NOT late AND temp IS NOT NULL),
steps(id, n, last, armed, armed_seq, fired, fired_seq) AS (
  SELECT id, n, temp, ts, seq, NULL::BIGINT, NULL::BIGINT FROM r WHERE n = 1
  UNION ALL
  SELECT r.id, r.n, r.temp,
         CASE WHEN (s.armed IS NULL OR s.armed + 10 <= r.ts) AND r.temp > s.last THEN r.ts
              WHEN s.armed + 10 <= r.ts OR r.temp < s.last THEN NULL ELSE s.armed END,
         CASE WHEN (s.armed IS NULL OR s.armed + 10 <= r.ts) AND r.temp > s.last THEN r.seq ELSE s.armed_seq END,
         CASE WHEN s.armed + 10 <= r.ts THEN s.armed END,
         CASE WHEN s.armed + 10 <= r.ts THEN s.armed_seq END
  FROM steps s JOIN r ON r.id = s.id AND r.n = s.n + 1),
fired AS (
  SELECT id, fired AS ts, fired_seq AS seq FROM steps WHERE fired IS NOT NULL
  UNION ALL
  SELECT id, armed, armed_seq FROM steps WHERE armed IS NOT NULL AND (id, n) IN (SELECT (id, max(n)) FROM r GROUP BY id))
SELECT 'alert' AS kind, seq, id, ts, ts + 10 AS fired_ts FROM fired
UNION ALL
SELECT 'late', seq, id, ts, NULL FROM a WHERE late
"""

LATE_WINDOW_COUNTS_CHEAP_STREAM_SQL = """
WITH r AS (SELECT id, ts, time_bucket(INTERVAL 30 MINUTE, pt) AS batch_start FROM readings),
t AS (
  SELECT batch_start, max(max(ts)) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 4 AS threshold
  FROM r GROUP BY batch_start),
w AS (
  SELECT batch_start, id, ts - ts % 5 - 5 * k AS w_start, threshold
  FROM r JOIN t USING (batch_start), (SELECT unnest(range(6)) AS k)),
n AS (
  SELECT batch_start, id, w_start, count(*) AS n FROM w
  WHERE threshold IS NULL OR w_start + 30 > threshold GROUP BY ALL)
SELECT batch_start, id, to_timestamp(w_start) AS window_start, to_timestamp(w_start + 30) AS window_end,
       sum(n) OVER (PARTITION BY id, w_start ORDER BY batch_start)::BIGINT AS ct
FROM n
"""
