"""Keyed timer alerts.

No-drop alert: a sensor alerts when its temperature rose and did not fall
within the next ``interval``.  Per sensor the state is (last, due):

* a reading first fires a pending timer whose due time has passed (due <= its
  clock);
* the sensor's first reading, or one strictly higher than ``last`` while no
  timer is pending, arms a timer at clock + interval;
* a strictly lower reading cancels a pending timer; an equal reading, or a rise
  while pending, changes nothing;
* every reading becomes ``last``; a timer still pending after the last reading
  fires at its due time.

The fold is sequential per sensor and keeps O(1) state, so the readings are hashed by
sensor, sorted, and folded in one ``mapInPandas`` pass: they are shuffled once.

A sensor with more readings than a bucket of the running scan would hold up its task.
But a fall resets the fold: after a strictly lower reading no timer is pending,
whatever came before.  So the rows of such a sensor are cut into *runs* at every fall,
and runs are independent given the clock of the fall that ends them (which decides
whether the run's last timer fired or was cancelled).  Runs are found with two bucketed
scans (previous temperature, then a running count of falls) and folded in the same
pass, hashed by (sensor, run).  So a sensor that sends a large share of all readings is
spread over many tasks, and no run is ever held in memory whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators import scan as scan_module
from skein.operators.scan import Agg, bucket_plan, running

_ALERT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("armed_at_us", T.LongType()),
    T.StructField("armed_by", T.LongType()),
])


def _fold_runs(interval_us: int):
    """mapInPandas body: fold runs sorted by (key, run, order) with carried state."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None          # (key, run) of the run being folded
        due = None          # pending timer due time, or None
        by = None           # place of the reading that armed it
        end = None          # clock of the fall that ends the run, or None
        last = math.nan     # temperature before the current reading
        for pdf in batches:
            fired: list[tuple] = []
            starts = zip(pdf["run"].tolist(), pdf["prev"].to_numpy(dtype="float64", na_value=np.nan).tolist(),
                         pdf["run_end"].to_numpy(dtype="float64", na_value=np.nan).tolist(), pdf["arms"].tolist())
            readings = zip(pdf["key"].tolist(), pdf["clock"].tolist(), pdf["temp"].tolist(), pdf["place"].tolist())
            for (key, t, temp, place), (run, prev, run_end, arms) in zip(readings, starts):
                if (key, run) != cur:
                    if cur is not None and due is not None and (end is None or end >= due):
                        fired.append((cur[0], due - interval_us, by))
                    cur, due, last = (key, run), None, prev
                    end = None if math.isnan(run_end) else int(run_end)
                if due is not None and due <= t:
                    fired.append((key, due - interval_us, by))
                    due = None
                if math.isnan(last):
                    due, by = t + interval_us if arms else None, place
                elif temp > last and due is None:
                    due, by = t + interval_us, place
                elif temp < last:
                    due = None
                last = temp
            if fired:
                yield pd.DataFrame(fired, columns=_ALERT_SCHEMA.names)
        if cur is not None and due is not None and (end is None or end >= due):
            yield pd.DataFrame([(cur[0], due - interval_us, by)], columns=_ALERT_SCHEMA.names)

    return fold


def no_drop_alerts(df: DataFrame, key: str = "id", order: str | list[str] = "seq", clock: str = "pt",
                   value: str = "temp", interval_seconds: int = 10, partitions: int | None = None,
                   **scan_opts) -> DataFrame:
    """One row per fired alert: ``key``, armed_at, fired_at (= armed_at + interval).

    ``order`` gives each key's reading order (one column or several; the first
    must be an integer); ``clock`` is a timestamp column; rows with a null
    ``value`` are skipped.
    """
    interval_us = interval_seconds * 1_000_000
    fired = no_drop_firings(df, F.unix_micros(clock), key, order, value, interval_us, partitions, **scan_opts)
    return fired.select(key, F.timestamp_micros("armed_at_us").alias("armed_at"),
                        F.timestamp_micros(F.col("armed_at_us") + F.lit(interval_us)).alias("fired_at"))


def no_drop_firings(df: DataFrame, clock: Column, key: str = "id", order: str | list[str] = "seq", value: str = "temp",
                    interval_us: int = 10_000_000, partitions: int | None = None, arms: Column | None = None,
                    **scan_opts) -> DataFrame:
    """Alerts as ``key``, armed_at_us and armed_by: the clock of the arming reading and its
    last ``order`` column, an integer.

    ``clock`` is in microseconds.  Where ``arms`` is false, a key's first row arms no timer:
    it only tells the temperature that the following rows are compared with.
    """
    order = [order] if isinstance(order, str) else list(order)
    ords = [f"__o{i}" for i in range(len(order))]
    rows = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("key"), *[F.col(o).alias(a) for o, a in zip(order, ords)],
        clock.alias("clock"), F.col(value).cast("double").alias("temp"), F.col(order[-1]).cast("bigint").alias("place"),
        (F.lit(True) if arms is None else arms).alias("arms"))
    per_bucket = scan_opts.get("rows_per_bucket") or scan_module.ROWS_PER_BUCKET
    # each busy key has more than per_bucket rows, so there are few
    total, busy = rows.groupBy("key").count().agg(
        F.sum("count"), F.collect_list(F.when(F.col("count") > per_bucket, F.col("key")))).first()
    shipped = rows.select("*", F.lit(0).cast("bigint").alias("run"), F.lit(None).cast("double").alias("prev"),
                          F.lit(None).cast("bigint").alias("run_end"))
    if busy:
        is_busy = F.coalesce(F.col("key").isin(busy), F.lit(False))
        runs = _runs(rows.where(is_busy), ords, per_bucket, **scan_opts)
        shipped = shipped.where(~is_busy).unionByName(runs.select(*shipped.columns))
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism * 2,
                          math.ceil((total or 0) / scan_module.ROWS_PER_TASK))
    ordered = shipped.repartition(n, "key", "run").sortWithinPartitions("key", "run", *ords)
    return ordered.mapInPandas(_fold_runs(interval_us), _ALERT_SCHEMA).withColumnRenamed("key", key)


def _runs(rows: DataFrame, ords: list[str], per_bucket: int, **scan_opts) -> DataFrame:
    """Cuts each key's rows into runs: adds ``run``, ``prev``, the temperature before each row,
    and ``run_end``, the clock of the fall that ends the run."""
    plan = scan_opts.pop("plan", None) or bucket_plan(rows, ords[0], per_bucket, scan_opts.get("min_buckets") or 1)
    scan_opts.pop("min_buckets", None)
    prev = F.when(F.col("temp").isNotNull(), F.struct(*ords, "temp"))
    with_prev = running(rows, ["key"], ords, [Agg("prev", "max", prev, inclusive=False)], plan=plan,
                        **scan_opts).withColumn("prev", F.col("prev.temp"))
    falls = F.coalesce(F.col("temp") < F.col("prev"), F.lit(False)).cast("int")
    with_run = running(with_prev, ["key"], ords, [Agg("run", "sum", falls)], plan=plan, **scan_opts)
    # each run after the first starts with its fall; run k ends at the clock of run k+1's first row
    starts = with_run.groupBy("key", "run").agg(F.min(F.struct(*ords, "clock")).alias("first"))
    ends = starts.select("key", (F.col("run") - 1).alias("run"), F.col("first.clock").alias("run_end"))
    return with_run.join(ends, ["key", "run"], "left")


def delayed_followups(df: DataFrame, key: str = "id", order: str = "seq", clock: str = "pt",
                      delay_seconds: int = 2) -> DataFrame:
    """Each row passed on (kind 'row') plus one timer row per distinct
    (key, clock + delay) (kind 'timer'): equal timers of a key fire once."""
    passed = df.select(F.lit("row").alias("kind"), F.col(order).alias(order), F.col(key).alias(key),
                       F.col(clock).alias("at"))
    due = (F.col(clock) + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("at")
    timers = df.select(key, due).distinct().select(
        F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias(order), key, "at")
    return passed.unionByName(timers)
