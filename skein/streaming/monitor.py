"""One pass over a reading stream feeding two upsert tables: the running count
per sensor and its latest no-drop alert.

A single keyed processor holds both the count and the alert state of a sensor,
so the stream is read and shuffled once; it emits tagged rows, and one
``foreachBatch`` writer sends each tag to its own table, one row per sensor
and batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.sinks.upsert import VersionedTable, latest_per_key
from skein.streaming.alerts import NoDropProcessor
from skein.streaming.wordcount import STATE_STORE

TAGGED = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("reading_count", T.LongType()),
    T.StructField("armed_at_us", T.LongType()),
])


class MonitorProcessor(NoDropProcessor):
    """Running count and no-drop alerts of one sensor."""

    def init(self, handle) -> None:
        super().init(handle)
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        n = (self.count.get()[0] if self.count.exists() else 0) + len(batch)
        self.count.update((int(n),))
        fired = self.fold(batch)
        yield pd.DataFrame({"kind": ["count"] + ["alert"] * len(fired), "id": key[0],
                            "reading_count": [n] + [None] * len(fired), "armed_at_us": [None] + fired})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        armed = self.expire(expiredTimerInfo.getExpiryTimeInMs())
        if armed is not None:
            yield pd.DataFrame({"kind": ["alert"], "id": [key[0]], "reading_count": [None], "armed_at_us": [armed]})


def monitor_stream(readings: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """Tagged rows: ('count', id, reading_count) and ('alert', id, armed_at_us)."""
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    timed = readings.select("seq", "id", "temp", "pt", F.unix_micros("pt").alias("t")).withWatermark("pt", "0 seconds")
    return timed.groupBy("id").transformWithStateInPandas(
        statefulProcessor=MonitorProcessor(interval_seconds), outputStructType=TAGGED, outputMode="Append",
        timeMode="EventTime")


class MonitorTables:
    """foreachBatch body upserting counts and latest alerts by sensor id."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.counts = VersionedTable(spark, f"{root}/counts", ["id"], "id string, reading_count bigint")
        self.alerts = VersionedTable(spark, f"{root}/alerts", ["id"], "id string, armed_at_us bigint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = batch.where(F.col("kind") == "count")
            self.counts.upsert(latest_per_key(counts, ["id"], "reading_count", ["reading_count"]), batch_id)
            alerts = batch.where(F.col("kind") == "alert").select("id", "armed_at_us")
            self.alerts.upsert(alerts.groupBy("id").agg(F.max("armed_at_us").alias("armed_at_us")), batch_id)
        finally:
            batch.unpersist()
