"""No-drop alerts on a stream, with keyed state and timers.

Per sensor the processor keeps ``last`` (previous temperature) and ``due`` (the
pending alert time, if any).  Rows of a micro-batch are folded in seq order by
the rules of ``skein.operators.alerts``; a timer registered at ``due`` fires the
alert for a sensor that sends nothing more.  The clock is the arrival column
``pt``, used as the event time of the query with a zero-delay watermark, so a
timer fires once arrivals have moved past its due time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from skein.streaming.waiting import OrderedAlerts
from skein.streaming.wordcount import STATE_STORE

ALERTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("armed_at_us", T.LongType()),
])


class NoDropProcessor(StatefulProcessor):
    """Keyed fold of readings into no-drop alerts."""

    def __init__(self, interval_seconds: int = 10, order: tuple[str, ...] = ("seq",)):
        self.interval = interval_seconds * 1_000_000
        self.order = list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", T.StructType([T.StructField("v", T.DoubleType())]))
        self.due = handle.getValueState("due", T.StructType([T.StructField("v", T.LongType())]))

    def _timer_ms(self, due_us: int) -> int:
        return -(-due_us // 1000)  # the first millisecond at or after the due time

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fired = self.fold(pd.concat(list(rows), ignore_index=True))
        if fired:
            yield pd.DataFrame({"id": key[0], "armed_at_us": fired})

    def fold(self, batch: pd.DataFrame) -> list[int]:
        """Fold one micro-batch of a sensor's rows; returns the arming times of the
        alerts that fired on the way."""
        batch = batch[batch["temp"].notna()].sort_values(self.order, kind="stable")
        last = self.last.get()[0] if self.last.exists() else None
        due = self.due.get()[0] if self.due.exists() else None
        fired = []
        for t, temp in zip(batch["t"].tolist(), batch["temp"].tolist()):
            if due is not None and due <= t:
                fired.append(due - self.interval)
                self.handle.deleteTimer(self._timer_ms(due))
                due = None
            if last is None or (temp > last and due is None):
                due = t + self.interval
                self.handle.registerTimer(self._timer_ms(due))
            elif temp < last and due is not None:
                self.handle.deleteTimer(self._timer_ms(due))
                due = None
            last = temp
        if last is not None:
            self.last.update((float(last),))
        if due is None:
            self.due.clear()
        else:
            self.due.update((int(due),))
        return fired

    def expire(self, expiry_ms: int) -> int | None:
        """Clear and return the arming time of the pending alert due at ``expiry_ms``."""
        if self.due.exists():
            due = self.due.get()[0]
            if self._timer_ms(due) == expiry_ms:
                self.due.clear()
                return due - self.interval
        return None

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        armed = self.expire(expiredTimerInfo.getExpiryTimeInMs())
        if armed is not None:
            yield pd.DataFrame({"id": [key[0]], "armed_at_us": [armed]})

    def close(self) -> None:
        pass


def no_drop_alert_stream(readings: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """Streaming alerts (id, armed_at, fired_at) from a reading stream with seq,
    id, temp and the arrival clock pt."""
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    timed = readings.select("seq", "id", "temp", "pt", F.unix_micros("pt").alias("t")).withWatermark("pt", "0 seconds")
    alerts = timed.groupBy("id").transformWithStateInPandas(
        statefulProcessor=NoDropProcessor(interval_seconds), outputStructType=ALERTS, outputMode="Append",
        timeMode="EventTime")
    interval = interval_seconds * 1_000_000
    return alerts.select("id", F.timestamp_micros("armed_at_us").alias("armed_at"),
                         F.timestamp_micros(F.col("armed_at_us") + F.lit(interval)).alias("fired_at"))


def alert_log_writer(spark: SparkSession, root: str, delay_seconds: int, run: int = 0) -> OrderedAlerts:
    """foreachBatch body for ``logged_readings``: alerts in record order, also where some
    partitions of the log lag up to ``delay_seconds`` behind the others."""
    return OrderedAlerts(spark, root, delay_seconds, run=run, by_row=False)


def logged_readings(records: DataFrame) -> DataFrame:
    """Parsed sensor-csv records (kafka_partition, msg_offset, msg_ts, id, temp) as readings
    whose clock is msg_ts and whose ``seq`` orders them by partition and offset."""
    place = F.shiftleft(F.col("kafka_partition").cast("bigint"), 48) + F.col("msg_offset")
    return records.select(place.alias("seq"), "id", F.unix_micros("msg_ts").alias("t"), "temp")
