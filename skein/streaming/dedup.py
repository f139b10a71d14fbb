"""Dropping redelivered readings from a stream, keeping the first arrival.

Deliveries of one reading share id, ts and temp (a null temp equals a null
temp).  The processor is keyed by that triple and remembers whether the reading
was already passed on; within a micro-batch it passes on only the delivery with
the smallest seq.  ``dropDuplicates`` would keep whichever delivery a task met
first, which need not be the earliest arrival.  The remembered readings can be
given a time to live, so state does not grow for ever when old readings can no
longer be redelivered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from skein.streaming.wordcount import STATE_STORE


class FirstDelivery(StatefulProcessor):
    """Passes on a key's first row (smallest seq) once, ever (or within the TTL)."""

    def __init__(self, ttl_ms: int | None = None):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = T.StructType([T.StructField("seen", T.BooleanType())])
        self.seen = handle.getValueState("seen", schema, self.ttl_ms) if self.ttl_ms else \
            handle.getValueState("seen", schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        if self.seen.exists():
            return
        self.seen.update((True,))
        yield batch.sort_values("seq", kind="stable").head(1)

    def close(self) -> None:
        pass


def first_deliveries(readings: DataFrame, ttl_ms: int | None = None) -> DataFrame:
    """Streaming readings without redeliveries; same columns as the input."""
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return readings.groupBy("id", "ts", "temp").transformWithStateInPandas(
        statefulProcessor=FirstDelivery(ttl_ms), outputStructType=readings.schema, outputMode="Append",
        timeMode="None" if ttl_ms is None else "ProcessingTime")
