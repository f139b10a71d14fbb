"""Retract changelogs on a stream.

The processor keeps each key's current result in state.  Rows of a micro-batch
are folded in their order columns; the key's first result emits one add
record, a changed result emits the old result as a retraction and then the new
one, and an unchanged result emits nothing (nulls compare equal).  Output
records carry the order columns of the row that caused them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from skein.streaming.wordcount import STATE_STORE


def _min(a, b):
    return b if a is None else a if b is None else min(a, b)


def _max(a, b):
    return b if a is None else a if b is None else max(a, b)


class MinMaxChangelog(StatefulProcessor):
    """Running (min, max) of ``value`` per key as retract records."""

    def __init__(self, order: list[str], cause: list[str], value: str, key_name: str):
        self.order, self.cause, self.value, self.key_name = order, cause, value, key_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("result", T.StructType([
            T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        seen = self.state.exists()
        lo, hi = self.state.get() if seen else (None, None)
        out = []
        for rec in batch.to_dict("records"):
            v = rec[self.value]
            v = None if pd.isna(v) else float(v)
            new_lo, new_hi = _min(lo, v), _max(hi, v)
            cause = [rec[c] for c in self.cause]
            if not seen:
                out.append((*cause, True, key[0], new_lo, new_hi))
                seen = True
            elif (new_lo, new_hi) != (lo, hi):
                out.append((*cause, False, key[0], lo, hi))
                out.append((*cause, True, key[0], new_lo, new_hi))
            lo, hi = new_lo, new_hi
        self.state.update((lo, hi))
        if out:
            yield pd.DataFrame(out, columns=[*self.cause, "is_add", self.key_name, "min_temp", "max_temp"])

    def close(self) -> None:
        pass


def minmax_changelog_stream(readings: DataFrame, key: str = "id", value: str = "temp",
                            order: list[str] | None = None, cause: list[str] | None = None) -> DataFrame:
    """Streaming retract log of the running min and max of ``value`` per ``key``."""
    order = order or ["msg_ts", "kafka_partition", "msg_offset"]
    cause = cause or ["kafka_partition", "msg_offset"]
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    fields = {f.name: f.dataType for f in readings.schema.fields}
    schema = T.StructType([*[T.StructField(c, fields[c]) for c in cause],
                           T.StructField("is_add", T.BooleanType()), T.StructField(key, T.StringType()),
                           T.StructField("min_temp", T.DoubleType()), T.StructField("max_temp", T.DoubleType())])
    return readings.groupBy(key).transformWithStateInPandas(
        statefulProcessor=MinMaxChangelog(order, cause, value, key), outputStructType=schema,
        outputMode="Append", timeMode="None")
