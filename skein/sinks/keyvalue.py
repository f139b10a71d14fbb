"""One hash of a key-value store holding the latest value text per key.

Each batch is reduced to one field per key (the value of its latest row) before
anything is sent, so a key is written at most once per batch and a replayed
batch writes the same fields again.  Sending is done per partition by a client
the caller supplies (for example a pipelined ``HSET`` per partition).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.numbers import double_text
from skein.sinks.upsert import latest_per_key


def hash_fields(df: DataFrame, key: str, value: str, order: str | Column) -> DataFrame:
    """(field, text) per key: the latest non-null ``value`` by ``order``, as text."""
    latest = latest_per_key(df.where(F.col(value).isNotNull()), [key], order, [value])
    text = double_text(value) if dict(latest.dtypes)[value] in ("double", "float") else F.col(value).cast("string")
    return latest.select(F.col(key).alias("field"), text.alias("value"))


def write_hash(fields: DataFrame, send: Callable[[Iterable[tuple[str, str]]], None]) -> None:
    """Hand each partition's (field, value) pairs to ``send``."""
    def per_partition(rows):
        send((row["field"], row["value"]) for row in rows)
    fields.foreachPartition(per_partition)
