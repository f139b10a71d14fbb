"""Documents for search indexes and messages for topics.

Both are JSON text built with ``to_json`` inside the JVM.  A document id, when
there is one, is derived from the input (job name and arrival position, or the
group key), so a retried batch overwrites its own documents instead of adding
new ones.  Sending is left to a client per partition (``deliver``), since the
transport is outside Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_value(*cols: str) -> Column:
    """JSON object of the named columns (null fields left out)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def document_id(job: str, *parts: str) -> Column:
    """Stable document id: the job name and the given columns, joined by '_'."""
    return F.concat_ws("_", F.lit(job), *[F.col(p).cast("string") for p in parts])


def bulk_index_lines(df: DataFrame, index: str, body: Column, doc_id: Column | None = None) -> DataFrame:
    """Bulk-API action and source line pairs (NDJSON), one pair per row.

    With ``doc_id`` the action is an ``index`` with that id, which makes a
    replay idempotent; without it the store assigns ids."""
    meta = F.struct(F.lit(index).alias("_index"), *([doc_id.alias("_id")] if doc_id is not None else []))
    action = F.to_json(F.struct(meta.alias("index")))
    return df.select(F.concat_ws("\n", action, body).alias("bulk"))


def deliver(df: DataFrame, send: Callable[[Iterable[str]], None], column: str) -> None:
    """Hand each partition's ``column`` values to ``send`` (one client per task)."""
    def per_partition(rows):
        send(row[column] for row in rows)
    df.select(column).foreachPartition(per_partition)
