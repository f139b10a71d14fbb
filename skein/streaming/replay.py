"""Running a stored table through a streaming job, as if its rows were just arriving.

The table is cut into slices by an order column.  Each slice is added to a watched
folder, and the query is started on its checkpoint, works off what is new, and stops.  A
job that gives the right rows here keeps them across micro-batches and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def even_cuts(table: DataFrame, order: str, slices: int) -> list:
    """Values of ``order`` that end slices of about equal row counts; the last is open."""
    shares = [k / slices for k in range(1, slices)]
    found = table.agg(F.percentile_approx(order, shares, 10_000)).first()[0] if shares else None
    return sorted(set(found or []))


def add_slice(table: DataFrame, path: str) -> None:
    """Adds rows to the watched folder ``path``."""
    table.write.mode("append").parquet(path)


def replay(table: DataFrame, order: str, cuts: list, root: str, start: Callable[[DataFrame, int], DataStreamWriter]) -> str:
    """Streams ``table`` through the query that ``start`` builds on a stream of its rows.

    ``start`` also gets the number of times that the query has been started before.
    A slice ends with each value of ``cuts``, included, and one with the last row.  Returns
    the checkpoint, which lies under ``root`` as the slices do.
    """
    spark, path, checkpoint = table.sparkSession, f"{root}/arrivals", f"{root}/checkpoint"
    for number, (low, high) in enumerate(pairwise([None, *cuts, None])):
        part = table if low is None else table.where(F.col(order) > F.lit(low))
        add_slice(part if high is None else part.where(F.col(order) <= F.lit(high)), path)
        query = (start(spark.readStream.schema(table.schema).parquet(path), number)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    return checkpoint
