"""Aggregates written by users that return several rows per group.

Spark's built-in aggregates return one row per group, and ``applyInPandas`` needs a whole
group in one task's memory.  A ``TableAggregate`` keeps a small state instead.  It is run
over each partition first; only the states are shuffled and merged, so a busy key costs
one state per partition and not its rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class TableAggregate:
    """What a user writes.  The result must not depend on how rows are split into parts."""

    def start(self) -> Any:
        """The state of a group without rows; it must be picklable."""
        raise NotImplementedError

    def add(self, state: Any, rows: pd.DataFrame) -> Any:
        """The state after some more rows of the group."""
        raise NotImplementedError

    def merge(self, state: Any, other: Any) -> Any:
        """One state for the rows of both."""
        raise NotImplementedError

    def finish(self, state: Any) -> list[tuple]:
        """The group's result rows, without the key."""
        raise NotImplementedError


def _per_key(batches: Iterator[pd.DataFrame], key: str, start: Callable[[], Any],
             add: Callable[[Any, pd.DataFrame], Any]) -> Iterator[list[tuple[Any, Any]]]:
    """The keys that ended with each batch and their states, for rows sorted by key."""
    current, state, begun = None, None, False
    for batch in batches:
        ended = []
        for value, rows in batch.groupby(key, sort=False, dropna=False):
            value = None if pd.isna(value) else value
            if not begun or value != current:
                if begun:
                    ended.append((current, state))
                current, state, begun = value, start(), True
            state = add(state, rows)
        yield ended
    if begun:
        yield [(current, state)]


def aggregate_table(df: DataFrame, key: str, aggregate: TableAggregate, schema: str) -> DataFrame:
    """``key`` and the columns of ``schema`` for each result row of each group.

    ``aggregate`` gets all columns of ``df``.  A null key is a group of its own.
    """
    key_field = df.schema[key]
    states = T.StructType([key_field, T.StructField("state", T.BinaryType())])
    result = T.StructType([key_field, *df.sparkSession.createDataFrame([], schema).schema.fields])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ended in _per_key(batches, key, aggregate.start, aggregate.add):
            yield pd.DataFrame([(k, pickle.dumps(s)) for k, s in ended], columns=states.names)

    def merge_all(state: Any, rows: pd.DataFrame) -> Any:
        for packed in rows["state"]:
            state = aggregate.merge(state, pickle.loads(packed))
        return state

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ended in _per_key(batches, key, aggregate.start, merge_all):
            yield pd.DataFrame([(k, *row) for k, s in ended for row in aggregate.finish(s)], columns=result.names)

    parts = df.sortWithinPartitions(key).mapInPandas(partial, states)
    return parts.repartition(key).sortWithinPartitions(key).mapInPandas(merged, result)


class Extremes(TableAggregate):
    """The ``n`` rows with the greatest and the ``n`` with the smallest value of a column.

    Result rows are kind ('high' or 'low'), rank from 1, and the ``columns``, of which the
    first is the value and the second decides between equal ones: the smaller comes first.
    """

    def __init__(self, n: int, columns: list[str]):
        self.n, self.columns = n, columns

    def _best(self, rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
        return (sorted(rows, key=lambda r: (-r[0], r[1]))[:self.n], sorted(rows, key=lambda r: r[:2])[:self.n])

    def start(self) -> tuple[list[tuple], list[tuple]]:
        return [], []

    def add(self, state: tuple, rows: pd.DataFrame) -> tuple:
        return self.merge(state, self._best(list(zip(*[rows[c].tolist() for c in self.columns]))))

    def merge(self, state: tuple, other: tuple) -> tuple:
        return self._best(state[0] + other[0])[0], self._best(state[1] + other[1])[1]

    def finish(self, state: tuple) -> list[tuple]:
        return [(kind, rank, *row) for kind, rows in zip(("high", "low"), state) for rank, row in enumerate(rows, 1)]
