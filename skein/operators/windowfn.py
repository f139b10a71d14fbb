"""Handing each key's time window, with all its rows, to a Python function.

Built-in aggregates (``collect_list``, ``aggregate``) cover most window
functions inside the JVM; this is for logic that needs the window's rows in
Python.  Each group is one key's rows in one window, so a group is never more
than that window holds; rows reach the function in Arrow batches, sorted by the
order column.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_to_windows(df: DataFrame, key: str, time: str, size_seconds: int, order: str,
                     fn: Callable[[str, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and tumbling
    window of ``time``; ``rows`` is sorted by ``order``.  Returns ``fn``'s rows."""
    windowed = df.withColumn("__w", F.window(time, f"{size_seconds} seconds"))
    flat = windowed.select("*", F.col("__w.start").alias("__ws"), F.col("__w.end").alias("__we")).drop("__w")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        rows = pdf.drop(columns=["__ws", "__we"])
        return fn(pdf[key].iloc[0], pdf["__ws"].iloc[0], pdf["__we"].iloc[0], rows)

    return flat.groupBy(key, "__ws", "__we").applyInPandas(run, schema)
