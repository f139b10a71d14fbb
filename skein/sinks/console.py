"""Printing results, optionally labelled, for inspection while developing a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """``df`` with a leading ``label`` column naming the output it came from."""
    return df if label is None else df.select(F.lit(label).alias("label"), *df.columns)


def print_rows(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print up to ``n`` rows (a bounded sample for reading, not a full output)."""
    labelled(df, label).show(n, truncate=False)


def start_console_stream(df: DataFrame, checkpoint: str, label: str | None = None, mode: str = "append"):
    """Print every micro-batch of a streaming ``df`` to the driver's output."""
    return (labelled(df, label).writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint).outputMode(mode).start())
