"""Watermarked event-time and processing-time windows on streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_event_time(readings: DataFrame, delay_seconds: int) -> DataFrame:
    """Adds ``rt`` from epoch-second ``ts`` and a watermark ``delay_seconds`` behind it."""
    return readings.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", f"{delay_seconds} seconds")


def combined_threshold_counts(readings: DataFrame, size: int = 30, slide: int = 5, delay: int = 2,
                              lateness: int = 2, newest: Column | None = None) -> DataFrame:
    """Counts per sensor and sliding window with one watermark of delay + lateness.

    Run in update mode, each micro-batch emits the windows it changed; a window
    is dropped once the watermark passes its end.  This approximates allowed
    lateness with a single threshold and has no late output.  ``newest`` is a further
    aggregate to put out with each window, such as the time of its last arrival.
    """
    timed = with_event_time(readings, delay + lateness)
    g = timed.groupBy("id", F.window("rt", f"{size} seconds", f"{slide} seconds").alias("w")).agg(
        F.count("*").alias("ct"), *([] if newest is None else [newest]))
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *g.columns[2:])


def session_counts(readings: DataFrame, gap: int = 5, delay: int = 2) -> DataFrame:
    """Readings per sensor per event-time session; append mode emits closed sessions."""
    timed = with_event_time(readings, delay)
    g = timed.groupBy("id", F.session_window("rt", f"{gap} seconds").alias("s")).count()
    return g.select("id", F.col("s.start").alias("window_start"), F.col("s.end").alias("window_end"),
                    F.col("count").alias("ct"))


def proctime_counts(readings: DataFrame, size: int = 10) -> DataFrame:
    """Readings per sensor per processing-time window of the arrival column ``pt``."""
    timed = readings.withWatermark("pt", "0 seconds")
    g = timed.groupBy("id", F.window("pt", f"{size} seconds").alias("w")).count()
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("count").alias("ct"))
