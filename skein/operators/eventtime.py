"""Event-time windows with a per-row arrival watermark, allowed lateness and a
late output.

Streams see rows in arrival order (``seq``).  The watermark a row meets is the
greatest event time among all earlier arrivals, over all keys, minus the
tolerated disorder::

    wm(r) = max(ts of rows with seq < seq(r)) - delay      (null for the first row)

A window [start, end) accepts row r while ``wm(r) < end + lateness``; after that
the window has expired for r.  A row whose every window has expired goes to the
late output.  Defining the watermark per row, instead of per micro-batch, makes
results repeatable however the input is cut into batches.

The prefix maximum is computed with the bucketed scan of ``skein.operators.scan``,
so no step needs all rows in one partition.  Event times are whole epoch
seconds; window sizes are whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.scan import Agg, block_of, column_bounds, in_blocks, running

#: Windows are summed up in blocks of event time, so many window sizes long.
SIZES_PER_BLOCK = 10


def arrival_watermark(df: DataFrame, seq: str = "seq", ts: str = "ts", delay: int = 0, name: str = "wm",
                      inclusive: bool = False, **scan_opts) -> DataFrame:
    """Add ``name`` = greatest ``ts`` of earlier arrivals minus ``delay``.

    With ``inclusive`` the row's own ts is included (the watermark right after it).
    """
    out = running(df, [], [seq], [Agg(name, "max", F.col(ts), inclusive=inclusive)], **scan_opts)
    return out.withColumn(name, F.col(name) - F.lit(delay))


def window_starts(ts: Column, size: int, slide: int | None = None) -> Column:
    """Array of the starts (epoch seconds) of the epoch-aligned windows holding ``ts``."""
    slide = slide or size
    last = ts - F.pmod(ts, F.lit(slide))
    first_candidate = last - F.lit(((size - 1) // slide) * slide)
    starts = F.sequence(first_candidate, last, F.lit(slide).cast("bigint"))
    return F.filter(starts, lambda s: s + F.lit(size) > ts)


def in_window_blocks(df: DataFrame, keys: list[str], rows: int, ts: str = "ts", size: int = 10,
                     slide: int | None = None) -> DataFrame:
    """Deal ``rows`` rows out by key and block of the window starts that hold their ts.

    Adds ``__block``; of a row's windows, only those that start in the block belong to it.
    """
    slide = slide or size
    last = F.col(ts) - F.pmod(ts, F.lit(slide))
    return in_blocks(df, keys, last - F.lit((size - 1) // slide * slide), last, SIZES_PER_BLOCK * size, rows)


def assign_windows(df: DataFrame, ts: str = "ts", size: int = 10, slide: int | None = None,
                   name: str = "w_start") -> DataFrame:
    """One row per (row, window holding its ts): adds ``name`` in epoch seconds."""
    return df.withColumn(name, F.explode(window_starts(F.col(ts), size, slide)))


def accepted(wm: Column, window_end: Column, lateness: int = 0) -> Column:
    """True when a row meeting watermark ``wm`` still counts in a window ending at ``window_end``."""
    return wm.isNull() | (wm < window_end + F.lit(lateness))


def counted_window_rows(df: DataFrame, size: int, slide: int | None = None, delay: int = 0, lateness: int = 0,
                        seq: str = "seq", ts: str = "ts", wm: str | None = None, **scan_opts) -> DataFrame:
    """Rows paired with each window that accepts them: adds ``w_start`` and ``wm``."""
    with_wm = df if wm else arrival_watermark(df, seq, ts, delay, **scan_opts)
    wm_col = wm or "wm"
    rows = assign_windows(with_wm, ts, size, slide)
    return rows.where(accepted(F.col(wm_col), F.col("w_start") + F.lit(size), lateness))


def late_rows(df: DataFrame, size: int, slide: int | None = None, delay: int = 0, lateness: int = 0,
              seq: str = "seq", ts: str = "ts", **scan_opts) -> DataFrame:
    """Rows whose every window had expired on arrival, with the input columns unchanged."""
    slide = slide or size
    with_wm = arrival_watermark(df, seq, ts, delay, name="__wm", **scan_opts)
    last_end = F.col(ts) - F.pmod(F.col(ts), F.lit(slide)) + F.lit(size)
    return with_wm.where(~accepted(F.col("__wm"), last_end, lateness)).select(*df.columns)


def window_columns(start_seconds: str = "w_start", size: int = 10) -> list[Column]:
    """window_start and window_end timestamps from a start in epoch seconds."""
    return [
        F.timestamp_seconds(F.col(start_seconds)).alias("window_start"),
        F.timestamp_seconds(F.col(start_seconds) + F.lit(size)).alias("window_end"),
    ]


def event_window_aggregate(df: DataFrame, keys: list[str], aggs: list[Column], size: int,
                           slide: int | None = None, delay: int = 0, lateness: int = 0,
                           seq: str = "seq", ts: str = "ts", **scan_opts) -> DataFrame:
    """Aggregate accepted rows per key and event-time window.

    Output: keys, window_start, window_end, then ``aggs``.  Rows are dealt out by key
    and block of event time before they are multiplied by their windows, so a hot key
    is spread over tasks and neither the shuffle nor a task grows with the overlap.
    """
    count, ranges = column_bounds(df, seq)
    with_wm = arrival_watermark(df, seq, ts, delay, **{"bounds": (*ranges[seq], count), **scan_opts})
    dealt = in_window_blocks(with_wm, keys, count, ts, size, slide)
    rows = counted_window_rows(dealt, size, slide, delay, lateness, seq, ts, wm="wm")
    rows = rows.where(block_of(F.col("w_start"), SIZES_PER_BLOCK * size) == F.col("__block"))
    grouped = rows.groupBy(*keys, "__block", "w_start").agg(*aggs).drop("__block")
    agg_names = [c for c in grouped.columns if c not in (*keys, "w_start")]
    return grouped.select(*keys, *window_columns("w_start", size), *agg_names)
