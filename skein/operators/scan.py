"""Running (prefix) aggregates per key in a given order, without hot partitions.

A running aggregate ("rolling" result, OVER window with an unbounded preceding
frame) is naturally a window partitioned by the key.  A hot key -- one sensor or
one word holding a large share of all rows -- then lands whole in a single task,
and a running aggregate with no key needs every row in one partition.

This module computes such aggregates in two levels instead:

1. the order column is cut into ``n`` equal ranges (buckets), sized from the
   row count so that no bucket is large; a key with few rows stays in one bucket;
2. every (key, bucket) of a busy key is reduced to one summary row, and a prefix over
   those summaries gives, per (key, bucket), the aggregate of all earlier buckets;
3. a window partitioned by (key, bucket) finishes each row, and the two parts
   are combined.

Only associative aggregates are offered (max, min, sum, count); max and min over
structs express "last value", "first value" and "value at the maximum" with an
explicit tie-break.  Key columns must not be null.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default target of rows per (key, bucket) task slice; read at call time, so a
#: deployment can tune it for its executors.
ROWS_PER_BUCKET = 1_000_000
#: Rows that one task finishes, on average.  Adaptive execution would gather more of them
#: in a task as the input grows, and what follows a scan (windows, counts) may multiply rows.
ROWS_PER_TASK = 250_000
#: Upper bound on buckets; the bucket prefix table of a key-less scan is broadcast,
#: so this bounds what is broadcast (a few MB at most).
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name``, ``kind``, the value expression, and
    whether the current row is included.

    Kinds: ``max``, ``min``, ``sum``, ``count``, and ``last`` / ``first`` -- the
    value at the greatest / smallest ``by`` (an integer column that must be the
    scan's first order column), skipping null values.  ``last`` and ``first``
    keep every buffer fixed-width, so their bucket summaries are hash
    aggregates, where a max over a struct would need a sort-based one.
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True
    by: Column | None = None


_SELECTS = {"last": F.max_by, "first": F.min_by}


def _fn(kind: str):
    return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[kind]


def _merge_fn(kind: str):
    # how bucket summaries of one aggregate combine
    return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[kind]


def _by(a: "Agg") -> Column:
    # rows without a value do not count for the first or last one
    return F.when(a.value.isNotNull(), a.by)


def _over(a: "Agg", spec) -> Column:
    # over the value itself: a column made for it would be shuffled beside those it comes from
    if a.kind in _SELECTS:
        return _SELECTS[a.kind](a.value, _by(a)).over(spec)
    return _fn(a.kind)(a.value).over(spec)


def _combine(kind: str, before: Column, local: Column) -> Column:
    if kind == "last":
        return F.coalesce(local, before)
    if kind == "first":
        return F.coalesce(before, local)
    if kind == "max":
        return F.greatest(before, local)
    if kind == "min":
        return F.least(before, local)
    if kind == "count":
        return (F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))).cast("bigint")
    return F.when(before.isNull(), local).when(local.isNull(), before).otherwise(before + local)


def bucket_plan(df: DataFrame, order_col: str, rows_per_bucket: int, min_buckets: int,
                bounds: tuple[int, int, int] | None = None) -> tuple[int, int, int]:
    """(low, width, n) cutting ``order_col`` into ``n`` equal ranges.

    Runs one scalar aggregate over the order column unless ``bounds`` =
    (min, max, row count) is given.
    """
    if bounds is None:
        row = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
        bounds = (row[0], row[1], row[2])
    lo, hi, count = bounds
    if not count or lo is None:
        return 0, 1, 1
    n = max(min_buckets, math.ceil(count / max(1, rows_per_bucket)))
    n = int(min(n, MAX_BUCKETS, hi - lo + 1))
    width = max(1, math.ceil((hi - lo + 1) / n))
    n = int((hi - lo) // width + 1)
    return int(lo), int(width), n


def bucket_of(order_col: str, plan: tuple[int, int, int]) -> Column:
    """The bucket of each row under the (low, width, n) of ``bucket_plan``.

    Clamped to [0, n - 1]: still ordered like the order column, and never more than n
    buckets even when supplied bounds miss some values.
    """
    lo, width, n = plan
    return F.least(F.greatest(F.expr(f"(`{order_col}` - {lo}) div {width}"), F.lit(0)), F.lit(n - 1))


def column_bounds(df: DataFrame, *cols: str) -> tuple[int, dict[str, tuple]]:
    """Row count and (min, max) of each named column, in one aggregate job.

    Scans over rows derived from ``df`` can share these as their ``bounds``: the
    bounds only balance the buckets, so any derived table whose order values
    fall in the same range is served by them.
    """
    aggs = [F.count(F.lit(1))]
    for c in cols:
        aggs += [F.min(c), F.max(c)]
    row = df.agg(*aggs).first()
    return row[0], {c: (row[1 + 2 * i], row[2 + 2 * i]) for i, c in enumerate(cols)}


def _is_busy(df: DataFrame, keys: list[str], rows: int) -> Column | None:
    """Whether a row's key has more than ``rows`` rows in ``df``, as few keys can have; none if no key has.

    Of several key columns each is compared alone, so some other keys may pass too.
    """
    if len(keys) > 1:  # only rows with a busy value in the first column need a count by all of them
        first = _is_busy(df, keys[:1], rows)
        if first is None:
            return None
        df = df.where(first)
    busy = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > rows).select(*keys).collect()
    if not busy:
        return None
    found = F.lit(True)
    for i, key in enumerate(keys):
        found = found & F.col(key).isin(list({row[i] for row in busy} - {None}))
    return F.coalesce(found, F.lit(False))


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], *,
            rows_per_bucket: int | None = None, min_buckets: int | None = None,
            bounds: tuple[int, int, int] | None = None, plan: tuple[int, int, int] | None = None,
            counted: DataFrame | None = None) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to each row.

    ``order`` lists the ordering columns; the first must be an integer column and
    is the one cut into buckets.  With ``keys`` empty the aggregate runs over all
    rows.  ``min_buckets`` defaults to twice the default parallelism for a
    key-less scan (so no window holds all rows) and to one otherwise.  ``plan``
    reuses the (low, width, n) of ``bucket_plan`` from an earlier scan over the
    same rows, saving its statistics job; every key is then cut into buckets.  Otherwise
    only keys with many rows are, so the summaries do not grow with keys times buckets.
    Their rows are counted in ``counted``, if given: a table that is cheaper to read than
    ``df`` and has at least as many rows of each key.
    """
    spark = df.sparkSession
    if min_buckets is None:
        min_buckets = 2 * spark.sparkContext.defaultParallelism if not keys else 1
    # without keys a bucket goes to one task whole, so it is smaller than a task
    rows_per_bucket = rows_per_bucket or (ROWS_PER_BUCKET if keys else min(ROWS_PER_BUCKET, ROWS_PER_TASK // 2))
    lo, width, n = plan or bucket_plan(df, order[0], rows_per_bucket, min_buckets, bounds)

    def frame(w, inclusive):
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)

    def dealt(rows, part):
        if n <= min_buckets:
            return rows
        # the number of rows has set the number of buckets, and sets that of the tasks
        tasks = math.ceil(n * rows_per_bucket / ROWS_PER_TASK)
        return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *part)

    cut = F.lit(True)
    if keys and n == 1:
        cut = None
    elif keys and not plan:
        cut = _is_busy(df if counted is None else counted, keys, min(rows_per_bucket, ROWS_PER_TASK))
    if cut is None:  # every key fits a task, and what follows by key needs no further shuffle
        w = Window.partitionBy(*keys).orderBy(*order)
        return dealt(df, keys).select("*", *[_over(a, frame(w, a.inclusive)).alias(a.name) for a in aggs])

    base = df.withColumn("__b", F.when(cut, bucket_of(order[0], (lo, width, n))).otherwise(0))
    part = [*keys, "__b"]
    w_local = Window.partitionBy(*part).orderBy(*order)
    local = dealt(base, part).select("*", *[_over(a, frame(w_local, a.inclusive)).alias(f"__l{i}") for i, a in enumerate(aggs)])

    summary_aggs = []
    for i, a in enumerate(aggs):
        if a.kind in _SELECTS:
            extreme = F.max if a.kind == "last" else F.min
            summary_aggs += [_SELECTS[a.kind](a.value, _by(a)).alias(f"__s{i}"), extreme(_by(a)).alias(f"__so{i}")]
        else:
            summary_aggs.append(_fn(a.kind)(a.value).alias(f"__s{i}"))
    summary = base.where(cut).groupBy(*part).agg(*summary_aggs)
    w_buckets = (Window.partitionBy(*keys) if keys else Window).orderBy("__b")
    earlier = w_buckets.rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(*part, *[
        (_SELECTS[a.kind](F.col(f"__s{i}"), F.col(f"__so{i}")) if a.kind in _SELECTS
         else _merge_fn(a.kind)(F.col(f"__s{i}"))).over(earlier).alias(f"__p{i}")
        for i, a in enumerate(aggs)])
    if not keys:
        # at most MAX_BUCKETS rows: a proven bound, so broadcasting is safe
        before = F.broadcast(before)
    joined = local.join(before, on=part, how="left")
    out = joined.select(*df.columns, *[
        _combine(a.kind, F.col(f"__p{i}"), F.col(f"__l{i}")).alias(a.name) for i, a in enumerate(aggs)])
    return out


def in_blocks(df: DataFrame, keys: list[str], first: Column, last: Column, length: int, rows: int) -> DataFrame:
    """Deal rows out by key and block of ``length`` numbers, to sum up numbered groups of them.

    A row that counts in groups ``first`` to ``last``, at most ``length`` apart, comes once
    for each block that holds some of them; ``__block`` is the block's first number.  Groups
    by ``keys``, ``__block`` and more then need no further shuffle.  ``rows``, the number of
    rows, sets the number of tasks, so that the groups a task holds do not grow with the input.
    """
    spread = df.withColumn("__block", F.explode(F.array_distinct(F.array(
        block_of(first, length), block_of(last, length)))))
    tasks = math.ceil(rows / ROWS_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return spread
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spread.repartition(max(tasks, partitions), *keys, "__block")


def block_of(number: Column, length: int) -> Column:
    """The first number of the block that holds ``number``."""
    return number - F.pmod(number, F.lit(length))


def last_value(value: Column | str, order: Column | str) -> Column:
    """Struct whose max over rows is the value at the greatest order (nulls skipped)."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.when(v.isNotNull(), F.struct(o.alias("o"), v.alias("v")))
