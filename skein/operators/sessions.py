"""Gap-based sessions per key without hot partitions.

A session is a maximal run of a key's events in time order where each event
follows the previous one by at most ``gap``; it spans [first, last + gap).
Time is cut into buckets, so a hot key is split across tasks.  Each bucket of a key
gives its own sessions, and only its first and last one can go on in another bucket:
these few are put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators import scan as scan_module
from skein.operators.scan import bucket_of, bucket_plan


def sessionize(df: DataFrame, keys: list[str], time: str, gap: int, weight: str | None = None,
               **scan_opts) -> DataFrame:
    """One row per key and session: keys, ``start``, ``last`` (times of its first and
    last event) and ``ct`` (events, or the sum of ``weight``).

    ``time`` is an integer column in any unit; ``gap`` is in the same unit.  Rows
    of one key with equal times join the same session.
    """
    w = F.col(weight) if weight else F.lit(1)
    base = df.select(*keys, time, w.cast("bigint").alias("__w"))
    per_bucket = scan_opts.pop("rows_per_bucket", None) or scan_module.ROWS_PER_BUCKET
    plan = scan_opts.pop("plan", None) or bucket_plan(base, time, per_bucket, scan_opts.pop("min_buckets", None) or 1,
                                                     scan_opts.pop("bounds", None))
    part = [*keys, "__b"]
    rows = base.withColumn("__b", bucket_of(time, plan)).withColumnsRenamed({time: "start"}).withColumn("last", F.col("start"))
    pieces = _joined(rows, part, gap)
    inside = Window.partitionBy(*part).orderBy("__session")
    placed = pieces.select("*", (F.lag("__session").over(inside).isNull() | F.lead("__session").over(inside).isNull())
                           .alias("__edge"))
    # at most two for each bucket of a key
    edges = _joined(placed.where("__edge").select(*keys, "start", "last", "__w"), keys, gap)
    out = [*keys, "start", "last", F.col("__w").alias("ct")]
    return placed.where("not __edge").select(*out).unionByName(edges.select(*out))


def _joined(spans: DataFrame, part: list[str], gap: int) -> DataFrame:
    """Joins the spans ``start, last`` of each part that follow each other by at most ``gap``."""
    ordered = Window.partitionBy(*part).orderBy("start", "last")
    before = spans.withColumn("__prev", F.lag("last").over(ordered))
    new = (F.col("__prev").isNull() | (F.col("start") - F.col("__prev") > F.lit(gap))).cast("int")
    numbered = before.withColumn("__new", new).withColumn(
        "__session", F.sum("__new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*part, "__session").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("__w").alias("__w"))
