"""Exact event-time window counts with allowed lateness and a late output, on a
stream.

Spark's streaming watermark has one threshold and moves only between
micro-batches, so it cannot keep a window open for late rows *and* divert rows
whose windows all expired.  This writer keeps the rule of
``skein.operators.eventtime`` instead: each row meets the watermark of all
earlier arrivals (greatest event time minus the delay), carried from batch to
batch in a small table.  Per micro-batch it

1. reads the greatest event time of earlier batches,
2. gives every row of the batch its watermark (bucketed scan inside the batch),
3. adds the batch's accepted rows to the per-(key, window) counts, an upsert
   table keyed by batch id,
4. writes the batch's late rows, and the new greatest event time.

Every write is stored under the batch id and every read looks only at earlier
batch ids, so a retried batch rewrites the same output.  The counts table always
holds each window's latest emitted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.eventtime import accepted, window_starts
from skein.operators.scan import Agg, running
from skein.sinks.upsert import VersionedTable

COUNTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("w_start", T.LongType()),
    T.StructField("ct", T.LongType()),
])


class LatenessWriter:
    """foreachBatch body for counts per key and window with allowed lateness."""

    def __init__(self, spark: SparkSession, root: str, size: int, slide: int | None = None, delay: int = 0,
                 lateness: int = 0):
        self.spark = spark
        self.size, self.slide, self.delay, self.lateness = size, slide or size, delay, lateness
        root = root.rstrip("/")
        self.counts = VersionedTable(spark, f"{root}/counts", ["id", "w_start"], COUNTS)
        self.late_path = f"{root}/late"
        self.carry_path = f"{root}/carry"

    def _carry(self, batch_id: int):
        try:
            carry = self.spark.read.parquet(self.carry_path)
        except Exception as exc:  # first batch
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        return carry.where(F.col("batch_id") < batch_id).agg(F.max("max_ts")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self._carry(batch_id)
        rows = batch.select("seq", "id", "ts", "temp", "pt")
        local = running(rows, [], ["seq"], [Agg("__m", "max", F.col("ts"), inclusive=False)])
        top = F.greatest(F.col("__m"), F.lit(before).cast("bigint")) if before is not None else F.col("__m")
        timed = local.withColumn("wm", top - F.lit(self.delay)).persist()
        try:
            windows = timed.select("id", "ts", "wm", F.explode(window_starts(F.col("ts"), self.size, self.slide))
                                   .alias("w_start"))
            counted = windows.where(accepted(F.col("wm"), F.col("w_start") + F.lit(self.size), self.lateness))
            added = counted.groupBy("id", "w_start").agg(F.count(F.lit(1)).alias("add"))
            old = self.counts.read(before=batch_id)
            merged = (added.join(old, ["id", "w_start"], "left")
                      .select("id", "w_start", (F.coalesce("ct", F.lit(0)) + F.col("add")).alias("ct")))
            self.counts.upsert(merged, batch_id)
            last_end = F.col("ts") - F.pmod(F.col("ts"), F.lit(self.slide)) + F.lit(self.size)
            late = timed.where(~accepted(F.col("wm"), last_end, self.lateness)).select(*rows.columns)
            (late.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.late_path))
            top_ts = timed.agg(F.max("ts")).first()[0]
            newest = max(v for v in (before, top_ts) if v is not None) if (before, top_ts) != (None, None) else None
            (self.spark.createDataFrame([(batch_id, newest)], "batch_id long, max_ts long")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(self.carry_path))
        finally:
            timed.unpersist()

    def window_counts(self) -> DataFrame:
        """id, window_start, window_end, ct: each window's latest emitted count."""
        c = self.counts.read()
        return c.select("id", F.timestamp_seconds("w_start").alias("window_start"),
                        F.timestamp_seconds(F.col("w_start") + F.lit(self.size)).alias("window_end"), "ct")

    def late_rows(self) -> DataFrame:
        """The late output: input rows whose every window had expired."""
        return self.spark.read.parquet(self.late_path).drop("batch_id")
