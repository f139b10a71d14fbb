"""Keyed upserts as DataFrame transforms and as a versioned file table.

``upsert_image`` states what an upsert does -- the target after the job holds
every update, and every earlier row whose key no update names -- as a plain
anti-join plus union, which Spark runs as one shuffle on the key.  Applying the
same updates twice gives the same image, so a replayed batch is harmless.

``VersionedTable`` keeps such a table on shared storage for streaming jobs:
each micro-batch writes its own updates under its batch id, so a retried batch
rewrites its own rows instead of applying twice, and readers take the newest
row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.session import stored_versions

FIXED_WIDTH = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "date", "timestamp",
               "timestamp_ntz")


def latest_per_key(df: DataFrame, keys: list[str], order: Column | str, values: list[str]) -> DataFrame:
    """One row per key: the ``values`` of the row with the greatest ``order``.

    The order must not repeat within a key.  With one fixed-width order column
    and fixed-width values this is ``max_by`` per value, which Spark runs as a
    hash aggregate; otherwise a ``max`` over a struct (a sort-based aggregate).
    Both reduce a hot key on the map side before the shuffle."""
    types = dict(df.dtypes)
    if isinstance(order, str) and types[order] in FIXED_WIDTH and all(types[v] in FIXED_WIDTH for v in values):
        return df.groupBy(*keys).agg(*[F.max_by(v, order).alias(v) for v in values])
    o = F.col(order) if isinstance(order, str) else order
    best = df.groupBy(*keys).agg(F.max(F.struct(o.alias("__o"), *[F.col(v) for v in values])).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values])


def upsert_image(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """The target after upserting ``updates`` (at most one row per key) into ``existing``."""
    kept = existing.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*existing.columns))


#: Batches that one run of a stream can have before its versions meet those of the next run.
BATCHES_PER_RUN = 1 << 40


def version_of(run: int, batch_id: int) -> int:
    """A number for a run's batch that is greater for later batches and for later runs."""
    return run * BATCHES_PER_RUN + batch_id


class VersionedTable:
    """A keyed table on shared storage, updated by upsert once per run and batch.

    Each batch writes only its own rows, one per key, into a partition named for its
    run and batch id (a retried batch overwrites that partition); the table's contents
    are, per key, the row of the greatest version.  A stream that starts on a new
    checkpoint counts its batches from 0 again: give it the next ``run`` number
    (``skein.streaming.batches.run_number``), so that it adds to the table.

    After every ``fold_every`` batches the whole contents are folded into one
    snapshot, and later reads take the latest snapshot and the updates since.  A
    snapshot counts only once a later update exists: by then its batch has ended.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema, order: list[str] | None = None,
                 run: int = 0, fold_every: int = 50):
        """``order`` names stored columns that decide which row of a key is the
        newest (before the version), for inputs whose later batches can carry
        older records; without it the newest batch wins."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.order = order or []
        self.run = run
        self.fold_every = fold_every
        self.schema = schema if not isinstance(schema, str) else spark.createDataFrame([], schema).schema
        self.values = [f for f in self.schema.fieldNames() if f not in keys]

    def _write(self, df: DataFrame, part: str, version: int) -> None:
        (df.select(*self.schema.fieldNames()).withColumn("version", F.lit(version).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(f"{self.path}/{part}"))

    def _stored(self, part: str) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        return self.spark.read.schema(stored).parquet(f"{self.path}/{part}")

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of all batches (or of those before batch ``before`` of this run)."""
        limit = None if before is None else version_of(self.run, before)
        updates = [v for v in stored_versions(self.spark, f"{self.path}/updates", "version") if limit is None or v < limit]
        if not updates:
            return self.spark.createDataFrame([], self.schema)
        newest = max(updates) if limit is None else limit
        folds = [v for v in stored_versions(self.spark, f"{self.path}/folded", "version") if v < newest]
        since = max(folds, default=-2)
        rows = self._stored("updates").where((F.col("version") > since) & (F.col("version") <= max(updates)))
        if folds:
            rows = rows.unionByName(self._stored("folded").where(F.col("version") == since))
        latest = latest_per_key(rows, self.keys, F.struct(*self.order, "version") if self.order else "version", self.values)
        return latest.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def seed(self, df: DataFrame) -> None:
        """Write the initial contents, older than every batch."""
        self._write(df, "updates", -1)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one batch of updates (at most one row per key) as batch ``batch_id``."""
        self._write(updates, "updates", version_of(self.run, batch_id))
        if (batch_id + 1) % self.fold_every == 0:
            self._write(self.read(before=batch_id + 1), "folded", version_of(self.run, batch_id))
