"""Per-micro-batch delivery that a retried batch cannot apply twice.

``foreachBatch`` gives at-least-once delivery: after a failure the same batch
id can run again.  Each writer here derives what it writes from the batch id,
so a rerun replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.tokens import explode_words
from skein.session import stored_versions
from skein.sinks.upsert import VersionedTable, latest_per_key, version_of


def run_number(spark: SparkSession, root: str, checkpoint: str) -> int:
    """The number of the run that works on ``checkpoint``, from 0.

    Runs are listed under ``root``, the folder of the tables they write.  A restart on a
    known checkpoint keeps its number, and a new checkpoint gets the next one.  Start
    one run at a time.
    """
    path = f"{root.rstrip('/')}/runs"
    known = stored_versions(spark, path, "run")
    if known:
        row = spark.read.schema("checkpoint string, run int").parquet(path).where(F.col("checkpoint") == checkpoint).first()
        if row:
            return row.run
    number = max(known, default=-1) + 1
    (spark.createDataFrame([(checkpoint, number)], "checkpoint string, run int").coalesce(1)
     .write.mode("append").partitionBy("run").parquet(path))
    return number


class BatchLog:
    """A table that holds the rows of each batch once.

    Rows lie under their run and batch id, so a retried batch rewrites its own.
    ``read`` returns those of all batches.  Where each batch replaces what the one
    before it left, as with rows that wait for later ones, use ``latest``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, run: int = 0):
        self.spark, self.path, self.run = spark, path.rstrip("/"), run
        self.schema = spark.createDataFrame([], schema).schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/version={version_of(self.run, batch_id)}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(folder)

    def read(self) -> DataFrame:
        if not stored_versions(self.spark, self.path, "version"):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)

    def before(self, batch_id: int) -> DataFrame:
        """The rows of earlier runs and of the batches before ``batch_id`` of this one."""
        if not stored_versions(self.spark, self.path, "version"):
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        earlier = F.col("version") < version_of(self.run, batch_id)
        return self.spark.read.schema(stored).parquet(self.path).where(earlier).select(*self.schema.names)

    def latest(self, before: int | None = None) -> DataFrame:
        """The rows of the last batch, or of the last one before batch ``before`` of this run."""
        known = [v for v in stored_versions(self.spark, self.path, "version")
                 if before is None or v < version_of(self.run, before)]
        if not known:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={max(known)}")


def first_seen_batch(spark: SparkSession, batch: DataFrame, batch_id: int, seen_path: str, emitted_path: str,
                     run: int = 0) -> None:
    """Emit the words of one batch of lines never seen before, and store them.

    The seen set is a parquet table partitioned by run and batch id.  Words are checked
    against earlier runs and earlier batches of this run, and this batch's partition is
    overwritten, so a retried batch emits and stores the same words again rather than
    twice, and a run on a new checkpoint (with the next ``run`` number) emits no word
    that an earlier one has.
    """
    words = explode_words(batch.select("seq", "line"))
    first = words.groupBy("word").agg(F.min("seq").alias("first_seq"))
    seen = _earlier(spark, seen_path, run, batch_id).select("word")
    new = first.join(seen, "word", "left_anti")
    new = new.persist()
    try:
        for rows, path in ((new.select("word"), seen_path), (new, emitted_path)):
            (rows.withColumns({"run": F.lit(run), "batch_id": F.lit(batch_id).cast("bigint")}).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("run", "batch_id").parquet(path))
    finally:
        new.unpersist()


def _earlier(spark: SparkSession, path: str, run: int, batch_id: int) -> DataFrame:
    schema = "word string, run int, batch_id bigint"
    if not stored_versions(spark, path, "run"):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path)
    return stored.where((F.col("run") < run) | (F.col("run") == run) & (F.col("batch_id") < batch_id))


def seed_seen_words(seen_words: DataFrame, seen_path: str) -> None:
    """Store words from before the first run (duplicates and batch ids of any kind) as
    the seen set, as run -1 so that every batch sees them."""
    (seen_words.select("word").distinct().withColumns({"run": F.lit(-1), "batch_id": F.lit(-1).cast("bigint")})
     .write.mode("overwrite").partitionBy("run", "batch_id").parquet(seen_path))


def upsert_latest(table: VersionedTable, keys: list[str], order: str, values: list[str]):
    """foreachBatch body: upsert each key's latest row of the batch into ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(latest_per_key(batch, keys, order, values), batch_id)
    return write


def upsert_rows(table: VersionedTable):
    """foreachBatch body for an update-mode aggregate (already one row per key)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
    return write


def upsert_latest_records(table: VersionedTable, keys: list[str], values: list[str]):
    """foreachBatch body: per key, the batch's newest record by the table's order
    columns, upserted so that an older record arriving late never replaces a
    newer stored one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, keys, F.struct(*table.order), [*values, *table.order])
        table.upsert(newest, batch_id)
    return write
