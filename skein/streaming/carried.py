"""Running results on a stream by the operators that compute them on stored tables.

After each micro-batch a few rows per key are kept that stand for all of the key's
earlier rows: for a running maximum the row that holds it, for windows of five rows the
last four.  The next micro-batch is computed together with them.  Keys are never loaded
into a Python process, and a busy key is split across tasks as in a stored table.

What a batch keeps and what it puts out lie under its run and batch id, so a retried batch
changes nothing, and a query that restarts on its checkpoint goes on where it stopped.
Rows must arrive in the order of ``seq``; the cut into micro-batches does not matter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.numbers import exact_sum
from skein.functions.tokens import explode_words
from skein.operators.scan import Agg, column_bounds, running
from skein.operators.topn import top_n_per_key
from skein.sinks.upsert import VersionedTable
from skein.streaming.batches import BatchLog

#: Count windows: kind, rows covered, and after how many rows the next one ends.
COUNT_WINDOWS = (("tumble", 5, 5), ("slide", 5, 2))


@dataclass(frozen=True)
class CarriedJob:
    """What a job does with one micro-batch and the rows kept from earlier ones.

    ``rows`` takes what it needs from the input.  ``result`` and ``keep`` get these rows
    and the kept ones, which have ``kept`` true, and the bounds of ``seq``; ``keep`` returns
    what stands for them all, a row for each value of ``keys``.
    """

    keys: list[str]
    state: str
    output: str
    rows: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame, tuple], DataFrame]
    keep: Callable[[DataFrame, tuple], DataFrame]


class CarriedWriter:
    """foreachBatch body that runs a ``CarriedJob``; ``output`` holds its results."""

    def __init__(self, spark: SparkSession, root: str, job: CarriedJob, run: int = 0):
        self.job = job
        self.state = VersionedTable(spark, f"{root}/state", job.keys, job.state, run=run)
        self.output = BatchLog(spark, f"{root}/output", job.output, run)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = self.job.keys[0]
        # the source is read once; what follows takes these rows
        new = self.job.rows(batch).withColumn("kept", F.lit(False)).persist()
        known = self.state.read(before=batch_id).join(new.select(key).distinct(), key, "left_semi")
        known = known.withColumn("kept", F.lit(True)).persist()
        try:
            n, ends = column_bounds(new, "seq")
            rows, bounds = new.unionByName(known, allowMissingColumns=True), (*ends["seq"], n)
            self.output.write(self.job.result(rows, bounds), batch_id)
            self.state.upsert(self.job.keep(rows, bounds), batch_id)
        finally:
            known.unpersist()
            new.unpersist()


def _extremes(rows: DataFrame, bounds: tuple) -> DataFrame:
    best = F.when(F.col("temp").isNotNull(), F.struct("temp", (-F.col("seq")).alias("earliest"), "ts"))
    out = running(rows, ["id"], ["seq"], [Agg("first_ts", "first", F.col("ts"), by=F.col("seq")),
                                          Agg("best", "max", best)], bounds=bounds)
    return out.where("not kept").select("seq", "id", F.col("best.temp").alias("max_temp"), "first_ts",
                                        F.col("best.ts").alias("best_ts"), F.col("ts").alias("last_ts"))


def _first_and_best(rows: DataFrame, bounds: tuple) -> DataFrame:
    found = rows.groupBy("id").agg(
        F.min(F.struct("seq", "ts", "temp")).alias("first"),
        F.max(F.when(F.col("temp").isNotNull(), F.struct("temp", (-F.col("seq")).alias("earliest"), "ts"))).alias("best"))
    first = F.struct(F.lit(0).alias("place"), F.col("first.seq"), F.col("first.ts"), F.col("first.temp"))
    best = F.struct(F.lit(1).alias("place"), (-F.col("best.earliest")).alias("seq"), F.col("best.ts"), F.col("best.temp"))
    return found.select("id", F.inline(F.array(first, best))).where("seq is not null")


#: Per reading: the sensor's highest temperature so far, with the ``ts`` of its first
#: row, of the row that holds the temperature (the earliest on a tie), and of this row.
EXTREMES = CarriedJob(
    ["id", "place"], "id string, place int, seq bigint, ts bigint, temp double",
    "seq bigint, id string, max_temp double, first_ts bigint, best_ts bigint, last_ts bigint",
    lambda batch: batch.select("seq", "id", "ts", "temp"), _extremes, _first_and_best)


def jumps(max_diff: float = 30.0) -> CarriedJob:
    """Readings that differ by more than ``max_diff`` from the sensor's last known temperature."""
    def result(rows: DataFrame, bounds: tuple) -> DataFrame:
        out = running(rows, ["id"], ["seq"], [Agg("prev_temp", "last", F.col("temp"), inclusive=False, by=F.col("seq"))],
                      bounds=bounds)
        return out.where(~F.col("kept") & (F.abs(F.col("temp") - F.col("prev_temp")) > max_diff))

    return CarriedJob(
        ["id"], "id string, seq bigint, temp double", "seq bigint, id string, prev_temp double, temp double",
        lambda batch: batch.select("seq", "id", "temp").where("temp is not null"), result,
        lambda rows, bounds: rows.groupBy("id").agg(F.max_by("temp", "seq").alias("temp"), F.max("seq").alias("seq")))


def _numbered(rows: DataFrame, bounds: tuple) -> DataFrame:
    """``row_no``: the place of each row among all rows of its sensor."""
    out = running(rows.withColumnRenamed("row_no", "_no"), ["id"], ["seq"], [
        Agg("_before", "max", F.col("_no")), Agg("_new", "sum", F.when(F.col("kept"), 0).otherwise(1))], bounds=bounds)
    return out.withColumn("row_no", F.coalesce("_no", F.coalesce("_before", F.lit(0)) + F.col("_new")))


def count_windows(windows: tuple[tuple[str, int, int], ...] = COUNT_WINDOWS) -> CarriedJob:
    """Number and sum of a sensor's last ``size`` temperatures after every ``step`` of its rows."""
    tail = max(size for _, size, _ in windows) - 1

    def result(rows: DataFrame, bounds: tuple) -> DataFrame:
        ends = F.expr("concat(" + ", ".join(
            f"transform(filter(sequence(row_no, row_no + {size - 1}), n -> n % {step} = 0),"
            f" n -> named_struct('kind', '{kind}', 'end', n))" for kind, size, step in windows) + ")")
        covered = _numbered(rows, bounds).select("id", "temp", "row_no", "kept", F.inline(ends))
        return covered.groupBy("kind", "id", "end").agg(
            F.count("*").alias("ct"), exact_sum("temp").alias("sum_temp"),
            F.max((F.col("row_no") == F.col("end")) & ~F.col("kept")).alias("ended"),
        ).where("ended").withColumnRenamed("end", "row_no")

    def keep(rows: DataFrame, bounds: tuple) -> DataFrame:
        # the last rows are numbered back from the number of rows, so the others need no number;
        # each task takes the last of its own rows first, so a busy sensor needs no salt
        last = top_n_per_key(rows.drop("row_no"), ["id"], [F.col("seq").desc()], tail, salt=F.lit(0))
        known = F.coalesce(F.max("row_no"), F.lit(0))
        counts = rows.groupBy("id").agg((known + F.count_if(~F.col("kept"))).alias("rows"))
        last = last.join(counts, "id").withColumn("row_no", F.col("rows") - F.col("rank") + 1)
        return last.withColumn("place", (F.col("row_no") % tail).cast("int"))

    return CarriedJob(
        ["id", "place"], "id string, place int, seq bigint, temp double, row_no bigint",
        "kind string, id string, row_no bigint, ct bigint, sum_temp double",
        lambda batch: batch.select("seq", "id", "temp", F.lit(None).cast("bigint").alias("row_no")), result, keep)


def word_counts(start: int = 1) -> CarriedJob:
    """The number of times each word has occurred, at each occurrence; ``start`` numbers this start of the job."""
    def result(rows: DataFrame, bounds: tuple) -> DataFrame:
        out = running(rows.withColumnRenamed("ct", "_ct"), ["word"], ["seq", "pos"], [Agg("ct", "sum", F.col("_ct"))], bounds=bounds)
        return out.where("not kept").withColumn("run", F.lit(start))

    return CarriedJob(
        ["word"], "word string, seq bigint, pos int, ct bigint", "seq bigint, pos int, word string, run int, ct bigint",
        lambda batch: explode_words(batch.select("seq", "line")).withColumn("ct", F.lit(1).cast("bigint")), result,
        lambda rows, bounds: rows.groupBy("word").agg(F.max("seq").alias("seq"), F.lit(0).alias("pos"), F.sum("ct").alias("ct")))
