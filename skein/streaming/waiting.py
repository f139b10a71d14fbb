"""Streams whose rows or timers wait in stored state until their time has come.

``OrderedAlerts`` takes readings in the order in which they were measured, however late
they arrive within a set delay.  ``Followups`` keeps any number of pending timers for a
key.  Both keep what waits in tables that each batch writes anew under its run and batch
id, so neither a retried batch nor a restart changes what they put out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.alerts import no_drop_firings
from skein.operators.scan import Agg, running
from skein.sinks.upsert import VersionedTable
from skein.streaming.batches import BatchLog

READING = "seq bigint, id string, t bigint, temp double"


class OrderedAlerts:
    """foreachBatch body for no-drop alerts in event-time order, with an output for late rows.

    The input has ``seq``, ``id``, ``temp`` and the event time ``t`` in microseconds.  A row is
    late if ``t`` is more than ``delay_seconds`` behind the greatest one that arrived before it,
    by ``seq`` (with ``by_row`` false, for inputs that come in no order within a micro-batch:
    before its micro-batch); it goes to the late output and affects no alert.  The others wait until nothing
    that is not late can come before them, and are then taken in the order of ``t`` and ``seq``.
    Per sensor the last temperature and a pending alert are kept.
    """

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int, interval_seconds: int = 10, run: int = 0,
                 by_row: bool = True):
        self.by_row = by_row
        self.delay, self.interval = delay_seconds * 1_000_000, interval_seconds * 1_000_000
        self.frontier = BatchLog(spark, f"{root}/frontier", "t bigint", run)
        self.waiting = BatchLog(spark, f"{root}/waiting", READING, run)
        self.log = BatchLog(spark, f"{root}/log", "kind string, seq bigint, id string, t bigint, fired bigint", run)
        # ``seq`` and ``t`` are those of the reading that armed the pending alert, if ``armed``
        self.sensors = VersionedTable(spark, f"{root}/sensors", ["id"], f"{READING}, armed boolean", run=run)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.frontier.latest(batch_id).agg(F.max("t")).first()[0]
        arrived = batch.select("seq", "id", "t", "temp").withColumn("top", F.lit(None).cast("bigint"))
        if self.by_row:
            arrived = running(arrived.drop("top"), [], ["seq"], [Agg("top", "max", F.col("t"), inclusive=False)])
        arrived = arrived.withColumn("late", F.coalesce(
            F.col("t") < F.greatest("top", F.lit(before).cast("bigint")) - F.lit(self.delay), F.lit(False))).persist()
        top = arrived.agg(F.greatest(F.max("t"), F.lit(before).cast("bigint")).alias("t")).persist()
        limit = (top.first()[0] or 0) - self.delay
        usable = arrived.where("not late and temp is not null").select("seq", "id", "t", "temp")
        usable = usable.unionByName(self.waiting.latest(batch_id)).persist()
        known = self.sensors.read(before=batch_id)
        ready = usable.where(F.col("t") <= limit)
        involved = known.join(ready.select("id").distinct().withColumn("has_rows", F.lit(True)), "id", "left")
        rows = ready.withColumn("armed", F.lit(True)).unionByName(
            involved.where("armed or has_rows").drop("has_rows")).persist()
        try:
            alerts = self._alerts(rows).persist()
            late = arrived.where("late").select(F.lit("late").alias("kind"), "seq", "id", "t",
                                                F.lit(None).cast("bigint").alias("fired"))
            self.log.write(alerts.where(F.col("fired") <= limit).unionByName(late), batch_id)
            pending = alerts.where(F.col("fired") > limit).select("id", F.struct("seq", "t").alias("pending"))
            last = rows.groupBy("id").agg(F.max(F.struct("t", "seq", "temp")).alias("last")).join(pending, "id", "left")
            self.sensors.upsert(last.select(
                "id", "last.temp", *[F.coalesce(f"pending.{c}", f"last.{c}").alias(c) for c in ("seq", "t")],
                F.col("pending").isNotNull().alias("armed")), batch_id)
            self.waiting.write(usable.where(F.col("t") > limit), batch_id)
            self.frontier.write(top, batch_id)
            alerts.unpersist()
        finally:
            for kept in (arrived, top, usable, rows):
                kept.unpersist()

    def _alerts(self, rows: DataFrame) -> DataFrame:
        fired = no_drop_firings(rows, F.col("t"), order=["t", "seq"], interval_us=self.interval, arms=F.col("armed"))
        return fired.select(F.lit("alert").alias("kind"), F.col("armed_by").alias("seq"), "id",
                            F.col("armed_at_us").alias("t"), (F.col("armed_at_us") + F.lit(self.interval)).alias("fired"))

    def output(self, ended: bool = False) -> DataFrame:
        """Alerts and late rows so far; if the stream has ``ended``, with the alerts that still wait."""
        if not ended:
            return self.log.read()
        rows = self.waiting.latest().withColumn("armed", F.lit(True)).unionByName(self.sensors.read())
        return self.log.read().unionByName(self._alerts(rows))


class Followups:
    """foreachBatch body that passes rows on and sends a follow-up for a key after a delay.

    The input has ``seq``, ``id`` and the clock ``at``.  Each row sets a timer for its key; equal
    timers are one.  A timer fires with the first batch whose clock reaches it.  New timers are
    held against those that have fired, of which only the files are read that reach back as
    far as the earliest new one.
    """

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int = 2, run: int = 0):
        self.delay = F.make_dt_interval(secs=F.lit(delay_seconds))
        self.passed = BatchLog(spark, f"{root}/passed", "seq bigint, id string, at timestamp", run)
        self.fired = BatchLog(spark, f"{root}/fired", "id string, at timestamp", run)
        self.pending = BatchLog(spark, f"{root}/pending", "id string, at timestamp", run)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.passed.write(batch, batch_id)
        timers = batch.select("id", (F.col("at") + self.delay).alias("at")).unionByName(self.pending.latest(batch_id))
        timers = timers.distinct().persist()
        try:
            clock = batch.agg(F.unix_micros(F.max("at"))).first()[0]
            first = timers.agg(F.unix_micros(F.min("at"))).first()[0]
            earlier = self.fired.before(batch_id).where(F.col("at") >= F.timestamp_micros(F.lit(first).cast("bigint")))
            new = timers.join(earlier, ["id", "at"], "left_anti")
            due = F.coalesce(F.col("at") <= F.timestamp_micros(F.lit(clock).cast("bigint")), F.lit(False))
            self.fired.write(new.where(due), batch_id)
            self.pending.write(new.where(~due), batch_id)
        finally:
            timers.unpersist()

    def output(self, ended: bool = False) -> DataFrame:
        """``kind`` row or timer, ``seq``, ``id`` and ``at``; with all pending timers if the stream has ``ended``."""
        timers = self.fired.read()
        if ended:
            timers = timers.unionByName(self.pending.latest())
        return (self.passed.read().withColumn("kind", F.lit("row"))
                .unionByName(timers.withColumn("kind", F.lit("timer")), allowMissingColumns=True)
                .select("kind", "seq", "id", "at"))
