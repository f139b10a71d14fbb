"""Streaming forms: restart on a checkpoint, idempotent seen-set, windows."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from skein.functions.tokens import explode_words
from skein.plans import streams
from skein.plans.streams import differing_rows, unequal_slices
from skein.plans.words import rolling_word_counts
from skein.sinks.upsert import VersionedTable
from skein.sources.tables import TEXT_LINES
from skein.streaming.batches import first_seen_batch, seed_seen_words, upsert_rows
from skein.streaming.sources import line_stream, reading_stream
from skein.streaming.windows import combined_threshold_counts
from skein.streaming.wordcount import start_running_word_counts

T0 = dt.datetime(2025, 6, 2, 8, 0)


def _lines(n=120, seed=5):
    rnd = random.Random(seed)
    vocab = ["hello", "Hello", "drei", "nesai", "gakou", "é", ""]
    rows = []
    for i in range(n):
        # made-up lines: skewed words, doubled and trailing blanks, empty lines
        words = [rnd.choice(vocab) if rnd.random() > 0.4 else "hello" for _ in range(rnd.randrange(0, 6))]
        rows.append((i * 10, " ".join(words) + (" " if rnd.random() < 0.1 else ""), T0 + dt.timedelta(seconds=i)))
    return rows


def _write(spark, rows, path):
    spark.createDataFrame(rows, TEXT_LINES).coalesce(1).write.mode("append").parquet(path)


def test_running_count_survives_restart(spark, tmp_path):
    rows = _lines()
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    stop_seq = 600
    _write(spark, [r for r in rows if r[0] <= stop_seq], src)
    q = start_running_word_counts(line_stream(spark, src), out, ckpt)
    q.awaitTermination(120)
    q.stop()
    _write(spark, [r for r in rows if r[0] > stop_seq], src)
    q = start_running_word_counts(line_stream(spark, src), out, ckpt)
    q.awaitTermination(120)
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "pos", "word", "ct").collect())
    batch = rolling_word_counts(explode_words(spark.createDataFrame(rows, TEXT_LINES)))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_first_seen_batches_replay(spark, tmp_path):
    seen_path, emitted = str(tmp_path / "seen"), str(tmp_path / "emitted")
    seed_seen_words(spark.createDataFrame([("drei", 3), ("drei", 3), ("x", 9)], "word string, batch_id bigint"),
                    seen_path)
    rows = _lines(40)
    b0 = spark.createDataFrame(rows[:20], TEXT_LINES)
    b1 = spark.createDataFrame(rows[20:], TEXT_LINES)
    first_seen_batch(spark, b0, 0, seen_path, emitted)
    first_seen_batch(spark, b1, 1, seen_path, emitted)
    first_seen_batch(spark, b1, 1, seen_path, emitted)  # a retried batch
    got = sorted((r.word, r.first_seq) for r in spark.read.parquet(emitted).collect())
    words = explode_words(spark.createDataFrame(rows, TEXT_LINES))
    want = sorted((r.word, r.first_seq) for r in words.groupBy("word").agg(F.min("seq").alias("first_seq"))
                  .where(F.col("word") != "drei").collect())
    assert want and got == want


def test_update_mode_counts_into_versioned_table(spark, tmp_path):
    rows = [(i, f"s{i % 3}", 1_000 + i, float(i), T0 + dt.timedelta(seconds=i)) for i in range(30)]
    src = str(tmp_path / "r")
    spark.createDataFrame(rows, "seq long, id string, ts long, temp double, pt timestamp").write.parquet(src)
    counts = reading_stream(spark, src).groupBy("id").agg(F.count("id").alias("ct"))
    table = VersionedTable(spark, str(tmp_path / "counts"), ["id"], "id string, ct bigint")
    q = (counts.writeStream.outputMode("update").foreachBatch(upsert_rows(table))
         .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    q.stop()
    assert sorted(tuple(r) for r in table.read().collect()) == [("s0", 10), ("s1", 10), ("s2", 10)]


def test_combined_threshold_stream_runs(spark, tmp_path):
    rows = [(i, "s", 1_000 + i, float(i), T0) for i in range(20)]
    src = str(tmp_path / "r")
    spark.createDataFrame(rows, "seq long, id string, ts long, temp double, pt timestamp").write.parquet(src)
    q = (combined_threshold_counts(reading_stream(spark, src)).writeStream.outputMode("update")
         .format("memory").queryName("cheap_counts").option("checkpointLocation", str(tmp_path / "c"))
         .trigger(availableNow=True).start())
    q.awaitTermination(120)
    q.stop()
    got = spark.sql("SELECT * FROM cheap_counts").collect()
    assert sum(r.ct for r in got if r.window_start.timestamp() == 1_000 - 1_000 % 5) >= 1


def test_no_drop_stream_matches_batch(spark, tmp_path):
    from skein.operators.alerts import no_drop_alerts
    from skein.streaming.alerts import no_drop_alert_stream
    rnd = random.Random(11)
    rows, t = [], 0
    for i in range(300):
        # made-up readings of a few sensors, one of them hot
        t += rnd.randrange(0, 3_000_000)
        rows.append((i, "hot" if rnd.random() < 0.4 else f"s{rnd.randrange(4)}",
                     None if rnd.random() < 0.03 else float(rnd.randrange(4)), T0 + dt.timedelta(microseconds=t)))
    schema = "seq long, id string, temp double, pt timestamp"
    src = str(tmp_path / "r")
    for lo in range(0, 300, 60):
        spark.createDataFrame(rows[lo:lo + 60], schema).coalesce(1).write.mode("append").parquet(src)
    # a reading far in the future moves the clock past every pending timer
    end = [(10_000, "__end__", 0.0, T0 + dt.timedelta(days=1))]
    spark.createDataFrame(end, schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = (no_drop_alert_stream(stream).writeStream.format("memory").queryName("no_drop_stream")
         .option("checkpointLocation", str(tmp_path / "c")).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination(180)
    q.stop()
    got = sorted((r.id, r.armed_at) for r in spark.sql("SELECT * FROM no_drop_stream").collect()
                 if r.id != "__end__")
    want = sorted((r.id, r.armed_at) for r in no_drop_alerts(spark.createDataFrame(rows, schema)).collect())
    assert want and got == want


def test_minmax_changelog_stream_matches_batch(spark, small_dir, tmp_path):
    from skein.plans.rolling import json_minmax_changelog
    from skein.sources.messages import decode_json_readings
    from skein.sources.tables import topic
    from skein.streaming.changelog import minmax_changelog_stream
    decoded = decode_json_readings(topic(spark, small_dir, "sensor-json"),
                                   keep=("kafka_partition", "msg_offset", "msg_ts")).where(~F.col("is_bad"))
    rows = decoded.drop("is_bad").orderBy("msg_ts", "kafka_partition", "msg_offset").collect()
    schema = decoded.drop("is_bad").schema
    src = str(tmp_path / "j")
    third = len(rows) // 3 + 1
    for lo in range(0, len(rows), third):
        spark.createDataFrame(rows[lo:lo + third], schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = (minmax_changelog_stream(stream).writeStream.format("memory").queryName("minmax_log")
         .option("checkpointLocation", str(tmp_path / "c")).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination(180)
    q.stop()
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM minmax_log").collect())
    want = sorted(tuple(r) for r in json_minmax_changelog(spark, small_dir).collect())
    assert want and got == want


def test_lateness_writer_matches_batch(spark, small_dir, tmp_path):
    from skein.plans.event_windows import late_rows_diverted, late_window_counts
    from skein.sources.tables import READINGS
    from skein.streaming.lateness import LatenessWriter
    rows = spark.read.parquet(f"{small_dir}/readings.parquet").orderBy("seq").collect()
    src = str(tmp_path / "r")
    step = len(rows) // 4 + 1
    for lo in range(0, len(rows), step):
        spark.createDataFrame(rows[lo:lo + step], READINGS).coalesce(1).write.mode("append").parquet(src)
    writer = LatenessWriter(spark, str(tmp_path / "out"), size=30, slide=5, delay=2, lateness=2)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    q = (stream.writeStream.foreachBatch(writer).option("checkpointLocation", str(tmp_path / "c"))
         .trigger(availableNow=True).start())
    q.awaitTermination(300)
    q.stop()
    writer(spark.createDataFrame(rows[:step], READINGS), 0)  # a retried first batch changes nothing
    got = sorted(tuple(r) for r in writer.window_counts().collect())
    assert got == sorted(tuple(r) for r in late_window_counts(spark, small_dir).collect())
    late = sorted(r.seq for r in writer.late_rows().collect())
    assert late == sorted(r.seq for r in late_rows_diverted(spark, small_dir).collect())


def test_dedup_stream_matches_batch(spark, small_dir, tmp_path):
    from skein.plans.routing import dedup_redelivered_readings
    from skein.sources.tables import READINGS
    from skein.streaming.dedup import first_deliveries
    rows = spark.read.parquet(f"{small_dir}/readings.parquet").orderBy("seq").collect()
    src = str(tmp_path / "r")
    step = len(rows) // 3 + 1
    for lo in range(0, len(rows), step):
        spark.createDataFrame(rows[lo:lo + step], READINGS).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    q = (first_deliveries(stream).writeStream.format("memory").queryName("first_deliveries")
         .option("checkpointLocation", str(tmp_path / "c")).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination(180)
    q.stop()
    got = sorted(r.seq for r in spark.sql("SELECT * FROM first_deliveries").collect())
    want = sorted(r.seq for r in dedup_redelivered_readings(spark, small_dir).collect())
    assert len(want) < len(rows) and got == want


def test_word_index_pipeline_stream(spark, small_dir, tmp_path):
    from skein.plans.words import wordcount_index_upsert
    from skein.sources.messages import explode_comma_words
    from skein.sources.tables import MESSAGES, WORD_INDEX, read_table
    msgs = spark.read.parquet(f"{small_dir}/messages.parquet").where("topic = 'word-lines'").orderBy("msg_ts").collect()
    src = str(tmp_path / "m")
    step = len(msgs) // 3 + 1
    for lo in range(0, len(msgs), step):
        spark.createDataFrame(msgs[lo:lo + step], MESSAGES).coalesce(1).write.mode("append").parquet(src)
    index = VersionedTable(spark, str(tmp_path / "index"), ["word"], WORD_INDEX)
    index.seed(read_table(spark, small_dir, "word_index"))
    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(src)
    counts = explode_comma_words(stream).groupBy("word").agg(F.count(F.lit(1)).alias("ct"))
    q = (counts.writeStream.outputMode("update").foreachBatch(upsert_rows(index))
         .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    q.awaitTermination(180)
    q.stop()
    got = sorted(tuple(r) for r in index.read().collect())
    assert got == sorted(tuple(r) for r in wordcount_index_upsert(spark, small_dir).collect())


def test_session_and_proctime_streams(spark, tmp_path):
    from skein.streaming.windows import proctime_counts, session_counts
    # made-up readings: sessions at 0-5 s and 20 s, then a far reading that closes them
    rows = [(1, "s", 1_000, 1.0, T0), (2, "s", 1_005, 1.0, T0 + dt.timedelta(seconds=4)),
            (3, "s", 1_020, 1.0, T0 + dt.timedelta(seconds=12))]
    src = str(tmp_path / "r")
    schema = "seq long, id string, ts long, temp double, pt timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    spark.createDataFrame([(4, "s", 2_000, 1.0, T0 + dt.timedelta(seconds=60))], schema) \
        .coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = (session_counts(stream).writeStream.format("memory").queryName("sessions_out").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "c1")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    q.stop()
    got = sorted((int(r.window_start.timestamp()), r.ct) for r in spark.sql("SELECT * FROM sessions_out").collect())
    assert got[:2] == [(1_000, 2), (1_020, 1)]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = (proctime_counts(stream).writeStream.format("memory").queryName("proc_out").outputMode("update")
         .option("checkpointLocation", str(tmp_path / "c2")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    q.stop()
    assert sum(r.ct for r in spark.sql("SELECT * FROM proc_out WHERE window_start = '2025-06-02 08:00:00'")
               .collect()) >= 2


def test_dedup_stream_with_time_to_live(spark, tmp_path):
    from skein.sources.tables import READINGS
    from skein.streaming.dedup import first_deliveries
    # made-up readings: the second is a redelivery of the first
    rows = [(1, "s", 5, 1.0, T0), (2, "s", 5, 1.0, T0), (3, "s", 6, None, T0)]
    src = str(tmp_path / "r")
    spark.createDataFrame(rows, READINGS).write.parquet(src)
    stream = spark.readStream.schema(READINGS).parquet(src)
    q = (first_deliveries(stream, ttl_ms=3_600_000).writeStream.format("memory").queryName("ttl_dedup")
         .option("checkpointLocation", str(tmp_path / "c")).outputMode("append")
         .trigger(availableNow=True).start())
    # a processing-time query does not stop by itself: wait for its output, then stop it
    deadline = time.time() + 60
    while time.time() < deadline and spark.sql("SELECT * FROM ttl_dedup").count() < 2:
        time.sleep(1)
    q.stop()
    assert sorted(r.seq for r in spark.sql("SELECT * FROM ttl_dedup").collect()) == [1, 3]


def test_monitor_stream_tables(spark, tmp_path):
    from skein.operators.alerts import no_drop_alerts
    from skein.streaming.monitor import MonitorTables, monitor_stream
    rnd = random.Random(21)
    rows, t = [], 0
    for i in range(200):
        # made-up readings of a few sensors, one hot, a few null temps
        t += rnd.randrange(0, 4_000_000)
        rows.append((i, "hot" if rnd.random() < 0.4 else f"s{rnd.randrange(3)}",
                     None if rnd.random() < 0.05 else float(rnd.randrange(4)), T0 + dt.timedelta(microseconds=t)))
    schema = "seq long, id string, temp double, pt timestamp"
    src = str(tmp_path / "r")
    for lo in range(0, 200, 50):
        spark.createDataFrame(rows[lo:lo + 50], schema).coalesce(1).write.mode("append").parquet(src)
    # a reading far in the future moves the clock past every pending timer
    spark.createDataFrame([(10_000, "__end__", 0.0, T0 + dt.timedelta(days=1))], schema) \
        .coalesce(1).write.mode("append").parquet(src)
    tables = MonitorTables(spark, str(tmp_path / "tables"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = (monitor_stream(stream).writeStream.foreachBatch(tables).option("checkpointLocation", str(tmp_path / "c"))
         .trigger(availableNow=True).start())
    q.awaitTermination(180)
    q.stop()
    counts = {r.id: r.reading_count for r in tables.counts.read().collect() if r.id != "__end__"}
    want_counts = {}
    for _, key, _, _ in rows:
        want_counts[key] = want_counts.get(key, 0) + 1
    assert counts == want_counts
    batch = no_drop_alerts(spark.createDataFrame(rows, schema)).groupBy("id").agg(F.max("armed_at").alias("a"))
    want = {r.id: r.a for r in batch.collect()}
    got = {r.id: dt.datetime.fromtimestamp(r.armed_at_us / 1e6, dt.timezone.utc).replace(tzinfo=None)
           for r in tables.alerts.read().collect() if r.id != "__end__"}
    assert want and got == want


def test_alert_log_with_a_lagging_partition(spark, small_dir, tmp_path):
    from skein.plans.alerts import alert_log
    from skein.sources.messages import parse_sensor_csv
    from skein.sources.tables import messages
    from skein.streaming.alerts import alert_log_writer, logged_readings
    parsed = parse_sensor_csv(messages(spark, small_dir).where("topic = 'sensor-csv'"),
                              keep=("kafka_partition", "msg_offset", "msg_ts")).where(~F.col("is_bad"))
    start, end = parsed.agg(F.min(F.unix_seconds("msg_ts")), F.max(F.unix_seconds("msg_ts"))).first()
    slow = parsed.agg(F.max("kafka_partition")).first()[0]
    lag = (end - start) // 4
    # the last partition of the log arrives a quarter of the time late
    arrival = F.unix_seconds("msg_ts") + F.when(F.col("kafka_partition") == slow, lag).otherwise(0)
    writer = alert_log_writer(spark, str(tmp_path / "log"), delay_seconds=lag + 1 + (end - start) // 5)
    cuts = [start + (end - start) * k // 5 for k in range(1, 7)]
    for number, (low, high) in enumerate(zip([start - 1, *cuts], [*cuts, end + lag])):
        batch = logged_readings(parsed.where((arrival > low) & (arrival <= high)))
        writer(batch, number)
        if number == 2:
            writer(batch, number)  # a retried batch
    found = writer.output(ended=True)
    assert found.where("kind = 'late'").count() == 0
    got = sorted((r.id, r.at) for r in found.select("id", F.timestamp_micros("t").alias("at")).collect())
    want = sorted((r.id, r.armed_at) for r in alert_log(spark, small_dir).collect())
    assert want and got == want


def test_cut_does_not_change_running_results(spark, small_dir, tmp_path):
    from skein.sources.tables import readings
    from skein.streaming.carried import EXTREMES, CarriedWriter, count_windows, jumps
    rows = readings(spark, small_dir).where("id in ('sensor_1', 'sensor_15')").cache()
    seqs = sorted(r.seq for r in rows.select("seq").collect())
    for name, job in (("extremes", EXTREMES), ("jumps", jumps(5.0)), ("windows", count_windows())):
        results = []
        for cuts in ([], [seqs[0], seqs[len(seqs) // 2]]):
            writer = CarriedWriter(spark, str(tmp_path / f"{name}{len(cuts)}"), job)
            for number, (low, high) in enumerate(zip([-1, *cuts], [*cuts, seqs[-1]])):
                batch = rows.where((F.col("seq") > low) & (F.col("seq") <= high))
                for _ in range(1 + number % 2):  # every other batch is retried
                    writer(batch, number)
            results.append(sorted(map(repr, writer.output.read().collect())))
        assert results[0] and results[0] == results[1]


def test_count_windows_read_each_batch_once(spark, tmp_path):
    from skein.streaming.carried import CarriedWriter, count_windows
    read = spark.sparkContext.accumulator(0)

    def noted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    # made-up readings: unknown temperatures, a repeated one, a sensor in one batch only, and readings without a sensor
    batches = [[(1, "a", 1.0), (2, "a", None), (3, "b", 5.0), (4, "a", 2.0), (5, None, 7.0), (6, None, 8.0)],
               [], [(7, "a", 2.0), (8, "a", 4.0), (9, "a", 8.0), (10, None, 9.0), (11, "c", None), (12, "c", None)]]
    writer = CarriedWriter(spark, str(tmp_path), count_windows())
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "seq bigint, id string, temp double")
        writer(batch.mapInPandas(noted, batch.schema), number)
    assert read.value == 12
    assert sorted((r.kind, r.id or "", r.row_no, r.ct, r.sum_temp) for r in writer.output.read().collect()) == [
        ("slide", "", 2, 2, 15.0), ("slide", "a", 2, 2, 1.0), ("slide", "a", 4, 4, 5.0), ("slide", "a", 6, 5, 16.0),
        ("slide", "c", 2, 2, None), ("tumble", "a", 5, 5, 9.0)]


def test_followups_fire_once(spark, tmp_path):
    from skein.streaming.waiting import Followups

    def at(second):
        return dt.datetime(2025, 1, 1, 0, 0, second)

    writer = Followups(spark, str(tmp_path))
    # made-up readings: two pending timers of one sensor, a repeat after one has fired, and an empty batch
    batches = [[(1, "a", at(0)), (2, "a", at(1)), (3, "b", at(1))], [(4, "a", at(2)), (5, "a", at(0))], [], [(6, "a", at(0))]]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "seq bigint, id string, at timestamp")
        writer(batch, number)
        writer(batch, number)

    def timers(ended):
        return sorted((r.id, r.at) for r in writer.output(ended).where("kind = 'timer'").collect())

    assert timers(False) == [("a", at(2))]
    assert timers(True) == [("a", at(2)), ("a", at(3)), ("a", at(4)), ("b", at(3))]
    assert writer.output().where("kind = 'row'").count() == 6


def test_stored_words_and_tables_last_over_runs(spark, tmp_path):
    from skein.streaming.batches import run_number
    root = str(tmp_path)
    runs = [run_number(spark, root, name) for name in ("first", "first", "second", "first")]
    assert runs == [0, 0, 1, 0]
    lines = [[(0, "a b"), (1, "c")], [(2, "b d")]]
    for run in (0, 1):
        for number, rows in enumerate(lines):
            batch = spark.createDataFrame(rows, "seq bigint, line string")
            first_seen_batch(spark, batch, number, f"{root}/seen", f"{root}/emitted", run)
    emitted = spark.read.parquet(f"{root}/emitted").collect()
    assert sorted((r.word, r.run) for r in emitted) == [("a", 0), ("b", 0), ("c", 0), ("d", 0)]
    assert spark.read.parquet(f"{root}/seen").count() == 4

    for run in (0, 1):
        table = VersionedTable(spark, f"{root}/table", ["k"], "k string, v int", run=run, fold_every=2)
        for number in range(5):
            table.upsert(spark.createDataFrame([(f"{run}{number}", number), ("all", 10 * run + number)], "k string, v int"), number)
    got = {r.k: r.v for r in table.read().collect()}
    assert got == {"all": 14} | {f"{run}{number}": number for run in (0, 1) for number in range(5)}
    assert {r.k for r in table.read(before=0).collect()} == {"all", *[f"0{n}" for n in range(5)]}


def test_latest_temp_stream_with_late_records(spark, small_dir, tmp_path):
    from skein.functions.numbers import double_text
    from skein.plans.delivery import latest_temp_upsert
    from skein.sources.messages import parse_sensor_csv
    from skein.sources.tables import MESSAGES, read_table
    from skein.streaming.batches import upsert_latest_records
    msgs = spark.read.parquet(f"{small_dir}/messages.parquet").where("topic = 'sensor-csv'").collect()
    rnd = random.Random(4)
    rnd.shuffle(msgs)  # later batches carry older records too
    src = str(tmp_path / "m")
    step = len(msgs) // 3 + 1
    for lo in range(0, len(msgs), step):
        spark.createDataFrame(msgs[lo:lo + step], MESSAGES).coalesce(1).write.mode("append").parquet(src)
    schema = "id string, temp string, msg_ts timestamp, kafka_partition int, msg_offset bigint"
    table = VersionedTable(spark, str(tmp_path / "latest"), ["id"], schema,
                           order=["msg_ts", "kafka_partition", "msg_offset"])
    seed = read_table(spark, small_dir, "latest_temp").select(
        "id", "temp", F.lit(None).cast("timestamp").alias("msg_ts"), F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"))
    table.seed(seed)
    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(src)
    parsed = parse_sensor_csv(stream, keep=("kafka_partition", "msg_offset", "msg_ts")).where(~F.col("is_bad"))
    texts = parsed.select("id", double_text("temp").alias("temp"), "msg_ts", "kafka_partition", "msg_offset")
    q = (texts.writeStream.foreachBatch(upsert_latest_records(table, ["id"], ["temp"]))
         .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    q.awaitTermination(180)
    q.stop()
    got = sorted(tuple(r) for r in table.read().select("id", "temp").collect())
    assert got == sorted(tuple(r) for r in latest_temp_upsert(spark, small_dir).collect())


def test_differing_rows_count_repeats_and_nulls(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "n int, word string")
    b = spark.createDataFrame([(1, "x"), (2, None), (4, "z")], "n int, word string")
    assert differing_rows(a, b) == 3
    assert differing_rows(a, a) == 0 == differing_rows(a.limit(0), b.limit(0))


def test_only_unequal_slices_are_compared_row_by_row(spark, monkeypatch):
    compared = []

    def noted(both):
        compared.append(unequal_slices(both))
        return compared[-1]

    monkeypatch.setattr(streams, "unequal_slices", noted)
    a = spark.range(20_000).selectExpr("id as seq", "concat('w', id % 50) as word", "if(id % 7 = 0, null, id) as ct")
    assert differing_rows(a, a.orderBy(F.desc("seq"))) == 0
    assert differing_rows(a, a.withColumn("ct", F.expr("if(seq = 8, 9, ct)"))) == 2
    assert compared[0] == [] and 1 <= len(compared[1]) <= 2
    # a null that has moved to the other column, and repeats of other rows
    assert differing_rows(a.selectExpr("1 as x", "null as y").limit(1), a.selectExpr("null as x", "1 as y").limit(1)) == 2
    twice = [spark.createDataFrame([(n,), (n,)], "n int") for n in (1, 2)]
    assert differing_rows(*twice) == 4
