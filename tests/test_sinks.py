"""Upserts are idempotent; CSV files, JSON messages and document ids round-trip."""

import json

from pyspark.sql import types as T

from skein.functions.numbers import double_text
from skein.session import scratch_path
from skein.sinks.documents import bulk_index_lines, document_id, json_value
from skein.sinks.files import csv_projection, write_csv
from skein.sinks.upsert import VersionedTable, latest_per_key, upsert_image


def test_upsert_image_is_idempotent(spark):
    existing = spark.createDataFrame([("a", "1.0"), ("b", None), ("c", "3.0")], "id string, temp string")
    updates = spark.createDataFrame([("a", "9.5"), ("d", "4.0")], "id string, temp string")
    once = upsert_image(existing, updates, ["id"])
    twice = upsert_image(once, updates, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [("a", "9.5"), ("b", None), ("c", "3.0"), ("d", "4.0")]


def test_latest_per_key_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 3, 2.0), ("a", 2, 5.0)], "id string, seq long, temp double")
    assert latest_per_key(df, ["id"], "seq", ["temp"]).first().temp == 2.0


def test_versioned_table_replay(spark):
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("ct", T.LongType())])
    table = VersionedTable(spark, scratch_path(spark, "index"), ["word"], schema)
    table.seed(spark.createDataFrame([("x", 1)], schema))
    batch = spark.createDataFrame([("y", 2), ("x", 5)], schema)
    table.upsert(batch, 0)
    first = sorted(tuple(r) for r in table.read().collect())
    table.upsert(batch, 0)  # a retried batch
    assert sorted(tuple(r) for r in table.read().collect()) == first == [("x", 5), ("y", 2)]


def test_double_text(spark):
    df = spark.createDataFrame([(21.5,), (-3.0,), (30.0,), (None,), (12345678.5,), (0.0001,)], "t double")
    got = [r.s for r in df.select(double_text("t").alias("s")).collect()]
    assert got == ["21.5", "-3.0", "30.0", None, "12345678.5", "0.0001"]


def test_csv_round_trip_keeps_awkward_ids(spark):
    # made-up ids with a comma, a quote and blanks at the ends
    rows = [("a,b", 1, 1.5), ('q"x', 2, None), (" pad ", 3, -2.0), ("", 4, 0.0)]
    src = scratch_path(spark, "csv-src")
    write_csv(spark.createDataFrame(rows, "id string, ts long, temp double"), src)
    back = csv_projection(spark, src, scratch_path(spark, "csv-out"))
    assert sorted(tuple(r) for r in back.collect()) == sorted((i, t) for i, _, t in rows)


def test_json_messages_and_document_ids(spark):
    df = spark.createDataFrame([(1, "s1", 35.8), (2, "s2", None)], "seq long, id string, temp double")
    values = [json.loads(r.v) for r in df.select(json_value("id", "temp").alias("v")).orderBy("seq").collect()]
    assert values[0] == {"id": "s1", "temp": 35.8} and values[1].get("temp") is None
    ids = [r.d for r in df.select(document_id("job", "seq").alias("d")).collect()]
    assert len(set(ids)) == 2
    bulk = bulk_index_lines(df, "idx", json_value("id", "temp"), document_id("job", "seq")).first().bulk
    action, body = bulk.split("\n")
    assert json.loads(action)["index"]["_id"] == "job_1" and json.loads(body)["id"] == "s1"


def test_hash_fields_and_topic_messages(spark):
    from skein.sinks.keyvalue import hash_fields, write_hash
    from skein.sinks.topics import topic_messages
    df = spark.createDataFrame([(1, "a", 1.0), (2, "a", None), (3, "b", 30.0), (4, "a", 2.5)],
                               "seq long, id string, temp double")
    fields = hash_fields(df, "id", "temp", "seq")
    assert sorted(tuple(r) for r in fields.collect()) == [("a", "2.5"), ("b", "30.0")]
    sent = spark.sparkContext.accumulator(0)

    def send(pairs):
        for _ in pairs:
            sent.add(1)

    write_hash(fields, send)
    assert sent.value == 2
    msgs = topic_messages(df, ["id", "temp"], key_col="id").collect()
    assert [json.loads(m.value)["id"] for m in msgs] == ["a", "a", "b", "a"]
    csv_msgs = topic_messages(df, ["id", "temp"], fmt="csv").collect()
    assert csv_msgs[0].value == "a,1.0" and csv_msgs[0].key is None


def test_labelled_output(spark):
    from skein.sinks.console import labelled
    df = spark.createDataFrame([("a", 1.0)], "id string, temp double")
    assert labelled(df, "high").columns == ["label", "id", "temp"]
    assert labelled(df, "high").first().label == "high"
    assert labelled(df, None).columns == ["id", "temp"]


def test_topic_and_document_jobs_on_stored_readings(spark, small_dir):
    from skein.plans.delivery import json_topic_sink, typed_documents_append
    from skein.sources.tables import readings
    rows = {r.seq: (r.id, r.temp) for r in readings(spark, small_dir).collect()}
    msgs = json_topic_sink(spark, small_dir).collect()
    assert len(msgs) == len(rows)
    for m in msgs:
        value = json.loads(m.value)
        assert (value["id"], value.get("temp")) == rows[m.seq]
    docs = typed_documents_append(spark, small_dir).collect()
    again = {r.seq: r.doc_id for r in typed_documents_append(spark, small_dir).collect()}
    assert len({d.doc_id for d in docs}) == len(docs) == len(rows)
    assert all(again[d.seq] == d.doc_id and (d.id, d.temp) == rows[d.seq] for d in docs)


def test_exact_sum_and_its_fallback(spark):
    from pyspark.sql import functions as F

    from skein.functions.numbers import exact_sum
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", 1.0), ("c", None),
                                ("d", float("inf")), ("d", 1.0)], "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got["a"] == 0.3 and got["b"] == 1e30 and got["c"] is None and got["d"] == float("inf")
    plan = df.groupBy("k").agg(exact_sum("v")).select(F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_upsert_statements():
    from skein.sinks.jdbc import upsert_statement
    assert upsert_statement("jdbc:mysql://h/d", "t", "s", ["`a`"], ["`b c`"]) == (
        "INSERT INTO t (`a`, `b c`) SELECT `a`, `b c` FROM s ON DUPLICATE KEY UPDATE `b c` = VALUES(`b c`)")
    assert upsert_statement("jdbc:postgresql://h/d", "t", "s", ["a", "b"], ["c"]) == (
        "INSERT INTO t (a, b, c) SELECT a, b, c FROM s ON CONFLICT (a, b) DO UPDATE SET c = excluded.c")
    assert upsert_statement("jdbc:postgresql://h/d", "t", "s", ["a"], []).endswith("ON CONFLICT (a) DO NOTHING")
    assert upsert_statement("jdbc:h2:mem:d", "t", "s", ["a"], ["c"]) == (
        "MERGE INTO t t USING s s ON (t.a = s.a) WHEN MATCHED THEN UPDATE SET c = s.c "
        "WHEN NOT MATCHED THEN INSERT (a, c) VALUES (s.a, s.c)")


def test_column_names_are_quoted_for_their_database(spark):
    from skein.sinks.jdbc import quoted
    assert quoted(spark, "jdbc:mysql://h/d", ["a b", "c"]) == ["`a b`", "`c`"]
    assert quoted(spark, "jdbc:postgresql://h/d", ["a b"]) == ['"a b"']


def test_mysql_script_escapes_text(spark):
    from skein.sinks.jdbc import mysql_upserts
    # made-up ids with the characters that end or escape a literal
    rows = [("it's", "1.0"), ("a\\", "2.0"), (" \u00e9\n", "3.0")]
    got = [r[0] for r in spark.createDataFrame(rows, "id string, temp string").select(mysql_upserts("t", "id", "temp")).collect()]
    assert got[0] == "INSERT INTO t(id,temp) VALUE('it''s','1.0') ON DUPLICATE KEY UPDATE temp='1.0';"
    assert got[1] == "INSERT INTO t(id,temp) VALUE('a\\\\','2.0') ON DUPLICATE KEY UPDATE temp='2.0';"
    assert "VALUE(' \u00e9\n','3.0')" in got[2]


def test_csv_values_with_line_breaks(spark, tmp_path):
    from skein.sinks.files import csv_table, write_csv
    ids = ["a\nb", "a\r\nb", "\n", "a,\"\nb\"", "a\\", " a ", "", None, "a"]
    rows = sorted([(value, float(n)) for n, value in enumerate(ids)], key=str)
    write_csv(spark.createDataFrame(rows, "id string, temp double"), str(tmp_path / "t"))
    got = csv_table(spark, str(tmp_path / "t"), "id string, temp double").collect()
    assert sorted(map(tuple, got), key=str) == rows
