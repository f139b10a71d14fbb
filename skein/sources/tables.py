"""Explicit schemas and readers for the stored tables.

Every reader passes an explicit schema, so no job ever infers types from data,
and selects columns by name, so the parquet scan reads only what is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Typed reading stream, one row per delivered reading, in arrival order ``seq``.
READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("pt", T.TimestampType()),
])

#: Records of a message log as a consumer sees them, value decoded as text.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

#: Lines of words in arrival order.
TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("pt", T.TimestampType()),
])

#: Relational table with the latest temperature text per sensor.
LATEST_TEMP = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.StringType()),
])

#: Persistent set of words already emitted, with the batch that stored each.
SEEN_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

#: Search-index documents holding one count per word.
WORD_INDEX = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("ct", T.LongType()),
])

SCHEMAS = {
    "readings": READINGS,
    "messages": MESSAGES,
    "text_lines": TEXT_LINES,
    "latest_temp": LATEST_TEMP,
    "seen_words": SEEN_WORDS,
    "word_index": WORD_INDEX,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (columns in declared order)."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*schema.fieldNames())


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Records of one topic of the message log (the filter reaches the scan)."""
    from pyspark.sql import functions as F
    return messages(spark, data_dir).where(F.col("topic") == name)


def from_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType = READINGS) -> DataFrame:
    """A DataFrame of literal records with an explicit schema."""
    return spark.createDataFrame(rows, schema)
