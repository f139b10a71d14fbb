"""Streaming readers over watched folders of parquet or text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.sources.tables import READINGS, TEXT_LINES


def reading_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings arriving as parquet files in ``path`` (explicit schema)."""
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (seq, line, pt) arriving as parquet files in ``path``."""
    reader = spark.readStream.schema(TEXT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def text_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files dropped into ``path`` (column ``line``); the
    replayable replacement for a socket of typed lines."""
    return spark.readStream.text(path).withColumnRenamed("value", "line")


def kafka_records(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Records of Kafka topics as a stream, shaped like the stored message log:
    topic, kafka_partition, msg_offset, key, value (text) and msg_ts.

    Needs the ``spark-sql-kafka`` connector package on the classpath.  Offsets are
    tracked in the query checkpoint, so a restarted query resumes where it
    stopped; ``starting_offsets`` applies only to a new checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    from pyspark.sql import functions as F
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_ts"))
