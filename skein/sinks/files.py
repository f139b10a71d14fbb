"""Headerless CSV file tables.

Writing and reading use the same options so that every value reads back
unchanged: white space at either end is kept, values holding a comma or quote are
quoted, a null is an empty field and an empty string is a quoted empty field
(``""``), so the two stay apart.  A value may hold line breaks.  That rules out reading a
file in parts, so the writer bounds the rows of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Options shared by the CSV writer and reader.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
}


#: Most rows of one file, which one task reads.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headerless CSV files under ``path`` (every row kept)."""
    writer = df.write.mode(mode)
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.option("quoteAll", "false").option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


#: Stands for a quoted empty field while reading, so that it is not taken for a null.
EMPTY_MARK = "\u0000"


def csv_table(spark: SparkSession, path: str, schema: str, view: str | None = None) -> DataFrame:
    """Read headerless CSV files with an explicit schema, optionally as a named view."""
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    raw = reader.option("mode", "PERMISSIVE").option("multiLine", "true").option("emptyValue", EMPTY_MARK).csv(path)
    df = raw.select(*[
        (F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)) if f.dataType.typeName() == "string"
         else F.col(f.name)).alias(f.name)
        for f in raw.schema.fields])
    if view:
        df.createOrReplaceTempView(view)
    return df


def csv_projection(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Register the readings CSV files at ``source`` (id, ts, temp) as a table,
    write its (id, temp) projection as headerless CSV to ``target``, and return
    the written files read back with schema (id string, temp double)."""
    table = csv_table(spark, source, "id STRING, ts BIGINT, temp DOUBLE")
    write_csv(table.select("id", "temp"), target)
    return csv_table(spark, target, "id STRING, temp DOUBLE")
