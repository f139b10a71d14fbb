"""Reading the stored tables and what the text operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import scratch_path
from skein.sources.tables import table_path

#: Besides the blank, these characters part words: tab, line feed, vertical tab,
#: form feed and carriage return.
OTHER_BREAKS = "\t\n\v\f\r"


def stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, by the name of its Parquet folder or file."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as a table in the shared folder.

    Later steps read the table, so they neither repeat the work nor depend on
    the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """Array of the words of a text; empty for a null or blank text."""
    blanks = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), OTHER_BREAKS, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(blanks, " "), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
