"""Splitting text into words with fixed, documented edge rules.

A line is split on every single occurrence of one literal delimiter.  Leading
and inner empty words are kept, trailing empty words are dropped, an empty line
yields one empty word, and a non-empty line made only of delimiters yields none.
There is no trimming or case folding.  All of it is built from Spark built-ins,
so tokenizing stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_words(line: Column | str, delimiter: str = " ") -> Column:
    """Array of the words of ``line`` under the rules above (null for a null line).

    ``delimiter`` is one character.
    """
    col = F.col(line) if isinstance(line, str) else line
    quoted = re.escape(delimiter)
    stripped = F.rtrim(col, F.lit(delimiter))
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def explode_words(df: DataFrame, line: str = "line", delimiter: str = " ", keep: tuple[str, ...] = ("seq",),
                  word: str = "word", pos: str = "pos") -> DataFrame:
    """One row per word: the ``keep`` columns, 1-based ``pos`` and ``word``."""
    exploded = df.select(*keep, F.posexplode(split_words(line, delimiter)).alias("_p", word))
    return exploded.select(*keep, (F.col("_p") + 1).cast("int").alias(pos), word)


def count_parts(text: Column | str, delimiter: str = "_") -> Column:
    """Number of parts of ``text`` under the same rules (trailing empty parts dropped)."""
    return F.size(split_words(text, delimiter)).cast("int")
