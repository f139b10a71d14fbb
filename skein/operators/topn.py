"""Top-n rows per key without sorting a hot key in one task.

Rows are first ranked inside (key, salt) slices, where the salt spreads a key's
rows over several tasks; only the best ``n`` of each slice survive, and a second
ranking over those few candidates per key gives the answer.  The result is the
same as one ``row_number`` over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int, rank: str = "rank",
                  salt: Column | None = None, salts: int = 64) -> DataFrame:
    """Keep the first ``n`` rows of each key under ``order`` (which must break ties
    fully for a deterministic result) and number them 1..n in ``rank``."""
    salt_col = salt if salt is not None else F.pmod(F.xxhash64(*df.columns), F.lit(salts))
    salted = df.withColumn("__salt", salt_col)
    local = (salted.withColumn("__r", F.row_number().over(Window.partitionBy(*keys, "__salt").orderBy(*order)))
             .where(F.col("__r") <= n).drop("__r", "__salt"))
    ranked = local.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank) <= n)
