"""Tagging and splitting rows into named outputs.

A split is a tag column: selecting tags is a filter, and writing every branch
at once is a write partitioned by the tag, so the input is read once however
many outputs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_low_tag(temp: Column | str = "temp", threshold: float = 30.0) -> Column:
    """'high' when temp > threshold strictly, else 'low' (a null temp is low)."""
    col = F.col(temp) if isinstance(temp, str) else temp
    return F.when(col > F.lit(threshold), F.lit("high")).otherwise(F.lit("low"))


def select_tags(df: DataFrame, tags: list[str], tag: str = "tag") -> DataFrame:
    """The rows carrying any of ``tags``."""
    return df.where(F.col(tag).isin(*tags))


def write_branches(df: DataFrame, path: str, tag: str = "tag", fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write every branch in one pass: one sub-folder per tag value under ``path``."""
    df.write.mode(mode).partitionBy(tag).format(fmt).save(path)
