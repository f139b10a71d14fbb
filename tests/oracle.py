"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["readings", "messages", "text_lines", "latest_temp", "seen_words", "word_index"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return Counter(tuple(_norm_value(v, digits) for v in row) for row in frame.itertuples(index=False))


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    got = spark_frame(df)
    want = duckdb_frame(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a = rows_of(got, list(got.columns), digits)
    b = rows_of(want, list(got.columns), digits)
    missing = b - a
    extra = a - b
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(a.values())
