"""Row functions with per-task setup and teardown.

``RowFunction`` is the user's hook: ``open`` runs once per task before the first
row (load a model, open a connection), ``process`` maps one input row to any
number of output rows, and ``close`` runs once per task after the last row --
also when the task fails.  ``apply_row_function`` runs it over a DataFrame with
``mapInPandas``, so rows travel to Python in Arrow batches and each task calls
``open``/``close`` exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


class RowFunction:
    """Base class: override ``open``, ``process`` and ``close``."""

    def open(self) -> None:
        pass

    def process(self, row: dict) -> list[tuple]:
        raise NotImplementedError

    def close(self) -> None:
        pass


class SplitLine(RowFunction):
    """Splits ``line`` on every single blank into (seq, pos, word) rows, with the
    library's tokenizing rules (leading and inner empty words kept, trailing ones
    dropped, an empty line one empty word)."""

    def __init__(self, delimiter: str = " "):
        self.delimiter = delimiter
        self.rows_seen = 0

    def open(self) -> None:
        self.rows_seen = 0

    def process(self, row: dict) -> list[tuple]:
        self.rows_seen += 1
        line = row["line"]
        if line is None:
            return []
        if line == "":
            parts = [""]
        else:
            stripped = line.rstrip(self.delimiter)
            parts = stripped.split(self.delimiter) if stripped else []
        return [(row["seq"], i + 1, w) for i, w in enumerate(parts)]

    def close(self) -> None:
        self.rows_seen = 0


def apply_row_function(df: DataFrame, factory, schema: str, columns: list[str]) -> DataFrame:
    """Run a fresh ``factory()`` RowFunction in every task over ``df``."""
    names = [c.split()[0] for c in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        fn.open()
        try:
            for pdf in batches:
                out: list[tuple] = []
                cols = list(pdf.columns)
                for values in zip(*(pdf[c].tolist() for c in cols)):
                    out.extend(fn.process(dict(zip(cols, values))))
                yield pd.DataFrame(out, columns=names)
        finally:
            fn.close()

    return df.select(*columns).mapInPandas(run, schema)
