"""Retract changelogs from running results.

A key's first result is one add record.  A later input that changes the result
emits the old result as a retraction (``is_add`` false) followed by the new one
(``is_add`` true); an input that leaves it unchanged emits nothing.  Folding the
log -- adding add records and removing retractions -- leaves the final result
per key.  Records carry the coordinates of the input that caused them, so a
consumer can order retractions before additions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def retract_log(df: DataFrame, cause: list[str], key: list[str], old: list[Column], new: list[Column],
                names: list[str], first: Column) -> DataFrame:
    """Changelog rows from per-input old and new results.

    ``first`` marks a key's first input; ``old``/``new`` are the result columns
    before and after the input, named ``names`` in the output.
    """
    changed = F.lit(False)
    for o, n in zip(old, new):
        changed = changed | ~o.eqNullSafe(n)
    records = F.when(first, F.array(F.struct(F.lit(True).alias("is_add"), *[n.alias(x) for n, x in zip(new, names)]))) \
        .when(changed, F.array(
            F.struct(F.lit(False).alias("is_add"), *[o.alias(x) for o, x in zip(old, names)]),
            F.struct(F.lit(True).alias("is_add"), *[n.alias(x) for n, x in zip(new, names)])))
    exploded = df.select(*cause, *key, F.explode(records).alias("__r"))
    return exploded.select(*cause, "__r.is_add", *key, *[f"__r.{x}" for x in names])
