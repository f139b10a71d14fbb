"""User-defined functions that stay inside the JVM.

Spark SQL functions declared with ``CREATE TEMPORARY FUNCTION ... RETURN`` are
inlined into the plan like built-ins, so they keep whole-stage code generation
and need no Python worker; they serve both SQL text and column expressions
(through ``F.call_function``).  User aggregates are expressed by their
accumulator: per-row contributions, merged by built-in aggregates (so Spark
combines partial results map-side), and a final expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Scalar function: number of code points of a string.
ID_LENGTH_DDL = "CREATE OR REPLACE TEMPORARY FUNCTION id_length(s STRING) RETURNS INT RETURN char_length(s)"

#: Table function: the parts of a string split on '_' (trailing empty parts
#: dropped) with their 1-based position and length.
SPLIT_ID_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_id(s STRING)
RETURNS TABLE (pos INT, word STRING, len INT)
RETURN
  SELECT CAST(p + 1 AS INT), w, CAST(char_length(w) AS INT)
  FROM (SELECT posexplode(
          CASE WHEN s = '' THEN array('')
               WHEN trim(TRAILING '_' FROM s) = '' THEN CAST(array() AS ARRAY<STRING>)
               ELSE split(trim(TRAILING '_' FROM s), '_', -1) END) AS (p, w))
"""


def register_id_functions(spark: SparkSession) -> None:
    """Register the id functions in this session."""
    spark.sql(ID_LENGTH_DDL)
    spark.sql(SPLIT_ID_DDL)


@dataclass(frozen=True)
class UserAggregate:
    """An aggregate given by its accumulator.

    ``fields`` maps each accumulator field to (per-row contribution, built-in
    merge function); ``finish`` turns the merged fields (as columns named after
    the fields) into the result.
    """

    fields: dict[str, tuple[Column, str]]
    finish: Column

    def merged(self) -> list[Column]:
        merge = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
        return [merge[fn](contrib).alias(name) for name, (contrib, fn) in self.fields.items()]


def mean_aggregate(value: Column | str) -> UserAggregate:
    """Mean over non-null values from a (sum, count) accumulator; null when count is 0."""
    v = F.col(value) if isinstance(value, str) else value
    return UserAggregate(
        fields={"acc_sum": (v, "sum"), "acc_count": (v, "count")},
        finish=F.when(F.col("acc_count") > 0, F.col("acc_sum") / F.col("acc_count")),
    )
