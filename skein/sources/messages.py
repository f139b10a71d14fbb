"""Decoding message-log records into typed readings and words.

Records arrive as text (``value``) with their log coordinates
(``kafka_partition``, ``msg_offset``).  Decoding never throws on bad input: each
decoder returns every record with an ``is_bad`` flag, so a job can route bad
records to a quarantine output and keep going.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.tokens import split_words

#: Integer text: decimal digits with an optional leading minus, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
#: Finite decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: White space removed from both ends of a CSV temperature field.
EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with each column computed once per row.

    Catalyst pushes later filters below projections by inlining the projected
    expressions into the filter condition, so an expensive column (a parse, a
    regular expression) used by a filter is evaluated again for the filter.  A
    one-row generator over the columns is a fence filters cannot cross: the
    columns are computed once, below it, and filters apply above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_integer(text: Column) -> Column:
    """bigint from strict integer text, null when the text is not one or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Finite double from strict decimal text, else null (n/a, NaN, Infinity, overflow).

    The pattern admits only digits, so the cast can give no NaN; a value too
    large for a double becomes infinite and is rejected."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_sensor_csv(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("kafka_partition", "msg_offset")) -> DataFrame:
    """Parse ``id,ts,temp`` lines: ``keep`` columns, ``is_bad``, ``id``, ``ts``, ``temp``.

    A line is good when it has at least three comma-separated fields, the second
    is strict integer text and the third, trimmed of white space, is a finite
    decimal.  Fields after the third are ignored; the id is kept exactly as
    written.  Bad lines have null id, ts and temp.

    The steps are separate projections so that each field is split, matched and
    cast once per line (Spark keeps a projection apart rather than repeat an
    expensive expression it feeds several times).
    """
    fields = df.select(*keep, F.split(F.col(value), ",", -1).alias("__f"), F.col(value).isNull().alias("__null"))
    texts = fields.select(
        *keep, "__null", F.size("__f").alias("__n"), F.get("__f", 0).alias("__id"),
        F.get("__f", 1).alias("__ts"), F.regexp_replace(F.get("__f", 2), EDGE_SPACE, "").alias("__temp"))
    typed = texts.select(*keep, "__null", "__n", "__id", parse_integer(F.col("__ts")).alias("__ts"),
                         parse_decimal(F.col("__temp")).alias("__temp"))
    flagged = typed.select(
        *keep, "__id", "__ts", "__temp",
        (~F.col("__null") & (F.col("__n") >= 3) & F.col("__ts").isNotNull() & F.col("__temp").isNotNull())
        .alias("__good"))
    good = F.col("__good")
    return evaluate_once(flagged.select(
        *keep,
        (~good).alias("is_bad"),
        F.when(good, F.col("__id")).alias("id"),
        F.when(good, F.col("__ts")).alias("ts"),
        F.when(good, F.col("__temp")).alias("temp"),
    ))


#: Text a non-string JSON value turns into under a text schema: a number,
#: true, false, or an object or array.
NON_STRING_TEXT = r"(?s)^(-?[0-9].*|true|false|\{.*|\[.*)$"

#: JSON readings are decoded with every field as text; numbers may be quoted.
JSON_TEXT_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("temp", T.StringType()),
]))
#: The id of an element set behind each value, to see that the value ended before it.
JSON_END = "end of value 5f0e7c1a-93d4-4b0e-8f57-2f1f3a6c9d21"
#: JSON as its standard has it: no single quotes, and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_json_readings(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("kafka_partition", "msg_offset")) -> DataFrame:
    """Decode JSON reading objects: ``keep`` columns, ``is_bad``, ``id``, ``ts``, ``temp``.

    Fields are read as text and cast afterwards, so ``"35.8"`` and ``35.8`` give
    the same value.  A record is bad when it is not one valid JSON object, lacks id or
    ts, has an id that is not a JSON string, or holds non-numeric text in ts or
    temp; a null or missing temp is fine.

    Spark's parser stops at the end of the first object.  So the value is parsed as the
    first element of an array with a known second one: text behind the object then
    makes the array invalid or longer.
    """
    listed = F.concat(F.lit("["), F.col(value), F.lit(f',{{"id":"{JSON_END}"}}]'))
    objects = F.from_json(listed, JSON_TEXT_SCHEMA, STRICT_JSON)
    parsed = evaluate_once(df.select(*keep, F.col(value).alias("__value"), objects.alias("__all")))
    whole = ((F.size("__all") == 2) & (F.get("__all", 1)["id"] == JSON_END) & ~F.col("__value").contains(JSON_END)
             & F.col("__value").rlike(r"^[ \t\r\n]*\{"))
    parsed = parsed.select(*keep, "__value", F.when(whole, F.get("__all", 0)).alias("_o"))
    # the text schema reads a JSON number (or true, an object, ...) as text too;
    # only an id whose text could come from such a value is parsed again in the
    # variant form, which keeps the JSON type
    maybe_other = F.col("_o.id").rlike(NON_STRING_TEXT)
    id_type = F.when(maybe_other, F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(F.col("__value")), "$.id", "variant"))).otherwise(F.lit("STRING"))
    fields = parsed.select(*keep, "_o.id", "_o.ts", "_o.temp", id_type.alias("__id_type"))
    typed = fields.select(*keep, "id", "__id_type",
                          parse_integer(F.col("ts")).alias("__ts"), F.col("temp").isNull().alias("__no_temp"),
                          parse_decimal(F.col("temp")).alias("__temp"))
    flagged = typed.select(
        *keep, "id", "__ts", "__temp",
        (F.col("id").isNotNull() & F.coalesce(F.col("__id_type") == "STRING", F.lit(False))
         & F.col("__ts").isNotNull() & (F.col("__no_temp") | F.col("__temp").isNotNull())).alias("__good"))
    good = F.col("__good")
    return evaluate_once(flagged.select(
        *keep,
        (~good).alias("is_bad"),
        F.when(good, F.col("id")).alias("id"),
        F.when(good, F.col("__ts")).alias("ts"),
        F.when(good, F.col("__temp")).alias("temp"),
    ))


def explode_comma_words(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per comma-separated word of each record (no trimming; see tokens)."""
    return df.select(*keep, F.explode(split_words(value, ",")).alias("word"))
