"""Rendering doubles as text for stores that keep temperatures as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, with at least one
    digit after the point: ``21.5``, ``-3.0``, ``30.0``; null stays null.

    Spark's own double-to-string cast already gives the shortest digits; it only
    switches to exponent form outside [1e-3, 1e7).  There the point is moved within
    those digits, so no digit is lost.
    """
    col = F.col(value) if isinstance(value, str) else value
    text = col.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.rtrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    whole = F.rpad(digits, exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)


def exact_sum(value: Column | str) -> Column:
    """Sum of doubles computed exactly in decimal and rounded once back to double.

    A plain double sum depends on the order rows meet in, and so on
    partitioning; the decimal sum gives the same, correctly rounded result
    however the data is split.  It is used only if every value is the same with 10
    decimal places and the total fits; otherwise the plain double sum is returned,
    so no digit is lost and no input makes the job fail.
    """
    col = F.col(value) if isinstance(value, str) else value
    dec = col.try_cast("decimal(38,10)")
    exact = F.try_sum(dec)
    unfit = F.count(F.when(col.isNotNull() & ~dec.cast("double").eqNullSafe(col), 1))
    fits = (unfit == 0) & (exact.isNotNull() | (F.count(col) == 0))
    return F.when(fits, exact.cast("double")).otherwise(F.sum(col))
