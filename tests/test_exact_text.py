import pytest
from pyspark.sql import functions as F

from skein.functions.numbers import double_text, exact_sum
from skein.functions.tokens import split_words
from skein.sources.messages import DECIMAL_PATTERN, INTEGER_PATTERN


@pytest.mark.parametrize("value, text", [
    (1e-20, "0.00000000000000000001"), (1.23456789012345e-07, "0.000000123456789012345"), (-2.5e-5, "-0.000025"),
    (1e25, "10000000000000000000000000.0"), (12345678.9012345, "12345678.9012345"), (-3e7, "-30000000.0"),
    (21.5, "21.5"), (0.0, "0.0"), (None, None)])
def test_double_text_keeps_every_digit(spark, value, text):
    got = spark.createDataFrame([(value,)], "v double").select(double_text("v")).first()[0]
    assert got == text and (value is None or float(got) == value)


@pytest.mark.parametrize("values", [[1e-11, 2e-11, 0.123456789012345], [0.1, 0.2, 0.3], [1e30, 1.0], [None]])
def test_exact_sum_loses_no_small_value(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0]
    assert got == (None if values == [None] else pytest.approx(sum(values), rel=1e-15))


def test_final_line_break_is_text(spark):
    df = spark.createDataFrame([("a  \n", "12\n", "1.5\n")], "line string, n string, d string")
    got = df.select(split_words("line"), F.col("n").rlike(INTEGER_PATTERN), F.col("d").rlike(DECIMAL_PATTERN)).first()
    assert list(got) == [["a", "", "\n"], False, False]
