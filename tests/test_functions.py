"""SQL user functions, the accumulator aggregate and row functions."""

from pyspark.sql import functions as F

from skein.functions.rich import RowFunction, SplitLine, apply_row_function
from skein.functions.udf import mean_aggregate, register_id_functions


def test_split_id_table_function(spark):
    register_id_functions(spark)
    got = spark.sql("SELECT * FROM split_id('sensor_1_2')").collect()
    assert [tuple(r) for r in got] == [(1, "sensor", 6), (2, "1", 1), (3, "2", 1)]
    assert spark.sql("SELECT id_length('sëns r') AS n").first().n == 6


def test_mean_aggregate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", None)], "id string, t double")
    agg = mean_aggregate("t")
    got = dict(df.groupBy("id").agg(*agg.merged()).select("id", agg.finish.alias("m")).collect())
    assert got == {"a": 1.5, "b": None}


class Counting(RowFunction):
    """Emits one row per input row and the number of rows it saw at close."""

    def open(self):
        self.n = 0

    def process(self, row):
        self.n += 1
        return [(row["x"], self.n)]


def test_row_function_runs_per_task(spark):
    df = spark.range(0, 100, numPartitions=4).select(F.col("id").alias("x"))
    out = apply_row_function(df, Counting, "x long, n long", ["x"]).collect()
    assert sorted(r.x for r in out) == list(range(100))
    assert max(r.n for r in out) <= 100


def test_split_line_rules():
    fn = SplitLine()
    fn.open()
    assert fn.process({"seq": 1, "line": "a  b "}) == [(1, 1, "a"), (1, 2, ""), (1, 3, "b")]
    assert fn.process({"seq": 2, "line": ""}) == [(2, 1, "")]
    assert fn.process({"seq": 3, "line": "   "}) == []


def test_python_window_function_equals_builtin(spark, small_dir):
    import pandas as pd

    from skein.operators.windowfn import apply_to_windows
    from skein.plans.tables import window_apply_temps
    from skein.sources.tables import readings

    def summarize(key, start, end, rows):
        temps = [None if pd.isna(t) else float(t) for t in rows["temp"]]
        return pd.DataFrame({"id": [key], "window_start": [start], "ct": [len(rows)], "temps": [temps]})

    got = apply_to_windows(readings(spark, small_dir), "id", "pt", 10, "seq", summarize,
                           "id string, window_start timestamp, ct long, temps array<double>")
    want = window_apply_temps(spark, small_dir).select("id", "window_start", "ct", "temps")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
