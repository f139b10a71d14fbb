"""Retract changelogs reproduce recorded traces and fold to the final result."""

from pyspark.sql import functions as F

from skein.operators.changelog import retract_log
from skein.operators.scan import Agg, running


def test_count_trace(spark):
    df = spark.createDataFrame([(1, "sensor_1"), (2, "sensor_7"), (3, "sensor_7")], "seq long, id string")
    counted = running(df, ["id"], ["seq"], [Agg("ct", "count", F.lit(1))])
    log = retract_log(counted, ["seq"], ["id"], [F.col("ct") - 1], [F.col("ct")], ["ct"], F.col("ct") == 1)
    # retractions sort before additions of the same input (False < True)
    got = sorted((r.seq, r.is_add, r.id, r.ct) for r in log.collect())
    assert got == [
        (1, True, "sensor_1", 1), (2, True, "sensor_7", 1), (3, False, "sensor_7", 1), (3, True, "sensor_7", 2)]


def test_min_max_trace(spark):
    df = spark.createDataFrame([(1, "s", 35.8), (2, "s", 10.0), (3, "s", 40.0), (4, "s", None)],
                               "seq long, id string, temp double")
    r = running(df, ["id"], ["seq"], [
        Agg("n", "count", F.lit(1), inclusive=False), Agg("omin", "min", F.col("temp"), inclusive=False),
        Agg("mn", "min", F.col("temp"))])
    log = retract_log(r, ["seq"], ["id"], [F.col("omin")], [F.col("mn")], ["mn"], F.col("n") == 0)
    got = sorted((x.seq, x.is_add, x.mn) for x in log.collect())
    # 35.8 adds; 10.0 retracts 35.8 and adds 10.0; 40.0 and a null change nothing
    assert got == [(1, True, 35.8), (2, False, 35.8), (2, True, 10.0)]
