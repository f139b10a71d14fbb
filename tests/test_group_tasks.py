"""The groups that one task sums up stay bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from skein.operators import scan
from skein.plans import event_windows, rolling
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def stored_readings(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("grown"))
    # made-up readings: one sensor sends a third of them, some come late
    rows = spark.range(30_000).selectExpr(
        "id as seq", "if(id % 3 = 0, 'busy', concat('s', id % 50)) as id", "1748851200 + id div 20 - id % 7 as ts",
        "if(id % 11 = 0, null, double(id % 40)) as temp", "timestamp_seconds(1748851200 + id div 20) as pt")
    rows.write.parquet(f"{folder}/readings.parquet")
    return folder


@pytest.mark.parametrize("module,name", [
    (event_windows, "late_window_counts_cheap"),
    (event_windows, "slide_event_max"),
    (event_windows, "sql_hop_event_count"),
    (rolling, "count_slide_sum")])
def test_groups_of_a_task_do_not_grow_with_the_input(spark, stored_readings, monkeypatch, module, name):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(rolling, "COUNTS_PER_BLOCK", 100, raising=False)
    found = getattr(module, name)(spark, stored_readings)
    sizes = [t["count"] for t in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert max(sizes) <= sum(sizes) / 4
    assert_same_rows(found, stored_readings, getattr(module, name.upper() + "_SQL"))
