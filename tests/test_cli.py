"""The command-line runner lists jobs and writes multi-output jobs by branch."""

import os

from skein.__main__ import main
from skein.plans.catalog import BRANCH_COLUMNS, jobs


def test_catalog_has_every_branch_job():
    names = jobs()
    assert set(BRANCH_COLUMNS) <= set(names)
    assert len(names) >= 70


def test_runner_writes_branches(spark, small_dir, tmp_path):
    out = str(tmp_path / "route")
    assert main(["route_high_low", small_dir, out]) == 0
    assert {"tag=high", "tag=low"} <= set(os.listdir(out))
    total = spark.read.parquet(out).count()
    assert total == jobs()["route_high_low"](spark, small_dir).count()
