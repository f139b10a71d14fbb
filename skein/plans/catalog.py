"""Every job by name, for the command-line runner."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skein.plans import alerts, delivery, event_windows, quality, rolling, routing, tables, words

#: Jobs whose result holds several outputs, with the column naming the output.
BRANCH_COLUMNS = {
    "route_high_low": "tag",
    "split_high_low": "tag",
    "connect_high_low": "tag",
    "side_output_split": "branch",
    "parse_sensor_lines": "is_bad",
    "count_changelog": "is_add",
    "delayed_followup": "kind",
}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """name -> job(spark, data_dir) for every public job of the plan modules."""
    found: dict[str, Callable] = {}
    for module in (alerts, delivery, event_windows, quality, rolling, routing, tables, words):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found
