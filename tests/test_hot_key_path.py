"""Jobs give the same rows when every scan is cut into many small buckets.

At test scale a sensor's rows fit one bucket, so the per-key scans run as plain
windows.  Shrinking the bucket size makes the same jobs take the path they take
on large inputs -- hot keys cut into slices, prefixes over slice summaries --
and the results must not change.
"""

import pytest

from skein.operators import scan
from skein.plans import alerts, event_windows, quality, rolling, tables, words
from tests.oracle import assert_same_rows

JOBS = [
    (rolling, "rolling_max"), (rolling, "rolling_max_by"), (rolling, "arrival_count_max"),
    (rolling, "count_changelog"), (rolling, "json_minmax_changelog"), (rolling, "count_slide_sum"),
    (rolling, "jump_alert"), (alerts, "no_drop_alert_rows"), (alerts, "alert_log"),
    (event_windows, "late_window_emissions"), (event_windows, "eventtime_peer_count"),
    (event_windows, "session_event_count"), (tables, "sql_session_proctime_count"),
    (words, "wordcount_rolling"), (words, "session_proctime_wordcount"), (quality, "sensor_silences"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_small_buckets_same_rows(spark, small_dir, monkeypatch, module, name):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 97)
    job = getattr(module, name)
    assert_same_rows(job(spark, small_dir), small_dir, getattr(module, name.upper() + "_SQL"))
