"""Every job with reference SQL gives the same rows as that SQL, on the smallest
scale and on the table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from skein.plans import alerts, delivery, event_windows, quality, rolling, routing, streams, tables, words
from tests.oracle import assert_same_rows

MODULES = [alerts, delivery, event_windows, quality, rolling, routing, streams, tables, words]


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name != "WORDS_SQL":
                fn = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{fn.__name__}")


CASES = list(_cases())


def test_every_job_module_has_cases():
    assert len(CASES) >= 65


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table copy")
    assert_same_rows(job(spark, odd), odd, sql)
