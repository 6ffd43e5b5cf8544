"""Every job runs end to end on the smallest delivery and returns its columns."""

import inspect

import pytest

from koinonia import jobs

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and name != "star_of")


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    rows = df.collect()
    assert df.columns and all(len(r) == len(df.columns) for r in rows)
