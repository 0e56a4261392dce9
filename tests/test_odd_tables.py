"""Every report and job runs on the odd tables (nulls, repeated rows, repeated keys)
and returns rows without error."""

import inspect

import pytest

from podium import jobs

NAMES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
)


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) >= 2
