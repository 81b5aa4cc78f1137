"""Facts built in several runs equal those built at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F


def before(table, column, day):
    return table.where(F.col(column) < F.lit(dt.date.fromisoformat(day)))


def same_rows(got, want):
    columns = [c for c in want.columns if c in got.columns]
    got, want = got.select(columns), want.select(columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_two_runs_cannot_release_the_same_number(spark, tmp_path):
    from lifeline.sources.releases import Releases
    store = Releases(spark, str(tmp_path))
    first = store.commit({}, note="first")
    with pytest.raises(Exception, match="(?i)exist"):
        store.commit({}, note="second")
    assert store.latest() == first == {"run": 1, "note": "first"}
