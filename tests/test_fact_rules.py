"""Daily fact and dashboard rules on rows whose results were worked out by hand."""

import datetime as dt

import pytest

from lifeline.operators.lifecycle import behavior_fact


def day(text):
    return dt.date.fromisoformat(text)


def test_stage_event_and_deltas_of_one_entity(spark):
    first, back = dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 2, 6, 9)
    rows = [  # day, level, last login; stage, event, change in 1, 7 and 30 days, active in 7 days
        ("2026-01-01", 10, first, "new", "new", None, None, None, True),
        ("2026-01-05", 12, first, "active", None, None, None, None, True),
        ("2026-01-08", 15, first, "active", None, None, 5, None, True),
        ("2026-01-10", 11, first, "dormant", "dormant", None, None, None, False),
        ("2026-02-05", 20, first, "churned", "churned", None, None, None, False),
        ("2026-02-06", 21, back, "returning", "returning", 1, None, None, True),
        ("2026-02-07", 19, None, "churned", None, -2, None, 4, None),
    ]
    table = spark.createDataFrame([("a", day(r[0]), r[1], r[2]) for r in rows],
                                  "entity string, snapshot_date date, level int, last_login_at timestamp")
    found = behavior_fact(table, "entity").orderBy("snapshot_date").select(
        "lifecycle_stage", "lifecycle_event", "level_delta_1d", "level_delta_7d", "level_delta_30d", "is_active_7d")
    assert [tuple(r) for r in found.collect()] == [r[3:] for r in rows]
