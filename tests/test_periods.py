"""Period rows, cohorts and audits on invented facts, worked out by hand."""

import datetime as dt
from lifeline.operators.lifecycle import behavior_fact
from lifeline.operators.periods import period_aggregate, period_deltas
from lifeline.plans import audit

DAILY = "entity string, snapshot_date date, level int, last_login_at timestamp, world string"


def day(text):
    return dt.date.fromisoformat(text)


def made_up_fact(spark):
    login = dt.datetime.fromisoformat
    rows = [("a", "2026-01-30", 10, "2026-01-30", "W1"), ("a", "2026-02-02", 12, "2026-01-30", "W1"),
            ("a", "2026-02-10", 11, "2026-01-30", "W2"), ("a", "2026-02-28", 20, "2026-02-27", None),
            ("a", "2026-04-01", 25, "2026-02-27", "W2"), ("b", "2026-02-03", None, None, "W1")]
    table = spark.createDataFrame([(e, day(d), n, at and login(at), w) for e, d, n, at, w in rows], DAILY)
    return behavior_fact(table, "entity")


def test_month_rows(spark):
    periods = period_aggregate(made_up_fact(spark), "entity", ["level", "lifecycle_stage", "world"], granularities=["Month"])
    got = {(r.entity, r.period_start.month): tuple(r)[4:] for r in periods.select(
        "entity", "period_start", "period_end", "period_days", "snapshot_date", "level_start", "level", "level_delta_period", "world",
        "lifecycle_stage", "is_active_in_period", "new_events", "returning_events", "dormant_events", "churned_events", "period_event").collect()}
    assert got == {
        ("a", 1): (day("2026-01-30"), 10, 10, 0, "W1", "new", True, 1, 0, 0, 0, "new"),
        # A new level of the last day, no group on it, and returning counts before dormant.
        ("a", 2): (day("2026-02-28"), 12, 20, 8, None, "returning", True, 0, 1, 1, 0, "returning"),
        ("a", 4): (day("2026-04-01"), 25, 25, 0, "W2", "churned", False, 0, 0, 0, 0, None),
        ("b", 2): (day("2026-02-03"), None, None, None, "W1", "new", False, 1, 0, 0, 0, "new")}


def test_deltas_skip_missing_periods(spark):
    periods = period_deltas(period_aggregate(made_up_fact(spark), "entity", ["level"]), "entity").where("entity = 'a'")
    got = {(r.granularity, r.period_start.isoformat()): (r.level_delta_short, r.level_delta_medium, r.level_delta_long) for r in periods.collect()}
    assert got["Month", "2026-02-01"] == (10, None, None)
    # March is missing: one month back there is nothing, three months back there is January.
    assert got["Month", "2026-04-01"] == (None, 15, None)
    assert got["Quarter", "2026-04-01"] == (5, None, None)
    assert got["Week", "2026-02-02"] == (2, None, None) and got["Day", "2026-02-10"] == (None, None, None)


def test_days_are_shuffled_once_for_all_granularities(spark, capsys):
    period_aggregate(made_up_fact(spark), "entity", ["level", "world"]).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_audits_show_the_rows_of_one_entity(spark, odd):
    who = spark.createDataFrame([("no such entity",)], "entity string")
    assert audit.audit_entity_daily(spark, odd, who).isEmpty() and audit.audit_entity_periodic(spark, odd, who).isEmpty()
    daily, months = audit.audit_entity_daily(spark, odd), audit.audit_entity_periodic(spark, odd)
    assert daily.select("entity").distinct().count() == 1
    last = {(r.snapshot_date.year, r.snapshot_date.month): r.level for r in daily.orderBy("snapshot_date").collect()}
    shown = {(r.period_start.year, r.period_start.month): r.level for r in months.collect()}
    assert {month: shown[month] for month in last if month < (2026, 12)} == {m: n for m, n in last.items() if m < (2026, 12)}
