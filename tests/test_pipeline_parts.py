import datetime as dt

import pytest

from lifeline.functions.normalize import is_blank
from lifeline.plans import audit, calendar, history, params
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (history.entity_snapshot_normalize, history.ENTITY_SNAPSHOT_NORMALIZE_SQL),
    (params.parameter_domains, params.PARAMETER_DOMAINS_SQL),
    (audit.periodic_coverage_audit, audit.PERIODIC_COVERAGE_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_queries_match_reference_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), duck_for(odd), sql)


def test_calendar_attributes_and_iso_year(spark):
    rows = {r["full_date"]: r for r in calendar.build_calendar(spark, "2027-01-01", "2030-01-01").collect()}
    assert len(rows) == (dt.date(2030, 1, 1) - dt.date(2027, 1, 1)).days + 1
    leap = rows[dt.date(2028, 2, 29)]
    assert leap["days_in_month"] == 29 and leap["is_last_day_of_month"]
    assert rows[dt.date(2029, 12, 31)]["iso_year"] == 2030
    assert rows[dt.date(2029, 12, 31)]["week_key"] == 203001
    assert rows[dt.date(2027, 1, 1)]["iso_year"] == 2026
    assert rows[dt.date(2027, 1, 2)]["is_weekend"] and not rows[dt.date(2027, 1, 4)]["is_weekend"]
    assert rows[dt.date(2027, 1, 4)]["day_of_week_iso"] == 1


def test_calendar_is_seeded_once(spark, tmp_path):
    path = str(tmp_path / "calendar")
    assert calendar.seed_calendar(spark, path, "2027-01-01", "2027-01-31")
    assert not calendar.seed_calendar(spark, path, "2027-01-01", "2027-12-31")
    assert spark.read.parquet(path).count() == 31


def test_history_load_inserts_each_file_once(spark, odd, tmp_path):
    from lifeline.sources.tables import character_snapshots
    raw = character_snapshots(spark, odd)
    target = str(tmp_path / "history")
    early = raw.where("source_file_date < date'2026-04-01'")
    n1 = history.load_history(spark, early, target)
    n2 = history.load_history(spark, raw, target)
    n3 = history.load_history(spark, raw, target)
    files = raw.select("raw_file_id").distinct().count()
    assert n3 == 0 and n1 + n2 == files
    stored = spark.read.parquet(target)
    assert stored.count() == raw.count()
    assert set(r[0] for r in stored.select("source_file_date").distinct().collect()) == \
        set(r[0] for r in raw.select("source_file_date").distinct().collect())


def test_history_keeps_nested_cleaning(spark, odd):
    from lifeline.sources.tables import character_snapshots
    rows = history.normalize_entities(character_snapshots(spark, odd))
    summons = rows.selectExpr("explode(deaths) d").selectExpr("explode(d.killers) k") \
        .where("k.summon = ''").count()
    assert summons == 0
    empty_ai = rows.where("loyalty_title = 'Not Informed' and account_information is not null").count()
    assert empty_ai == 0
    houses = rows.selectExpr("explode(houses) h").select("h.house_id").schema[0].dataType.simpleString()
    assert houses == "string"


def test_names_of_white_space_count_as_missing(spark):
    rows = spark.createDataFrame([(None,), ("",), ("  ",), ("\t",), ("\n ",), (" a\t",)], "name string")
    assert rows.where(is_blank("name")).count() == 5
