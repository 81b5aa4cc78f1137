"""Moves, deaths and missing names, on invented rows and against SQL."""

import datetime as dt

from lifeline.plans import movements
from tests.compare import assert_same_rows
from tests.conftest import duck_for

FACT = "entity string, snapshot_date date, world string, is_active_7d boolean, is_active_30d boolean"


def day(text):
    return dt.date.fromisoformat(text)


def test_transfers(spark):
    rows = [("a", day("2026-01-01"), "W1", True, True), ("a", day("2026-01-02"), None, True, True),
            ("a", day("2026-01-05"), " w2", True, True), ("a", day("2026-01-06"), "W1 ", True, True),
            ("a", day("2026-02-04"), "w1", True, True), ("a", day("2026-02-05"), " ", None, None),
            ("b", day("2026-01-05"), "W1", True, True), ("b", day("2026-01-09"), "W2", True, True)]
    found = movements.transfer_flows(spark.createDataFrame(rows, FACT)).collect()
    assert {tuple(r)[1:] for r in found} == {("w1", "w2", 2, 2, 1), ("w2", "w1", 1, 1, 0)}
    assert {r.month for r in found} == {day("2026-01-01")}


def test_deaths_count_once(spark):
    kill = lambda at, *players: (at, [(p,) for p in players])
    rows = [(("A ", ), day("2026-01-03"), [kill("2026-01-02T10:00:00Z", None, False), kill("junk", True)]),
            (("A", ), day("2026-01-04"), [kill("2026-01-02T10:00:00Z", True)]), (("B", ), day("2026-01-04"), None),
            (("B", ), day("2026-01-05"), [kill("2025-12-31T23:59:59Z")]), (None, day("2026-01-05"), [kill("2026-01-01T00:00:00Z")])]
    snapshots = spark.createDataFrame(rows, "profile struct<name:string>, source_file_date date, "
                                            "deaths array<struct<time:string,killers:array<struct<player:boolean>>>>")
    fact = spark.createDataFrame([("A", day("2026-01-03"), "W1", True, True), ("A", day("2026-02-01"), None, True, True),
                                  ("B", day("2026-01-30"), None, False, True)], FACT)
    groups = spark.createDataFrame([("W1", "Open")], "name string, pvp_type string") \
        .selectExpr("sha1(lower(name)) AS world_id", "pvp_type")
    found = movements.death_retention(movements.listed_deaths(snapshots), fact, groups).collect()
    assert {tuple(r) for r in found} == {(day("2026-01-01"), "Open", True, 1, 1, 1, 1), (day("2025-12-01"), None, False, 1, 1, 1, 0)}


def test_reconciliation_matches_sql(spark, odd):
    assert_same_rows(movements.collection_reconciliation(spark, odd), duck_for(odd), movements.COLLECTION_RECONCILIATION_SQL)
