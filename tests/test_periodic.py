import pytest

from lifeline.plans import periodic
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (periodic.period_bucketing, periodic.PERIOD_BUCKETING_SQL),
    (periodic.period_coverage_report, periodic.PERIOD_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_periodic_queries_match_reference_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), duck_for(odd), sql)
