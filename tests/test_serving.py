import pytest

from lifeline.plans import groups
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (groups.group_snapshot_rows, groups.GROUP_SNAPSHOT_NORMALIZE_SQL),
    (groups.group_dimension_of, groups.GROUP_DIMENSION_LIFESPAN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_group_queries_match_reference_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), duck_for(odd), sql)
