"""Test that each query with reference SQL returns the same rows as that SQL on sample, edge-case and empty tables."""

import pytest

from auditloom.archive.coverage import MissingDaysError
from auditloom.registry import get_example_queries, load_expected_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_example_queries().items()
    if load_expected_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, empty_dir, name):
    query = QUERIES_WITH_SQL[name]
    if name == "date_range_analysis" and data_dir == empty_dir:
        with pytest.raises(MissingDaysError):
            query(spark, data_dir)
    else:
        assert_matches_sql(query(spark, data_dir), query, data_dir)
