"""Tests for every catalog query against its SQL definition and on empty tables."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tidelex.queries.catalog import QUERIES
from tidelex.queries.definitions import load_definition, has_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


@pytest.mark.parametrize("dataset", ["small_data", "dirty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql_definition(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = run_sql(load_definition(name), data_dir)
    assert expected.num_rows or dataset == "small_data"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty_data, name):
    expected = [(None,)] if name == "cross_station_avg_speed" else []
    assert QUERIES[name](spark, empty_data).collect() == expected
