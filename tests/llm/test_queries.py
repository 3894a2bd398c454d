"""Test the built-in text queries against their reference SQL and on empty tables."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import documents
from tidelex.llm import queries

QUERIES = [
    queries.quality_verdicts,
    queries.token_file_index,
    queries.packed_pieces,
    queries.shard_assignments,
    queries.source_mix,
    queries.article_texts,
    queries.near_duplicate_components,
    queries.license_report,
    queries.repeated_passage_report,
]


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "repeated_passage_report"]
)
def test_query_matches_reference_sql(spark, small_data, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.get_query_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, small_data), expected)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_texts")
    documents(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    pages_df.write.parquet(str(data_dir / "pages.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
