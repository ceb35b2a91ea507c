"""Tests that corpus queries match their reference SQL definitions on the sample data."""

import duckdb
import pytest

from skyrisk.definitions import load_sql_definition
from skyrisk.llm import queries
from skyrisk.sources.tables import table_path
from tests.compare import assert_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.backoff_scores,
        queries.benchmark_contamination,
        queries.jaccard_components,
    ],
)
def test_query_matches_sql_definition(spark, sample_data, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_data, name)).create_view(name)
        expected = connection.sql(load_sql_definition(query.__name__)).to_arrow_table()
    result = query(spark, sample_data).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_rows(result, collect_sorted_rows(expected))
