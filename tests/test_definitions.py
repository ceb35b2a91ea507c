"""Test that queries match their SQL definitions on typical, edge-case and empty data."""

import pytest

from skyrisk.catalog import named_queries
from skyrisk.definitions import has_sql_definition
from skyrisk.plans.weather.reports import describe_weather_codes
from tests.background import run_selected
from tests.compare import assert_matches_definition

QUERIES_WITH_SQL = [name for name in named_queries() if has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from run_selected(
        request, lambda name: named_queries()[name](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, data_dir, empty_data, name):
    result = results[name].result()
    assert_matches_definition(result, name, data_dir)
    assert result.num_rows or data_dir == empty_data


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.limit(5),
        lambda df: df.union(df.limit(1)),
        lambda df: df.replace("Fog", "fog"),
        lambda df: df.withColumn("weather_code", df.weather_code.cast("long")),
    ],
    ids=["lost rows", "extra row", "changed value", "changed type"],
)
def test_comparison_detects_incorrect_result(spark, awkward_data, spoil):
    corrupted_df = spoil(describe_weather_codes(spark, awkward_data))
    with pytest.raises(AssertionError):
        assert_matches_definition(corrupted_df, "describe_weather_codes", awkward_data)
