"""Tests that physical query plans scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyrisk.catalog import named_queries
from skyrisk.operators.weather import attach_weather, prune_observations
from skyrisk.sources.tables import read_table
from tests.builders import T0, create_dataframe, observation, state
from tests.compare import assert_rows

# These queries are fully lazy, so the returned DataFrame's plan covers all of their work.
JSON_PARSING_QUERIES = (
    "batch_risk_breakdown",
    "country_risk_rollup",
    "country_window_stats",
    "decode_flight_messages",
    "feature_correlations",
    "feature_preview",
    "high_risk_alerts",
    "high_risk_examples",
    "hourly_risk_history",
    "operator_risk_ranking",
    "poll_validation_report",
    "risk_distribution",
    "risk_heatmap",
    "risk_rescore_audit",
    "risk_window_stats",
    "rule_accuracy_backtest",
)
LARGE_JOIN_QUERIES = (
    "aircraft_risk_exposure",
    "close_encounters",
    "enrich_flights_with_weather",
    "sampling_bias_report",
)
STAGE_REUSE_QUERIES = (
    "close_encounters",
    "country_counts",
    "ingest_counts",
    "risk_trend",
    "sampling_bias_report",
    "systematic_sample",
)
OTHER_QUERIES = (
    "airport_conditions_hourly",
    "airport_high_risk_spells",
    "airport_traffic_and_risk",
    "flight_legs",
    "holding_patterns",
    "risk_threshold_sweep",
    "route_statistics",
    "topic_delivery_audit",
    "weather_coverage_gaps",
)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def query(spark, sample_data, name):
    return named_queries()[name](spark, sample_data)


@pytest.mark.parametrize(
    "name", JSON_PARSING_QUERIES + LARGE_JOIN_QUERIES + OTHER_QUERIES
)
def test_no_cross_joins_or_python_udfs(query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", explain_plan(query)
    )


@pytest.mark.parametrize("name", JSON_PARSING_QUERIES)
def test_json_is_parsed_once(query):
    malformed_reparse_pattern = (
        r"from_json\(StructField\(complete,BooleanType,true\),[^#]*_faulty#"
    )
    remaining_plan, reparse_count = re.subn(
        malformed_reparse_pattern, "", explain_plan(query)
    )
    assert (remaining_plan.count("from_json("), reparse_count) == (1, 1)


@pytest.mark.parametrize("name", LARGE_JOIN_QUERIES)
def test_large_joins_do_not_broadcast(query):
    assert "Broadcast" not in explain_plan(query)


@pytest.mark.parametrize("name", STAGE_REUSE_QUERIES)
def test_shuffle_exchange_is_reused(query):
    query.collect()
    assert "ReusedExchange" in explain_plan(query)


@pytest.mark.parametrize(
    "name",
    ["aircraft_risk_exposure", "flight_legs", "position_jumps", "route_statistics"],
)
def test_no_shuffle_is_partitioned_by_aircraft_alone(query):
    assert not re.search(r"hashpartitioning\(icao24#\d+, \d+\)", explain_plan(query))


@pytest.mark.parametrize(
    "name", ["flight_preview", "feature_preview", "high_risk_examples"]
)
def test_window_group_limit_is_applied_before_shuffle(query):
    assert re.search(r"WindowGroupLimit .*Partial", explain_plan(query))


@pytest.mark.parametrize("name", ["emergency_squawks"])
def test_scan_uses_predicate_pushdown_and_column_pruning(query):
    plan = explain_plan(query, "formatted")
    assert re.search(r"PushedFilters: .*In\(squawk", plan)
    assert not re.search(r"ReadSchema: .*sensors", plan)


def positions_at(spark, *seconds: int) -> DataFrame:
    states = create_dataframe(spark, "flight_states", map(state, seconds))
    return states.withColumnRenamed("snapshot_time", "timestamp")


@pytest.mark.parametrize(
    "days", [(0, 3), range(0, 60, 2)], ids=["one late message", "many"]
)
def test_observations_outside_batch_hours_or_cells_are_pruned(spark, days):
    same_cell_rows = [
        observation(hour, 3600 * hour + 3599) for hour in range(-24, 24 * 60)
    ]
    other_cell_row = observation(-99, latitude=41.5)
    flights = positions_at(spark, *(86_400 * day + 3599 for day in days))
    pruned_df = prune_observations(
        create_dataframe(
            spark, "weather_observations", [*same_cell_rows, other_cell_row]
        ),
        flights,
    )
    current_and_previous_hours = [(24 * day - lag,) for day in days for lag in (0, 1)]
    assert_rows(pruned_df.select("observation_id"), current_and_previous_hours)


def test_batch_time_range_is_pushed_down_to_weather_scan(spark, sample_data):
    flights = positions_at(spark, *range(60))
    weather = prune_observations(
        read_table(spark, sample_data, "weather_observations"), flights
    )
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(fetch_time.*LessThanOrEqual\(fetch_time"
    )
    assert re.search(pushdown_pattern, explain_plan(weather, "formatted"))


def test_weather_join_splits_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    hot_key = {"latitude": 40.5, "longitude": -100.5, "snapshot_time": T0}
    skewed_df = session.range(100_000, numPartitions=8).withColumns(
        {name: when(col("id") >= 0, value) for name, value in hot_key.items()}
    )
    joined_df = attach_weather(
        skewed_df, create_dataframe(session, "weather_observations", [observation(1)])
    )
    assert len(joined_df.toArrow()) == 100_000
    assert "SortMergeJoin(skew=true)" in explain_plan(joined_df)
