"""Tests that the ML models score the expected rows, beat baselines, and avoid data leakage."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyrisk.catalog import named_queries
from skyrisk.definitions import load_sql_definition
from skyrisk.functions.risk import LEVELS
from skyrisk.models.airport_forecast import build_airport_hours
from skyrisk.models.anomalies import flight_anomaly_scores
from skyrisk.models.delays import train_minutes_model
from skyrisk.models.risk_level import train_and_test
from skyrisk.models.route_forecast import (
    HOURS_AHEAD,
    build_airport_sequences,
    route_delay_sequence_forecast,
    build_routed_flights,
    train_route_forecast,
)
from skyrisk.models.weather_regimes import REGIME_MEASURES, find_regimes
from skyrisk.sources.tables import read_tables
from tests import builders
from tests.background import run_selected
from tests.builders import (
    at,
    enriched_record,
    create_dataframe,
    observation,
    state,
    write_tables,
)
from tests.compare import assert_rows, collect_sorted_rows, run_sql

MODELS = (
    "airport_risk_forecast",
    "delay_minutes_model",
    "delay_probability_model",
    "flight_anomaly_scores",
    "risk_level_classifier",
    "route_delay_sequence_forecast",
    "stream_model_scoring",
    "weather_regime_clusters",
)


def run(
    spark, name: str, data_dir: str, expected_sql: str, **definitions: str
) -> pd.DataFrame:
    """Run a model query, check its deterministic columns against SQL, and return the result."""
    result = named_queries()[name](spark, data_dir).toArrow()
    subqueries = {
        alias: f"({load_sql_definition(sql_name)})"
        for alias, sql_name in definitions.items()
    }
    expected = run_sql(expected_sql.format(**subqueries), data_dir)
    assert_rows(result.select(expected.column_names), collect_sorted_rows(expected))
    return result.to_pandas()


@pytest.fixture(scope="module")
def on_scant_data(request, spark, awkward_data, empty_data):
    def count_rows(name: str) -> list[int]:
        query = named_queries()[name]
        return [
            query(spark, data_dir).toArrow().num_rows
            for data_dir in (awkward_data, empty_data)
        ]

    yield from run_selected(request, count_rows)


@pytest.mark.parametrize("name", MODELS)
def test_model_handles_edge_case_and_empty_tables(on_scant_data, name):
    edge_case_count, empty_count = on_scant_data[name].result()
    assert edge_case_count > empty_count == 0


def test_risk_classifier_has_at_most_one_third_of_baseline_errors(spark, sample_data):
    holdout_sql = """
        SELECT msg_partition, msg_offset, risk_level AS delay_risk FROM {records}
        WHERE has_weather AND risk_level IN ('LOW', 'MEDIUM', 'HIGH') AND "timestamp" // 60 % 5 = 0
    """
    rows = run(
        spark,
        "risk_level_classifier",
        sample_data,
        holdout_sql,
        records="enriched_records",
    )
    assert rows.confidence.between(1 / 3, 1).all()
    assert (rows.predicted_risk != rows.delay_risk).sum() <= (
        rows.delay_risk != "LOW"
    ).sum() / 3


def test_risk_classifier_excludes_holdout_minutes_from_training(spark, tmp_path):
    holdout = enriched_record(59, "HIGH")
    training = enriched_record(60, "LOW")
    messages_df = create_dataframe(
        spark, "enriched_messages", builders.messages(*[holdout] * 50, *[training] * 5)
    )
    assert train_and_test(messages_df, str(tmp_path / "model")).held_out == {
        "HIGH": 0.0
    }


def test_empty_training_set_predicts_zero_and_saves_no_model(spark, tmp_path):
    messages_df = create_dataframe(
        spark, "enriched_messages", builders.messages(enriched_record())
    )
    holdout_df = create_dataframe(spark, "delay_reports", [builders.report(5, 40)])
    trained = train_minutes_model(messages_df, holdout_df, str(tmp_path / "model"))
    assert_rows(trained.predictions.select("predicted_minutes"), [(0.0,)])
    assert not (tmp_path / "model").exists()


def test_archive_trained_model_has_at_most_half_of_baseline_errors(spark, sample_data):
    expected_sql = """
        SELECT msg_partition, msg_offset, risk_level AS stated_level FROM {records}
        WHERE has_weather
    """
    rows = run(
        spark,
        "stream_model_scoring",
        sample_data,
        expected_sql,
        records="enriched_records",
    )
    assert rows.predicted_risk.isin(LEVELS).all()
    rows = rows[rows.stated_level.isin(LEVELS)]
    errors = (rows.predicted_risk != rows.stated_level).sum()
    assert errors <= (rows.stated_level != "LOW").sum() / 2


def test_delay_probability_beats_base_rate_on_holdout_flights(spark, sample_data):
    labels_sql = """
        SELECT icao24, callsign, flight_date, is_delayed AS delayed, report_id % 5 = 0 AS held_out
        FROM {flights}
    """
    rows = run(
        spark,
        "delay_probability_model",
        sample_data,
        labels_sql,
        flights="reported_flights",
    )
    assert rows.probability.between(0, 1).all()
    base_rate = rows[~rows.held_out].delayed.mean()
    holdout = rows[rows.held_out]
    brier_score, baseline_score = (
        ((p - holdout.delayed) ** 2).mean() for p in (holdout.probability, base_rate)
    )
    assert brier_score <= 0.92 * baseline_score


def test_delay_minutes_model_beats_median_baseline_on_holdout_flights(
    spark, sample_data
):
    labels_sql = """
        SELECT icao24, callsign, flight_date, delay_minutes, report_id % 5 = 0 AS held_out
        FROM {flights}
    """
    rows = run(
        spark,
        "delay_minutes_model",
        sample_data,
        labels_sql,
        flights="reported_flights",
    )
    assert np.isfinite(rows.predicted_minutes).all()
    baseline = rows[~rows.held_out].delay_minutes.median()
    holdout = rows[rows.held_out]
    mae = (holdout.predicted_minutes - holdout.delay_minutes).abs().mean()
    assert mae <= 0.95 * (baseline - holdout.delay_minutes).abs().mean()


def test_holdout_labels_do_not_affect_predictions(spark, sample_data, tmp_path):
    messages, reports = read_tables(
        spark, sample_data, "enriched_messages", "delay_reports"
    )
    extra_delay = when(col("report_id") % 5 == 0, 500).otherwise(0)
    perturbed_reports = reports.withColumn(
        "delay_minutes", col("delay_minutes") + extra_delay
    )
    original_predictions, perturbed_predictions = (
        train_minutes_model(
            messages, labels, str(tmp_path / name)
        ).predictions.toPandas()
        for name, labels in [("honest", reports), ("misled", perturbed_reports)]
    )
    expected = pytest.approx(sorted(original_predictions.predicted_minutes), abs=0.01)
    assert sorted(perturbed_predictions.predicted_minutes) == expected


def test_airport_forecast_beats_best_constant_baseline(spark, sample_data):
    labels_sql = """
        WITH hours AS (
            SELECT airport_id, risk_level, (fetch_us + 3599999999) // 3600000000 AS hour
            FROM airports a
            JOIN {weather} ON cell_lat = floor(a.latitude) AND cell_lon = floor(a.longitude)
            WHERE hour * 3600000000 < until_us
        )
        SELECT
            a.airport_id,
            make_timestamp(a.hour * 3600000000) AS check_time,
            b.risk_level = 'HIGH' AS high_next_hour
        FROM hours a JOIN hours b ON b.airport_id = a.airport_id AND b.hour = a.hour + 1
        WHERE (a.hour + 48) * 3600000000 >= (SELECT max(fetch_us) FROM {weather})
    """
    rows = run(
        spark, "airport_risk_forecast", sample_data, labels_sql, weather="cell_weather"
    )
    assert rows.probability.between(0, 1).all()
    brier_score = ((rows.probability - rows.high_next_hour) ** 2).mean()
    assert brier_score <= 0.8 * rows.high_next_hour.var(ddof=0)


def test_airport_features_do_not_leak_future_observations(spark):
    fog = {"weather_code": 45}
    future_observations = [
        observation(2, 0.001, **fog),
        observation(3, 1, latitude=41, **fog),
    ]
    weather = create_dataframe(
        spark, "weather_observations", [observation(1, 0), *future_observations]
    )
    hourly_df = build_airport_hours(
        create_dataframe(spark, "airports", [builders.airport(1)]), weather
    )
    feature_cols = ("weather_code", "high_around", "high_last_hour")
    assert_rows(
        hourly_df.select("check_time", *feature_cols, "high_next_hour"),
        [(at(0), 0, 0.0, None, True), (at(3600), 45, 1.0, False, None)],
    )


def test_weather_clusters_are_compact_and_centroids_are_saved(
    spark, sample_data, tmp_path
):
    (observations,) = read_tables(spark, sample_data, "weather_observations")
    feature_cols = list(REGIME_MEASURES)
    complete_rows = observations.dropna(subset=feature_cols).toPandas()
    rows = (
        find_regimes(observations, str(tmp_path / "centres"))
        .toPandas()
        .merge(complete_rows)
    )
    assert len(rows) == len(complete_rows) and set(rows.regime) == set(range(6))

    centroids = (
        pd.read_parquet(tmp_path / "centres")
        .sort_values("regime")[feature_cols]
        .to_numpy()
    )
    assert centroids == pytest.approx(
        rows.groupby("regime")[feature_cols].mean().to_numpy()
    )
    values = rows[feature_cols].to_numpy()
    distances = np.linalg.norm(
        (values[:, None] - centroids) / values.std(axis=0), axis=2
    )
    assert rows.distance.to_numpy() == pytest.approx(distances[rows.index, rows.regime])
    assert (distances.argmin(axis=1) == rows.regime).mean() >= 0.95
    assert (rows.distance**2).mean() <= len(feature_cols) / 2


def test_anomalous_flights_are_flagged_with_reason(spark, tmp_path):
    behaviours = {
        "detour_km": lambda minute: {
            "longitude": -100 + 0.1 * min(minute, 20 - minute)
        },
        "turning_degrees": lambda minute: {"true_track": minute * 60.0 % 360},
        "descent_rate_ms": lambda minute: {
            "vertical_rate": -35.0 if minute > 15 else 0.0
        },
        "reclimb_m": lambda minute: {"vertical_rate": -5.0 if minute < 10 else 5.0},
        "bad fix": lambda minute: {"latitude": 47.0} if minute == 9 else {},
    }
    for i in range(150):
        behaviours[f"normal {i}"] = lambda minute, rate=-i / 20: {"vertical_rate": rate}
    states = [
        state(
            60 * minute,
            pos,
            callsign=name,
            **{"longitude": -100 + 0.1 * minute, **get_overrides(minute)},
        )
        for pos, (name, get_overrides) in enumerate(behaviours.items())
        for minute in range(20)
    ]
    scores = flight_anomaly_scores(spark, write_tables(tmp_path, flight_states=states))
    assert scores.count() == len(behaviours)
    anomalies = scores.where("unusual").select("callsign", "reason")
    assert_rows(anomalies, [(feature, feature) for feature in list(behaviours)[:4]])


def test_route_forecast_learns_lagged_effect_of_storms_on_delays(spark, tmp_path):
    rng = Random(7)
    storm_flags = [rng.random() < 0.3 for _ in range(300)]
    weather, plans, reports = [], [], []
    for hour, has_storm in enumerate(storm_flags):
        seconds = 3600 * hour
        flight = {"icao24": "a00001", "callsign": f"TST{hour}"}
        weather.append(
            observation(hour, seconds, longitude=-102.2, weather_code=95 * has_storm)
        )
        plans.append(builders.plan(hour, seconds + 60, **flight))
        delay = 40 * storm_flags[hour - 2] + rng.randrange(5)
        time_fields = {
            "flight_date": at(seconds).date(),
            "reported_at": at(seconds + 7200),
        }
        reports.append(
            {"report_id": hour, **flight, "delay_minutes": delay, **time_fields}
        )
    data_dir = write_tables(
        tmp_path,
        airports=[
            builders.airport(1, longitude=-102.2),
            builders.airport(2, longitude=-98.8),
        ],
        weather_observations=weather,
        flight_plans=plans,
        delay_reports=reports,
    )

    rows = route_delay_sequence_forecast(spark, data_dir).toPandas()
    assert set(zip(rows.origin_id, rows.destination_id)) == {(1, 2)}
    assert rows.actual_minutes.isna().sum() == HOURS_AHEAD
    assert (rows.predicted_minutes - rows.actual_minutes).abs().mean() < 4


def load_routed_flights(spark, data_dir: str):
    tables = ("flight_plans", "enriched_messages", "service_reports", "airports")
    return build_routed_flights(*read_tables(spark, data_dir, *tables))


def test_route_forecast_beats_constant_baseline_at_every_horizon(
    spark, sample_data, tmp_path
):
    input_dfs = read_tables(spark, sample_data, "weather_observations", "airports")
    trained = train_route_forecast(
        load_routed_flights(spark, sample_data), *input_dfs, str(tmp_path / "model")
    )
    assert len(trained.held_out) == HOURS_AHEAD and max(trained.held_out.values()) < 1


def test_flights_without_valid_plan_are_kept_with_null_route(spark, tmp_path):
    destination_ids = {"KNOWN": 2, "CIRCLE": 1, "UNLISTED": 9, "OPEN": None}
    data_dir = write_tables(
        tmp_path,
        airports=[builders.airport(1), builders.airport(2)],
        flight_plans=[
            builders.plan(
                n, 3600 * n, callsign=name, destination_id=destination_ids[name]
            )
            for n, name in enumerate(destination_ids)
        ],
        enriched_messages=builders.messages(
            enriched_record(4 * 3600 + 5, callsign="UNPLANNED")
        ),
        service_reports=[builders.report(1, 30, 3600.001, callsign="KNOWN")],
    )
    flights = load_routed_flights(spark, data_dir)
    assert_rows(
        flights.select(
            (flights.hour - builders.T0) / 3600, "origin_id", "destination_id"
        ),
        [(0.0, 1, 2), *((float(hour), None, None) for hour in range(1, 5))],
    )

    sequences = build_airport_sequences(
        flights, *read_tables(spark, data_dir, "weather_observations", "airports")
    )
    sequences_with_queue = sequences.where(col("sequence.queue_0").isNotNull())
    assert sequences_with_queue.agg(F.min("issued")).first()[0] == builders.T0 + 7200
