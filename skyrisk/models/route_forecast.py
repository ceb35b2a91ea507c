"""A forecast of each route's mean delay for the next few hours.

A flight's route and departure hour come from its plan. Forecasts are issued on the hour from three
sequences at the origin and destination: recent weather, recently reported delays (a proxy for
congestion), and scheduled traffic. No data after the issue time is used. All routes share one
regression over these sequences, since most have too few flights for a model of their own.

Flights without a usable plan form an extra group with null airports and `route_known` set to
false. They use the scheduled hour, falling back to the hour they first appear in the enriched topic.
"""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    format_string,
    least,
    lit,
    log1p,
    percentile_approx,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from skyrisk.functions.geo import CELL_KEYS
from skyrisk.functions.times import HOUR, ceil_seconds, floor_to, utc_date
from skyrisk.models.training import (
    TrainingResult,
    fit_and_save,
    predict_linear,
    weather_hazard_features,
)
from skyrisk.operators import filter_not_null
from skyrisk.operators.flight_plans import get_latest_plans, with_airport
from skyrisk.operators.flights import FLIGHT_KEYS
from skyrisk.operators.weather import (
    airport_cells,
    select_with_cell,
    explode_to_neighbor_cells,
    get_hourly_weather,
)
from skyrisk.plans.risk.labels import get_final_delays
from skyrisk.session import truncate_lineage, new_scratch_path
from skyrisk.sources.messages import decode_enriched
from skyrisk.sources.tables import read_tables

log = logging.getLogger(__name__)

HOURS_AHEAD = 3
HELD_OUT_HOURS = 48

_ROUTE_KEYS = ("origin_id", "destination_id")
_WEATHER_HOURS = 3
_CELL_RADIUS = 1
# Lag windows for the delay and traffic sequences, in hours before the issue time.
_LAG_RANGES = (range(0, 3), range(3, 9), range(9, 24))
# Cap each delay at this value, beyond which it is no longer evidence of congestion.
_QUEUE_LIMIT_MINUTES = 90


def build_routed_flights(
    plans: DataFrame, messages: DataFrame, reports: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each planned or observed flight's route, `hour` and reported delay, if any.

    A route is known only if it connects two distinct airports that are both in `airports`.
    """
    planned = get_latest_plans(plans)
    for endpoint in ("origin", "destination"):
        planned = with_airport(planned, airports, endpoint, "left")
    records = decode_enriched(messages, "icao24", "callsign", "timestamp")
    keyed_records = filter_not_null(
        records.withColumn("flight_date", utc_date("timestamp")), *FLIGHT_KEYS
    )
    observed = keyed_records.groupBy(*FLIGHT_KEYS).agg(
        F.min("timestamp").alias("first_seen")
    )

    has_airports = col("origin").isNotNull() & col("destination").isNotNull()
    is_known_route = has_airports & (col("origin_id") != col("destination_id"))
    start_time = coalesce(unix_seconds("scheduled_departure"), "first_seen")
    flights = planned.join(observed, list(FLIGHT_KEYS), "full").select(
        *FLIGHT_KEYS,
        *[when(is_known_route, col(key)).alias(key) for key in _ROUTE_KEYS],
        floor_to(start_time, HOUR).alias("hour"),
    )
    delays = get_final_delays(reports).select(
        *FLIGHT_KEYS, "delay_minutes", "reported_at"
    )
    return (
        filter_not_null(flights, "hour")
        .join(delays, list(FLIGHT_KEYS), "left")
        .drop(*FLIGHT_KEYS)
    )


def build_airport_sequences(
    flights: DataFrame, observations: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build a point-in-time `sequence` struct of lag features per airport and `issued` hour."""

    def sum_over_lags(lags: Sequence[int], signal: str) -> Column:
        return F.sum(when(col("age").between(lags[0], lags[-1]), col(signal)))

    lag_features = {
        f"weather_{lag}": sum_over_lags([lag], "badness")
        for lag in range(_WEATHER_HOURS)
    }
    for index, lags in enumerate(_LAG_RANGES):
        # Small samples are noisy, so shrink both the mean delay and its weight towards zero.
        report_count = sum_over_lags(lags, "reports")
        lag_features[f"queue_{index}"] = sum_over_lags(lags, "minutes") / (
            report_count + 1
        )
        lag_features[f"evidence_{index}"] = report_count / (report_count + 1)
        lag_features[f"traffic_{index}"] = log1p(
            sum_over_lags(lags, "flights") / len(lags)
        )
    return (
        _aggregate_hourly_signals(flights, observations, airports)
        .withColumn("age", explode(sequence(lit(0), lit(_LAG_RANGES[-1][-1]))))
        .groupBy("airport_id", (col("known") + col("age") * HOUR).alias("issued"))
        .agg(
            struct(
                *[feature.alias(name) for name, feature in lag_features.items()]
            ).alias("sequence")
        )
    )


def train_route_forecast(
    flights: DataFrame, observations: DataFrame, airports: DataFrame, model_path: str
) -> TrainingResult:
    """Forecast each route of `build_routed_flights` for `HOURS_AHEAD` hours past the latest weather.

    The result also includes a backtest of the last `HELD_OUT_HOURS` with their `actual_minutes`.
    The model is trained only on delays reported before that period. The metrics are the mean
    absolute error per horizon, relative to a baseline that always predicts the training median.
    """
    (now,) = observations.agg(floor_to(unix_seconds(F.max("fetch_time")), HOUR)).first()
    now = lit(now).cast("long")
    cutoff = now - HELD_OUT_HOURS * HOUR
    flights = truncate_lineage(flights)
    examples = truncate_lineage(
        _build_examples(
            flights, build_airport_sequences(flights, observations, airports), now
        )
    )

    regression = LinearRegression(loss="huber", regParam=0.001, maxIter=50, tol=1e-4)
    train_df = examples.filter((col("known_from") < cutoff) & (col("issued") < cutoff))
    saved_path = fit_and_save(
        regression, train_df, col("actual_minutes"), _features(), model_path
    )

    held_out_df = examples.filter(col("issued") >= cutoff)
    predictions = predict_linear(
        held_out_df, _features(), saved_path, "predicted_minutes"
    ).select(
        *_ROUTE_KEYS,
        col("origin_id").isNotNull().alias("route_known"),
        timestamp_seconds("issued").alias("issued_at"),
        "hours_ahead",
        timestamp_seconds("hour").alias("hour_start"),
        "predicted_minutes",
        "actual_minutes",
    )
    (median_delay,) = train_df.agg(percentile_approx("actual_minutes", 0.5)).first()
    forecasts = (col("predicted_minutes"), lit(median_delay))
    errors = [F.sum(F.abs(col("actual_minutes") - forecast)) for forecast in forecasts]
    horizon = format_string("%d_hours_ahead", "hours_ahead")
    metrics = dict(predictions.groupBy(horizon).agg(try_divide(*errors)).collect())
    log.info("held-out error as a share of that of a constant: %s", metrics)
    return TrainingResult(predictions, metrics)


def route_delay_sequence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's delay for the next three hours, with a two-day backtest."""
    plans, messages, observations, airports = read_tables(
        spark,
        data_dir,
        "flight_plans",
        "enriched_messages",
        "weather_observations",
        "airports",
    )
    reports = DataFrame.union(
        *read_tables(spark, data_dir, "delay_reports", "service_reports")
    )
    flights = build_routed_flights(plans, messages, reports, airports)
    path = new_scratch_path(spark, "route-model")
    return train_route_forecast(flights, observations, airports, path).predictions


def _aggregate_hourly_signals(
    flights: DataFrame, observations: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate weather, delays and traffic by airport and the hour they became available (`known`).

    Weather is averaged over the surrounding cells, since the airport's flights pass through them.
    """
    hazard_score = sum(
        zeroifnull(hazard.cast("double")) for hazard in weather_hazard_features()
    )
    weather = (
        get_hourly_weather(
            select_with_cell(observations, hazard_score.alias("badness"))
        )
        .join(
            explode_to_neighbor_cells(airport_cells(airports), _CELL_RADIUS),
            list(CELL_KEYS),
        )
        .groupBy("airport_id", unix_seconds("check_time").alias("known"))
        .agg(avg("badness").alias("badness"))
    )
    movements = filter_not_null(flights, *_ROUTE_KEYS).withColumn(
        "airport_id", explode(array(*_ROUTE_KEYS))
    )
    delays = (
        filter_not_null(movements, "delay_minutes")
        .groupBy("airport_id", ceil_seconds("reported_at", HOUR).alias("known"))
        .agg(
            count("*").alias("reports"),
            F.sum(least("delay_minutes", lit(_QUEUE_LIMIT_MINUTES))).alias("minutes"),
        )
    )
    by_airport_hour = movements.groupBy(
        "airport_id", (col("hour") + HOUR).alias("known")
    )
    traffic = by_airport_hour.agg(count("*").alias("flights"))
    return weather.unionByName(delays, True).unionByName(traffic, True)


def _build_examples(flights: DataFrame, sequences: DataFrame, now: Column) -> DataFrame:
    """Build one row per route, hour and lead time, for labelled past hours and future hours."""
    horizons = explode(sequence(lit(1), lit(HOURS_AHEAD))).alias("hours_ahead")
    lead_time = (col("hours_ahead") - 1) * HOUR
    historical = (
        filter_not_null(flights, "delay_minutes")
        .groupBy(*_ROUTE_KEYS, "hour")
        .agg(
            avg("delay_minutes").alias("actual_minutes"),
            unix_seconds(F.max("reported_at")).alias("known_from"),
        )
        .select("*", horizons)
        .withColumn("issued", col("hour") - lead_time)
        .filter(col("issued") < now)
    )
    routes = flights.select(*_ROUTE_KEYS).distinct()
    future = routes.select("*", horizons).withColumns(
        {"issued": now, "hour": now + lead_time}
    )
    examples = historical.unionByName(future, allowMissingColumns=True)
    for key in _ROUTE_KEYS:
        endpoint_sequences = sequences.withColumnsRenamed(
            {"airport_id": key, "sequence": f"at_{key}"}
        )
        examples = examples.join(endpoint_sequences, [key, "issued"], "left")
    return examples


def _features() -> list[Column]:
    """Return the lag features for the origin and destination.

    Weather is averaged over both airports and interacted with the lead time, because the relevant
    lag depends on the lead time.
    """
    origin, destination = endpoints = [col(f"at_{key}") for key in _ROUTE_KEYS]

    def average_weather(lag: int) -> Column:
        at_origin = origin[f"weather_{lag}"]
        at_destination = destination[f"weather_{lag}"]
        return coalesce((at_origin + at_destination) / 2, at_origin, at_destination)

    weather_features = [
        when(col("hours_ahead") == horizon, average_weather(lag))
        for horizon in range(1, HOURS_AHEAD + 1)
        for lag in range(_WEATHER_HOURS)
    ]
    lag_fields = product(
        endpoints, ("queue", "evidence", "traffic"), range(len(_LAG_RANGES))
    )
    return weather_features + [
        endpoint[f"{signal}_{index}"] for endpoint, signal, index in lag_fields
    ]
