"""Arrival delay models, trained on delay reports and each flight's first observed weather."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from skyrisk.models.training import (
    WEATHER_INPUTS,
    TrainingResult,
    fit_and_save,
    predict_logistic,
    predict_linear,
    weather_hazard_features,
)
from skyrisk.operators.flights import FLIGHT_KEYS
from skyrisk.plans.risk.labels import label_flights
from skyrisk.session import truncate_lineage, new_scratch_path
from skyrisk.sources.tables import read_tables

log = logging.getLogger(__name__)

_TABLES = ("enriched_messages", "delay_reports")


def predict_probability(flights: DataFrame, model_path: str | None) -> DataFrame:
    """Add the `probability` of a delay to rows with `WEATHER_INPUTS`."""
    return predict_logistic(flights, weather_hazard_features(), model_path)


def predict_minutes(flights: DataFrame, model_path: str | None) -> DataFrame:
    """Add the `predicted_minutes` of delay to rows with `WEATHER_INPUTS`."""
    return predict_linear(
        flights, weather_hazard_features(), model_path, "predicted_minutes"
    )


def train_probability_model(
    messages: DataFrame, reports: DataFrame, model_path: str
) -> TrainingResult:
    """Fit a logistic regression for delays of 15 minutes or more, and score every flight."""
    flights = _split_train_test(messages, reports)
    regression = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    train_df = flights.filter(~col("held_out"))
    label = col("delayed")
    saved_path = fit_and_save(
        regression, train_df, label, weather_hazard_features(), model_path, classes=2
    )

    scored = predict_probability(flights, saved_path)
    squared_error = (col("probability") - col("delayed").cast("int")) ** 2
    predictions = scored.select(*FLIGHT_KEYS, "delayed", "held_out", "probability")
    return _evaluate_predictions(predictions, "mean_squared_error", squared_error)


def train_minutes_model(
    messages: DataFrame, reports: DataFrame, model_path: str
) -> TrainingResult:
    """Fit a linear regression for the delay in minutes, and score every flight.

    Huber loss keeps rare multi-hour delays from biasing all predictions upward.
    """
    flights = _split_train_test(messages, reports)
    regression = LinearRegression(loss="huber", regParam=0.01, maxIter=50, tol=1e-4)
    train_df = flights.filter(~col("held_out"))
    label = col("delay_minutes")
    saved_path = fit_and_save(
        regression, train_df, label, weather_hazard_features(), model_path
    )

    scored = predict_minutes(flights, saved_path)
    absolute_error = F.abs(col("predicted_minutes") - col("delay_minutes"))
    predictions = scored.select(
        *FLIGHT_KEYS, "delay_minutes", "held_out", "predicted_minutes"
    )
    return _evaluate_predictions(predictions, "mean_absolute_error", absolute_error)


def delay_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each reported flight arrives at least 15 minutes late."""
    path = new_scratch_path(spark, "delay-probability-model")
    return train_probability_model(
        *read_tables(spark, data_dir, *_TABLES), path
    ).predictions


def delay_minutes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reported flight's arrival delay in minutes."""
    path = new_scratch_path(spark, "delay-minutes-model")
    return train_minutes_model(
        *read_tables(spark, data_dir, *_TABLES), path
    ).predictions


def _split_train_test(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return all labelled flights, flagged as `held_out` if `report_id` is a multiple of five."""
    flights = label_flights(messages, reports, *WEATHER_INPUTS)
    return truncate_lineage(flights.withColumn("held_out", col("report_id") % 5 == 0))


def _evaluate_predictions(
    predictions: DataFrame, metric_name: str, error: Column
) -> TrainingResult:
    metrics = (
        predictions.filter("held_out")
        .agg(avg(error).alias(metric_name))
        .first()
        .asDict()
    )
    log.info("held-out error: %s", metrics)
    return TrainingResult(predictions, metrics)
