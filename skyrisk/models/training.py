"""Shared feature, training and scoring helpers for the supervised models."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, least, lit

from skyrisk.functions import ColumnOrName, as_column
from skyrisk.functions.weather_codes import is_condition
from skyrisk.session import cached

log = logging.getLogger(__name__)

WEATHER_INPUTS = (
    "clouds",
    "wind_speed",
    "wind_gusts",
    "precipitation",
    "snowfall",
    "weather_code",
)


class TrainingResult(NamedTuple):
    """Predictions from a saved and reloaded model, with its held-out metrics."""

    predictions: DataFrame
    held_out: dict[str, float | None]


def feature_vector(features: Sequence[ColumnOrName], fill_value: float = 0.0) -> Column:
    """Assemble numeric and boolean columns into an ML vector, replacing nulls with `fill_value`."""
    values = [
        coalesce(as_column(feature).cast("double"), lit(fill_value))
        for feature in features
    ]
    return array_to_vector(array(*values))


def weather_hazard_features() -> list[Column]:
    """Scale `WEATHER_INPUTS` for linear models: 0 in calm weather and about 1 in severe weather.

    Each feature is clipped so that one faulty reading cannot dominate a prediction.
    """

    def scale_and_clip(column: str, calm_value: float, severe_value: float) -> Column:
        scaled = (col(column) - calm_value) / (severe_value - calm_value)
        return least(greatest(scaled, lit(0.0)), lit(2.0))

    return [
        scale_and_clip("clouds", 25, 100),
        scale_and_clip("wind_speed", 5, 20),
        scale_and_clip("wind_gusts", 5, 25),
        scale_and_clip("precipitation", 0, 8),
        scale_and_clip("snowfall", 0, 2),
        is_condition("Fog"),
        is_condition("Snow"),
        is_condition("Thunderstorm"),
    ]


def fit_and_save(
    estimator: Estimator,
    examples: DataFrame,
    label: Column,
    features: Sequence[ColumnOrName],
    path: str,
    classes: int | None = None,
    fill_value: float = 0.0,
) -> str | None:
    """Fit a model, save it to `path`, which must not exist yet, and return that path.

    For classifiers, `classes` sets the number of classes in case some are absent from the training
    data. If `examples` is empty, nothing is saved and None is returned.
    """
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": classes}} if classes else {}
    )
    labelled = examples.select(
        label.cast("double").alias("label", metadata=label_metadata),
        feature_vector(features, fill_value).alias("features"),
    )
    with cached(labelled):
        if labelled.isEmpty():
            log.warning(
                "there are no examples to learn from, so no model is saved at %s", path
            )
            return None
        estimator.fit(labelled).save(path)
    return path


def predict_logistic(
    df: DataFrame, features: Sequence[Column], model_path: str | None
) -> DataFrame:
    """Add the class 1 `probability` from a saved logistic regression, or 0.5 without a model."""
    if model_path is None:
        return df.withColumn("probability", lit(0.5))
    features_df = df.withColumn("features", feature_vector(features))
    scored = LogisticRegressionModel.load(model_path).transform(features_df)
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*df.columns, probability.alias("probability"))


def predict_linear(
    df: DataFrame,
    features: Sequence[Column],
    model_path: str | None,
    output_column: str,
) -> DataFrame:
    """Add a saved linear regression's prediction as `output_column`, or 0 without a model."""
    if model_path is None:
        return df.withColumn(output_column, lit(0.0))
    features_df = df.withColumn("features", feature_vector(features))
    scored = LinearRegressionModel.load(model_path).transform(features_df)
    return scored.select(*df.columns, col("prediction").alias(output_column))
