"""A one-hour forecast of HIGH risk weather at airports."""

import logging
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from skyrisk.functions.geo import CELL_KEYS
from skyrisk.functions.risk import HIGH, risk_level
from skyrisk.functions.times import HOUR
from skyrisk.models.training import (
    WEATHER_INPUTS,
    TrainingResult,
    fit_and_save,
    predict_logistic,
    weather_hazard_features,
)
from skyrisk.operators import filter_not_null
from skyrisk.operators.weather import (
    airport_cells,
    select_with_cell,
    explode_to_neighbor_cells,
    get_hourly_weather,
)
from skyrisk.session import truncate_lineage, new_scratch_path
from skyrisk.sources.tables import read_tables

log = logging.getLogger(__name__)

HELD_OUT_HOURS = 48


def build_airport_hours(airports: DataFrame, observations: DataFrame) -> DataFrame:
    """Build model inputs and the `high_next_hour` label per airport and hour with weather data.

    The inputs are the current weather, whether risk was HIGH an hour earlier, and the fraction of
    nearby cells at HIGH risk, which captures approaching storms. The label is null if unknown.
    """
    hourly = get_hourly_weather(
        select_with_cell(
            observations, *WEATHER_INPUTS, (risk_level() == HIGH).alias("is_high")
        )
    )
    nearby_cells = explode_to_neighbor_cells(airport_cells(airports))
    hour_offset = col("ahead")
    is_high = col("is_high")
    is_own_cell = col("is_own")
    issue_time = timestamp_seconds(unix_seconds("check_time") - hour_offset * HOUR)
    return (
        hourly.join(nearby_cells, list(CELL_KEYS))
        .withColumn("ahead", explode(lit([-1, 0, 1])))
        .filter(is_own_cell | (hour_offset == 0))
        .groupBy("airport_id", issue_time.alias("check_time"))
        .agg(
            F.max(
                when(is_own_cell & (hour_offset == 0), struct(*WEATHER_INPUTS, is_high))
            ).alias("now"),
            avg(when(hour_offset == 0, is_high.cast("int"))).alias("high_around"),
            F.max(when(hour_offset == -1, is_high)).alias("high_last_hour"),
            F.max(when(hour_offset == 1, is_high)).alias("high_next_hour"),
        )
        .filter(col("now").isNotNull())
        .select("*", "now.*")
        .drop("now")
    )


def predict_high_risk(airport_hours: DataFrame, model_path: str | None) -> DataFrame:
    """Predict the next-hour `probability` of HIGH risk for each row of `build_airport_hours`."""
    scored = predict_logistic(airport_hours, _features(), model_path)
    return scored.select("airport_id", "check_time", "high_next_hour", "probability")


def train_forecast(
    airports: DataFrame, observations: DataFrame, model_path: str
) -> TrainingResult:
    """Train on all but the last `HELD_OUT_HOURS` of observations, and score the held-out hours."""
    cutoff = observations.agg(
        F.max("fetch_time") - timedelta(hours=HELD_OUT_HOURS)
    ).scalar()
    labelled = filter_not_null(
        build_airport_hours(airports, observations), "high_next_hour"
    )
    examples = truncate_lineage(
        labelled.withColumn("held_out", col("check_time") >= cutoff)
    )

    regression = LogisticRegression(regParam=0.003, maxIter=50, tol=1e-4)
    train_df = examples.filter(~col("held_out"))
    label = col("high_next_hour")
    saved_path = fit_and_save(
        regression, train_df, label, _features(), model_path, classes=2
    )

    predictions = predict_high_risk(examples.filter("held_out"), saved_path)
    squared_error = (col("probability") - col("high_next_hour").cast("int")) ** 2
    metrics = (
        predictions.agg(avg(squared_error).alias("mean_squared_error")).first().asDict()
    )
    log.info("held-out error: %s", metrics)
    return TrainingResult(predictions, metrics)


def airport_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's next-hour probability of HIGH risk over the last two days."""
    airports, observations = read_tables(
        spark, data_dir, "airports", "weather_observations"
    )
    model_path = new_scratch_path(spark, "airport-model")
    return train_forecast(airports, observations, model_path).predictions


def _features() -> list[Column]:
    was_high = coalesce("high_last_hour", "is_high")
    return [*weather_hazard_features(), col("is_high"), was_high, col("high_around")]
