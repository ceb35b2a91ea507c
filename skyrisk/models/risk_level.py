"""A decision tree that predicts producer-assigned risk levels from the feature table's weather.

The levels come from threshold rules, which a decision tree can represent directly.
"""

import logging

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, avg, col, lit, pmod

from skyrisk.functions import ColumnOrName
from skyrisk.functions.risk import LEVELS, LOW, severity_to_level, severity
from skyrisk.functions.times import MINUTE
from skyrisk.functions.weather_codes import CONDITIONS
from skyrisk.models.training import TrainingResult, feature_vector, fit_and_save
from skyrisk.operators import filter_not_null
from skyrisk.session import truncate_lineage, new_scratch_path
from skyrisk.sources.archives import parse_archive_records_lenient
from skyrisk.sources.messages import MESSAGE_ID, decode_enriched
from skyrisk.sources.tables import read_table

log = logging.getLogger(__name__)

_NUMERIC_INPUTS = (
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_gusts",
    "clouds",
    "precipitation",
)
MODEL_INPUTS = (*_NUMERIC_INPUTS, "weather_main")

# Lower than any valid reading, so a single split can isolate missing values.
_MISSING_SENTINEL = -1000.0


def train_risk_model(records: DataFrame, model_path: str) -> str | None:
    """Train on the flattened enriched records that have weather data and a valid risk level.

    Returns the model's path, or None if there are no such records.
    """
    tree = DecisionTreeClassifier(
        maxDepth=10, maxBins=256, minInstancesPerNode=2, seed=0
    )
    examples = _filter_labelled(records)
    return fit_and_save(
        tree,
        examples,
        severity(),
        _features(),
        model_path,
        len(LEVELS),
        _MISSING_SENTINEL,
    )


def train_on_archives(archive_texts: DataFrame, model_path: str) -> str | None:
    """Train on the records of archived collection runs, ignoring any other array elements."""
    return train_risk_model(
        parse_archive_records_lenient(archive_texts, *MODEL_INPUTS, "risk_level"),
        model_path,
    )


def predict_risk(records: DataFrame, model_path: str | None) -> DataFrame:
    """Add `predicted_risk` and `confidence` to a batch or streaming DataFrame with `MODEL_INPUTS`.

    Without a model, fall back to LOW with chance-level confidence.
    """
    if model_path is None:
        defaults = {"predicted_risk": lit(LOW), "confidence": lit(1 / len(LEVELS))}
        return records.withColumns(defaults)
    model = DecisionTreeClassificationModel.load(model_path)
    scored = model.transform(
        records.withColumn("features", feature_vector(_features(), _MISSING_SENTINEL))
    )
    return scored.select(
        *records.columns,
        severity_to_level("prediction").alias("predicted_risk"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def train_and_test(messages: DataFrame, model_path: str) -> TrainingResult:
    """Train with one minute in every five held out, and report held-out accuracy per risk level.

    Splitting by snapshot time keeps a resent message in the same split as its original.
    """
    records = decode_enriched(messages, "timestamp", "risk_level", *MODEL_INPUTS)
    held_out = (
        (pmod("timestamp", lit(5 * MINUTE)) < MINUTE).eqNullSafe(True).alias("held_out")
    )
    examples = truncate_lineage(
        _filter_labelled(records).select(
            *MESSAGE_ID, "weather", "risk_level", *MODEL_INPUTS, held_out
        )
    )
    saved_path = train_risk_model(examples.filter(~col("held_out")), model_path)

    predictions = predict_risk(examples.filter("held_out"), saved_path).select(
        *MESSAGE_ID,
        col("risk_level").alias("delay_risk"),
        "predicted_risk",
        "confidence",
    )
    is_correct = (col("predicted_risk") == col("delay_risk")).cast("int")
    accuracy = dict(predictions.groupBy("delay_risk").agg(avg(is_correct)).collect())
    log.info("held-out accuracy per level: %s", accuracy)
    return TrainingResult(predictions, accuracy)


def risk_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and reported risk level of each held-out enriched message."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return train_and_test(messages, new_scratch_path(spark, "risk-model")).predictions


def _filter_labelled(records: DataFrame) -> DataFrame:
    return filter_not_null(records, "weather").filter(col("risk_level").isin(*LEVELS))


def _features() -> list[ColumnOrName]:
    return [
        *_NUMERIC_INPUTS,
        *[col("weather_main") == condition for condition in CONDITIONS],
    ]
