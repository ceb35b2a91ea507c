"""Flight anomaly detection against baselines fitted on the position history.

Each leg has a few features that increase with anomalous behaviour. The model consists of each
feature's median and 95th percentile, which are robust to outliers. Scores are therefore
explainable: each identifies the most extreme feature and how far it exceeds its baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from skyrisk.functions.geo import (
    EARTH_RADIUS_KM,
    GLOBAL_BOX,
    to_ecef_km,
    heading_change_centidegrees,
)
from skyrisk.operators.flights import AIRCRAFT_CALLSIGN_KEYS, filter_by_bbox
from skyrisk.operators.sequences import MergeableAggregate
from skyrisk.plans.tracks.motion import (
    MAX_PLAUSIBLE_SPEED_MS,
    build_leg_points,
    step_distance_km,
    summarise_legs,
)
from skyrisk.session import truncate_lineage, new_scratch_path
from skyrisk.sources.tables import read_table

# Maps each feature to its smallest meaningful difference, used as a lower bound on the deviation
# when normal flights vary by less.
ANOMALY_FEATURES = {
    "detour_km": 10.0,
    "turning_degrees": 90.0,
    "descent_rate_ms": 2.0,
    "reclimb_m": 300.0,
}
ANOMALY_THRESHOLD = 2.0

# Vertical rates within this tolerance count as level flight.
_LEVEL_FLIGHT_MS = 1.0
_BASELINE_SCHEMA = "trait string, median double, deviation double"


def extract_leg_features(states: DataFrame) -> DataFrame:
    """Compute the `ANOMALY_FEATURES` of each leg, excluding physically implausible steps.

    - `detour_km`: the distance flown in excess of the great-circle distance, as in a diversion.
    - `turning_degrees`: the total absolute heading change, as in a holding pattern.
    - `descent_rate_ms`: the maximum descent rate.
    - `reclimb_m`: the altitude lost and regained by a leg that climbs after descending.
    """
    has_fix = (col("latitude") != 0) & (col("longitude") != 0)
    valid_states = filter_by_bbox(states, GLOBAL_BOX).filter(has_fix)
    points = build_leg_points(
        valid_states, "vertical_rate", "true_track", keys=AIRCRAFT_CALLSIGN_KEYS
    )
    legs = summarise_legs(
        points, _path_aggregates() | _altitude_aggregates(), AIRCRAFT_CALLSIGN_KEYS
    )

    chord = sqrt(sum(col(f"shift_{axis}") ** 2 for axis in "xyz"))
    great_circle_km = (
        2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1)))
    )
    has_reclimb = col("last_climb") > col("first_descent")
    derived = {
        "detour_km": col("flown_km") - great_circle_km,
        "reclimb_m": when(has_reclimb, least("climbed_m", "descended_m")),
    }
    features = [greatest(name, lit(0.0)).alias(name) for name in ANOMALY_FEATURES]
    leg_columns = (*AIRCRAFT_CALLSIGN_KEYS, "start_time", "end_time", "points")
    return legs.withColumns(derived).select(*leg_columns, *features)


def fit_baselines(legs: DataFrame, model_path: str) -> None:
    """Compute and save each feature's `median` and `deviation` over legs with multiple points."""
    values = legs.filter(col("points") > 1).unpivot(
        [], list(ANOMALY_FEATURES), "trait", "value"
    )
    quantiles = percentile_approx("value", [0.5, 0.95])
    baselines = values.groupBy("trait").agg(
        quantiles[0].alias("median"), (quantiles[1] - quantiles[0]).alias("deviation")
    )
    baselines.write.parquet(model_path)


def score_legs(legs: DataFrame, model_path: str) -> DataFrame:
    """Add the anomaly `score`, its `reason` and the `unusual` flag to each leg.

    The score is the number of deviations by which the most extreme feature exceeds its median.
    """
    baseline_rows = (
        legs.sparkSession.read.schema(_BASELINE_SCHEMA).parquet(model_path).collect()
    )
    baselines = {
        feature: (median, deviation) for feature, median, deviation in baseline_rows
    }

    def score_feature(feature: str) -> Column:
        median, deviation = baselines.get(feature, (0.0, 0.0))
        score = (col(feature) - median) / max(deviation, ANOMALY_FEATURES[feature])
        return struct(score.alias("score"), lit(feature).alias("trait"))

    top_feature = greatest(*map(score_feature, ANOMALY_FEATURES))
    return legs.withColumns(
        {
            "score": greatest(top_feature.score, lit(0.0)),
            "reason": when(top_feature.score > 0, top_feature.trait),
            "unusual": top_feature.score >= ANOMALY_THRESHOLD,
        }
    )


def flight_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight leg with its features, scored against baselines fitted on all legs."""
    legs = truncate_lineage(
        extract_leg_features(read_table(spark, data_dir, "flight_states"))
    )
    model_path = new_scratch_path(spark, "flight-norms")
    fit_baselines(legs, model_path)
    return score_legs(legs, model_path)


def _path_aggregates() -> dict[str, MergeableAggregate]:
    previous = col("previous")
    is_plausible = 1000 * step_distance_km() / _step_seconds() <= MAX_PLAUSIBLE_SPEED_MS
    current_ecef = to_ecef_km("latitude", "longitude")
    previous_ecef = to_ecef_km(previous.latitude, previous.longitude)
    displacements = {
        f"shift_{axis}": MergeableAggregate(F.sum, when(is_plausible, end - start))
        for axis, start, end in zip("xyz", previous_ecef, current_ecef)
    }
    heading_change = (
        F.abs(heading_change_centidegrees(previous.true_track, "true_track")) / 100
    )
    return {
        "points": MergeableAggregate(F.sum, lit(1)),
        "flown_km": MergeableAggregate(F.sum, when(is_plausible, step_distance_km())),
        "turning_degrees": MergeableAggregate(F.sum, heading_change),
        **displacements,
    }


def _altitude_aggregates() -> dict[str, MergeableAggregate]:
    """Build climb and descent aggregates from the vertical rate, avoiding altitude data spikes."""
    rate = (col("vertical_rate") + col("previous.vertical_rate")) / 2
    altitude_change = rate * _step_seconds()
    is_descending = rate < -_LEVEL_FLIGHT_MS
    is_climbing = rate > _LEVEL_FLIGHT_MS
    return {
        "descent_rate_ms": MergeableAggregate(F.max, -rate),
        "climbed_m": MergeableAggregate(F.sum, when(is_climbing, altitude_change)),
        "descended_m": MergeableAggregate(F.sum, when(is_descending, -altitude_change)),
        "first_descent": MergeableAggregate(
            F.min, when(is_descending, col("snapshot_time"))
        ),
        "last_climb": MergeableAggregate(
            F.max, when(is_climbing, col("snapshot_time"))
        ),
    }


def _step_seconds() -> Column:
    return col("snapshot_time") - col("previous.snapshot_time")
