"""Rule combination and threshold sensitivity analysis of the delay rules on observed weather."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from skyrisk.functions.risk import (
    LEVEL_COLUMNS,
    RULE_MEASURES,
    DEFAULT_RISK_THRESHOLDS,
    RiskThresholds,
    severity_to_level,
    risk_level,
    rule_levels,
    severity,
)
from skyrisk.functions.weather_codes import weather_main
from skyrisk.sources.tables import read_table

THRESHOLD_GRID = tuple(
    RiskThresholds(*thresholds)
    for thresholds in product((80, 90, 95), (10, 12, 15), (17, 20, 25), (2, 5))
)


def count_rule_combinations(observations: DataFrame) -> DataFrame:
    """Count observations by triggered rules, final risk level and highest triggered level."""
    levels = list(rule_levels().values())
    rule_numbers = [
        when(level.isNotNull(), str(number)) for number, level in enumerate(levels, 1)
    ]
    highest_level = severity_to_level(greatest(lit(0), *map(severity, levels)))
    combinations = observations.groupBy(
        concat_ws(",", *rule_numbers).alias("rules"),
        risk_level().alias("risk_level"),
        highest_level.alias("highest_level"),
    ).agg(count("*").alias("observations"))
    # Seven rules yield only a few hundred combinations, so a single-partition window is safe.
    total = F.sum("observations").over(Window.partitionBy())
    return combinations.withColumns(
        {
            "share": col("observations") / total,
            "lowered": col("risk_level") != col("highest_level"),
        }
    )


def sweep_thresholds(
    observations: DataFrame, threshold_sets: Sequence[RiskThresholds] = THRESHOLD_GRID
) -> DataFrame:
    """Return the risk distribution and number of reclassified observations per threshold set.

    Observations that exceed the same thresholds get the same level under every set. They are
    pre-aggregated into one weighted profile, so the number of sets has little effect on cost.
    """
    threshold_cols = [f"{name}_limit" for name in RiskThresholds._fields]
    threshold_array = array(
        *[struct(*map(lit, thresholds)) for thresholds in threshold_sets]
    )
    level = risk_level(RiskThresholds(*map(col, threshold_cols)))
    classified = (
        _build_weighted_profiles(
            observations, [DEFAULT_RISK_THRESHOLDS, *threshold_sets]
        )
        .select("*", inline(threshold_array).alias(*threshold_cols))
        .select(
            *threshold_cols,
            "weight",
            level.alias("level"),
            risk_level().alias("standard"),
        )
    )
    conditions = {name: col("level") == value for name, value in LEVEL_COLUMNS.items()}
    conditions["changed"] = col("level") != col("standard")
    return classified.groupBy(*threshold_cols).agg(
        *[
            F.sum(col("weight") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        ]
    )


def risk_rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delay rules fire together and how often a later rule lowers the risk level."""
    return count_rule_combinations(read_table(spark, data_dir, "weather_observations"))


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the risk distribution under 54 sets of cloud, wind, gale and rain thresholds."""
    return sweep_thresholds(read_table(spark, data_dir, "weather_observations"))


def _build_weighted_profiles(
    observations: DataFrame, threshold_sets: Sequence[RiskThresholds]
) -> DataFrame:
    """Group observations that are equivalent under all threshold sets; `weight` is the count."""
    cloud_thresholds, wind_thresholds, gale_thresholds, rain_thresholds = map(
        set, zip(*threshold_sets)
    )
    thresholds = {
        "clouds": cloud_thresholds,
        "wind_speed": wind_thresholds | gale_thresholds,
        "wind_gusts": gale_thresholds,
        "rain": rain_thresholds,
        "snowfall": {0},
    }
    exceeded_flags = [
        col(measure) > threshold
        for measure in thresholds
        for threshold in sorted(thresholds[measure])
    ]
    profiles = observations.groupBy(weather_main(), *exceeded_flags).agg(
        count("*").alias("weight"),
        *[F.max(measure).alias(measure) for measure in RULE_MEASURES],
    )
    # A zero-weight row keeps every threshold set in the result when there are no observations.
    placeholder = observations.sparkSession.range(1).select(lit(0).alias("weight"))
    weighted_profiles = profiles.select("weight", *RULE_MEASURES)
    return weighted_profiles.unionByName(placeholder, allowMissingColumns=True)
