"""Evaluation of the stated risk against its input features and actual delays."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    get,
    inline,
    lit,
    median,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from skyrisk.functions.flights import extract_airline_code
from skyrisk.functions.risk import HIGH, LEVELS, delay_probability
from skyrisk.operators import filter_not_null
from skyrisk.plans.risk.labels import get_final_delays, label_flights
from skyrisk.sources.messages import decode_enriched
from skyrisk.sources.tables import read_table, read_tables

NUMERIC_FEATURES = (
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
    "vertical_rate",
    "true_track",
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_gusts",
    "clouds",
    "precipitation",
    "delay_probability",
)


def compute_correlations(df: DataFrame, *columns: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of `columns`, excluding nulls pairwise.

    Runs in a single pass; each task shuffles one row of partial moments per column pair.
    """
    names = sorted(columns)
    pairs_sql = ", ".join(f"({a}, {b})" for a, b in combinations(range(len(names)), 2))
    index_pairs = inline(expr(f"array({pairs_sql})")).alias("a", "b")
    values = array(*[col(name).cast("double") for name in names]).alias("values")
    exploded = df.select(values).select("values", index_pairs)
    value_pairs = exploded.withColumns(
        {"x": get("values", "a"), "y": get("values", "b")}
    )

    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = (
        filter_not_null(value_pairs, "x", "y")
        .groupBy("a", "b")
        .agg(
            count("*").alias("pairs"),
            when(has_variance, coefficient).alias("correlation"),
        )
    )
    all_pairs = df.sparkSession.range(1).select(index_pairs)
    return all_pairs.join(correlations, ["a", "b"], "left").select(
        get(lit(names), "a").alias("feature_a"),
        get(lit(names), "b").alias("feature_b"),
        zeroifnull("pairs").alias("pairs"),
        "correlation",
    )


def backtest_rules(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Evaluate each stated risk level against actual delays, treating HIGH as a predicted delay."""
    flights = label_flights(messages, reports, "risk_level")
    label = col("delayed").cast("int")
    return (
        flights.filter(col("risk_level").isin(*LEVELS))
        .groupBy("risk_level")
        .agg(
            delay_probability().alias("stated_probability"),
            count("*").alias("flights"),
            F.sum(label).alias("delayed"),
            avg(label).alias("delayed_share"),
            count_if(col("delayed") == (col("risk_level") == HIGH)).alias("correct"),
            avg((delay_probability() - label) ** 2).alias("brier_score"),
            avg("delay_minutes").alias("avg_delay_minutes"),
        )
    )


def measure_punctuality(reports: DataFrame) -> DataFrame:
    """Aggregate reported delays by airline and day.

    The exact median buffers one count per distinct delay value, not one value per flight.
    """
    flights = filter_not_null(
        get_final_delays(reports).withColumn("operator", extract_airline_code()),
        "operator",
    )
    return flights.groupBy("flight_date", "operator").agg(
        count("*").alias("flights"),
        avg(col("delayed").cast("int")).alias("delayed_share"),
        median("delay_minutes").alias("median_delay_minutes"),
        F.max("delay_minutes").alias("max_delay_minutes"),
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations among the numeric features and the delay probability."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return compute_correlations(
        decode_enriched(messages, *NUMERIC_FEATURES), *NUMERIC_FEATURES
    )


def rule_accuracy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule-based risk levels and their fixed probabilities on reported delays."""
    return backtest_rules(
        *read_tables(spark, data_dir, "enriched_messages", "delay_reports")
    )


def operator_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's actual arrival delays per day, for comparison with its risk ranking."""
    return measure_punctuality(read_table(spark, data_dir, "delay_reports"))
