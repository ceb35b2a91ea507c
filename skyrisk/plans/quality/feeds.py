"""Data quality audits of the position feed's raw responses and stored records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, is_variant_null, lit, size, when

from skyrisk.functions.flights import NO_CALLSIGN, has_position, is_airborne
from skyrisk.functions.geo import GLOBAL_BOX
from skyrisk.functions.times import ceil_seconds, utc_date
from skyrisk.operators.flights import RECORD_KEYS
from skyrisk.schemas import STATE_VECTOR
from skyrisk.sources.outcomes import OK, classify_response
from skyrisk.sources.polls import parse_polls, state_vectors, vector_slot, vector_value
from skyrisk.sources.tables import read_table

STALE_SECONDS = 30
LATE_SECONDS = 600


def validate_polls(polls: DataFrame) -> DataFrame:
    """Classify each poll's outcome and count the invalid state vectors in successful polls."""
    is_ok = col("outcome") == OK

    def count_vectors(predicate: Callable[[Column], Column]) -> Column:
        return (
            when(is_ok, size(F.filter("states", predicate))).otherwise(0).cast("long")
        )

    outcome = classify_response(size("states") > 0, "no_states")
    return (
        parse_polls(polls)
        .withColumns({"outcome": outcome, "states": state_vectors()})
        .select(
            "poll_id",
            "outcome",
            count_vectors(lambda _: lit(True)).alias("vectors"),
            count_vectors(_is_truncated).alias("short_vectors"),
            count_vectors(_is_missing_address).alias("no_address"),
            count_vectors(_is_missing_position).alias("no_position"),
            when(is_ok, col("time").isNotNull()).alias("has_time"),
        )
    )


def record_quality_checks() -> dict[str, Column]:
    """Return the row-level quality checks by name; each is true when a record fails it."""
    is_valid_address = col("icao24").rlike(r"\A[0-9a-f]{6}\z")
    return {
        "bad_address": ~is_valid_address.eqNullSafe(True),
        "no_callsign": col("callsign").isin("", NO_CALLSIGN),
        "no_position": ~has_position(),
        "zero_position": (col("latitude") == 0) | (col("longitude") == 0),
        "out_of_range": ~GLOBAL_BOX.contains(),
        "no_altitude": is_airborne() & col("baro_altitude").isNull(),
        "stale": col("time_position") < col("snapshot_time") - STALE_SECONDS,
        "late": ceil_seconds("fetch_time") - LATE_SECONDS > col("snapshot_time"),
    }


def count_daily_quality_issues(states: DataFrame) -> DataFrame:
    """Count distinct records, duplicates and failures of each quality check per day."""
    checks = record_quality_checks()
    address_keys = ("snapshot_id", "icao24")
    records = (
        states.withColumns({"flight_date": utc_date("snapshot_time"), **checks})
        .groupBy(*RECORD_KEYS, "icao24", "flight_date", *checks)
        .agg((count("*") - 1).alias("extra_copies"))
    )
    address_counts = records.groupBy(*address_keys, "flight_date").agg(
        count("*").alias("records"),
        F.sum("extra_copies").alias("extra_copies"),
        *[count_if(check).alias(check) for check in checks],
    )
    records_per_address = F.sum("records").over(Window.partitionBy(*address_keys))
    shared_count = when(
        col("icao24").isNotNull() & (records_per_address > 1), col("records")
    ).otherwise(0)
    address_check, *other_checks = checks
    count_columns = (
        "records",
        "extra_copies",
        address_check,
        "shared_address",
        *other_checks,
    )
    return (
        address_counts.withColumn("shared_address", shared_count)
        .groupBy("flight_date")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def poll_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's success or failure reason and its invalid state vector counts."""
    return validate_polls(read_table(spark, data_dir, "state_payloads"))


def flight_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicate, incomplete, out-of-range, stale and late records."""
    return count_daily_quality_issues(read_table(spark, data_dir, "flight_states"))


def _is_truncated(vector: Column) -> Column:
    return vector_slot(vector, STATE_VECTOR.names[-1]).isNull()


def _is_missing_address(vector: Column) -> Column:
    address = vector_slot(vector, "icao24")
    return address.isNull() | is_variant_null(address)


def _is_missing_position(vector: Column) -> Column:
    return (
        vector_value(vector, "latitude").isNull()
        | vector_value(vector, "longitude").isNull()
    )
