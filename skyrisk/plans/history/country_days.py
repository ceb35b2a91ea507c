"""Daily traffic statistics per country, updated for late-arriving snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    try_divide,
    unix_seconds,
    when,
)

from skyrisk.functions.times import utc_date
from skyrisk.operators.flights import (
    filter_airborne,
    deduplicate_records,
    with_imperial_units,
)
from skyrisk.operators.picking import keep_max_by
from skyrisk.session import cached, new_scratch_path
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.tables import read_table

# A contribution (a row of `shares`) is either one snapshot's partial aggregates or a marker
# that one aircraft was observed.
_CONTRIBUTION_KEY = (
    "flight_date",
    "origin_country",
    "load_date",
    "snapshot_id",
    "icao24",
)
_CONTRIBUTIONS_SCHEMA = """
    flight_date date, origin_country string, load_date date, snapshot_id bigint, icao24 string,
    records bigint, altitude_sum double, altitudes bigint, altitude_max double, speed_sum double,
    speeds bigint
"""
_STATISTICS_SCHEMA = """
    flight_date date, origin_country string, flight_count bigint, aircraft bigint,
    avg_altitude_ft double, avg_speed_mph double, max_altitude_ft double
"""


class DailyCountryStats:
    """Airborne traffic per flight date and country, maintained by daily incremental loads.

    The statistics are derived from per-snapshot partial aggregates and the observed aircraft IDs,
    so distinct aircraft counts stay exact when a late snapshot updates an earlier day. Both tables
    are partitioned by flight date, and a load reads and overwrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.shares = MergeTable(
            spark, f"{folder}/shares", _CONTRIBUTIONS_SCHEMA, "flight_date"
        )
        self.statistics = MergeTable(
            spark, f"{folder}/statistics", _STATISTICS_SCHEMA, "flight_date"
        )

    def load(self, states: DataFrame) -> None:
        """Merge snapshots one UTC ingestion date at a time, oldest first.

        Reloaded snapshots are deduplicated, keeping the version with the most records. The input
        is scanned once, regardless of how many dates it spans.
        """
        with cached(_shares(states).sortWithinPartitions("load_date")) as shares:
            date_pairs = shares.select("load_date", "flight_date").distinct().collect()
            for load_date in sorted({row.load_date for row in date_pairs}):
                flight_dates = [
                    row.flight_date for row in date_pairs if row.load_date == load_date
                ]
                self._merge(shares.filter(col("load_date") == load_date), flight_dates)

    def read(self) -> DataFrame:
        """Return the statistics for every flight date and country."""
        return self.statistics.read()

    def _merge(self, shares: DataFrame, flight_dates: list) -> None:
        self.shares.merge(shares, _deduplicate_contributions, touched=flight_dates)
        self.statistics.replace(_statistics(self.shares.read(flight_dates)))


def daily_country_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily traffic statistics per country incrementally, one ingestion date at a time."""
    stats = DailyCountryStats(spark, new_scratch_path(spark, "country-days"))
    stats.load(read_table(spark, data_dir, "flight_states"))
    return stats.read()


def _shares(states: DataFrame) -> DataFrame:
    date_cols = {
        "load_date": utc_date(unix_seconds("fetch_time")),
        "flight_date": utc_date("snapshot_time"),
    }
    group_keys = (*date_cols, "origin_country")
    flights = with_imperial_units(filter_airborne(states)).withColumns(date_cols)
    return (
        deduplicate_records(flights, *group_keys, "icao24", "altitude_ft", "speed_mph")
        .groupingSets(
            [[*group_keys, "snapshot_id"], [*group_keys, "icao24"]], *_CONTRIBUTION_KEY
        )
        .agg(
            count("*").alias("records"),
            F.sum("altitude_ft").alias("altitude_sum"),
            count("altitude_ft").alias("altitudes"),
            F.max("altitude_ft").alias("altitude_max"),
            F.sum("speed_mph").alias("speed_sum"),
            count("speed_mph").alias("speeds"),
        )
    )


def _deduplicate_contributions(shares: DataFrame) -> DataFrame:
    return keep_max_by(shares, _CONTRIBUTION_KEY, ["records", "is_change"])


def _statistics(shares: DataFrame) -> DataFrame:
    def total(col_name: str) -> Column:
        return F.sum(when(col("snapshot_id").isNotNull(), col(col_name)))

    return shares.groupBy("flight_date", "origin_country").agg(
        total("records").alias("flight_count"),
        count_distinct("icao24").alias("aircraft"),
        try_divide(total("altitude_sum"), total("altitudes")).alias("avg_altitude_ft"),
        try_divide(total("speed_sum"), total("speeds")).alias("avg_speed_mph"),
        F.max("altitude_max").alias("max_altitude_ft"),
    )
