"""Windowed streaming aggregations with bounded state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from skyrisk.functions.geo import grid_edge
from skyrisk.functions.risk import HIGH
from skyrisk.functions.times import ceil_seconds, utc_date
from skyrisk.operators import filter_not_null
from skyrisk.operators.picking import keep_max_by
from skyrisk.plans.dashboard.monitoring import COUNTRY_FIELDS, country_statistics
from skyrisk.schemas import MESSAGE
from skyrisk.session import new_scratch_path
from skyrisk.sources.messages import decode_enriched, decode_flights
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.topics import Topic, enriched_topic, raw_topic
from skyrisk.streaming.job import QuerySpec, StreamingJob, to_batches, to_parquet
from skyrisk.streaming.replay import OrderedJob

MAX_DELAY_SECONDS = 600
REGION_DEGREES = 5

_REGION_WINDOW_KEYS = ("south", "west", "window_start")


class EventTimeCountryStats(OrderedJob):
    """Computes country statistics over event-time windows and upserts changes into a table.

    A message is included if it arrived within `max_delay` seconds after its timestamp; all others
    are quarantined. Validation runs before watermarking, so a future-dated message cannot close
    windows early. Because messages are read in arrival order, the watermark never drops any.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Topic,
        folder: str,
        max_delay: int = MAX_DELAY_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        messages = self.in_arrival_order("raw", raw)
        reason = _rejection_reason(max_delay)
        decoded = decode_flights(messages, "timestamp", keep_malformed=True)
        self._set_aside = filter_not_null(
            decoded.select(*MESSAGE.names, reason.alias("reason")), "reason"
        )
        valid_df = (
            decode_flights(messages, "timestamp", *COUNTRY_FIELDS, keep_malformed=True)
            .filter(reason.isNull())
            .withColumn("event_time", timestamp_seconds("timestamp"))
            .withWatermark("event_time", f"{max_delay} seconds")
        )
        statistics = country_statistics(valid_df, "event_time").drop(
            "window_end", "max_altitude_ft"
        )
        self._changes = _with_window_date(statistics)
        self._table = _window_table(self._changes, folder)

    def flows(self) -> list[QuerySpec]:
        return [
            QuerySpec("windows", to_batches(self._changes, self._upsert, "update")),
            QuerySpec(
                "set_aside", to_parquet(self._set_aside, f"{self.folder}/set_aside")
            ),
        ]

    def read(self) -> DataFrame:
        return self._table.read().drop("window_date")

    def set_aside(self) -> DataFrame:
        """Return the quarantined messages with their rejection `reason`."""
        rejected_df = self.spark.read.schema(self._set_aside.schema).parquet(
            f"{self.folder}/set_aside"
        )
        return rejected_df.unionByName(self.replays["raw"].set_aside.read())

    def _upsert(self, changes: DataFrame, label: str) -> None:
        merge_keys = ["origin_country", "window_start"]
        self._table.merge(
            changes, lambda df: keep_max_by(df, merge_keys, ["is_change"])
        )


class SlidingRiskShare(StreamingJob):
    """Computes the share of HIGH risk messages per five-degree region over a sliding window.

    The aggregates are mergeable, so each batch is merged into the affected date partitions. No
    state is held in memory between batches, and late messages are never dropped.
    """

    def __init__(
        self,
        enriched: DataFrame,
        folder: str,
        length: str = "5 minutes",
        slide: str = "1 minute",
    ) -> None:
        super().__init__(enriched.sparkSession, folder)
        records = decode_enriched(
            enriched, "latitude", "longitude", "risk_level", "wind_speed"
        )
        shares = filter_not_null(records, "latitude", "longitude").select(
            grid_edge("latitude", REGION_DEGREES).alias("south"),
            grid_edge("longitude", REGION_DEGREES).alias("west"),
            window("msg_time", length, slide).start.alias("window_start"),
            lit(1).cast("long").alias("messages"),
            col("risk_level").eqNullSafe(HIGH).cast("long").alias("high"),
            col("wind_speed").alias("max_wind_speed"),
        )
        self._shares = _with_window_date(shares)
        self._table = _window_table(self._shares, folder)

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("windows", to_batches(self._shares, self._add))]

    def read(self) -> DataFrame:
        high_share = (col("high") / col("messages")).alias("high_share")
        windows = self._table.read()
        return windows.select(
            *_REGION_WINDOW_KEYS, "messages", "high", high_share, "max_wind_speed"
        )

    def _add(self, shares: DataFrame, label: str) -> None:
        self._table.merge(_aggregate_shares(shares), _aggregate_shares, label)


def stream_event_time_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time country statistics, excluding late messages and invalid timestamps."""
    folder = new_scratch_path(spark, "event-time-stats")
    return EventTimeCountryStats(spark, raw_topic(data_dir), folder).catch_up()


def stream_sliding_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HIGH risk share per region over five-minute windows sliding every minute."""
    enriched = enriched_topic(data_dir).stream(spark)
    return SlidingRiskShare(
        enriched, new_scratch_path(spark, "sliding-share")
    ).catch_up()


def _rejection_reason(max_delay: int) -> Column:
    event_time = col("timestamp")
    return (
        when(col("malformed"), "unreadable")
        .when(event_time.isNull(), "undated")
        .when(event_time > unix_seconds("msg_time"), "early")
        .when(event_time < ceil_seconds("msg_time") - max_delay, "late")
    )


def _with_window_date(windows: DataFrame) -> DataFrame:
    return windows.withColumn("window_date", utc_date(unix_seconds("window_start")))


def _window_table(windows: DataFrame, folder: str) -> MergeTable:
    path = f"{folder}/windows"
    return MergeTable(
        windows.sparkSession, path, windows.schema, partition_by="window_date"
    )


def _aggregate_shares(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*_REGION_WINDOW_KEYS, "window_date").agg(
        F.sum("messages").alias("messages"),
        F.sum("high").alias("high"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    )
