"""The analytics application: country statistics, risk statistics and high-risk alerts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    current_timestamp,
    desc,
    lit,
    unix_micros,
)

from skyrisk.functions import ColumnOrName
from skyrisk.plans.dashboard.monitoring import alerts, country_windows, risk_windows
from skyrisk.session import cached, new_scratch_path
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.topics import (
    EARLIEST,
    Topic,
    enriched_topic,
    raw_topic,
    read_message_stream,
)
from skyrisk.streaming.job import (
    AS_SOON_AS_POSSIBLE,
    QuerySpec,
    StreamingJob,
    to_batches,
    to_console,
    to_parquet,
)
from skyrisk.streaming.replay import Replay

RISK_STATS_INTERVAL = "10 seconds"
ALERTS_INTERVAL = "5 seconds"


class _CompleteModeStatistics(StreamingJob):
    """A complete-mode aggregation that writes its sorted result after every micro-batch.

    Windows are never evicted, so state grows by one row per group and window. For statistics with
    bounded state, see `skyrisk.streaming.windows`.
    """

    console_rows = 20

    def __init__(
        self, name: str, stats_df: DataFrame, order: Column, interval: str, folder: str
    ) -> None:
        super().__init__(stats_df.sparkSession, folder)
        self._name = name
        self._statistics = stats_df
        self._order = (order, "window_start")
        self._interval = interval
        self._table = MergeTable(self.spark, f"{folder}/{name}", stats_df.schema)

    def flows(self) -> list[QuerySpec]:
        writer = to_batches(self._statistics, self._store, "complete")
        return [QuerySpec(self._name, writer, self._interval)]

    def console_flow(self) -> QuerySpec:
        """Return a query spec that prints the top result rows to the console."""
        writer = to_console(
            self._statistics.orderBy(*self._order), "complete", self.console_rows
        )
        return QuerySpec(f"{self._name}_console", writer, self._interval)

    def read(self) -> DataFrame:
        return self._table.read().orderBy(*self._order)

    def _store(self, stats_df: DataFrame, batch_label: str) -> None:
        # Sorting samples its input first, so cache the batch to avoid updating the state twice.
        with cached(stats_df):
            self._table.merge(
                stats_df, lambda df: df.filter("is_change").sort(*self._order)
            )


class CountryStats(_CompleteModeStatistics):
    """Aggregates airborne traffic per country and 30-second window, highest count first."""

    console_rows = 10

    def __init__(
        self, raw: DataFrame, folder: str, time: ColumnOrName = "msg_time"
    ) -> None:
        stats_df = country_windows(raw, time=time)
        order = desc("flight_count")
        super().__init__("country_stats", stats_df, order, AS_SOON_AS_POSSIBLE, folder)


class RiskStats(_CompleteModeStatistics):
    """Counts messages and averages weather per risk level and 30-second window, sorted by level."""

    def __init__(
        self, enriched: DataFrame, folder: str, time: ColumnOrName = "msg_time"
    ) -> None:
        stats_df = risk_windows(enriched, time=time)
        order = asc("risk_level")
        super().__init__("risk_stats", stats_df, order, RISK_STATS_INTERVAL, folder)


class HighRiskAlerts(StreamingJob):
    """Appends an alert to a Parquet table for every HIGH risk message."""

    def __init__(self, enriched: DataFrame, folder: str) -> None:
        super().__init__(enriched.sparkSession, folder)
        self._alerts = alerts(enriched)
        self._path = f"{folder}/alerts"

    def flows(self) -> list[QuerySpec]:
        return [
            QuerySpec("alerts", to_parquet(self._alerts, self._path), ALERTS_INTERVAL)
        ]

    def console_flow(self) -> QuerySpec:
        """Return a query spec that prints new alerts to the console."""
        return QuerySpec("alerts_console", to_console(self._alerts), ALERTS_INTERVAL)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._alerts.schema).parquet(self._path)


class Analytics(StreamingJob):
    """Runs the country statistics, risk statistics and alert jobs as one application.

    With `console`, the outputs are also printed. With `wall_clock`, windows use processing time
    instead of message arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Topic,
        enriched: Topic,
        folder: str,
        start: str = EARLIEST,
        console: bool = False,
        wall_clock: bool = False,
    ) -> None:
        super().__init__(spark, folder)
        raw_df = read_message_stream(spark, raw, start, f"{folder}/bookmarks/raw")
        enriched_df = read_message_stream(
            spark, enriched, start, f"{folder}/bookmarks/enriched"
        )
        time_col = current_timestamp() if wall_clock else "msg_time"
        self.country_stats = CountryStats(raw_df, folder, time_col)
        self.risk_stats = RiskStats(enriched_df, folder, time_col)
        self.alerts = HighRiskAlerts(enriched_df, folder)
        self._console = console

    def flows(self) -> list[QuerySpec]:
        jobs = (self.country_stats, self.risk_stats, self.alerts)
        console_specs = [job.console_flow() for job in jobs] if self._console else []
        return [spec for job in jobs for spec in job.flows()] + console_specs

    def read(self) -> DataFrame:
        """Return row and message counts per output and label, to reconcile with the topics."""
        outputs = {
            "country_stats": (
                self.country_stats,
                "origin_country",
                F.sum("flight_count"),
            ),
            "risk_stats": (self.risk_stats, "risk_level", F.sum("flight_count")),
            "alerts": (self.alerts, "weather_condition", count("*")),
        }
        count_dfs = [
            job.read()
            .groupBy(lit(output).alias("output"), col(label_col).alias("label"))
            .agg(count("*").alias("result_rows"), message_count.alias("messages"))
            for output, (job, label_col, message_count) in outputs.items()
        ]
        return reduce(DataFrame.union, count_dfs)


def replay_with_restart(
    spark: SparkSession, raw: Topic, enriched: Topic, folder: str
) -> DataFrame:
    """Replay two stored topics through `Analytics`, restarting it at their mean arrival time."""
    replays = [
        Replay(spark, raw, f"{folder}/raw"),
        Replay(spark, enriched, f"{folder}/enriched"),
    ]
    mean_arrival = avg(unix_micros("msg_time")).cast("long")
    (restart_micros,) = (
        raw.read(spark).union(enriched.read(spark)).agg(mean_arrival).first()
    )
    for before_micros in (restart_micros, None):
        for replay in replays:
            replay.catch_up(before_micros)
        topics = [replay.as_topic() for replay in replays]
        counts_df = Analytics(spark, *topics, f"{folder}/analytics").catch_up()
    return counts_df


def stream_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, altitude and speed per country and 30-second window of the raw topic."""
    raw_df = raw_topic(data_dir).stream(spark)
    return CountryStats(raw_df, new_scratch_path(spark, "country-stats")).catch_up()


def stream_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enriched messages and average their weather per risk level and 30-second window."""
    enriched_df = enriched_topic(data_dir).stream(spark)
    return RiskStats(enriched_df, new_scratch_path(spark, "risk-stats")).catch_up()


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every HIGH risk message on the enriched topic."""
    enriched_df = enriched_topic(data_dir).stream(spark)
    return HighRiskAlerts(enriched_df, new_scratch_path(spark, "alerts")).catch_up()


def stream_analytics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation counts for the three analytics outputs after a mid-stream restart."""
    raw = raw_topic(data_dir)
    enriched = enriched_topic(data_dir)
    return replay_with_restart(spark, raw, enriched, new_scratch_path(spark, "restart"))
