"""Incrementally updated summary tables for the dashboard."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, zeroifnull

from skyrisk.functions.risk import LEVEL_COLUMNS
from skyrisk.operators.picking import last_overall
from skyrisk.plans.dashboard.panels import (
    MAX_ALERTS,
    MAX_RECENT_FLIGHTS,
    alert_rows,
    count_by_country,
    decode_dashboard_records,
    recent_rows,
    top_countries,
)
from skyrisk.plans.dashboard.trend import (
    MAX_CHART_POINTS,
    count_by_second,
    point_columns,
)
from skyrisk.schemas import INT, record
from skyrisk.session import cached, new_scratch_path, run_concurrently
from skyrisk.sources.messages import ARRIVAL_ORDER
from skyrisk.sources.outputs import MergeTable
from skyrisk.sources.topics import CACHEABLE_BATCH_BYTES, enriched_topic
from skyrisk.streaming.job import QuerySpec, StreamingJob, to_batches


class LiveSummary(StreamingJob):
    """Maintains totals, top countries, latest alerts, recent flights and the risk trend.

    Each batch is parsed once and merged concurrently into four small tables: per-country counts,
    latest alerts, recent flights, and per-second counts for the trend chart's visible range.
    """

    def __init__(self, enriched: DataFrame, folder: str) -> None:
        super().__init__(enriched.sparkSession, folder)
        self._records = records_df = decode_dashboard_records(enriched)
        counts_schema = count_by_country(records_df).schema
        self.countries = MergeTable(self.spark, f"{folder}/countries", counts_schema)
        self.alerts = self._list_table("alerts", alert_rows(records_df))
        self.recent = self._list_table("recent", recent_rows(records_df))
        self.seconds = self._list_table("seconds", count_by_second(records_df))

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("summary", to_batches(self._records, self._store))]

    def read(self) -> DataFrame:
        """Return the union of all five sections, with nulls in columns a section does not use."""
        counts_df = self.countries.read()
        sum_cols = {"total": "messages", **{name: name for name in LEVEL_COLUMNS}}
        totals_df = counts_df.agg(
            *[
                zeroifnull(F.sum(source_col)).alias(name)
                for name, source_col in sum_cols.items()
            ]
        )
        callsign = col("callsign").alias("label")
        sections = {
            "totals": totals_df.withColumn("place", lit(1)),
            "countries": top_countries(counts_df).select(
                "place", col("country").alias("label"), col("messages").alias("total")
            ),
            "alerts": self.alerts.read().select("place", callsign),
            "recent": self.recent.read().select("place", callsign),
            "trend": _build_trend(self.seconds.read(), totals_df),
        }
        section_dfs = [
            df.withColumn("section", lit(name)) for name, df in sections.items()
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
        )
        return combined_df.select("section", "place", "label", *sum_cols)

    def _list_table(self, name: str, entries_df: DataFrame) -> MergeTable:
        schema = record(record(place=INT), entries_df.schema)
        return MergeTable(self.spark, f"{self.folder}/{name}", schema)

    def _store(self, records_df: DataFrame, batch_label: str) -> None:
        keep_latest = partial(last_overall, order=ARRIVAL_ORDER)
        merge_tasks = [
            partial(table.merge, updates_df, merge_fn, batch_label)
            for table, updates_df, merge_fn in (
                (self.countries, count_by_country(records_df), _merge_country_counts),
                (self.seconds, count_by_second(records_df), _merge_second_counts),
                (
                    self.alerts,
                    alert_rows(records_df),
                    partial(keep_latest, count=MAX_ALERTS),
                ),
                (
                    self.recent,
                    recent_rows(records_df),
                    partial(keep_latest, count=MAX_RECENT_FLIGHTS),
                ),
            )
        ]
        with cached(records_df):
            run_concurrently(self.spark, *merge_tasks)


def stream_live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available enriched messages and return the dashboard's five sections."""
    enriched_df = enriched_topic(data_dir, CACHEABLE_BATCH_BYTES).stream(spark)
    return LiveSummary(enriched_df, new_scratch_path(spark, "live-summary")).catch_up()


def _merge_country_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("messages", *LEVEL_COLUMNS)]
    return counts.groupBy("country").agg(
        *sums, F.min("first_arrival").alias("first_arrival")
    )


def _merge_second_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in LEVEL_COLUMNS]
    per_second_df = counts.groupBy("second").agg(*sums, F.min("opener").alias("opener"))
    return last_overall(per_second_df, ["second"], MAX_CHART_POINTS)


def _build_trend(per_second_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Build the trend points from the retained per-second counts and the overall totals.

    The cumulative count before a second is the total minus the counts from that second onward.
    """
    total = totals_df.select(struct(*LEVEL_COLUMNS)).scalar()
    desc_window = Window.orderBy(desc("second"))
    prior_counts = {
        f"{name}_before": col("total")[name] - F.sum(name).over(desc_window)
        for name in LEVEL_COLUMNS
    }
    return (
        per_second_df.withColumn("total", total)
        .withColumns(prior_counts)
        .select("place", *point_columns())
    )
