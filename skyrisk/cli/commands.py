"""CLI commands. Each reads its inputs and passes them to a batch or streaming job."""

from datetime import date

from pyspark.sql import SparkSession

from skyrisk.catalog import named_queries
from skyrisk.functions.geo import COVERAGE_BOX, BoundingBox
from skyrisk.models.risk_level import train_on_archives
from skyrisk.operators.sampling import LIVE_SAMPLING
from skyrisk.plans.airports import conditions
from skyrisk.plans.collection import decoding, publishing, runs
from skyrisk.plans.history.country_days import DailyCountryStats
from skyrisk.plans.history.flights import EnrichedHistory, write_position_history
from skyrisk.plans.history.weather_cells import CellHistory
from skyrisk.plans.traffic.sketches import AircraftSketches
from skyrisk.sources.archives import read_all_archives, read_latest_archive
from skyrisk.sources.outputs import open_append_table
from skyrisk.sources.tables import read_table_at
from skyrisk.sources.topics import EARLIEST, Topic
from skyrisk.streaming.aircraft_events import AlertEpisodes, LostContacts, RiskChanges
from skyrisk.streaming.analytics import Analytics
from skyrisk.streaming.arrivals import ArrivalEstimates
from skyrisk.streaming.busiest_cells import BusiestCells
from skyrisk.streaming.job import StreamingJob
from skyrisk.streaming.landing import DedupedFlights, LatestStates
from skyrisk.streaming.latency import EnrichmentLatency
from skyrisk.streaming.live_summary import LiveSummary
from skyrisk.streaming.producers import (
    Ingest,
    IngestRiskStatsPipeline,
    WeatherEnrichment,
    stream_polls,
)
from skyrisk.streaming.scoring import ModelScoring
from skyrisk.streaming.windows import EventTimeCountryStats, SlidingRiskShare


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query, and save its result as Parquet or show its first rows."""
    result_df = named_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def collect_snapshots(
    spark: SparkSession, polls: str, output: str, box: BoundingBox | None = COVERAGE_BOX
) -> None:
    """Save the polled flights as a JSON archive."""
    print(
        runs.collect_snapshots(
            read_table_at(spark, polls, "state_payloads"), output, box
        )
    )


def collect_dataset(
    spark: SparkSession,
    polls: str,
    weather: str,
    output: str,
    box: BoundingBox | None = COVERAGE_BOX,
    sample_size: int = runs.DATASET_SAMPLE_SIZE,
) -> None:
    """Save a weather-scored sample of each poll as a JSON archive and a CSV feature table."""
    payloads_df = read_table_at(spark, polls, "state_payloads")
    observations_df = read_table_at(spark, weather, "weather_observations")
    print(runs.collect_dataset(payloads_df, observations_df, output, box, sample_size))


def check_airports(
    spark: SparkSession, airports: str, answers: str, output: str
) -> None:
    """Save a human-readable report of the current weather and delay risk at every airport."""
    airports_df = read_table_at(spark, airports, "airports")
    conditions.check_airports(
        airports_df, read_table_at(spark, answers, "weather_payloads"), output
    )


def publish(spark: SparkSession, states: str, raw: Topic) -> None:
    """Publish stored flight records to the raw topic."""
    publishing.publish_states(read_table_at(spark, states, "flight_states"), raw)


def republish(spark: SparkSession, archives: str, enriched: Topic) -> None:
    """Publish the latest enriched archive in a directory to the enriched topic."""
    publishing.publish_archives(read_latest_archive(spark, archives), enriched)


def export_features(spark: SparkSession, enriched: Topic, output: str) -> None:
    """Export a CSV feature table from the enriched topic."""
    decoding.export_features(enriched.read(spark), output)


def load_archives(spark: SparkSession, archives: str, folder: str) -> None:
    """Merge new enriched archives from a directory into the history table."""
    history = EnrichedHistory(spark, folder)
    history.load_folder(archives)
    for (file_name,) in history.unreadable_files().toLocalIterator():
        print(f"unreadable: {file_name}")


def compact_positions(
    spark: SparkSession, states: str, folder: str, since: date | None = None
) -> None:
    """Rebuild the position history from all stored records."""
    write_position_history(read_table_at(spark, states, "flight_states"), folder, since)


def load_weather(spark: SparkSession, weather: str, folder: str) -> None:
    """Merge weather observations into the history of validity intervals per grid cell."""
    CellHistory(spark, folder).load(
        read_table_at(spark, weather, "weather_observations")
    )


def load_country_days(spark: SparkSession, states: str, folder: str) -> None:
    """Merge received snapshots into the daily country statistics."""
    DailyCountryStats(spark, folder).load(read_table_at(spark, states, "flight_states"))


def load_sketches(spark: SparkSession, states: str, folder: str) -> None:
    """Merge stored records into the daily distinct-aircraft sketches."""
    AircraftSketches(spark, folder).add(read_table_at(spark, states, "flight_states"))


def train_risk_model(spark: SparkSession, archives: str, model: str) -> None:
    """Train a risk model on a directory of enriched archives."""
    if not train_on_archives(read_all_archives(spark, archives), model):
        raise SystemExit(f"{archives} holds no records with weather and a risk level")


def compact_loads(spark: SparkSession, table: str, output: str) -> None:
    """Write a compacted copy of an append-only table, to swap in while its job is stopped."""
    open_append_table(spark, table).compact_into(output)


def ingest(
    spark: SparkSession,
    polls: str,
    weather: str,
    raw: Topic,
    enriched: Topic,
    folder: str,
    box: BoundingBox | None = COVERAGE_BOX,
    sample_size: int = LIVE_SAMPLING.size,
) -> StreamingJob:
    """Publish every polled flight, and a weather-scored sample of each poll."""
    return Ingest(
        stream_polls(spark, polls), weather, raw, enriched, folder, box, sample_size
    )


def analytics(
    spark: SparkSession,
    raw: Topic,
    enriched: Topic,
    folder: str,
    start: str = EARLIEST,
    console: bool = False,
    wall_clock: bool = False,
) -> StreamingJob:
    """Maintain country statistics, risk statistics and high-risk alerts."""
    return Analytics(spark, raw, enriched, folder, start, console, wall_clock)


def polls_to_risk_stats(
    spark: SparkSession, polls: str, weather: str, folder: str
) -> StreamingJob:
    """Run the producer and the risk statistics job together, connected by a persisted topic."""
    return IngestRiskStatsPipeline(stream_polls(spark, polls), weather, folder)


def enrich(
    spark: SparkSession, raw: Topic, weather: str, enriched: Topic, folder: str
) -> StreamingJob:
    """Score every airborne raw message and publish it to the enriched topic."""
    return WeatherEnrichment(raw.stream(spark), weather, enriched, folder)


def live_summary(spark: SparkSession, enriched: Topic, folder: str) -> StreamingJob:
    """Maintain the dashboard's totals, lists and trend."""
    return LiveSummary(enriched.stream(spark), folder)


def land(spark: SparkSession, raw: Topic, folder: str) -> StreamingJob:
    """Deduplicate the raw topic into a date-partitioned table."""
    return DedupedFlights(spark, raw, folder)


def latest_states(
    spark: SparkSession, states: str, raw: Topic, folder: str
) -> StreamingJob:
    """Maintain the latest state of each aircraft."""
    return LatestStates(
        read_table_at(spark, states, "flight_states"), raw.stream(spark), folder
    )


def event_time_stats(spark: SparkSession, raw: Topic, folder: str) -> StreamingJob:
    """Aggregate country statistics by event time, with bounded state."""
    return EventTimeCountryStats(spark, raw, folder)


def sliding_risk_share(
    spark: SparkSession, enriched: Topic, folder: str
) -> StreamingJob:
    """Compute each region's share of HIGH risk flights over a five-minute sliding window."""
    return SlidingRiskShare(enriched.stream(spark), folder)


def risk_changes(spark: SparkSession, enriched: Topic, folder: str) -> StreamingJob:
    """Record every change in an aircraft's risk level."""
    return RiskChanges(spark, enriched, folder)


def alert_episodes(spark: SparkSession, enriched: Topic, folder: str) -> StreamingJob:
    """Sessionize each aircraft's HIGH risk alerts into episodes."""
    return AlertEpisodes(enriched.stream(spark), folder)


def lost_contacts(spark: SparkSession, raw: Topic, folder: str) -> StreamingJob:
    """Record aircraft that stop reporting while airborne."""
    return LostContacts(spark, raw, folder)


def latency(
    spark: SparkSession, raw: Topic, enriched: Topic, folder: str
) -> StreamingJob:
    """Measure the latency between each raw message and its enriched message."""
    return EnrichmentLatency(spark, raw, enriched, folder)


def arrivals(
    spark: SparkSession, raw: Topic, plans: str, airports: str, folder: str
) -> StreamingJob:
    """Maintain an arrival estimate for every planned flight."""
    plans_df = read_table_at(spark, plans, "flight_plans")
    airports_df = read_table_at(spark, airports, "airports")
    return ArrivalEstimates(raw.stream(spark), plans_df, airports_df, folder)


def busiest_cells(spark: SparkSession, raw: Topic, folder: str) -> StreamingJob:
    """Track the busiest airspace grid cells."""
    return BusiestCells(raw.stream(spark), folder)


def score(
    spark: SparkSession, enriched: Topic, model: str, folder: str
) -> StreamingJob:
    """Score the enriched topic with a saved risk model."""
    return ModelScoring(enriched.stream(spark), model, folder)


BATCH_COMMANDS = (
    query,
    collect_snapshots,
    collect_dataset,
    check_airports,
    publish,
    republish,
    export_features,
    load_archives,
    compact_positions,
    load_weather,
    load_country_days,
    load_sketches,
    train_risk_model,
    compact_loads,
)
STREAM_COMMANDS = (
    ingest,
    analytics,
    polls_to_risk_stats,
    enrich,
    live_summary,
    land,
    latest_states,
    event_time_stats,
    sliding_risk_share,
    risk_changes,
    alert_episodes,
    lost_contacts,
    latency,
    arrivals,
    busiest_cells,
    score,
)
