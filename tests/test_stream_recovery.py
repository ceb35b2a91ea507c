"""Tests that streaming results match an uninterrupted run despite batching, restarts and crashes."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from skyrisk.definitions import load_sql_definition
from skyrisk.sources.folders import Folder
from skyrisk.sources.tables import read_table, read_tables, table_path
from skyrisk.sources.topics import FolderTopic, enriched_topic, raw_topic
from skyrisk.streaming.aircraft_events import AlertEpisodes, LostContacts, RiskChanges
from skyrisk.streaming.analytics import (
    Analytics,
    CountryStats,
    HighRiskAlerts,
    RiskStats,
)
from skyrisk.streaming.arrivals import ArrivalEstimates
from skyrisk.streaming.job import StreamingJob
from skyrisk.streaming.landing import DedupedFlights, LatestStates
from skyrisk.streaming.latency import EnrichmentLatency
from skyrisk.streaming.live_summary import LiveSummary
from skyrisk.streaming.producers import (
    IngestRiskStatsPipeline,
    WeatherEnrichment,
    stream_polls,
)
from skyrisk.streaming.windows import EventTimeCountryStats, SlidingRiskShare
from tests.awkward import generate_edge_case_tables
from tests.background import run_selected
from tests.builders import add_file, in_arrival_order
from tests.compare import assert_rows, collect_sorted_rows, run_sql

# Boundaries that split each input into five files; the two topics advance at different rates.
SPLIT_FRACTIONS = {
    "flight_messages": (0, 0.2, 0.7, 0.8, 0.85, 1),
    "enriched_messages": (0, 0.45, 0.6, 0.7, 0.95, 1),
    "state_payloads": (0, 0.5, 0.7, 0.8, 0.9, 1),
}
FILES_BEFORE_EACH_RUN = ([0], [1], [2, 3, 4])
ORDERED_JOBS_ON_RAW = {
    "stream_dedupe_messages": DedupedFlights,
    "stream_event_time_country_stats": EventTimeCountryStats,
    "stream_lost_contacts": LostContacts,
}
JOBS_ON_ENRICHED = {
    "stream_alert_episodes": AlertEpisodes,
    "stream_high_risk_alerts": HighRiskAlerts,
    "stream_live_summary": LiveSummary,
    "stream_risk_stats": RiskStats,
    "stream_sliding_risk_share": SlidingRiskShare,
}
OTHER_JOBS = (
    "aircraft_latest_state_upsert",
    "stream_analytics_restart",
    "stream_arrival_estimates",
    "stream_country_stats",
    "stream_enrichment_latency",
    "stream_polls_to_risk_stats",
    "stream_risk_changes",
    "stream_weather_enrichment",
)
CRASH_MESSAGE = "made-up crash"
# Byte limit that restricts each micro-batch to a single file.
ONE_FILE = 1


def open_job(spark, name: str, data: str, folder: str) -> StreamingJob:
    raw = raw_topic(data, ONE_FILE)
    enriched = enriched_topic(data, ONE_FILE)
    weather_path = table_path(data, "weather_observations")
    if name in ORDERED_JOBS_ON_RAW:
        return ORDERED_JOBS_ON_RAW[name](spark, raw, folder)
    if name in JOBS_ON_ENRICHED:
        return JOBS_ON_ENRICHED[name](enriched.stream(spark), folder)
    if name == "aircraft_latest_state_upsert":
        return LatestStates(
            read_table(spark, data, "flight_states"), raw.stream(spark), folder
        )
    if name == "stream_analytics_restart":
        return Analytics(spark, raw, enriched, folder)
    if name == "stream_arrival_estimates":
        plans_df, airports_df = read_tables(spark, data, "flight_plans", "airports")
        return ArrivalEstimates(raw.stream(spark), plans_df, airports_df, folder)
    if name == "stream_country_stats":
        return CountryStats(raw.stream(spark), folder)
    if name == "stream_enrichment_latency":
        return EnrichmentLatency(spark, raw, enriched, folder)
    if name == "stream_risk_changes":
        return RiskChanges(spark, enriched, folder)
    if name == "stream_weather_enrichment":
        return WeatherEnrichment(
            raw.stream(spark), weather_path, FolderTopic(f"{folder}/out"), folder
        )
    poll_stream = stream_polls(spark, table_path(data, "state_payloads"))
    return IngestRiskStatsPipeline(poll_stream, weather_path, folder)


def catch_up_with_restarts(job_factory: Callable[[], StreamingJob]) -> DataFrame:
    for _ in range(10):
        try:
            return job_factory().catch_up()
        except (StreamingQueryException, RuntimeError) as exc:
            if CRASH_MESSAGE not in str(exc):
                raise
    raise AssertionError("the job makes no progress between crashes")


@pytest.fixture(scope="module")
def doomed_folders():
    """Yield a set of job folders; adding one injects a crash after each output's next commit."""
    target_folders, crashed_paths = set(), set()
    original_rename = Folder.rename

    def rename_and_crash(folder, old, new):
        original_rename(folder, old, new)
        if folder.path not in crashed_paths and target_folders & set(
            map(str, Path(folder.path).parents)
        ):
            crashed_paths.add(folder.path)
            raise RuntimeError(CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_and_crash)
        yield target_folders


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory, doomed_folders):
    tables = generate_edge_case_tables()
    for topic in ("flight_messages", "enriched_messages"):
        tables[topic] = in_arrival_order(tables[topic])
    static_tables = {
        name: rows for name, rows in tables.items() if name not in SPLIT_FRACTIONS
    }
    root = tmp_path_factory.mktemp("recovery")

    def write_input_split(data: Path, file_index: int) -> None:
        for table, fractions in SPLIT_FRACTIONS.items():
            start, stop = (
                int(fraction * len(tables[table]))
                for fraction in fractions[file_index : file_index + 2]
            )
            add_file(data, table, reversed(tables[table][start:stop]))

    def run_incrementally(name: str) -> DataFrame:
        data = str(root / name)
        folder = str(root / name / "job")
        for table, rows in static_tables.items():
            add_file(root / name, table, rows)
        for file_indices in FILES_BEFORE_EACH_RUN:
            for file_index in file_indices:
                write_input_split(root / name, file_index)
            result_df = catch_up_with_restarts(
                partial(open_job, spark, name, data, folder)
            )
            doomed_folders.add(folder)
        return result_df

    yield from run_selected(request, run_incrementally)


@pytest.mark.parametrize("name", [*OTHER_JOBS, *ORDERED_JOBS_ON_RAW, *JOBS_ON_ENRICHED])
def test_output_matches_sql_definition_after_restarts_and_crashes(
    results, awkward_data, name
):
    expected = run_sql(load_sql_definition(name), awkward_data)
    assert_rows(
        results[name].result().select(*expected.column_names),
        collect_sorted_rows(expected),
    )
