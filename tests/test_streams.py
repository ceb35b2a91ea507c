"""Tests for streaming job behaviour across micro-batches, including side outputs and state size."""

import json
import time
from itertools import starmap

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf, unix_seconds

from skyrisk.functions.geo import BoundingBox
from skyrisk.models.risk_level import train_on_archives
from skyrisk.schemas import ENRICHED_RECORD, FLIGHT_RECORD
from skyrisk.sources import polls as poll_decoding
from skyrisk.sources.topics import FolderTopic
from skyrisk.streaming.aircraft_events import AlertEpisodes, LostContacts, RiskChanges
from skyrisk.streaming.analytics import Analytics
from skyrisk.streaming.arrivals import ArrivalEstimates
from skyrisk.streaming.job import QuerySpec, StreamingJob, await_all, to_batches
from skyrisk.streaming.landing import DedupedFlights
from skyrisk.streaming.latency import EnrichmentLatency
from skyrisk.streaming.live_summary import LiveSummary
from skyrisk.streaming.producers import Ingest, stream_polls
from skyrisk.streaming.scoring import ModelScoring
from skyrisk.streaming.windows import EventTimeCountryStats
from tests import builders
from tests.builders import (
    T0,
    add_file,
    at,
    enriched_record,
    flight_record,
    create_dataframe,
)
from tests.compare import assert_rows


class TopicFeed:
    """Test helper that publishes to a folder-backed topic one batch at a time."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._sent = 0
        self.topic = FolderTopic(add_file(folder, "flight_messages", []))

    def deliver(self, *messages: tuple[float, object]):
        """Like `add`, but return the topic as a stream."""
        return self.add(*messages).stream(self._spark)

    def add(self, *messages: tuple[float, object]):
        """Publish (arrival time in seconds, value) pairs and return the topic."""
        rows = [
            builders.message(offset, value, seconds)
            for offset, (seconds, value) in enumerate(messages, self._sent)
        ]
        self._sent += len(rows)
        add_file(self._folder, "flight_messages", rows)
        return self.topic


@pytest.fixture
def raw(spark, tmp_path):
    return TopicFeed(spark, tmp_path / "raw")


@pytest.fixture
def enriched(spark, tmp_path):
    return TopicFeed(spark, tmp_path / "enriched")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_ingest_publishes_and_counts_complete_records(spark, tmp_path, folder):
    states = [
        builders.vector(),
        builders.vector(icao24=None),
        builders.vector(latitude=45.0),
    ]
    payloads = [
        {"time": T0, "states": states},
        {"time": T0, "states": states[:1]},
        None,
    ]
    polls_path = add_file(
        tmp_path, "state_payloads", starmap(builders.poll, enumerate(payloads))
    )
    weather_path = add_file(tmp_path, "weather_observations", [builders.observation(1)])
    topics = FolderTopic(f"{tmp_path}/raw"), FolderTopic(f"{tmp_path}/enriched")
    bbox = BoundingBox(40, 41, -101, -100)
    job = Ingest(
        stream_polls(spark, polls_path),
        weather_path,
        *topics,
        folder,
        bbox,
        sample_size=2,
    )

    assert_rows(job.catch_up(), [(0, 1, 1), (1, 1, 0), (2, 0, 0)])
    assert_rows(job.totals(), [(3, 2, 1)])
    for topic, schema in zip(topics, (FLIGHT_RECORD, ENRICHED_RECORD)):
        message = topic.read(spark).first()
        assert (message.msg_key, list(json.loads(message.msg_value))) == (
            b"a00001",
            schema.names,
        )


def test_ingest_parses_each_payload_once(spark, tmp_path, folder, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = poll_decoding.parse_polls

    @udf("string")
    def count_payload(payload):
        parse_count.add(1)
        return payload

    def parse_and_count(df):
        return original_parse(df.withColumn("payload", count_payload("payload")))

    monkeypatch.setattr(poll_decoding, "parse_polls", parse_and_count)
    polls = [
        builders.poll(n, {"time": T0, "states": [builders.vector()] * 10})
        for n in range(3)
    ]
    poll_stream = stream_polls(spark, add_file(tmp_path, "state_payloads", polls))
    weather_path = add_file(tmp_path, "weather_observations", [builders.observation(1)])
    topics = FolderTopic(f"{tmp_path}/raw"), FolderTopic(f"{tmp_path}/enriched")
    assert_rows(
        Ingest(poll_stream, weather_path, *topics, folder).catch_up(),
        [(n, 10, 10) for n in range(3)],
    )
    assert parse_count.value == len(polls)


def test_wall_clock_windows_use_processing_time(spark, raw, enriched, folder):
    topics = (raw.add((0, flight_record())), enriched.add((0, {})))
    start_time = time.time()
    job = Analytics(spark, *topics, folder, wall_clock=True)
    job.catch_up()
    for stats_job in (job.country_stats, job.risk_stats):
        (window_end,) = stats_job.read().select(unix_seconds("window_end")).first()
        assert start_time <= window_end <= time.time() + 30
    assert (job.country_stats.console_rows, job.risk_stats.console_rows) == (10, 20)


def test_latest_starting_offsets_skip_backlog_only_on_first_run(
    spark, raw, enriched, folder
):
    def run_job():
        job = Analytics(
            spark, raw.topic, enriched.topic, folder, "latest", console=True
        )
        return job.catch_up()

    enriched.deliver((0, enriched_record(level="LOW")))
    assert run_job().isEmpty()
    enriched.deliver((1, enriched_record(level="HIGH")))
    raw.deliver((29.999, flight_record()), (30, flight_record()), (31, flight_record()))
    assert_rows(
        run_job(),
        [
            ("country_stats", "Testland", 2, 3),
            ("risk_stats", "HIGH", 1, 1),
            ("alerts", "Clear", 1, 1),
        ],
    )


def test_running_job_writes_countries_by_descending_flight_count(
    spark, raw, enriched, folder
):
    job = Analytics(spark, raw.topic, enriched.topic, folder)
    assert [spec.interval for spec in job.flows()] == [
        "0 seconds",
        "10 seconds",
        "5 seconds",
    ]
    queries = job.start("100 milliseconds")
    try:
        raw.deliver(
            *[(0, flight_record(origin_country=country)) for country in "ABBCCC"]
        )
        queries[0].processAllAvailable()
        assert [
            row.origin_country for row in job.country_stats.read().collect()
        ] == list("CBA")
    finally:
        for query in queries:
            query.stop()


def test_query_failure_stops_other_queries(spark, raw, folder):
    stream = raw.deliver((0, {}))

    class PartiallyFailingJob(StreamingJob):
        def flows(self):
            return [
                QuerySpec("sound", to_batches(stream, lambda batch_df, label: None)),
                QuerySpec(
                    "broken",
                    to_batches(
                        stream, lambda batch_df, label: batch_df["no such column"]
                    ),
                ),
            ]

        def read(self):
            return spark.range(0)

    queries = PartiallyFailingJob(spark, folder).start()
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_quarantines_invalid_event_times_and_evicts_closed_windows(spark, raw, folder):
    first_batch = [
        (0, flight_record(7200)),
        (1, {}),
        (2, b""),
        (600, flight_record(600)),
    ]
    EventTimeCountryStats(spark, raw.add(*first_batch), folder).catch_up()
    second_batch = [
        (600, flight_record(0)),
        (600.001, flight_record(0)),
        (5000, flight_record(5000)),
    ]
    job = EventTimeCountryStats(spark, raw.add(*second_batch), folder)

    assert_rows(
        job.catch_up().select("window_start"), [(at(0),), (at(600),), (at(4980),)]
    )
    assert_rows(
        job.set_aside().select("msg_offset", "reason"),
        [(0, "early"), (1, "undated"), (2, "unreadable"), (5, "late")],
    )
    assert (
        spark.read.format("statestore").load(f"{folder}/checkpoints/windows").count()
        == 1
    )


def test_drops_duplicate_arriving_days_later(spark, raw, folder):
    null_callsign_record = flight_record(callsign=None)
    DedupedFlights(
        spark, raw.add((0, null_callsign_record), (1, b"")), folder
    ).catch_up()
    job = DedupedFlights(
        spark,
        raw.add((500_000, null_callsign_record), (500_001, flight_record())),
        folder,
    )
    assert_rows(
        job.catch_up().select("msg_offset", "callsign"), [(0, None), (3, "TST1")]
    )
    assert_rows(job.set_aside.read().select("msg_offset", "msg_value"), [(1, b"")])


def test_late_alert_merges_episodes_across_midnight(enriched, folder):
    def process_alerts(*event_times: int):
        stream = enriched.deliver(
            *[(900_000, enriched_record(seconds, "HIGH")) for seconds in event_times]
        )
        episodes_df = AlertEpisodes(stream, folder).catch_up()
        return episodes_df.select(
            episodes_df.start_time - T0, episodes_df.end_time - T0, "alerts"
        )

    assert_rows(
        process_alerts(-400, 200, 501), [(-400, -400, 1), (200, 200, 1), (501, 501, 1)]
    )
    assert_rows(process_alerts(-100, -100), [(-400, 200, 4), (501, 501, 1)])


def test_risk_changes_ignore_late_and_duplicate_messages(spark, enriched, folder):
    RiskChanges(spark, enriched.add((0, enriched_record(60, "LOW"))), folder).catch_up()
    updates = [(0, "HIGH"), (60, "HIGH"), (180, "MEDIUM"), (120, "HIGH")]
    topic = enriched.add(*[(200, enriched_record(*update)) for update in updates])
    changes_df = RiskChanges(spark, topic, folder).catch_up()
    assert_rows(changes_df, [("a00001", T0 + 180, "TST1", "LOW", "MEDIUM", 120, True)])


def test_lost_contact_is_emitted_once_any_message_advances_time_past_timeout(
    spark, raw, folder
):
    topic = raw.add((0, flight_record()), (300, {}))
    assert LostContacts(spark, topic, folder).catch_up().isEmpty()
    for message in [(300.001, None), (400, flight_record())]:
        lost_contacts_df = LostContacts(spark, raw.add(message), folder).catch_up()
        assert_rows(
            lost_contacts_df.select("icao24", "last_heard"), [("a00001", at(0))]
        )


def test_latency_join_waits_for_lagging_raw_topic_then_evicts_state(
    spark, raw, enriched, folder
):
    def run_job(raw_messages, enriched_messages):
        topics = raw.add(*raw_messages), enriched.add(*enriched_messages)
        job = EnrichmentLatency(spark, *topics, folder)
        latency_df = job.catch_up().select("raw_matches", "latency_ms")
        return latency_df, job.waiting.read().dropna().count()

    latency_df, _ = run_job([], [(600, enriched_record())])
    assert_rows(latency_df, [(0, None)])
    latency_df, buffered_count = run_job(
        [(seconds, flight_record()) for seconds in (-0.001, 0, 600)], []
    )
    assert_rows(latency_df, [(2, 600_000)])
    assert buffered_count == 3
    latency_df, buffered_count = run_job([(1201, {})], [(1201, {})])
    assert_rows(latency_df, [(2, 600_000)])
    assert buffered_count == 0


def test_live_summary_stores_full_list_entries(enriched, folder):
    job = LiveSummary(
        enriched.deliver((0, enriched_record(level="HIGH")), (1, {})), folder
    )
    job.catch_up()
    metadata_cols = ("msg_time", "msg_partition", "msg_offset")
    assert_rows(
        job.alerts.read().drop(*metadata_cols),
        [(1, "TST1", "Testland", 10.0, 3.0, "Clear", 10.0)],
    )
    assert_rows(
        job.recent.read().drop(*metadata_cols),
        [
            (1, "TST1", 9000.0, 200.0, "HIGH", 10.0),
            (2, "N/A", 0.0, 0.0, "UNKNOWN", 0.0),
        ],
    )


def test_model_trains_on_mixed_archive_and_scoring_resumes_without_duplicates(
    spark, enriched, tmp_path, folder
):
    high_risk = enriched_record(level="HIGH", measures={"wind_speed": 30.0})
    low_risk = enriched_record()
    mixed_entries = [
        high_risk,
        5,
        low_risk,
        None,
        high_risk,
        json.dumps(high_risk),
        low_risk,
        [low_risk],
    ]
    archives_df = create_dataframe(
        spark, "archive_files", [builders.archive(1, mixed_entries)]
    )
    model = train_on_archives(archives_df, str(tmp_path / "model"))

    ModelScoring(enriched.deliver((0, high_risk), (1, {})), model, folder).catch_up()
    scored_df = ModelScoring(
        enriched.deliver((2, low_risk), (3, high_risk)), model, folder
    ).catch_up()
    assert_rows(
        scored_df.select("msg_offset", "predicted_risk"),
        [(0, "HIGH"), (2, "LOW"), (3, "HIGH")],
    )


def test_out_of_order_message_updates_only_first_late_time(spark, raw, folder):
    airports_df = create_dataframe(
        spark, "airports", [builders.airport(2, latitude=41.5)]
    )

    def estimate_arrivals(plans: list[dict], *positions: tuple[int, float]):
        records = [
            flight_record(seconds, velocity=speed) for seconds, speed in positions
        ]
        stream = raw.deliver(*[(9000, record) for record in records])
        plans_df = create_dataframe(spark, "flight_plans", plans)
        estimates_df = ArrivalEstimates(
            stream, plans_df, airports_df, folder
        ).catch_up()
        return estimates_df.select(
            estimates_df.position_time - T0,
            "delay_seconds",
            estimates_df.first_late_time - T0,
        )

    # One degree of latitude takes 1112 seconds at 100 m/s, and the flight plan allows 3600.
    plans = [builders.plan(1)]
    assert_rows(
        estimate_arrivals(plans, (3387, 100.0), (3400, 0.0), (36_001, 100.0)),
        [(3387, 899, None)],
    )
    assert_rows(estimate_arrivals(plans, (3500, 200.0)), [(3500, 456, None)])
    assert_rows(estimate_arrivals(plans, (3388, 100.0)), [(3500, 456, 3388)])
    assert_rows(estimate_arrivals([*plans, builders.plan(2)]), [])
