"""Tests that order-dependent jobs give the same result for any topic file layout or batch size."""

from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from skyrisk.definitions import load_sql_definition
from skyrisk.sources.messages import MESSAGE_ID
from skyrisk.sources.outputs import MergeTable, OrderedLog
from skyrisk.sources.topics import FolderTopic, enriched_topic, raw_topic
from skyrisk.streaming.aircraft_events import LostContacts, RiskChanges
from skyrisk.streaming.job import to_batches
from skyrisk.streaming.landing import DedupedFlights
from skyrisk.streaming.latency import EnrichmentLatency
from skyrisk.streaming.replay import Replay
from skyrisk.streaming.windows import EventTimeCountryStats
from tests.awkward import generate_edge_case_tables
from tests.background import run_selected
from tests.builders import T0, add_file, flight_record, in_arrival_order, message
from tests.compare import assert_rows, collect_sorted_rows, run_sql

# Byte limit small enough that every micro-batch reads a single file.
ONE_FILE = 1
JOBS = {
    "stream_dedupe_messages": (DedupedFlights, raw_topic),
    "stream_enrichment_latency": (EnrichmentLatency, raw_topic, enriched_topic),
    "stream_event_time_country_stats": (EventTimeCountryStats, raw_topic),
    "stream_lost_contacts": (LostContacts, raw_topic),
    "stream_risk_changes": (RiskChanges, enriched_topic),
}


@pytest.fixture(scope="module")
def filed_by_partition(tmp_path_factory):
    """Write the edge-case topics as one file per partition, each spanning the full time range."""
    data_dir = tmp_path_factory.mktemp("by-partition")
    tables = generate_edge_case_tables()
    for name in ("flight_messages", "enriched_messages"):
        for partition in range(4):
            add_file(
                data_dir,
                name,
                [row for row in tables[name] if row["msg_partition"] == partition],
            )
    return data_dir


@pytest.fixture(scope="module")
def results(request, spark, filed_by_partition):
    def run_job(name: str):
        job_cls, *topic_factories = JOBS[name]
        rate_limited_topics = [
            factory(str(filed_by_partition), ONE_FILE) for factory in topic_factories
        ]
        return job_cls(
            spark, *rate_limited_topics, str(filed_by_partition / name)
        ).catch_up()

    yield from run_selected(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_single_file_micro_batches_match_batch_result(
    results, filed_by_partition, awkward_data, name
):
    expected = run_sql(load_sql_definition(name), awkward_data)
    assert_rows(
        results[name].result().select(*expected.column_names),
        collect_sorted_rows(expected),
    )
    assert list((filed_by_partition / name).glob("checkpoints/*/commits/2"))


def test_batches_are_bounded_ordered_and_complete(spark, filed_by_partition, tmp_path):
    replay = Replay(
        spark, raw_topic(str(filed_by_partition), ONE_FILE), str(tmp_path / "replay")
    )
    replay.catch_up()
    batches = []
    writer = to_batches(
        replay.as_topic().stream(spark),
        lambda batch_df, _: batches.append(batch_df.toArrow()),
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "reader")
    )
    query.awaitTermination()

    received = [row for batch in batches for row in in_arrival_order(batch.to_pylist())]
    sent = in_arrival_order(generate_edge_case_tables()["flight_messages"])
    get_id = itemgetter(*MESSAGE_ID)
    assert list(map(get_id, received)) == list(map(get_id, sent))
    assert max(map(len, batches)) < len(sent) / 3


def test_live_replay_waits_for_slowest_partition_unless_idle(spark, tmp_path):
    def publish(partition: int, *seconds: int) -> str:
        return add_file(
            tmp_path, "flight_messages", [message(n, {}, n, partition) for n in seconds]
        )

    def get_delivered_offsets() -> list[int]:
        return sorted(row.msg_offset for row in replay.read().collect())

    publish(0, 0, 10, 20)
    replay = Replay(
        spark, FolderTopic(publish(1, 5)), str(tmp_path / "job"), timedelta(seconds=100)
    )
    (query,) = replay.start()
    try:
        query.processAllAvailable()
        assert get_delivered_offsets() == [0, 5]
        publish(1, 7, 15)
        query.processAllAvailable()
        assert get_delivered_offsets() == [0, 5, 7, 10, 15]
        publish(0, 150, 200)
        query.processAllAvailable()
        assert get_delivered_offsets() == [0, 5, 7, 10, 15, 20]
    finally:
        query.stop()
    replay.catch_up()
    assert (
        get_delivered_offsets()[-3:] == [20, 150, 200]
        and replay.waiting.read().isEmpty()
    )


def test_message_behind_replay_watermark_is_quarantined(spark, tmp_path):
    for partition, times in enumerate([(0, 5000), (10, 5001)]):
        rows = [
            message(seconds, flight_record(seconds), seconds, partition)
            for seconds in times
        ]
        topic = FolderTopic(add_file(tmp_path, "flight_messages", rows))
        job = EventTimeCountryStats(spark, topic, str(tmp_path / "job"))
        total_flights = sum(row.flight_count for row in job.catch_up().collect())
    assert total_flights == 3
    assert_rows(job.set_aside().select("msg_offset", "reason"), [(10, "out_of_order")])


def micros(seconds: int) -> int:
    return (T0 + seconds) * 1_000_000


def offsets(df) -> list[int]:
    return sorted(row.msg_offset for row in df.select("msg_offset").collect())


@pytest.fixture
def replay_of_six(spark, tmp_path):
    """Return a replay of six messages in two partitions, with offsets equal to seconds after T0."""
    rows = [message(10 * n, {}, 10 * n, n % 2) for n in range(6)]
    topic = FolderTopic(add_file(tmp_path, "flight_messages", rows))
    return Replay(spark, topic, str(tmp_path / "job"))


def test_full_buffer_flush_avoids_redundant_scans(replay_of_six, monkeypatch):
    assert offsets(replay_of_six.catch_up(micros(25))) == [0, 10, 20]
    scanned_files = []
    original_replace = MergeTable.replace

    def record_scans_and_replace(table, rows, label):
        scanned_files.extend(rows.inputFiles())
        original_replace(table, rows, label)

    monkeypatch.setattr(MergeTable, "replace", record_scans_and_replace)
    monkeypatch.setattr(
        OrderedLog, "last_file", lambda _: pytest.fail("the log was read back")
    )
    assert offsets(replay_of_six.catch_up()) == [0, 10, 20, 30, 40, 50]
    assert replay_of_six.waiting.read().isEmpty() and not scanned_files


def test_recovery_from_crashed_run_with_earlier_cutoff_loses_no_data(
    replay_of_six, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(MergeTable, "replace", simulate_crash)
        replay_of_six.catch_up(micros(25))
    assert offsets(replay_of_six.catch_up()) == [0, 10, 20]
    assert offsets(replay_of_six.waiting.read()) == [30, 40, 50]
    assert offsets(replay_of_six.catch_up()) == [0, 10, 20, 30, 40, 50]


def test_replay_handles_empty_batches_duplicates_and_null_timestamps(spark, tmp_path):
    null_time_message = message(2, None) | {"msg_time": None}
    for rows in (
        [],
        [message(1, {}, 10)] * 2,
        [null_time_message],
        [],
        [message(3, None, 20)],
    ):
        topic = FolderTopic(add_file(tmp_path, "flight_messages", rows))
        replay = Replay(spark, topic, str(tmp_path / "job"))
        delivered = replay.catch_up()
    assert offsets(delivered) == [1, 1, 3]
    assert offsets(replay.set_aside.read()) == [2]
