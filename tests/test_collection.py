"""Round-trip tests for the output of collection and publishing jobs."""

import json
import math
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from skyrisk.operators.features import FEATURE_SOURCES, build_feature_table
from skyrisk.plans.airports.conditions import check_airports
from skyrisk.plans.collection import runs
from skyrisk.plans.collection.decoding import export_features
from skyrisk.plans.collection.publishing import (
    publish_archives,
    publish_flight_messages,
    publish_states,
)
from skyrisk.plans.collection.runs import collect_dataset, collect_snapshots
from skyrisk.plans.collection.summaries import preview_features, risk_mix
from skyrisk.schemas import ENRICHED_RECORD, FLIGHT_RECORD, LONG, STATE_VECTOR
from skyrisk.sources.archives import (
    read_all_archives,
    read_json_archive,
    read_latest_archive,
)
from skyrisk.sources.feature_csv import read_feature_csv, write_feature_csv
from skyrisk.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    open_topic,
    to_kafka_rows,
)
from tests import builders
from tests.builders import (
    T0,
    enriched_record,
    create_dataframe,
    messages,
    poll,
    state,
    vector,
)
from tests.compare import assert_rows, collect_sorted_rows, run_sql


@pytest.fixture
def polls(spark):
    states = [vector(callsign=f"TST{n}", latitude=40.5 + n // 3) for n in range(9)]
    return create_dataframe(
        spark,
        "state_payloads",
        [poll(1, {"time": T0, "states": states}), poll(2, None)],
    )


@pytest.fixture
def dataset(spark, polls, tmp_path):
    weather = [
        builders.observation(1),
        builders.observation(2, latitude=41.5, weather_code=45),
    ]
    observations_df = create_dataframe(spark, "weather_observations", weather)
    return collect_dataset(
        polls, observations_df, str(tmp_path), sample_size=4, run_epoch=500
    )


def test_published_messages_match_source_records(spark, data_dir):
    decoded_rows = []
    for row in publish_flight_messages(spark, data_dir).toArrow().to_pylist():
        record = json.loads(row["msg_value"])
        assert (
            list(record) == FLIGHT_RECORD.names and row["msg_key"] == record["icao24"]
        )
        record["fetch_time"] = datetime.fromisoformat(record["fetch_time"])
        decoded_rows.append((row["snapshot_id"], row["pos"], *record.values()))

    source_sql = f"""
        SELECT
            snapshot_id, pos, {", ".join(STATE_VECTOR.names)}, snapshot_time,
            make_timestamp(epoch_us(fetch_time))
        FROM flight_states WHERE icao24 IS NOT NULL
    """
    assert_rows(run_sql(source_sql, data_dir), decoded_rows)


def test_publishing_reports_null_keys_and_assigns_unique_offsets(spark, tmp_path):
    states_df = create_dataframe(
        spark, "flight_states", [state(), state(), state(pos=1, icao24=None)]
    )
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        assert publish_states(states_df, topic) == {"published": 2, "refused": 1}
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 4
    )


def test_collect_dataset_timestamps_output_names_and_reports_risk_mix(dataset):
    archive_path = Path(dataset.archive_path)
    features_path = Path(dataset.features_path)
    assert (archive_path.name, features_path.name) == (
        "enriched_flights_500.json",
        "features_500.csv",
    )
    mix = dataset.risk_mix
    assert (mix["total"], mix["high_risk"], mix["high_pct"], mix["low_pct"]) == (
        3,
        1,
        33.3,
        66.7,
    )

    features_pdf = pd.concat(map(pd.read_csv, features_path.glob("*.csv")))
    assert list(features_pdf) == list(FEATURE_SOURCES)
    assert sorted(features_pdf.callsign) == ["TST0", "TST2", "TST4"]
    lines = [
        line
        for part in archive_path.glob("*.json")
        for line in part.read_text().splitlines()
    ]
    assert set(json.loads(lines[0])) >= set(ENRICHED_RECORD.names)


def test_features_are_built_only_from_cached_records(
    spark, polls, tmp_path, monkeypatch
):
    sources = []

    def capture_sources_and_write(features_df, path):
        leaves = features_df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sources.extend(leaves.apply(n).nodeName() for n in range(leaves.size()))
        write_feature_csv(features_df, path)

    monkeypatch.setattr(runs, "write_feature_csv", capture_sources_and_write)
    observations_df = create_dataframe(
        spark, "weather_observations", [builders.observation(1)]
    )
    collect_dataset(polls, observations_df, str(tmp_path))
    assert sources == ["InMemoryRelation"]


@pytest.mark.parametrize(
    ("copies", "cells", "total"), [(2, 2, 6), (2, 0, 0), (0, 2, 0)]
)
def test_features_and_risk_mix_match_archive(spark, tmp_path, copies, cells, total):
    def read_sorted_lines(folder: str) -> list[bytes]:
        parts = Path(folder).glob("*.csv")
        return sorted(
            line for part in parts for line in part.read_bytes().splitlines()[1:]
        )

    # The malformed names and invalid measurements are synthetic test data.
    states = [
        vector(callsign='a,"b"\nc', origin_country=""),
        vector(callsign=None, origin_country=None, velocity=None),
        vector(origin_country=" Tüst\x00\ud800 ", latitude=41.5, vertical_rate=-0.0),
    ]
    weather = [
        builders.observation(
            1, temperature=math.nan, wind_speed=math.inf, pressure=-0.0
        ),
        builders.observation(2, latitude=41.5, **dict.fromkeys(builders.CALM_WEATHER)),
    ]
    polls = create_dataframe(
        spark, "state_payloads", [poll(1, {"time": T0, "states": states})] * copies
    )
    observations_df = create_dataframe(spark, "weather_observations", weather[:cells])
    dataset = collect_dataset(polls, observations_df, str(tmp_path))

    expected_df = build_feature_table(
        read_json_archive(spark, dataset.archive_path, ENRICHED_RECORD)
    )
    write_feature_csv(expected_df, expected_path := str(tmp_path / "expected"))
    assert read_sorted_lines(dataset.features_path) == read_sorted_lines(expected_path)
    assert dataset.risk_mix == expected_df.agg(*risk_mix("delay_risk")).first().asDict()
    assert dataset.risk_mix["total"] == total


def test_existing_archive_is_not_overwritten(polls, tmp_path):
    collect_snapshots(polls, str(tmp_path), run_epoch=1)
    with pytest.raises(FileExistsError, match="already exists"):
        collect_snapshots(polls, str(tmp_path), run_epoch=1)


def test_both_archive_layouts_are_read_in_record_order(spark, dataset, tmp_path):
    single_file = builders.archive(
        400, [enriched_record(callsign=name) for name in "BA"]
    )
    (tmp_path / single_file["file_name"]).write_text(single_file["file_text"])
    archives_df = read_all_archives(spark, str(tmp_path))
    preview = preview_features(archives_df).orderBy("file_name", "pos").collect()
    assert [row.callsign for row in preview] == ["B", "A", "TST0", "TST2", "TST4"]
    assert preview[-1].file_name == Path(dataset.archive_path).name


def test_latest_archive_is_republished_with_unchanged_values(spark, tmp_path):
    nonconforming_record = enriched_record(velocity="n/a", note={"kept": [1.0, None]})
    latest_archive = builders.archive(
        300, [nonconforming_record, enriched_record(icao24=None)]
    )
    older_archive = builders.archive(200, [enriched_record()])
    temp_archive = older_archive | {"file_name": "enriched_flights_900.json.tmp"}
    assert read_latest_archive(spark, str(tmp_path)).isEmpty()
    for archive in (older_archive, latest_archive, temp_archive):
        (tmp_path / archive["file_name"]).write_text(archive["file_text"])

    topic = FolderTopic(str(tmp_path / "topic"))
    counts = publish_archives(read_latest_archive(spark, str(tmp_path)), topic)
    assert counts == {"published": 1, "refused": 1}
    assert [json.loads(row.msg_value) for row in topic.read(spark).collect()] == [
        nonconforming_record
    ]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = ['a,"b"', " x ", " ", "#hash", "back\\slash\\", "two\r\nlines\n"]
    texts += ["霧", "null", "callsign"]
    messages_df = create_dataframe(
        spark,
        "enriched_messages",
        messages({}, *[{"callsign": text} for text in texts]),
    )
    export_features(messages_df, str(tmp_path / "csv"))
    features_df = read_feature_csv(spark, str(tmp_path / "csv"))
    assert_rows(features_df.select("callsign"), [(text,) for text in [None, *texts]])


def test_airport_report_lists_risk_factors_and_failed_lookups(spark, tmp_path):
    fog = {"current": {"temperature_2m": 4.5, "wind_speed_10m": 5, "weather_code": 45}}
    fog["current"] |= {
        "pressure_msl": 1009.5,
        "relative_humidity_2m": 99,
        "cloud_cover": 80,
    }
    fog["current"] |= {
        "wind_direction_10m": 270,
        "precipitation": 0.2,
        "rain": 0.2,
        "snowfall": 0,
    }
    responses = [
        poll(0, fog, seconds, status)
        | {"request_id": seconds, "latitude": lat, "longitude": 1}
        for seconds, lat, status in [(1, 1, 200), (2, 2, 200), (3, 2, 429)]
    ]
    airports_df = create_dataframe(
        spark, "airports", [builders.airport(n, n, 1) for n in (1, 2, 3)]
    )
    check_airports(
        airports_df,
        create_dataframe(spark, "weather_payloads", responses),
        str(tmp_path / "report"),
    )
    assert [
        line
        for (line,) in collect_sorted_rows(spark.read.text(str(tmp_path / "report")))
    ] == [
        "Field 1 (1.00, 1.00): Fog - Foggy | 4.5°C | pressure 1009.5hPa | humidity 99%"
        " | wind 5.0m/s (11mph) | from 270° | cloud cover 80% | precipitation 0.2mm | rain 0.2mm"
        " | HIGH risk, 70% chance of delay | Low visibility: Fog",
        "Field 2 (2.00, 1.00): lookup failed: rate_limited",
        "Field 3 (3.00, 1.00): lookup failed: not_asked",
    ]


def test_open_topic_parses_addresses():
    assert open_topic("/topics/raw") == FolderTopic("/topics/raw")
    assert open_topic("kafka://one:9092,two:9092/raw") == KafkaTopic(
        "one:9092,two:9092", "raw"
    )
    assert open_topic("kafka://one:9092/raw?batch=500") == KafkaTopic(
        "one:9092", "raw", 500
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_kafka_options_include_topic_starting_offsets_rate_limit_and_client_settings(
    spark,
):
    topic = KafkaTopic("one:9092", "raw", 500, {"security.protocol": "SSL"})
    client_options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "raw",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    stream_options = client_options | read_options | {"startingOffsets": "latest"}
    assert topic.stream_options(spark, "latest") == stream_options | {
        "maxOffsetsPerTrigger": "500"
    }
    assert topic.uncapped().stream_options(spark, "latest") == stream_options
    assert topic.sink_options() == client_options | {"topic": "raw"}


def test_kafka_row_conversion_round_trip(spark):
    sent_df = create_dataframe(spark, "flight_messages", messages({})).withColumn(
        "pos", lit(7).cast("long")
    )
    broker_columns = {
        "offset": lit(0),
        "partition": lit(0),
        "timestamp": timestamp_seconds(lit(T0)),
    }
    received_df = from_kafka_rows(
        to_kafka_rows(sent_df).withColumns(broker_columns), pos=LONG
    )
    assert_rows(received_df, collect_sorted_rows(sent_df))
