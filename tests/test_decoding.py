"""Tests for message and poll decoding. The corrupted payloads are synthetic test data."""

import json
from random import Random

import pytest

from skyrisk.functions.geo import BoundingBox
from skyrisk.plans.collection.decoding import write_enriched, write_weather
from skyrisk.sources.messages import decode_enriched, decode_flights, decode_high_risk
from skyrisk.sources.polls import decode_state_vectors
from tests.builders import T0, enriched_record, create_dataframe, messages, poll, vector
from tests.compare import assert_rows


def topic(spark, *values):
    return create_dataframe(spark, "enriched_messages", messages(*values))


def collect_by_offset(df, *columns):
    return [tuple(row) for row in df.orderBy("msg_offset").select(*columns).collect()]


@pytest.mark.parametrize("fields", [(), ("callsign",), ("temperature", "risk_level")])
def test_truncated_json_is_malformed(spark, fields):
    payload = json.dumps(enriched_record(sensors=[1, 2])).encode()
    prefixes_df = topic(
        spark, *[payload[:length] for length in range(len(payload) + 1)]
    )
    assert collect_by_offset(decode_enriched(prefixes_df, *fields), "msg_offset") == [
        (len(payload),)
    ]


def test_payload_must_be_single_complete_utf8_json_object(spark):
    malformed = [None, b" ", b"null", b"7", b'"{}"', b"[{}]", b"{} x", b"{}}", b"{},{}"]
    malformed += [b"{'a': 1}", b"{a: 1}"]
    malformed += [
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": "\t"}',
        b'{"a": "\xff"}',
        b'{"a": 1,}',
    ]
    decoded_df = decode_flights(topic(spark, *malformed, b" {}\n"), keep_malformed=True)
    assert collect_by_offset(decoded_df, "malformed") == [(True,)] * len(malformed) + [
        (False,)
    ]


def test_envelope_injection_and_syntax_errors_in_requested_fields_are_malformed(spark):
    malformed = [
        b'{"icao24":"a"}],"x":[1',
        b'{"icao24":"a"}],"complete":true}',
        b'{},{}],"values":[{"icao24":"a"}',
        b'{"icao24":"a\x01,"callsign":"b"}',
        b'{"icao24":"a\\q,"callsign":"b"}',
    ]
    decoded_df = decode_flights(topic(spark, *malformed), "icao24", keep_malformed=True)
    assert collect_by_offset(decoded_df, "malformed", "icao24") == [(True, None)] * len(
        malformed
    )


def is_json_object(value: bytes) -> bool:
    try:
        return isinstance(json.loads(value.decode(), parse_constant=int), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("fields", [(), ("icao24", "temperature")])
def test_fuzzed_payload_validity_matches_stdlib_json_parser(spark, fields):
    rng = Random(11)
    payload = json.dumps(enriched_record(sensors=[1, 2])).encode()
    fragments = [bytes([code]) for code in b'{}[]",:\\ \n\x00\x01\xff0-.eq']
    fragments += [
        b"",
        b"null",
        b"NaN",
        b"\\u00",
        b'],"x":[',
        b"},{",
        b'],"complete":true}',
    ]
    values = []
    for _ in range(10_000):
        mutated = payload
        for _ in range(rng.randint(1, 3)):
            start = rng.choice(
                [0, len(mutated), *rng.choices(range(len(mutated)), k=18)]
            )
            fragment = rng.choice(fragments)
            end = start + rng.randrange(3)
            mutated = mutated[:start] + fragment + mutated[end:]
        values.append(mutated)
    valid_offsets = {
        row.msg_offset
        for row in decode_enriched(topic(spark, *values), *fields).collect()
    }
    assert [
        v
        for offset, v in enumerate(values)
        if is_json_object(v) != (offset in valid_offsets)
    ] == []
    assert 1000 < len(valid_offsets) < 9000


def test_type_mismatch_nulls_only_affected_fields(spark):
    invalid_fields = {
        "icao24": 5,
        "callsign": ["x"],
        "velocity": "12",
        "timestamp": 1.5,
        "on_ground": "no",
    }
    record = enriched_record(
        measures={"clouds": "n/a"}, sensors=[1, "x"], latitude=40, **invalid_fields
    )
    decoded_df = decode_enriched(topic(spark, record))
    assert collect_by_offset(decoded_df, *invalid_fields, "clouds") == [(None,) * 6]
    assert collect_by_offset(decoded_df, "latitude", "rain", "risk_level") == [
        (40.0, 0.0, "LOW")
    ]


def test_empty_weather_object_is_not_null(spark):
    values = [
        {"weather": {}},
        {"weather": None},
        {"weather": [{}]},
        {"weather": ""},
        {},
    ]
    decoded_df = decode_enriched(topic(spark, *values), "temperature")
    assert collect_by_offset(
        decoded_df.filter("weather IS NOT NULL"), "msg_offset"
    ) == [(0,)]


def test_high_risk_filter_handles_unicode_escapes(spark):
    escaped = b'{"delay_assessment": {"risk_level": "H\\u0049GH"}}'
    values = [escaped, enriched_record(level="HIGH"), enriched_record(callsign="HIGH")]
    assert collect_by_offset(decode_high_risk(topic(spark, *values)), "msg_offset") == [
        (0,),
        (1,),
    ]


def test_unknown_field_is_rejected(spark):
    with pytest.raises(ValueError, match="altitude"):
        decode_flights(topic(spark), "altitude")


def test_decode_state_vectors_preserves_index_and_trims_callsigns(spark):
    states = [
        vector(latitude=None),
        vector(callsign="\tAB 1  ", latitude=41),
        vector(callsign="  ")[:7],
        [*vector(callsign=""), "extra"],
        vector(callsign=None, velocity="n/a"),
        vector(latitude=41.01),
    ]
    polls = [
        poll(1, {"states": states}, 9.9),
        poll(2, {"time": 5, "states": states}, status=503),
    ]
    box = BoundingBox(40, 41, -101, -100)
    decoded_df = decode_state_vectors(
        create_dataframe(spark, "state_payloads", polls), box
    )
    assert_rows(
        decoded_df.select("pos", "callsign", "velocity", decoded_df.timestamp - T0),
        [
            (1, "AB 1", 200.0, 9),
            (2, "", None, 9),
            (3, "N/A", 200.0, 9),
            (4, "N/A", None, 9),
        ],
    )


def test_malformed_messages_are_quarantined_with_partition_offset_and_payload(
    spark, tmp_path
):
    valid_df = write_enriched(
        topic(spark, enriched_record(), b"{oops"), str(tmp_path / "out")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "outcome=unreadable"))
    assert collect_by_offset(valid_df, "msg_offset") == [(0,)]
    assert collect_by_offset(
        quarantined_df, "msg_partition", "msg_offset", "unreadable_value"
    ) == [(0, 1, b"{oops")]


def test_failed_weather_requests_are_stored_with_failure_reason(spark, tmp_path):
    responses = {
        "ok": ({"current": {}}, 200),
        "no_weather": ({"current": None}, 200),
        "unreadable": ("<html>", 200),
        "http_error": ({"current": {}}, 500),
        "rate_limited": ({}, 429),
        "no_answer": (None, None),
    }
    rows = [
        poll(0, payload, status=status) | {"request_id": request_id}
        for request_id, (payload, status) in enumerate(responses.values())
    ]
    write_weather(
        create_dataframe(spark, "weather_payloads", rows), str(tmp_path / "out")
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(output_df.select("request_id", "outcome"), enumerate(responses))
    assert output_df.filter("outcome = 'ok'").first().weather_description == "Unknown"
