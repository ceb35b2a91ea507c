"""Parse raw position API responses: `{"time": ..., "states": [state vector, ...]}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    inline,
    posexplode,
    struct,
    transform,
    unix_seconds,
)

from skyrisk.functions.flights import is_locatable_airborne, normalize_callsign
from skyrisk.functions.geo import BoundingBox
from skyrisk.functions.times import format_iso_timestamp
from skyrisk.operators.flights import filter_by_bbox
from skyrisk.operators.sampling import Sampling
from skyrisk.schemas import LONG, STATE_VECTOR, record
from skyrisk.sources.outcomes import is_http_success
from skyrisk.sources.strict_json import VARIANT_LIST, parse_json_object, from_variant

# Lineage of a flight record: its poll and its zero-based index in that poll's `states` array.
POLL_ORIGIN = record(poll_id=LONG, pos=LONG)

_PAYLOAD_SCHEMA = record(time=LONG, states=VARIANT_LIST)


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add each payload's `time`, its `states` as variants, and a `malformed` flag."""
    return parse_json_object(polls, col("payload"), _PAYLOAD_SCHEMA)


def state_vectors() -> Column:
    """Cast each element of the parsed `states` to an array of variants; non-arrays become null."""
    return transform("states", lambda element: element.try_cast(VARIANT_LIST))


def vector_slot(vector: Column, name: str) -> Column:
    """Return a state vector field as a raw variant, or null if the vector is too short."""
    return get(vector, STATE_VECTOR.names.index(name))


def vector_value(vector: Column, name: str) -> Column:
    """Return a typed state vector field, or null if it is missing or has the wrong JSON type."""
    return from_variant(vector_slot(vector, name), STATE_VECTOR[name].dataType)


def decode_state_vectors(polls: DataFrame, box: BoundingBox | None = None) -> DataFrame:
    """Return one flight record, with its `POLL_ORIGIN` columns, per state vector inside `box`.

    Failed and malformed polls produce no rows.
    """
    vectors = _parse_successful_polls(polls).select(
        "*", posexplode("states").alias("pos", "vector")
    )
    return filter_by_bbox(_to_flight_records(vectors), box)


def sample_state_vectors(
    polls: DataFrame, sampling: Sampling, box: BoundingBox | None = None
) -> DataFrame:
    """Return a per-poll sample of the locatable airborne records from `decode_state_vectors`.

    Each poll is a single row, so the array is sampled before it is exploded. This avoids a
    shuffle, and only the sampled vectors are fully decoded.
    """
    parsed = _parse_successful_polls(polls).withColumn(
        "candidates", _sample_candidates(box)
    )
    return _to_flight_records(
        parsed.select("*", inline(sampling.of_list(col("candidates"))))
    )


def flag_sampled_state_vectors(
    polls: DataFrame, sampling: Sampling, box: BoundingBox | None = None
) -> DataFrame:
    """Return the records from `decode_state_vectors` with a `sampled` flag.

    The flag marks the records that `sample_state_vectors` selects, so a job that needs both
    parses each payload only once.
    """
    parsed = _parse_successful_polls(polls).withColumn(
        "candidates", _sample_candidates(box)
    )
    with_sample = parsed.withColumn(
        "chosen", sampling.of_list(col("candidates")).getField("pos")
    )
    vectors = with_sample.select("*", posexplode("states").alias("pos", "vector"))
    is_sampled = array_contains("chosen", col("pos")).alias("sampled")
    return filter_by_bbox(_to_flight_records(vectors, is_sampled), box)


def _sample_candidates(box: BoundingBox | None) -> Column:
    """Return the `pos` and `vector` of the locatable, airborne `states` inside `box`."""

    def is_candidate(entry: Column) -> Column:
        is_valid = is_locatable_airborne(
            entry.on_ground, entry.latitude, entry.longitude
        )
        return (
            is_valid
            if box is None
            else is_valid & box.contains(entry.latitude, entry.longitude)
        )

    def to_position_struct(vector: Column, index: Column) -> Column:
        names = ("on_ground", "latitude", "longitude")
        fields = [vector_value(vector, name).alias(name) for name in names]
        return struct(index.alias("pos"), vector.alias("vector"), *fields)

    return F.filter(transform("states", to_position_struct), is_candidate)


def _parse_successful_polls(polls: DataFrame) -> DataFrame:
    """Parse the `states` of successful polls, falling back to `fetch_time` if `time` is missing."""
    return parse_polls(polls.filter(is_http_success())).select(
        "poll_id",
        state_vectors().alias("states"),
        coalesce("time", unix_seconds("fetch_time")).alias("timestamp"),
        format_iso_timestamp("fetch_time").alias("fetch_time"),
    )


def _to_flight_records(vectors: DataFrame, *extra_cols: Column) -> DataFrame:
    fields = [
        vector_value(col("vector"), name).alias(name) for name in STATE_VECTOR.names
    ]
    origin_cols = ("poll_id", col("pos").cast("long"))
    records = vectors.select(
        *origin_cols, *fields, "timestamp", "fetch_time", *extra_cols
    )
    return records.withColumn("callsign", normalize_callsign())
