"""Encode and decode flight records as keyed JSON messages.

Decoders take the names of the fields that a job needs. The parser skips all others, which
matters because parsing is the main cost of every job that reads a topic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import StructType

from skyrisk.functions.risk import HIGH
from skyrisk.schemas import ENRICHED_RECORD, FLIGHT_RECORD, prune_schema
from skyrisk.sources.strict_json import parse_json_object, might_contain_word

MESSAGE_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *MESSAGE_ID)

JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def decode_flights(
    messages: DataFrame, *fields: str, keep_malformed: bool = False
) -> DataFrame:
    """Parse each message's flight record and add the requested `fields` (all by default).

    Messages whose value is not one complete UTF-8 JSON object are dropped. With `keep_malformed`
    they are kept with null fields and flagged as `malformed`.
    """
    return _decode(messages, prune_schema(FLIGHT_RECORD, fields), keep_malformed)


def decode_enriched(
    messages: DataFrame, *fields: str, keep_malformed: bool = False
) -> DataFrame:
    """Like `decode_flights`, for enriched records.

    `fields` may also name nested fields of `weather` and `delay_assessment`. These are returned
    both nested and as top-level columns.
    """
    return flatten_enriched(
        _decode(messages, prune_schema(ENRICHED_RECORD, fields), keep_malformed)
    )


def decode_high_risk(messages: DataFrame, *fields: str) -> DataFrame:
    """Like `decode_enriched`, for HIGH risk messages. A prefilter avoids parsing most others."""
    candidates = messages.filter(
        might_contain_word(col("msg_value").cast("string"), HIGH)
    )
    return decode_enriched(candidates, "risk_level", *fields).filter(
        col("risk_level") == HIGH
    )


def flatten_enriched(records: DataFrame) -> DataFrame:
    """Add the nested fields of `weather` and `delay_assessment` as top-level columns.

    The weather's position and fetch time stay nested to avoid overwriting the flight's columns.
    """
    flattened_cols = {
        name: col(f"{field.name}.{name}")
        for field in records.schema
        if field.name in ("weather", "delay_assessment")
        for name in field.dataType.names
        if name not in FLIGHT_RECORD.names
    }
    return records.withColumns(flattened_cols) if flattened_cols else records


def union_topics(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Union raw and enriched messages, with an `is_raw` flag identifying the source topic."""
    flagged_raw = raw.withColumn("is_raw", lit(True))
    return flagged_raw.unionByName(enriched.withColumn("is_raw", lit(False)))


def record_json(schema: StructType) -> Column:
    """Serialize the columns in `schema` as a JSON object, including null fields."""
    return to_json(struct(*schema.names), JSON_WITH_NULLS)


def encode_messages(
    records: DataFrame,
    value: Column,
    sent_at: Column,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Encode records as messages keyed by aircraft, dropping those with a null `icao24`.

    `passthrough_cols` are kept as separate columns and are not added to the message value.
    """
    return records.filter(col("icao24").isNotNull()).select(
        sent_at.alias("msg_time"),
        col("icao24").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        *passthrough_cols,
    )


def _decode(messages: DataFrame, schema: StructType, keep_malformed: bool) -> DataFrame:
    decoded = parse_json_object(messages, col("msg_value").cast("string"), schema)
    return (
        decoded
        if keep_malformed
        else decoded.filter(~col("malformed")).drop("malformed")
    )
