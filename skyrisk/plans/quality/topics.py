"""Audits of topic delivery and of the risk levels stated by producers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    sha2,
    unhex,
    when,
)

from skyrisk.functions.risk import RULE_MEASURES, risk_level, severity
from skyrisk.functions.times import floor_to
from skyrisk.operators import filter_not_null
from skyrisk.sources.messages import MESSAGE_ID, decode_enriched, decode_flights
from skyrisk.sources.tables import read_table, read_tables

_PARTITION_KEY = ["topic", "msg_partition"]
_OFFSETS_PER_SLICE = 2**16


def audit_delivery(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report offset gaps and keyless, malformed and duplicate messages per topic partition."""
    topic_dfs = [
        messages.withColumn("topic", lit(name)) for name, messages in topics.items()
    ]
    messages = reduce(DataFrame.unionByName, topic_dfs)
    return _audit_offsets(messages).join(_audit_contents(messages), _PARTITION_KEY)


def find_risk_level_mismatches(messages: DataFrame) -> DataFrame:
    """Return messages whose stated risk level differs from that recomputed from their weather."""
    records = decode_enriched(messages, "icao24", "risk_level", *RULE_MEASURES)
    levels = filter_not_null(records, "weather").select(
        *MESSAGE_ID,
        "icao24",
        col("risk_level").alias("stated_level"),
        risk_level().alias("rescored_level"),
    )
    severity_diff = severity("stated_level") - severity("rescored_level")
    direction = when(severity_diff < 0, "understated").when(
        severity_diff > 0, "overstated"
    )
    mismatches = levels.filter(~col("stated_level").eqNullSafe(col("rescored_level")))
    return mismatches.withColumn("direction", direction.otherwise("invalid"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both topics for missing offsets, duplicate values, null keys and malformed messages."""
    raw, enriched = read_tables(spark, data_dir, "flight_messages", "enriched_messages")
    return audit_delivery({"raw": raw, "enriched": enriched})


def risk_rescore_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enriched messages whose stated risk level is inconsistent with their weather."""
    return find_risk_level_mismatches(read_table(spark, data_dir, "enriched_messages"))


def _audit_offsets(messages: DataFrame) -> DataFrame:
    """Find offset gaps by merging single-offset ranges per slice, then per topic partition."""
    ranges = messages.select(
        *_PARTITION_KEY,
        floor_to("msg_offset", _OFFSETS_PER_SLICE).alias("slice"),
        lit(1).alias("messages"),
        *(col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(lit(0).alias(name) for name in ("missing_offsets", "largest_gap")),
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(ranges, [*_PARTITION_KEY, "slice"]), _PARTITION_KEY
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge offset ranges into one per key, aggregating the gaps within and between them."""
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    with_gaps = ranges.withColumn(
        "gap", greatest(col("first_offset") - previous_end - 1, lit(0))
    )
    return with_gaps.groupBy(*keys).agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(col("missing_offsets") + col("gap")).alias("missing_offsets"),
        F.max(greatest("largest_gap", "gap")).alias("largest_gap"),
    )


def _audit_contents(messages: DataFrame) -> DataFrame:
    """Count keyless, malformed and duplicate messages per topic partition.

    Duplicates are detected by SHA-256 digest to avoid shuffling the message values.
    """
    digest = unhex(sha2("msg_value", 256))
    return (
        decode_flights(messages, "timestamp", keep_malformed=True)
        .groupBy(*_PARTITION_KEY)
        .agg(
            count_if(col("msg_key").isNull()).alias("keyless"),
            count_if("malformed").alias("malformed"),
            (count("msg_value") - count_distinct(digest)).alias("resent"),
        )
    )
