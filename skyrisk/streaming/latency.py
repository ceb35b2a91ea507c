"""Measure the latency between a flight's raw message and its enriched message."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    unix_micros,
    when,
)

from skyrisk.functions.times import MICROS_PER_SECOND, floor_to
from skyrisk.operators import filter_not_null
from skyrisk.session import cached, new_scratch_path
from skyrisk.sources.messages import MESSAGE_ID, union_topics, decode_flights
from skyrisk.sources.outputs import AppendTable, MergeTable
from skyrisk.sources.topics import Topic, enriched_topic, raw_topic
from skyrisk.streaming.job import QuerySpec, to_batches
from skyrisk.streaming.replay import OrderedJob

MAX_LATENCY_SECONDS = 600

_RECORD_KEY = ("icao24", "callsign", "timestamp")
_LATENCY_SCHEMA = """
    msg_partition bigint, msg_offset bigint, icao24 string, callsign string, timestamp bigint,
    raw_matches bigint, latency_ms bigint
"""


class EnrichmentLatency(OrderedJob):
    """Matches each enriched message to the raw ones that arrived up to `max_latency` before it.

    A watermarked stream-stream join would be many-to-many for duplicate records, and would not
    emit unmatched messages at the end of the input. Instead, this job tracks its own watermark
    per topic: the latest arrival time. An enriched message is finalized once the raw watermark
    passes it; until then it is buffered and reported with its provisional matches. A raw message
    is evicted once both watermarks are more than `max_latency` past it.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Topic,
        enriched: Topic,
        folder: str,
        max_latency: int = MAX_LATENCY_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        combined_df = union_topics(
            self.in_arrival_order("raw", raw),
            self.in_arrival_order("enriched", enriched),
        )
        self._messages = decode_flights(
            combined_df, *_RECORD_KEY, keep_malformed=True
        ).select(
            "is_raw",
            *MESSAGE_ID,
            *_RECORD_KEY,
            unix_micros("msg_time").alias("arrived"),
        )
        self._reach = max_latency * MICROS_PER_SECOND
        self._settled = AppendTable(self.spark, f"{folder}/latencies", _LATENCY_SCHEMA)
        self.waiting = MergeTable(
            self.spark, f"{folder}/waiting", self._messages.schema
        )

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("latencies", to_batches(self._messages, self._advance))]

    def read(self) -> DataFrame:
        provisional_df = _match_raw_messages(self.waiting.read(), self._reach).drop(
            "arrived"
        )
        return self._settled.read().unionByName(provisional_df)

    def _advance(self, batch_df: DataFrame, batch_label: str) -> None:
        if self.waiting.has_load(batch_label):
            return
        arrival_time = col("arrived")
        is_raw = col("is_raw")
        with cached(self.waiting.read().unionByName(batch_df)) as messages_df:
            # Each watermark is persisted in the buffer as a null-key row that never matches.
            watermarks_df = messages_df.groupBy("is_raw").agg(
                F.max("arrived").alias("arrived")
            )
            watermarks = dict(watermarks_df.collect())
            raw_watermark = lit(watermarks.get(True))
            enriched_watermark = lit(watermarks.get(False))

            self._settled.append(
                _match_raw_messages(messages_df, self._reach).filter(
                    arrival_time < raw_watermark
                ),
                batch_label,
            )
            expiry = arrival_time + self._reach
            is_expired = (expiry < raw_watermark) & (expiry < enriched_watermark)
            should_evict = when(is_raw, is_expired).otherwise(
                arrival_time < raw_watermark
            )
            pending_df = filter_not_null(messages_df, *_RECORD_KEY).filter(
                ~should_evict.eqNullSafe(True)
            )
            self.waiting.replace(
                pending_df.unionByName(watermarks_df, allowMissingColumns=True),
                batch_label,
            )


def stream_enrichment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched message's raw match count and its latency from the earliest match."""
    raw = raw_topic(data_dir)
    enriched = enriched_topic(data_dir)
    return EnrichmentLatency(
        spark, raw, enriched, new_scratch_path(spark, "latency")
    ).catch_up()


def _match_raw_messages(messages_df: DataFrame, lookback_micros: int) -> DataFrame:
    """Count each enriched message's raw matches and find the earliest, without a range join.

    Time is split into buckets of `lookback_micros`. Each raw message emits an arrival event and,
    one bucket later, an expiry event. The match count at any time is then the sum of two running
    totals within the bucket: arrivals at or before that time, and expiries at or after it.
    """
    valid_df = filter_not_null(messages_df, *_RECORD_KEY)
    arrival_time = col("arrived")
    instant = col("instant")
    is_raw = col("is_raw")
    instants = when(
        is_raw, array(arrival_time, arrival_time + lookback_micros)
    ).otherwise(array(arrival_time))
    events_df = (
        valid_df.withColumn("instant", explode(instants))
        .groupBy(*_RECORD_KEY, "instant")
        .agg(
            count_if(is_raw & (instant == arrival_time)).alias("arrivals"),
            count_if(instant != arrival_time).alias("expiries"),
            bool_or(~is_raw).alias("is_asked"),
        )
        .withColumn("slot", floor_to("instant", lookback_micros))
    )
    bucket_window = Window.partitionBy(*_RECORD_KEY, "slot")
    asc_window = bucket_window.orderBy(instant)
    desc_window = bucket_window.orderBy(instant.desc())
    match_count = F.sum("arrivals").over(asc_window) + F.sum("expiries").over(
        desc_window
    )
    first_match_time = coalesce(
        F.min(when(col("expiries") > 0, instant - lookback_micros)).over(desc_window),
        F.min(when(col("arrivals") > 0, instant)).over(asc_window),
    )
    latencies_df = events_df.select(
        *_RECORD_KEY,
        "is_asked",
        instant.alias("arrived"),
        match_count.alias("raw_matches"),
        floor((instant - first_match_time) / 1000).alias("latency_ms"),
    ).filter("is_asked")
    joined_df = valid_df.filter(~is_raw).join(latencies_df, [*_RECORD_KEY, "arrived"])
    return joined_df.select(
        *MESSAGE_ID, *_RECORD_KEY, "raw_matches", "latency_ms", "arrived"
    )
