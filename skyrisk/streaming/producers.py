"""Producer jobs that publish to the raw and enriched topics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from skyrisk.functions.geo import COVERAGE_BOX, BoundingBox
from skyrisk.functions.times import parse_iso_timestamp
from skyrisk.operators import filter_not_null
from skyrisk.operators.flights import filter_locatable_airborne
from skyrisk.operators.sampling import LIVE_SAMPLING, Sampling
from skyrisk.operators.weather import enrich_with_weather, prune_observations
from skyrisk.schemas import ENRICHED_RECORD, FLIGHT_RECORD, LONG, TABLES
from skyrisk.session import cached, new_scratch_path
from skyrisk.sources.messages import (
    union_topics,
    decode_enriched,
    decode_flights,
    encode_messages,
    record_json,
)
from skyrisk.sources.outputs import AppendTable
from skyrisk.sources.polls import POLL_ORIGIN, flag_sampled_state_vectors
from skyrisk.sources.tables import read_table_at, table_path
from skyrisk.sources.topics import (
    CACHEABLE_BATCH_BYTES,
    FolderTopic,
    Topic,
    raw_topic,
    stream_files,
)
from skyrisk.streaming.analytics import RiskStats
from skyrisk.streaming.job import QuerySpec, StreamingJob, to_batches

log = logging.getLogger(__name__)


class Ingest(StreamingJob):
    """Publishes every polled flight to `raw`, and a scored sample of each poll to `enriched`.

    The weather table is reloaded for each batch, so new observations are picked up.
    """

    def __init__(
        self,
        polls: DataFrame,
        observations_path: str,
        raw: Topic,
        enriched: Topic,
        folder: str,
        box: BoundingBox | None = COVERAGE_BOX,
        sample_size: int = LIVE_SAMPLING.size,
    ) -> None:
        super().__init__(polls.sparkSession, folder)
        self._polls = polls
        self._observations_path = observations_path
        self._raw, self._enriched = raw, enriched
        self._box = box
        self._sampling = Sampling(sample_size, skip_short=True)
        schema = "poll_id bigint, raw_count bigint, enriched_count bigint"
        self._counts = AppendTable(self.spark, f"{folder}/counts", schema)

    def prepare(self) -> None:
        self._raw.create(self.spark)
        self._enriched.create(self.spark)

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("ingest", to_batches(self._polls, self._publish))]

    def read(self) -> DataFrame:
        """Return the raw and enriched message counts per poll; both are zero for a failed poll."""
        return self._counts.read()

    def totals(self) -> DataFrame:
        """Return the total number of polls, raw messages and enriched messages."""
        totals = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("raw_count", "enriched_count")
        ]
        return self.read().agg(count("*").alias("polls"), *totals)

    def catch_up(self) -> DataFrame:
        counts_df = super().catch_up()
        log.info(
            "%d polls have given %d raw and %d enriched messages",
            *self.totals().first(),
        )
        return counts_df

    def _publish(self, polls: DataFrame, batch_label: str) -> None:
        with cached(
            flag_sampled_state_vectors(polls, self._sampling, self._box)
        ) as flights_df:
            raw_df = _encode_poll_messages(flights_df, FLIGHT_RECORD)
            self._raw.publish(raw_df, batch_label)

            sample_df = flights_df.filter("sampled")
            weather_df = _read_weather_for_flights(sample_df, self._observations_path)
            enriched_df = _encode_poll_messages(
                enrich_with_weather(sample_df, weather_df), ENRICHED_RECORD
            )
            with cached(enriched_df):
                self._enriched.publish(enriched_df, batch_label)
                self._counts.append(
                    _count_messages_per_poll(polls, raw_df, enriched_df), batch_label
                )


class IngestRiskStatsPipeline(StreamingJob):
    """Runs `Ingest` and `RiskStats` end to end, connected only by the stored enriched topic."""

    def __init__(self, polls: DataFrame, observations_path: str, folder: str) -> None:
        super().__init__(polls.sparkSession, folder)
        raw = FolderTopic(f"{folder}/topics/raw")
        enriched = FolderTopic(f"{folder}/topics/enriched")
        self.producer = Ingest(polls, observations_path, raw, enriched, folder)
        self.producer.prepare()
        self.consumer = RiskStats(enriched.stream(self.spark), folder)

    def flows(self) -> list[QuerySpec]:
        return [*self.producer.flows(), *self.consumer.flows()]

    def read(self) -> DataFrame:
        return self.consumer.read()

    def catch_up(self) -> DataFrame:
        """Run the producer to completion first, so the consumer reads every published message."""
        self.producer.catch_up()
        return self.consumer.catch_up()


class WeatherEnrichment(StreamingJob):
    """Scores every locatable airborne raw message against stored weather and publishes it.

    The raw message's partition and offset and the observation ID are published as lineage columns.
    """

    def __init__(
        self, raw: DataFrame, observations_path: str, enriched: Topic, folder: str
    ) -> None:
        super().__init__(raw.sparkSession, folder)
        flights_df = filter_not_null(
            filter_locatable_airborne(decode_flights(raw)), "icao24", "timestamp"
        )
        self._flights = flights_df.select(
            col("msg_partition").alias("raw_partition"),
            col("msg_offset").alias("raw_offset"),
            "msg_time",
            *FLIGHT_RECORD.names,
        )
        self._observations_path = observations_path
        self._enriched = enriched
        self._beside = {
            "raw_partition": LONG,
            "raw_offset": LONG,
            "observation_id": LONG,
        }

    def prepare(self) -> None:
        self._enriched.create(self.spark)

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("enrichment", to_batches(self._flights, self._publish))]

    def read(self) -> DataFrame:
        """Read the result published for each raw message back from the enriched topic."""
        score_cols = ("temperature", "risk_level", "delay_probability")
        published_df = self._enriched.read(self.spark, **self._beside)
        return decode_enriched(published_df, "icao24", *score_cols).select(
            col("raw_partition").alias("msg_partition"),
            col("raw_offset").alias("msg_offset"),
            "icao24",
            "observation_id",
            *score_cols,
        )

    def _publish(self, flights_df: DataFrame, batch_label: str) -> None:
        with cached(flights_df):
            enriched_df = enrich_with_weather(
                flights_df,
                _read_weather_for_flights(flights_df, self._observations_path),
            )
            value = record_json(ENRICHED_RECORD)
            messages_df = encode_messages(
                enriched_df, value, col("msg_time"), list(self._beside)
            )
            self._enriched.publish(messages_df, batch_label)


def stream_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw poll responses as a stream."""
    return stream_files(spark, path, TABLES["state_payloads"], CACHEABLE_BATCH_BYTES)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `Ingest` and return every published message, read back from both topics."""
    folder = new_scratch_path(spark, "ingest")
    topics = {name: FolderTopic(f"{folder}/{name}") for name in ("raw", "enriched")}
    Ingest(*_load_producer_inputs(spark, data_dir), **topics, folder=folder).catch_up()

    raw_df, enriched_df = (
        topic.read(spark, poll_id=LONG, pos=LONG).withColumn("topic", lit(name))
        for name, topic in topics.items()
    )
    flight_cols = ("callsign", "latitude", "longitude")
    score_cols = ("temperature", "risk_level")
    return decode_enriched(
        raw_df.union(enriched_df), *flight_cols, "timestamp", *score_cols
    ).select(
        "topic",
        *POLL_ORIGIN.names,
        col("msg_key").cast("string"),
        *flight_cols,
        col("timestamp").alias("snapshot_time"),
        *score_cols,
    )


def stream_polls_to_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, sample, score and publish polls, then aggregate the messages into risk statistics."""
    pipeline = IngestRiskStatsPipeline(
        *_load_producer_inputs(spark, data_dir), new_scratch_path(spark, "chain")
    )
    return pipeline.catch_up().drop("window_end")


def stream_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airborne raw message as it arrives and publish it to the enriched topic."""
    folder = new_scratch_path(spark, "enrichment")
    return WeatherEnrichment(
        raw_topic(data_dir, CACHEABLE_BATCH_BYTES).stream(spark),
        table_path(data_dir, "weather_observations"),
        FolderTopic(f"{folder}/enriched"),
        folder,
    ).catch_up()


def _load_producer_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    polls_df = stream_polls(spark, table_path(data_dir, "state_payloads"))
    return polls_df, table_path(data_dir, "weather_observations")


def _read_weather_for_flights(
    flights_df: DataFrame, observations_path: str
) -> DataFrame:
    observations_df = read_table_at(
        flights_df.sparkSession, observations_path, "weather_observations"
    )
    return prune_observations(observations_df, flights_df)


def _encode_poll_messages(records_df: DataFrame, schema: StructType) -> DataFrame:
    fetch_time = parse_iso_timestamp("fetch_time")
    return encode_messages(
        records_df, record_json(schema), fetch_time, POLL_ORIGIN.names
    )


def _count_messages_per_poll(
    polls: DataFrame, raw: DataFrame, enriched: DataFrame
) -> DataFrame:
    published_df = union_topics(raw, enriched).select("poll_id", "is_raw")
    all_polls_df = published_df.unionByName(
        polls.select("poll_id"), allowMissingColumns=True
    )
    return all_polls_df.groupBy("poll_id").agg(
        count_if("is_raw").alias("raw_count"),
        count_if(~col("is_raw")).alias("enriched_count"),
    )
