"""Topics of keyed messages, backed by Kafka or a directory of Parquet files.

Both backends return rows with the `schemas.MESSAGE` schema, so jobs are backend-agnostic.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import pyspark
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.types import DataType, StructType

from skyrisk.schemas import MESSAGE, record
from skyrisk.sources.folders import Folder
from skyrisk.sources.outputs import AppendTable
from skyrisk.sources.tables import table_path

EARLIEST, LATEST = STARTS = ("earliest", "latest")

# Micro-batch size limit for jobs that cache each batch, so a large file backlog is split up.
CACHEABLE_BATCH_BYTES = 64 * 2**30

# Approximate size of one message in a Parquet file.
MESSAGE_BYTES = 100

# Maven coordinates of the Kafka connector matching the running Spark version.
KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
_KAFKA_SCHEME = "kafka://"

# `monotonically_increasing_id` uses the lower 33 bits for the row number within a partition.
_OFFSETS_PER_LOAD = 2**33


class Topic(ABC):
    """A message log that supports streaming reads and publishing."""

    # Approximate maximum micro-batch size, or None for no limit.
    batch_bytes: int | None

    def session_settings(self) -> dict[str, str]:
        """Return the Spark configuration required at session startup to access this topic."""
        return {}

    def create(self, spark: SparkSession) -> None:
        """Make a new topic readable before its first message. Brokers do this automatically."""

    @abstractmethod
    def uncapped(self) -> "Topic":
        """Return a copy of this topic with no micro-batch size limit."""

    @abstractmethod
    def read(self, spark: SparkSession, **extra_fields: DataType) -> DataFrame:
        """Batch-read all messages, including the `extra_fields` published with them."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""

    @abstractmethod
    def stream_new(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Stream only messages that arrive after the job's first start.

        Implementations may persist the starting offsets at `offsets_path`.
        """

    @abstractmethod
    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish the output of `encode_messages`. Retries must use the same `label`."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files. Publishing is idempotent per label.

    A micro-batch reads all new files, or the oldest up to `batch_bytes`, regardless of which
    messages they contain. Jobs that depend on arrival order read through `streaming.replay`.
    """

    path: str
    batch_bytes: int | None = None

    def create(self, spark: SparkSession) -> None:
        Folder(spark, self.path).create()

    def uncapped(self) -> Topic:
        return replace(self, batch_bytes=None)

    def read(self, spark: SparkSession, **extra_fields: DataType) -> DataFrame:
        reader = spark.read.schema(record(MESSAGE, **extra_fields))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, MESSAGE, self.batch_bytes)

    def stream_new(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        messages = self.stream(spark)
        offsets = AppendTable(
            spark, offsets_path, "msg_partition bigint, last_offset bigint"
        )
        last_offset = F.max("msg_offset").alias("last_offset")
        offsets.append(
            self.read(spark).groupBy("msg_partition").agg(last_offset), "first-start"
        )
        is_new = col("last_offset").isNull() | (col("msg_offset") > col("last_offset"))
        joined = messages.join(offsets.read(), "msg_partition", "left")
        return joined.filter(is_new).select(*MESSAGE.names)

    def publish(self, messages: DataFrame, label: str) -> None:
        """Write each task's messages as one topic partition, with offsets increasing by load."""
        extra_schema = messages.drop(*MESSAGE.names).schema
        table = AppendTable(
            messages.sparkSession, self.path, record(MESSAGE, extra_schema)
        )
        row_index = monotonically_increasing_id() % _OFFSETS_PER_LOAD
        metadata_cols = {
            "msg_partition": spark_partition_id(),
            "msg_offset": row_index + table.load_count() * _OFFSETS_PER_LOAD,
            "msg_time": timestamp_millis(unix_millis("msg_time")),
        }
        table.append(messages.withColumns(metadata_cols), label)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    `client_settings` are passed to the Kafka client, for example for authentication.
    """

    servers: str
    name: str
    batch_messages: int | None = None
    client_settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def batch_bytes(self) -> int | None:
        return self.batch_messages and self.batch_messages * MESSAGE_BYTES

    def session_settings(self) -> dict[str, str]:
        return {"spark.jars.packages": KAFKA_PACKAGE}

    def uncapped(self) -> Topic:
        return replace(self, batch_messages=None)

    def read(self, spark: SparkSession, **extra_fields: DataType) -> DataFrame:
        df = spark.read.load(
            format="kafka", includeHeaders=True, **self._subscription(spark)
        )
        return from_kafka_rows(df, **extra_fields)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._follow(spark, EARLIEST)

    def stream_new(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        return self._follow(spark, LATEST)

    def publish(self, messages: DataFrame, label: str) -> None:
        to_kafka_rows(messages).write.save(
            format="kafka", mode="append", **self.sink_options()
        )

    def stream_options(self, spark: SparkSession, start: str) -> dict[str, str]:
        """Return the Kafka source options for streaming from `earliest` or `latest`."""
        limit = (
            {"maxOffsetsPerTrigger": str(self.batch_messages)}
            if self.batch_messages
            else {}
        )
        return {**self._subscription(spark), "startingOffsets": start, **limit}

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def _subscription(self, spark: SparkSession) -> dict[str, str]:
        """Return the source options shared by batch and streaming reads.

        Messages are keyed by aircraft, so skewed partitions must be split across tasks.
        """
        min_partitions = str(spark.sparkContext.defaultParallelism)
        return {
            **self._connection(),
            "subscribe": self.name,
            "minPartitions": min_partitions,
        }

    def _follow(self, spark: SparkSession, start: str) -> DataFrame:
        options = self.stream_options(spark, start)
        return from_kafka_rows(spark.readStream.load(format="kafka", **options))


def open_topic(address: str) -> Topic:
    """Open `address` as a Kafka topic (`kafka://host:port/name`), or otherwise as a directory.

    A `?batch=N` suffix limits each micro-batch to N messages for Kafka, or N bytes for a directory.
    """
    location, _, limit = address.partition("?batch=")
    batch_size = int(limit) if limit else None
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, batch_size)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, not {address}")
    return KafkaTopic(servers, name, batch_size)


def read_message_stream(
    spark: SparkSession, topic: Topic, start: str, offsets_path: str
) -> DataFrame:
    """Stream a topic from its `earliest` or `latest` offsets.

    `start` applies only to a job's first run; later runs resume from the checkpoint.
    """
    if start not in STARTS:
        raise ValueError(f"start must be one of {', '.join(STARTS)}, not {start}")
    return (
        topic.stream(spark)
        if start == EARLIEST
        else topic.stream_new(spark, offsets_path)
    )


def raw_topic(data_dir: str, batch_bytes: int | None = None) -> FolderTopic:
    """Return the topic of raw flight records in `data_dir`."""
    return FolderTopic(table_path(data_dir, "flight_messages"), batch_bytes)


def enriched_topic(data_dir: str, batch_bytes: int | None = None) -> FolderTopic:
    """Return the topic of enriched records in `data_dir`."""
    return FolderTopic(table_path(data_dir, "enriched_messages"), batch_bytes)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under `path`."""
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path, recursiveFileLookup=True)


def from_kafka_rows(rows: DataFrame, **extra_fields: DataType) -> DataFrame:
    """Convert Kafka source rows to the message schema, reading `extra_fields` from headers."""
    headers = map_from_entries("headers")
    return rows.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        *[
            headers[name].cast("string").try_cast(dtype).alias(name)
            for name, dtype in extra_fields.items()
        ],
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, encoding any extra columns as headers."""
    columns = [col("msg_key").alias("key"), col("msg_value").alias("value")]
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in MESSAGE.names
    ]
    if headers:
        columns.append(array(*headers).alias("headers"))
    return messages.select(*columns)
