"""Shared streaming job infrastructure: sinks, checkpoints, triggers and idempotent replays."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AS_SOON_AS_POSSIBLE = "0 seconds"

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_SECONDS = 1


class QuerySpec(NamedTuple):
    """A streaming query's name, writer and default trigger interval."""

    name: str
    writer: DataStreamWriter
    interval: str = AS_SOON_AS_POSSIBLE


class StreamingJob(ABC):
    """A set of streaming queries that start and stop together."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def flows(self) -> list[QuerySpec]:
        """Return the specs of the job's streaming queries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its stored outputs."""

    def prepare(self) -> None:
        """Run any setup required before the first batch. No-op by default."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries to run until stopped; `interval` overrides their trigger intervals."""
        return self._start(lambda spec: {"processingTime": interval or spec.interval})

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        await_all(self._start(lambda spec: {"availableNow": True}))
        return self.read()

    def _start(self, get_trigger: Callable[[QuerySpec], dict]) -> list[StreamingQuery]:
        self.prepare()
        queries = []
        with stopped_on_failure(queries):
            for spec in self.flows():
                query = spec.writer.trigger(**get_trigger(spec)).start(
                    queryName=f"{spec.name} in {self.folder}",
                    checkpointLocation=f"{self.folder}/checkpoints/{spec.name}",
                )
                queries.append(query)
        return queries


@contextmanager
def stopped_on_failure(queries: list[StreamingQuery]) -> Iterator[None]:
    """If the block raises, stop every query added to `queries` so far and re-raise."""
    try:
        yield
    except BaseException:
        for query in queries:
            query.stop()
        raise


def to_parquet(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends a stream to a Parquet table with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", path)


def to_console(
    stream_df: DataFrame, mode: str = "append", num_rows: int = 20
) -> DataStreamWriter:
    """Return a writer that prints the first `num_rows` rows of each micro-batch, untruncated."""
    writer = stream_df.writeStream.format("console").outputMode(mode)
    return writer.options(truncate=False, numRows=num_rows)


def to_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a `foreachBatch` writer that calls `write_batch` with each micro-batch and its label.

    The label is stable across replays, so passing it to the sinks as an idempotency key gives
    exactly-once writes. A stream with Spark-managed state must consume every batch in full, and
    so must not skip batches by label.
    """

    def write_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    return stream_df.writeStream.outputMode(mode).foreachBatch(write_with_label)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        active = queries
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
