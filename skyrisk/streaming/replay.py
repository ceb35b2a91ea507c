"""Replay a topic in arrival order and in bounded batches, regardless of its storage layout.

Spark reads files by modification time and Kafka partitions in parallel, so a later micro-batch
may contain earlier messages. Order-sensitive jobs therefore read through a `Replay`. One query
sorts incoming messages into a log of small files, using a plain distributed sort with no parsing,
caching or per-key state. The job then consumes that log in batches of any size.
"""

import logging
import math
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from skyrisk.schemas import MESSAGE, TEXT, record
from skyrisk.sources.messages import ARRIVAL_ORDER
from skyrisk.sources.outputs import AppendTable, MergeTable, OrderedLog
from skyrisk.sources.topics import (
    CACHEABLE_BATCH_BYTES,
    MESSAGE_BYTES,
    FolderTopic,
    Topic,
)
from skyrisk.streaming.job import (
    QuerySpec,
    StreamingJob,
    stopped_on_failure,
    to_batches,
)

log = logging.getLogger(__name__)

MAX_PARTITION_LAG = timedelta(minutes=10)
OUT_OF_ORDER = "out_of_order"

_FEWEST_PER_FILE, _MOST_PER_FILE = 256, 1_000_000
_PROGRESS_SCHEMA = "msg_partition bigint, latest array<bigint>, frontier array<bigint>"

# Sort key for arrival order: [microseconds, partition, offset]. A prefix sorts before every key
# that starts with it, so the empty list marks the start of the topic.
ArrivalKey = list[int]


class Replay(StreamingJob):
    """Copies a topic into a log sorted by arrival order, which `as_topic` exposes to consumers.

    The frontier is the high-water mark of delivered messages. In live streaming it tracks the
    slowest partition and later messages are buffered; a partition more than `max_lag` behind the
    fastest is treated as idle. Catch-up mode does not wait for lagging partitions, since all
    available data has been read. Messages arriving behind the frontier are quarantined in
    `set_aside`, never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        max_lag: timedelta = MAX_PARTITION_LAG,
    ) -> None:
        super().__init__(spark, folder)
        self._topic = topic
        self._batch_bytes = topic.batch_bytes or CACHEABLE_BATCH_BYTES
        self._max_lag = self._wait_for = max_lag
        self._until: ArrivalKey | None = None
        rows_per_file = min(
            max(self._batch_bytes // MESSAGE_BYTES, _FEWEST_PER_FILE), _MOST_PER_FILE
        )
        self._log = OrderedLog(
            spark, f"{folder}/log", MESSAGE, ARRIVAL_ORDER, rows_per_file
        )
        self._progress = MergeTable(spark, f"{folder}/progress", _PROGRESS_SCHEMA)
        self.waiting = MergeTable(spark, f"{folder}/waiting", MESSAGE)
        self.set_aside = AppendTable(
            spark, f"{folder}/set_aside", record(MESSAGE, reason=TEXT)
        )

    def as_topic(self) -> Topic:
        """Return the log as a topic of ordered batches, using the source topic's batch size."""
        self._log.folder.create()
        return FolderTopic(self._log.folder.path, self._batch_bytes)

    def flows(self) -> list[QuerySpec]:
        messages = self._topic.uncapped().stream(self.spark)
        return [QuerySpec("ordering", to_batches(messages, self._deliver))]

    def read(self) -> DataFrame:
        return self._log.read()

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        self._wait_for, self._until = self._max_lag, None
        return super().start(interval)

    def catch_up(self, before_micros: int | None = None) -> DataFrame:
        """Deliver all available messages, buffering any at or after `before_micros` if given."""
        self._wait_for = timedelta(0)
        self._until = None if before_micros is None else [before_micros]
        return super().catch_up()

    def prepare(self) -> None:
        """Deliver messages buffered by a previous run, in case no new batch triggers delivery."""
        if self.waiting.load_count() and not self._is_mid_batch():
            self._deliver(self.waiting.read().limit(0), self._resuming_label())

    def _resuming_label(self) -> str:
        return f"resume-{self._progress.load_count()}"

    def _is_mid_batch(self) -> bool:
        """Return whether a crash left a partially written micro-batch that Spark will retry."""
        completed_labels = (self._progress.latest_label(), self._resuming_label())
        return self._log.latest_label() not in completed_labels

    def _deliver(self, batch_df: DataFrame, label: str) -> None:
        """Process a batch, writing the log first and progress last so retries are deterministic."""
        if self._progress.has_load(label):
            return
        saved_progress = self._progress.read().collect()
        frontier = saved_progress[0].frontier if saved_progress else []
        is_late = _arrival_key() <= _arrival_key_literal(frontier)
        agg_exprs = (
            F.max(_arrival_key()).alias("latest"),
            count_if(is_late).alias("late"),
        )
        batch_stats = batch_df.groupBy("msg_partition").agg(*agg_exprs).collect()
        positions = _latest_by_partition(saved_progress + batch_stats)
        latest_keys = list(positions.values()) or [[0]]

        pending = self.waiting.read().unionByName(batch_df.filter(~is_late))
        frontier = max(frontier, self._append_due(pending, latest_keys, label))
        if late_count := sum(row.late for row in batch_stats):
            log.warning("setting %d messages aside that came out of order", late_count)
            reason = lit(OUT_OF_ORDER)
            self.set_aside.append(
                batch_df.filter(is_late).withColumn("reason", reason), label
            )
        if positions and frontier < max(latest_keys):
            self.waiting.replace(
                pending.filter(_arrival_key() > _arrival_key_literal(frontier)), label
            )
        elif self.waiting.load_count():
            self.waiting.replace(pending.limit(0), label)
        self._save_progress(positions, frontier, label)

    def _append_due(
        self, pending: DataFrame, latest_keys: list[ArrivalKey], label: str
    ) -> ArrivalKey:
        """Append messages up to the horizon to the log and return the last arrival key written."""
        horizon = self._horizon(latest_keys)
        is_new_batch = not self._log.has_load(label)
        self._log.append(
            pending.filter(_arrival_key() <= _arrival_key_literal(horizon)), label
        )
        if is_new_batch and horizon in latest_keys:
            return horizon
        # Read the key from the log: either the horizon is only a timestamp, or this batch was
        # already written, possibly by a run with different settings.
        return self._log.last_file().agg(F.max(_arrival_key())).first()[0] or []

    def _save_progress(
        self, positions: dict[int, ArrivalKey], frontier: ArrivalKey, label: str
    ) -> None:
        schema = self._progress.schema
        columns = [
            list(positions),
            list(positions.values()),
            [frontier] * len(positions),
        ]
        progress = self.spark.createDataFrame(pa.table(columns, schema.names), schema)
        self._progress.replace(progress.coalesce(1), label)

    def _horizon(self, latest_keys: list[ArrivalKey]) -> ArrivalKey:
        """Return the upper bound for safe delivery, given each partition's latest arrival key."""
        if not self._wait_for:
            return self._until or max(latest_keys)
        return max(
            min(latest_keys),
            [max(latest_keys)[0] - self._wait_for // timedelta(microseconds=1)],
        )


class OrderedJob(StreamingJob):
    """A job that reads its topics in arrival order. Its replays start and stop with it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.replays: dict[str, Replay] = {}

    def in_arrival_order(self, name: str, topic: Topic) -> DataFrame:
        """Stream a topic through a dedicated replay, registered in `replays` under `name`."""
        self.replays[name] = Replay(self.spark, topic, f"{self.folder}/replays/{name}")
        return self.replays[name].as_topic().stream(self.spark)

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        queries = []
        with stopped_on_failure(queries):
            for replay in self.replays.values():
                queries += replay.start(interval)
            queries += super().start(interval)
        return queries

    def catch_up(self) -> DataFrame:
        for replay in self.replays.values():
            replay.catch_up()
        return super().catch_up()


def _latest_by_partition(rows: list[Row]) -> dict[int, ArrivalKey]:
    """Return the maximum `latest` per `msg_partition`. Nulls sort first, as in Spark."""

    def sort_key(row: Row) -> list[float]:
        return [-math.inf if part is None else part for part in row.latest]

    return {row.msg_partition: row.latest for row in sorted(rows, key=sort_key)}


def _arrival_key() -> Column:
    return array(unix_micros("msg_time"), "msg_partition", "msg_offset")


def _arrival_key_literal(key: ArrivalKey) -> Column:
    return lit(key).cast("array<bigint>")
