"""Parquet output tables written in atomic, idempotent loads.

A load is written to a hidden staging directory and committed by renaming it to
`load=<number>-<label>`. Readers never see a partial load, nothing is overwritten, and a load whose
label is already committed is skipped, so replaying a micro-batch is safe. Each table supports one
writer at a time.

A small manifest lists the latest `MAX_RECENT_LOADS` loads, so a long-running job can find its last
load without listing the directory. Only these loads are checked for duplicate labels.
"""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from skyrisk.session import cached
from skyrisk.sources.folders import Folder

MAX_RECENT_LOADS = 200

_LOAD_NUMBER_DIGITS = 10
_RECENT_LOADS_FILE = "_recent_loads"


class _OutputTable:
    """Base class for a table stored as a directory of numbered loads with an explicit schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = struct_type.toNullable()
        self.partition_by = partition_by

    def has_load(self, label: str) -> bool:
        """Return whether a recent load was committed with `label`."""
        return any(_parse_load_label(load) == label for load in self._recent_loads())

    def latest_label(self) -> str | None:
        """Return the label of the latest committed load, if any."""
        recent_loads = self._recent_loads()
        return _parse_load_label(recent_loads[-1]) if recent_loads else None

    def load_count(self) -> int:
        """Return the number of committed loads."""
        return _next_load_number(self._recent_loads())

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def _recent_loads(self) -> list[str]:
        """Return the names of the recently committed loads, oldest first.

        The manifest is written before the commit, so its last entry counts only if that load exists.
        """
        manifest = self.folder.read_note(_RECENT_LOADS_FILE)
        if manifest is None:
            return self.folder.find("load=*")[-MAX_RECENT_LOADS:]
        loads = manifest.splitlines()
        return loads if self.folder.has(loads[-1]) else loads[:-1]

    def _write_load(self, df: DataFrame, label: str) -> str:
        recent_loads = self._recent_loads()
        name = f"load={_next_load_number(recent_loads):0{_LOAD_NUMBER_DIGITS}d}-{label}"
        self._add(df, [*recent_loads, name][-MAX_RECENT_LOADS:])
        return name

    def _add(self, df: DataFrame, recent_loads: list[str]) -> None:
        """Commit `df` under the last name in `recent_loads` and update the manifest."""
        df = df.select(*[col(field.name).cast(field.dataType) for field in self.schema])
        with self.folder.staging(recent_loads[-1]) as path:
            self._write_files(df, path)
            self.folder.write_note(_RECENT_LOADS_FILE, "\n".join(recent_loads))

    def _write_files(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", self.partition_by)
        df.write.parquet(path, partitionBy=self.partition_by)

    def _read(
        self, paths: Collection[str], partitions: Collection | None = None
    ) -> DataFrame:
        if not paths:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*paths).select(*self.schema.names)
        return df if partitions is None else df.filter(self._is_in(partitions))

    def _is_in(self, partitions: Collection) -> Column:
        partition_col = col(self.partition_by)
        predicate = partition_col.isin(list(partitions))
        return predicate | partition_col.isNull() if None in partitions else predicate


class AppendTable(_OutputTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df`, unless a load with `label` is already committed."""
        if not self.has_load(label):
            self._write_load(df, label)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read([self.folder.path] if self.load_count() else [])

    def read_touched_by(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in `df`."""
        if not self.load_count():
            return self._read([])
        return self._read([self.folder.path], self.partitions_of(df))

    def compact_into(self, path: str) -> None:
        """Write a compacted, single-load copy of the table to the new directory `path`.

        The copy preserves the labels and load count, so a stopped job can resume with it in place
        of this directory. Do not swap a topic this way, as its consumers would reprocess it.
        """
        target = AppendTable(self.spark, path, self.schema, self.partition_by)
        if target.load_count():
            raise FileExistsError(f"{path} already holds loads")
        if loads := self._recent_loads():
            target._add(
                self.read() if self.partition_by else self.read().hint("rebalance"),
                loads,
            )


class OrderedLog(AppendTable):
    """An append-only table with sorted loads and strictly increasing file modification times.

    A file stream reads the oldest files first, so it consumes a load in order at any batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str],
        rows_per_file: int,
    ) -> None:
        super().__init__(spark, path, schema)
        self._order = order
        self._rows_per_file = rows_per_file

    def last_file(self) -> DataFrame:
        """Read the last data file of the latest load."""
        load_dir = Folder(self.spark, self.folder / self._recent_loads()[-1])
        return self._read([load_dir / name for name in _list_data_files(load_dir)[-1:]])

    def _write_files(self, df: DataFrame, path: str) -> None:
        writer = df.orderBy(*self._order).write.options(
            maxRecordsPerFile=self._rows_per_file
        )
        writer.parquet(path)
        load_dir = Folder(self.spark, path)
        load_dir.stamp_in_order(_list_data_files(load_dir))


class MergeTable(_OutputTable):
    """A copy-on-write table that reads each partition from the latest load containing it.

    A load rewrites only the affected partitions, or the whole table if it is unpartitioned.
    Loads written by this instance are deleted one load after they are superseded. Loads from
    other runs are never deleted; `outdated_loads` lists those that are safe to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._own_loads: set[str] = set()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`."""
        return self._read(
            [self.folder / path for path in self._current_parts()], partitions
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the partitions present in `df` with its rows."""
        if label and self.has_load(label):
            return
        active_loads = self._current_loads()
        new_load = self._write_load(df, label or "batch")
        for outdated_load in self._own_loads - active_loads:
            self.folder.remove(outdated_load)
        self._own_loads = (self._own_loads & active_loads) | {new_load}

    def merge(
        self,
        changes: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        touched: Collection | None = None,
    ) -> None:
        """Merge `changes` by overwriting the affected partitions with the output of `resolve`.

        `resolve` receives the union of the existing rows and the changes, flagged by `is_change`.
        A `label` is needed only if the merge is not idempotent. The merge runs in the table's own
        session, so adaptive query execution applies even to a micro-batch of a stateful stream.
        Passing the affected partitions as `touched` avoids an extra scan of the changes.
        """
        if label and self.has_load(label):
            return

        def merge_into(existing: DataFrame) -> None:
            combined = existing.withColumn("is_change", lit(False)).unionByName(
                changes.withColumn("is_change", lit(True)), allowMissingColumns=True
            )
            self.replace(resolve(combined), label)

        if touched is not None:
            merge_into(self.read(touched))
        elif self.partition_by and self.load_count():
            with cached(changes):
                if touched := self.partitions_of(changes):
                    merge_into(self.read(touched))
        else:
            merge_into(self.read())

    def outdated_loads(self) -> list[str]:
        """Return the paths of fully superseded loads, which are safe to delete."""
        older_loads = set(self.folder.find("load=*")[:-1])
        return [
            self.folder / name for name in sorted(older_loads - self._current_loads())
        ]

    def _current_parts(self) -> list[str]:
        if not self.partition_by:
            return self._recent_loads()[-1:]
        partition_paths = self.folder.find(f"load=*/{self.partition_by}=*")
        return list({path.partition("/")[2]: path for path in partition_paths}.values())

    def _current_loads(self) -> set[str]:
        return {path.partition("/")[0] for path in self._current_parts()}


def open_append_table(spark: SparkSession, path: str) -> AppendTable:
    """Open an existing append-only table, inferring its schema and partitioning from its files."""
    df = spark.read.parquet(path)
    # Spark places discovered partition columns last.
    partition_by = df.columns[-1] if df.columns[-1] != "load" else None
    return AppendTable(spark, path, df.drop("load").schema, partition_by)


def _parse_load_label(load_name: str) -> str:
    return load_name.partition("-")[2]


def _next_load_number(loads: list[str]) -> int:
    return int(loads[-1].removeprefix("load=").partition("-")[0]) + 1 if loads else 0


def _list_data_files(load_dir: Folder) -> list[str]:
    """List a load's data files, sorted by task number and then by write order within the task."""

    def sort_key(name: str) -> list[int]:
        return [
            int(number) for number in re.match(r"part-(\d+)-.*c(\d+)\.", name).groups()
        ]

    return sorted(load_dir.find("part-*"), key=sort_key)
