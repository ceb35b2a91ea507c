"""Readers for the Parquet input tables.

Each table is stored in the data directory as `<name>.parquet`, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from skyrisk.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of the table `name`."""
    return spark.read.schema(TABLES[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from `data_dir`."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]
