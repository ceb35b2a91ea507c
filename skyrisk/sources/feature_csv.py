"""Read and write the feature table as RFC 4180 CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from skyrisk.operators.features import FEATURE_SOURCES
from skyrisk.schemas import ENRICHED_RECORD, record

# Override Spark's defaults to escape quotes by doubling them and to preserve whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _declared_type(field_path: str) -> DataType:
    data_type = ENRICHED_RECORD
    for name in field_path.split("."):
        data_type = data_type[name].dataType
    return data_type


FEATURE_SCHEMA = record(
    **{name: _declared_type(source) for name, source in FEATURE_SOURCES.items()}
)


def write_feature_csv(features: DataFrame, path: str) -> None:
    """Write the feature columns with a header. Empty strings and nulls become empty fields."""
    features.select(*FEATURE_SCHEMA.names).write.options(**_CSV_OPTIONS).csv(
        path, emptyValue=""
    )


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV written by `write_feature_csv`, including multiline values."""
    reader = spark.read.schema(FEATURE_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST")
