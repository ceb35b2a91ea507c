"""Archives of collection runs, named `<kind>_<epoch>.json`.

An archive is either a single JSON array file or a directory of JSON Lines files. Both layouts
can be read, but jobs write only JSON Lines, which supports parallel reads and writes.

Readers return *raw archives*: rows of `file_name` and `file_text`, a JSON array. A JSON Lines
archive yields one such row per record, with a `first_pos` that preserves record order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    from_json,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    replace,
    split,
    url_decode,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from skyrisk.schemas import ENRICHED_RECORD, TEXT, prune_schema, record
from skyrisk.sources.folders import Folder, input_files
from skyrisk.sources.messages import JSON_WITH_NULLS, flatten_enriched
from skyrisk.sources.polls import POLL_ORIGIN
from skyrisk.sources.strict_json import (
    parse_json_object,
    parse_json_array,
    explode_json_array,
)

FLIGHT_ARCHIVE = "sample_flights"
ENRICHED_ARCHIVE = "enriched_flights"

_ENRICHED_PATTERN = f"{ENRICHED_ARCHIVE}_*.json"
# Exclusive upper bound on records per poll, since arrays are indexed by 32-bit integers.
_POSITIONS_PER_POLL = 2**31


def write_json_archive(
    records: DataFrame, folder: str, kind: str, run_epoch: int
) -> str:
    """Write records to a new archive and return its path. Never overwrite an existing archive."""
    archive_dir = Folder(records.sparkSession, folder)
    name = f"{kind}_{run_epoch}.json"
    with archive_dir.staging(name) as staging_path:
        records.write.options(**JSON_WITH_NULLS).json(staging_path)
    return archive_dir / name


def read_json_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_json_archive` output with the `POLL_ORIGIN` and `schema` columns."""
    return spark.read.schema(record(POLL_ORIGIN, schema)).json(path, mode="FAILFAST")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` of each enriched archive in `folder`, including zero-byte files."""
    archive_dir = Folder(spark, folder)
    if not archive_dir.last(_ENRICHED_PATTERN):
        return spark.sql("SELECT '' AS file_name LIMIT 0")
    path = url_decode(replace("uri", lit("+"), lit("%2B")))
    name = regexp_extract(path, rf"/({ENRICHED_ARCHIVE}_[^/]*\.json)(/part-[^/]*)?$", 1)
    files = input_files(spark.read.text(archive_dir / _ENRICHED_PATTERN))
    return files.filter(name != "").select(name.alias("file_name")).distinct()


def read_all_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all enriched archives in `folder` as raw text, leaving the file listing to Spark."""
    latest_name = Folder(spark, folder).last(_ENRICHED_PATTERN)
    return read_archives(spark, folder, [_ENRICHED_PATTERN] if latest_name else [])


def read_archives(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read the named enriched archives as raw text. Zero-byte files produce no rows."""
    if not names:
        return spark.sql("SELECT '' AS file_name, '' AS file_text LIMIT 0")
    paths = [f"{folder.rstrip('/')}/{name}" for name in names]
    json_arrays = spark.read.text(
        paths, wholetext=True, pathGlobFilter=_ENRICHED_PATTERN
    ).select(
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("file_text"),
        lit(0).alias("first_pos"),
    )
    origin = from_json("value", POLL_ORIGIN)
    json_lines = spark.read.text(paths, pathGlobFilter="part-*").select(
        element_at(split("_metadata.file_path", "/"), -2).alias("file_name"),
        concat(lit("["), "value", lit("]")).alias("file_text"),
        (origin["poll_id"] * _POSITIONS_PER_POLL + origin["pos"]).alias("first_pos"),
    )
    return json_arrays.unionByName(json_lines)


def read_latest_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest enriched archive in `folder` as raw text, without opening other files."""
    latest_name = Folder(spark, folder).last(_ENRICHED_PATTERN)
    return read_archives(spark, folder, [latest_name] if latest_name else [])


def filter_enriched_archives(raw_archives: DataFrame) -> DataFrame:
    """Filter to enriched archives, excluding other kinds and leftover temporary files."""
    name = col("file_name")
    return raw_archives.filter(
        name.startswith(f"{ENRICHED_ARCHIVE}_") & name.endswith(".json")
    )


def parse_archives(raw_archives: DataFrame, *fields: str) -> DataFrame:
    """Parse enriched archives, adding a `records` array and a `readable` flag.

    A row is readable only if its text is one complete JSON array of objects; otherwise `records`
    is null. Records contain the requested `fields`, as in `decode_enriched`.
    """
    schema = prune_schema(ENRICHED_RECORD, fields)
    parsed = parse_json_array(
        filter_enriched_archives(raw_archives), col("file_text"), schema, "records"
    )
    return parsed.withColumn("readable", col("records").isNotNull())


def explode_archives(archives: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed archives into one flattened row per record, with `file_name` and `pos`.

    With `keep_empty`, a readable archive with no records yields one row with a null `pos`.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    first_pos = (
        col("first_pos") if "first_pos" in archives.columns else lit(0).cast("long")
    )
    records = archives.filter("readable").select(
        "*", explode_fn("records").alias("index", "record")
    )
    pos = (first_pos + col("index")).alias("pos")
    return flatten_enriched(records.select("file_name", pos, "record.*"))


def parse_archive_records(
    raw_archives: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Parse raw archives and explode them into one row per record."""
    return explode_archives(parse_archives(raw_archives, *fields), keep_empty)


def parse_archive_records_lenient(raw_archives: DataFrame, *fields: str) -> DataFrame:
    """Return flattened records from each archive that is a JSON array, skipping malformed ones."""
    elements = explode_json_array(
        filter_enriched_archives(raw_archives), col("file_text"), "json"
    ).select("json")
    records = parse_json_object(
        elements, col("json"), prune_schema(ENRICHED_RECORD, fields)
    )
    return flatten_enriched(records.filter(~col("malformed")).drop("json", "malformed"))


def parse_archive_records_with_json(raw_archives: DataFrame, *fields: str) -> DataFrame:
    """Like `parse_archive_records`, but include each record's full source JSON in `json`."""
    raw_records = from_json("file_text", ArrayType(TEXT))
    records_with_json = zip_with(
        "records", raw_records, lambda parsed, raw: parsed.withField("json", raw)
    )
    return explode_archives(
        parse_archives(raw_archives, *fields).withColumn("records", records_with_json)
    )
