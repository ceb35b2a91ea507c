"""Batch collection runs that write poll responses to archives and feature tables."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_join, col

from skyrisk.functions.geo import COVERAGE_BOX, BoundingBox
from skyrisk.functions.times import parse_iso_timestamp
from skyrisk.operators.features import build_feature_table
from skyrisk.operators.sampling import Sampling
from skyrisk.operators.weather import enrich_with_weather, prune_observations
from skyrisk.plans.collection.summaries import risk_mix
from skyrisk.schemas import ENRICHED_RECORD, FLIGHT_RECORD
from skyrisk.session import cached, kept_on_disk, new_scratch_path
from skyrisk.sources.archives import (
    ENRICHED_ARCHIVE,
    FLIGHT_ARCHIVE,
    read_json_archive,
    write_json_archive,
)
from skyrisk.sources.feature_csv import write_feature_csv
from skyrisk.sources.polls import (
    POLL_ORIGIN,
    decode_state_vectors,
    sample_state_vectors,
)
from skyrisk.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

DATASET_SAMPLE_SIZE = 30


@dataclass(frozen=True)
class CollectionResult:
    """Output paths of a collection run, with the count and percentage of each risk level."""

    archive_path: str
    features_path: str
    risk_mix: dict[str, float | None]


def collect_snapshots(
    polls: DataFrame,
    output_dir: str,
    box: BoundingBox | None = COVERAGE_BOX,
    run_epoch: int | None = None,
) -> str:
    """Archive the polled flights in `box`, timestamped with `run_epoch`, and return the path."""
    records = decode_state_vectors(polls, box)
    return write_json_archive(
        records, output_dir, FLIGHT_ARCHIVE, _resolve_run_epoch(run_epoch)
    )


def collect_dataset(
    polls: DataFrame,
    observations: DataFrame,
    output_dir: str,
    box: BoundingBox | None = COVERAGE_BOX,
    sample_size: int = DATASET_SAMPLE_SIZE,
    run_epoch: int | None = None,
) -> CollectionResult:
    """Sample each poll, enrich with weather and risk, and write an archive and its feature table.

    Sampled flights without current weather are dropped and not replaced.
    """
    run_epoch = _resolve_run_epoch(run_epoch)
    features_path = f"{output_dir.rstrip('/')}/features_{run_epoch}.csv"
    risk_metrics = Observation()
    with cached(sample_state_vectors(polls, Sampling(sample_size), box)) as sample:
        weather = prune_observations(observations, sample)
        with kept_on_disk(
            enrich_with_weather(sample, weather).drop("observation_id")
        ) as enriched:
            archive_path = write_json_archive(
                enriched, output_dir, ENRICHED_ARCHIVE, run_epoch
            )
            features = build_feature_table(enriched).observe(
                risk_metrics, *risk_mix("delay_risk")
            )
            write_feature_csv(features, features_path)
    log.info(
        "run %d saved to %s, risk mix: %s", run_epoch, output_dir, risk_metrics.get
    )
    return CollectionResult(archive_path, features_path, risk_metrics.get)


def flight_snapshot_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all polled flights in the coverage box to a JSON archive and read them back."""
    polls = read_table(spark, data_dir, "state_payloads")
    path = collect_snapshots(polls, new_scratch_path(spark, "snapshots"))
    return (
        read_json_archive(spark, path, FLIGHT_RECORD)
        .withColumnRenamed("timestamp", "snapshot_time")
        .withColumn("sensors", array_join(col("sensors").cast("array<string>"), ","))
        .withColumn("fetch_time", parse_iso_timestamp("fetch_time"))
    )


def enriched_dataset_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and archive up to 30 flights per poll, then build features from the archive."""
    polls, observations = read_tables(
        spark, data_dir, "state_payloads", "weather_observations"
    )
    result = collect_dataset(polls, observations, new_scratch_path(spark, "dataset"))
    enriched = read_json_archive(spark, result.archive_path, ENRICHED_RECORD)
    features = build_feature_table(enriched, *POLL_ORIGIN.names)
    return features.withColumn("fetch_time", parse_iso_timestamp("fetch_time"))


def _resolve_run_epoch(run_epoch: int | None) -> int:
    return int(time.time()) if run_epoch is None else run_epoch
