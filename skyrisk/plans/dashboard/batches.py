"""Message counts per poll batch, where a batch is all messages with the same snapshot time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from skyrisk.functions.risk import UNKNOWN_LEVEL
from skyrisk.functions.times import DAY, floor_to
from skyrisk.operators import filter_not_null
from skyrisk.operators.sequences import MergeableAggregate, with_running_aggregates
from skyrisk.sources.messages import union_topics, decode_enriched, decode_flights
from skyrisk.sources.tables import read_table, read_tables


def count_batch_levels(enriched: DataFrame) -> DataFrame:
    """Count enriched messages per batch and risk level, adding the batch total to each row."""
    counts = (
        decode_enriched(enriched, "timestamp", "risk_level")
        .fillna({"risk_level": UNKNOWN_LEVEL})
        .groupBy(col("timestamp").alias("batch_time"), "risk_level")
        .agg(count("*").alias("messages"))
    )
    batch_total = F.sum("messages").over(Window.partitionBy("batch_time"))
    return counts.withColumn("batch_total", batch_total)


def count_batch_messages(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Count each batch's messages on both topics, with running totals."""
    batch_counts = (
        filter_not_null(
            decode_flights(union_topics(raw, enriched), "timestamp"), "timestamp"
        )
        .groupBy(col("timestamp").alias("batch_time"))
        .agg(
            count_if("is_raw").alias("raw_count"),
            count_if(~col("is_raw")).alias("enriched_count"),
        )
    )
    running_totals = with_running_aggregates(
        batch_counts,
        keys=[],
        order=["batch_time"],
        sliced_by=floor_to("batch_time", DAY),
        before={
            "batches_before": MergeableAggregate(F.sum, lit(1)),
            "raw_before": MergeableAggregate(F.sum, "raw_count"),
            "enriched_before": MergeableAggregate(F.sum, "enriched_count"),
        },
    )
    return running_totals.select(
        "batch_time",
        (zeroifnull("batches_before") + 1).alias("batch_number"),
        "raw_count",
        "enriched_count",
        (zeroifnull("raw_before") + col("raw_count")).alias("raw_total"),
        (zeroifnull("enriched_before") + col("enriched_count")).alias("enriched_total"),
    )


def batch_risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched messages in each poll batch by risk level."""
    return count_batch_levels(read_table(spark, data_dir, "enriched_messages"))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw and enriched messages per poll batch, with running totals."""
    return count_batch_messages(
        *read_tables(spark, data_dir, "flight_messages", "enriched_messages")
    )
