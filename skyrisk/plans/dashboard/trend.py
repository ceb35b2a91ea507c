"""The dashboard's cumulative risk trend.

A chart point is added when the first message of each second arrives. It holds the cumulative
counts at that moment, so the remaining messages in that second appear only in later points.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from skyrisk.functions.risk import LEVEL_COLUMNS, count_levels
from skyrisk.functions.times import DAY, format_time_of_day, floor_to
from skyrisk.operators.sequences import MergeableAggregate, with_running_aggregates
from skyrisk.sources.messages import ARRIVAL_ORDER, decode_enriched
from skyrisk.sources.tables import read_table

MAX_CHART_POINTS = 50


def count_by_second(records: DataFrame) -> DataFrame:
    """Count messages per second and risk level, with each second's first message as `opener`."""
    first_msg = F.min(struct(*ARRIVAL_ORDER, "risk_level")).alias("opener")
    return records.groupBy(unix_seconds("msg_time").alias("second")).agg(
        *count_levels(), first_msg
    )


def point_columns() -> list[Column]:
    """Return the chart point columns, given the counts for earlier seconds in `<level>_before`."""
    counts = [
        zeroifnull(f"{name}_before")
        + col("opener.risk_level").eqNullSafe(level).cast("long")
        for name, level in LEVEL_COLUMNS.items()
    ]
    label = format_time_of_day(timestamp_seconds("second")).alias("label")
    return [label, *[count.alias(name) for name, count in zip(LEVEL_COLUMNS, counts)]]


def build_trend_history(
    records: DataFrame, points_shown: int = MAX_CHART_POINTS
) -> DataFrame:
    """Return all historical chart points, flagging the latest `points_shown` as `on_chart`."""
    point_count = MergeableAggregate(F.sum, lit(1))
    prior_counts = {
        f"{name}_before": MergeableAggregate(F.sum, name) for name in LEVEL_COLUMNS
    }
    running_totals = with_running_aggregates(
        count_by_second(records),
        keys=[],
        order=["second"],
        sliced_by=floor_to("second", DAY),
        before={**prior_counts, "points_before": point_count},
        overall={"points": point_count},
    )
    return running_totals.select(
        timestamp_seconds("second").alias("point_time"),
        *point_columns(),
        (col("points") - zeroifnull("points_before") <= points_shown).alias("on_chart"),
    )


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the cumulative risk trend, flagging the 50 displayed points."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return build_trend_history(decode_enriched(messages, "risk_level"))
