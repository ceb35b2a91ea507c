"""K-means clustering of weather observations into regimes."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    stddev_pop,
    struct,
)

from skyrisk.models.training import feature_vector
from skyrisk.operators import filter_not_null
from skyrisk.session import new_scratch_path
from skyrisk.sources.tables import read_table

REGIME_MEASURES = (
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_gusts",
    "clouds",
    "precipitation",
)


def find_regimes(
    observations: DataFrame, centroids_path: str, num_regimes: int = 6
) -> DataFrame:
    """Assign each complete observation a `regime` and its `distance` to the regime's centroid.

    Features are standardised, so they have equal weight and distances are in standard
    deviations. The centroids are saved to `centroids_path` in the original units.
    """
    complete_df = filter_not_null(observations, *REGIME_MEASURES)
    stddevs = complete_df.agg(
        *[stddev_pop(name).alias(name) for name in REGIME_MEASURES]
    ).first()
    # Distances are translation invariant, so there is no need to subtract the mean.
    scales = {
        name: 1 / stddev if stddev else 0 for name, stddev in stddevs.asDict().items()
    }
    clustered = _assign_clusters(complete_df, scales, num_regimes)

    centroids = clustered.groupBy("regime").agg(
        count("*").alias("observations"),
        *[avg(name).alias(name) for name in REGIME_MEASURES]
    )
    centroids.write.parquet(centroids_path)
    saved_centroids = observations.sparkSession.read.schema(centroids.schema).parquet(
        centroids_path
    )
    entries = collect_list(struct("regime", struct(*REGIME_MEASURES)))
    centroid_map = saved_centroids.agg(map_from_entries(entries)).scalar()

    centroid = col("centres")[col("regime")]
    squared_diffs = [
        ((col(name) - centroid[name]) * scale) ** 2 for name, scale in scales.items()
    ]
    distance = sqrt(sum(squared_diffs)).alias("distance")
    return clustered.withColumn("centres", centroid_map).select(
        "observation_id", "regime", distance
    )


def weather_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the complete observations into six weather regimes."""
    observations = read_table(spark, data_dir, "weather_observations")
    return find_regimes(observations, new_scratch_path(spark, "regime-centres"))


def _assign_clusters(
    observations: DataFrame, scales: dict[str, float], num_regimes: int
) -> DataFrame:
    if not any(scales.values()):
        return observations.withColumn("regime", lit(0))
    scaled = [col(name) * scale for name, scale in scales.items()]
    features_df = observations.withColumn("features", feature_vector(scaled))
    k_means = KMeans(
        k=num_regimes, predictionCol="regime", maxIter=50, tol=0.01, seed=0
    )
    return k_means.fit(features_df).transform(features_df)
