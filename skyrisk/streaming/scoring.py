"""Score the enriched topic with a saved risk model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyrisk.models.risk_level import MODEL_INPUTS, predict_risk, train_on_archives
from skyrisk.operators import filter_not_null
from skyrisk.session import new_scratch_path
from skyrisk.sources.messages import MESSAGE_ID, decode_enriched
from skyrisk.sources.tables import read_table
from skyrisk.sources.topics import enriched_topic
from skyrisk.streaming.job import QuerySpec, StreamingJob, to_parquet


class ModelScoring(StreamingJob):
    """Appends the predicted and reported risk levels for every message with weather data."""

    def __init__(
        self, enriched: DataFrame, model_path: str | None, folder: str
    ) -> None:
        super().__init__(enriched.sparkSession, folder)
        records = filter_not_null(
            decode_enriched(enriched, "risk_level", *MODEL_INPUTS), "weather"
        )
        self._predictions = predict_risk(records, model_path).select(
            *MESSAGE_ID, col("risk_level").alias("stated_level"), "predicted_risk"
        )
        self._path = f"{folder}/predictions"

    def flows(self) -> list[QuerySpec]:
        return [QuerySpec("predictions", to_parquet(self._predictions, self._path))]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._predictions.schema).parquet(self._path)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a risk model on the saved archives and use it to score the enriched topic."""
    folder = new_scratch_path(spark, "model-scoring")
    model_path = train_on_archives(
        read_table(spark, data_dir, "archive_files"), f"{folder}/model"
    )
    return ModelScoring(
        enriched_topic(data_dir).stream(spark), model_path, folder
    ).catch_up()
