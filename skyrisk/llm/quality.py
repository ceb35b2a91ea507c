"""A quality classifier using pooled random-indexing word vectors and a calibrated two-layer network.

The word vectors are learned from the whole corpus, and the network from a bounded sample of the
labelled documents. A document's score depends only on its text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyrisk.llm.batches import map_text_to_double
from skyrisk.llm.corpus import readable, select_texts
from skyrisk.llm.examples import collect_examples, sampling_key
from skyrisk.llm.network import NeuralNetwork, fit_network
from skyrisk.llm.word_vectors import POOLED_WIDTH, WordVectors, fit_word_vectors

MAX_EXAMPLES = 40_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. It takes 8 MB regardless of corpus size."""

    vectors: WordVectors
    network: NeuralNetwork

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""
        return map_text_to_double(
            lambda texts: self.network.probabilities(self.vectors.pool(texts)),
            readable(text),
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on `labels` with columns `doc_id` and `quality` (1 for good, 0 for bad).

    The network trains on at most `max_examples` labelled documents, sampled by id hash. Other label
    values and labels without a document are ignored, and conflicting labels resolve to 0.
    If either class is missing, every text gets the same score (0.5 if there are no labels).
    """
    vectors = fit_word_vectors(documents)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("turn", sampling_key())
    )
    examples = collect_examples(
        documents, valid_labels, max_examples, vectors.pool, POOLED_WIDTH
    )
    return QualityModel(vectors, fit_network(*examples))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` (1 if score >= 0.5, else 0)."""
    scored = select_texts(documents).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged and without a shuffle.

    Each row is scored on its own text, including duplicate rows and rows with a null id.
    """
    return documents.filter(model.score("text") >= threshold)
