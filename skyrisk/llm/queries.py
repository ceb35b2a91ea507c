"""Queries that apply the corpus operators to the tables in a data directory."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from skyrisk.llm import (
    backoff,
    decontamination,
    languages,
    licenses,
    packing,
    quality,
    sharding,
)
from skyrisk.llm.corpus import is_held_out, read_corpus_table, select_texts
from skyrisk.llm.jaccard.join import similarity_components
from skyrisk.llm.jaccard.shingles import SimilarityConfig
from skyrisk.llm.personal_data.mentions import SEED_RULES
from skyrisk.llm.personal_data.spans import find_personal_data
from skyrisk.session import new_scratch_path

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(
    shingle_words=4, threshold=Fraction(85, 100)
)
NUM_SHARDS = 64


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    return similarity_components(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and from which items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = decontamination.measure_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    item_ids = array_distinct(col("passages.item_id").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(_format_sorted_list(item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third's labels."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = quality.fit_quality_model(documents, labels.filter(~is_held_out()))
    scores = quality.score_quality(documents, model)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of rule-based spans, plus a list of all spans, per document."""
    documents = _read_documents(spark, data_dir)
    kinds = list(SEED_RULES)
    is_rule_based = ~col("learned")
    entry = struct(
        array_position(lit(kinds), col("kind")),
        "start",
        concat_ws(":", "kind", "start", "end").alias("text"),
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, entry))).text, ",")

    doc_ids = select_texts(documents).select("doc_id")
    spans = find_personal_data(documents).dropna(subset="doc_id")
    rows = doc_ids.unionByName(spans, allowMissingColumns=True)
    return rows.groupBy("doc_id").agg(
        *(
            count_if(is_rule_based & (col("kind") == kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(is_rule_based), 256).alias("base_sha256"),
        format_spans(col("kind").isNotNull()).alias("spans"),
        count_if("learned").alias("n_learned"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sequences with their length bucket and position in a batch."""
    return packing.plan_batches(_read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third."""
    documents = _read_documents(spark, data_dir)
    model = languages.fit_language_model(documents.filter(~is_held_out()))
    predictions = languages.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shards and read back each document's shard, size and checksum."""
    output_dir = new_scratch_path(spark, "shards")
    shards = sharding.generate_shard_names(NUM_SHARDS)
    return sharding.write_shards(
        _read_documents(spark, data_dir), output_dir, shards
    ).select(
        "doc_id",
        "slot",
        "shard",
        octet_length("text").cast("long").alias("n_bytes"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return backoff.score_documents(_read_documents(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names a licence and which licence notices it contains."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.start").cast("long").alias("first_word"),
        array_max("named.start").cast("long").alias("last_word"),
        _format_sorted_list(array_distinct("named.label")).alias("base_labels"),
        _format_sorted_list(col("labels")).alias("labels"),
        "score",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _format_sorted_list(values: Column) -> Column:
    return array_join(sort_array(values), ",")
