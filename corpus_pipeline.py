"""Build training batches from a raw corpus: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All but the last preserve their input columns. See `skyrisk.llm` for how nulls, duplicate rows and
empty tables are handled.

    spark-submit corpus_pipeline.py --data /data/tables --output /data/prepared
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from skyrisk.llm.corpus import is_held_out, read_corpus_table
from skyrisk.llm.decontamination import drop_contaminated
from skyrisk.llm.jaccard.join import drop_near_duplicates
from skyrisk.llm.packing import pack_documents
from skyrisk.llm.personal_data.spans import find_personal_data, redact
from skyrisk.llm.quality import drop_low_quality, fit_quality_model
from skyrisk.session import build_session, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop rows scoring below 0.5.

    Null text is scored as empty text. If `sf_dir` has no labels, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = fit_quality_model(read_corpus_table(spark, sf_dir, "documents"), labels)
    return drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Null and empty
    texts never match other documents and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped.

    Rows with null text are unchanged. Rows with a null or duplicate id are still redacted.
    """
    redacted = redact(docs, find_personal_data(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its text, length bucket, batch and batch slot.

    Null and empty texts are returned without a batch. Duplicate rows are packed once.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final result.

    Each stage writes Parquet to a new directory under `output` (by default, a shared scratch
    path), which the next stage reads back.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output.rstrip('/')}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="where to write each stage's result"
    )
    args = parser.parse_args()
    run(build_session("skyrisk corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
