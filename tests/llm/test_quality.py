"""Tests for the quality classifier: held-out accuracy, calibration and data leakage."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skyrisk.llm.corpus import read_corpus_table
from skyrisk.llm.network import calibrate_temperature, fit_network, sigmoid
from skyrisk.llm.quality import drop_low_quality, fit_quality_model, score_quality
from skyrisk.llm.queries import quality_scores
from skyrisk.llm.word_vectors import DIMENSIONS, fit_word_vectors
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_rows,
    documents,
    generate_text,
    table,
    add_dirty_data,
)


def generate_quality_corpus(count: int) -> tuple[list[str], list[dict]]:
    """Generate texts and quality labels: prose (1) for odd IDs, a repeated word (0) for even IDs."""
    rng = Random(6)
    texts = [
        generate_text(rng, 60) if n % 2 else f"{generate_text(rng, 1)}!! " * 60
        for n in range(count)
    ]
    return texts, [{"doc_id": doc_id, "quality": doc_id % 2} for doc_id in range(count)]


def test_held_out_accuracy_and_brier_score_on_sample_data(spark, sample_data):
    labels_df = read_corpus_table(spark, sample_data, "labels")
    results = (
        quality_scores(spark, sample_data)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (results.predicted == results.quality).groupby(
        results.quality
    ).mean().min() >= 0.9
    assert ((results.score - results.quality) ** 2).mean() < 0.03


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tmp_path_factory):
    texts, labels = generate_quality_corpus(60)
    baseline_dir = write_data_folder(
        tmp_path_factory.mktemp("a"), documents=document_rows(texts), labels=labels
    )
    scores = collect_sorted_rows(quality_scores(spark, baseline_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    assert 0 < len(held_out_ids) < len(texts)

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    modified_rows = document_rows(texts, lang="xx", source="elsewhere")[::-1]
    modified_dir = write_data_folder(
        tmp_path_factory.mktemp("b"), documents=modified_rows, labels=flipped_labels
    )
    assert_rows(quality_scores(spark, modified_dir), scores)


def test_scoring_and_filtering_handle_dirty_rows_and_labels(spark):
    texts, labels = generate_quality_corpus(90)
    invalid_labels = [
        {"doc_id": None, "quality": 1},
        {"doc_id": 1},
        {"doc_id": 999, "quality": 0},
    ]
    docs_df = add_dirty_data(
        documents(spark, [*texts, *EDGE_CASE_TEXTS, generate_text(Random(7), 300_000)])
    )
    model = fit_quality_model(
        docs_df, table(spark, "labels", labels * 2 + invalid_labels), max_examples=50
    )

    scores = dict(score_quality(docs_df, model).select("doc_id", "score").collect())
    assert len(scores) == 100 and all(0 <= score <= 1 for score in scores.values())
    assert scores[90] == pytest.approx(scores[91])
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.where("doc_id < 90").collect()} == set(
        range(1, 90, 2)
    )


@pytest.mark.parametrize("texts", [[], ["one", None]])
def test_model_without_labels_accepts_all_documents(spark, texts):
    docs_df = documents(spark, texts)
    model = fit_quality_model(docs_df, table(spark, "labels", []))
    assert_rows(
        score_quality(docs_df, model),
        [(doc_id, 0.5, 1) for doc_id in range(len(texts))],
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "we quickly ran"]
    vectors = fit_word_vectors(documents(spark, texts))
    cat, dog, quickly = vectors.pool(pa.array(["cat", "dog", "quickly"]))[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ quickly) < 0.6


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(8).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000])
    assert (
        (network.probabilities(points[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.95


def test_single_class_network_predicts_smoothed_prior():
    network = fit_network(np.ones((8, 3)), np.ones(8, int))
    assert network.probabilities(np.zeros((1, 3))) == pytest.approx([0.9])


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(9)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert calibrate_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
