"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter
from random import Random

import pytest

from skyrisk.llm.backoff import BackoffConfig, score_documents
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    blank_words,
    documents,
    generate_text,
    add_dirty_data,
)

TWO_LEVEL_FAN_OUT_MODEL = BackoffConfig(block_bytes=5_000, fan_out=3)


def count_ngrams(texts: list[str | None], max_order: int) -> Counter:
    return Counter(
        tuple(words[end - order : end])
        for words in map(blank_words, texts)
        for end in range(1, len(words) + 1)
        for order in range(min(end, max_order) + 1)
    )


def reference_score(
    doc_id: int, text: str | None, counts: Counter, model: BackoffConfig
) -> tuple:
    def score_ngram(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (counts[()] + 1)
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return model.discount * score_ngram(ngram[1:])

    words = blank_words(text)
    ngrams = [
        tuple(words[max(end - model.order, 0) : end])
        for end in range(1, len(words) + 1)
    ]
    log_score = math.fsum(math.log10(score_ngram(ngram)) for ngram in ngrams)
    backoff_count = sum(len(ngram) > 1 and not counts[ngram] for ngram in ngrams)
    oov_count = sum(not counts[ngram[-1:]] for ngram in ngrams)
    perplexity = 10 ** (-log_score / len(words)) if words else None
    return doc_id, len(words), backoff_count, oov_count, log_score, perplexity


def generate_mixed_texts(seed: int) -> list[str | None]:
    rng = Random(seed)
    texts = [generate_text(rng, rng.randrange(80), "a B é") for _ in range(60)]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        *texts[:3],
        generate_text(rng, 20_000, "a B"),
        "a " * 5000,
    ]


@pytest.mark.parametrize(
    "model",
    [
        BackoffConfig(),
        BackoffConfig(4, 0.5, block_bytes=20_000),
        BackoffConfig(1),
        TWO_LEVEL_FAN_OUT_MODEL,
    ],
)
def test_leave_one_out_scores_match_reference_across_block_sizes(spark, model):
    texts = generate_mixed_texts(12)
    counts = count_ngrams(texts, model.order)
    expected = [
        reference_score(doc_id, text, counts - count_ngrams([text], model.order), model)
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        score_documents(add_dirty_data(documents(spark, texts)), model=model), expected
    )


@pytest.mark.parametrize(
    "training", [generate_mixed_texts(13), []], ids=["some", "none"]
)
@pytest.mark.parametrize("fan_out", [2, 4096])
def test_uses_only_training_corpus_for_ngram_counts(spark, training, fan_out):
    model = BackoffConfig(block_bytes=50_000, fan_out=fan_out)
    texts = generate_mixed_texts(14)
    counts = count_ngrams(training, model.order)
    scores = score_documents(
        documents(spark, texts), add_dirty_data(documents(spark, training)), model
    )
    assert_rows(
        scores,
        [reference_score(n, text, counts, model) for n, text in enumerate(texts)],
    )


def test_score_matches_manual_calculation(spark):
    scores = score_documents(
        documents(spark, ["a b d x"]), documents(spark, ["a b c a b", "b d"])
    )
    # S(a) = 3/8 and S(b | a) = 2/2. S(d | a b) backs off to the bigram: 0.4 * 1/3.
    # x is out of vocabulary, so it backs off twice: 0.4 * 0.4 * 1/8.
    product = 3 / 8 * 0.4 / 3 * 0.16 / 8
    assert_rows(scores, [(0, 4, 2, 1, math.log10(product), product**-0.25)])


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_corpus_and_blank_documents(spark, texts):
    expected = [(doc_id, 0, 0, 0, 0.0, None) for doc_id in range(len(texts))]
    assert_rows(score_documents(documents(spark, texts)), expected)
