"""Tests for polynomial prefix hashes against Horner's method and direct string comparison."""

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa

from skyrisk.llm.fingerprints import (
    HASH_PARAMS,
    PrefixHashes,
    compare_spans,
    fingerprint_documents,
)
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_dirty_data


def horner_fingerprint(text: str | None) -> str:
    text, digest = text or "", ""
    for prime, base in HASH_PARAMS:
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % prime
        digest += f"{value:08x}"
    return f"{len(text):x}-{digest}"


def test_fingerprints_match_polynomial_hash_of_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "\x00\x00",
        "\U0010ffff" * 3000,
        "é" * 700_000 + "a",
        "ab",
        "ba",
    ]
    fingerprints_df = fingerprint_documents(add_dirty_data(documents(spark, texts)))
    expected = [
        (doc_id, len(text or ""), horner_fingerprint(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(fingerprints_df, expected + expected[::3])


def test_longest_common_extensions_match_direct_comparison():
    rng = Random(1)
    left_texts, right_texts = (
        ["".join(rng.choices("a😀", [20, 1], k=rng.randrange(60))) for _ in range(500)]
        for _ in range(2)
    )
    left_starts, right_starts = (
        np.array([rng.randint(0, len(text)) for text in texts])
        for texts in (left_texts, right_texts)
    )
    left_hashes = PrefixHashes(pa.array(left_texts))
    right_hashes = PrefixHashes(pa.array(right_texts))
    cases = zip(left_texts, left_starts, right_texts, right_starts)
    expected = [len(commonprefix([left[i:], right[j:]])) for left, i, right, j in cases]
    assert (
        left_hashes.extensions(left_starts, right_hashes, right_starts).tolist()
        == expected
    )


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    cases = [
        ("abcdefgh", "abcXYfgh", 3, 3, 0.75),
        ("aaaa", "aa", 2, 0, 0.5),
        ("same", "same", 4, 0, 1.0),
        ("tail", "a tail", 0, 4, 4 / 6),
        (None, "", 0, 0, 1.0),
        ("x", None, 0, 0, 0.0),
    ]
    pairs = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    pairs_df = spark.createDataFrame(pairs, "doc_id long, text string, older string")
    result_df = fingerprint_documents(pairs_df, ["older"]).select("doc_id", "older.*")
    assert_rows(
        result_df,
        [(n, horner_fingerprint(case[1]), *case[2:]) for n, case in enumerate(cases)],
    )


def test_compares_spans_at_arbitrary_offsets(spark):
    span_pairs = [
        (0, "the cat sat", 4, "a cat slept", 2, 5),
        (1, "the cat sat", 4, "a cat slept", 2, 6),
        (2, "abc", -7, "abc", None, 3),
        (3, "abc", 9, None, 0, None),
    ]
    schema = "doc_id long, text string, start int, other_text string, other_start int, length int"
    result_df = compare_spans(spark.createDataFrame(span_pairs, schema))
    expected = [(0, 5, True), (1, 5, False), (2, 3, True), (3, 0, True)]
    assert_rows(result_df.select("doc_id", "extension", "equal"), expected)


def test_empty_corpus_returns_no_fingerprints(spark):
    assert_rows(fingerprint_documents(documents(spark, []), keep=["source"]), [])
