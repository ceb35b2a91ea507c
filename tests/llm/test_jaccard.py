"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from skyrisk.llm.corpus import workspace
from skyrisk.llm.jaccard import join
from skyrisk.llm.jaccard.components import connected_components
from skyrisk.llm.jaccard.join import drop_near_duplicates, similarity_components
from skyrisk.llm.jaccard.rtree import CountRTree
from skyrisk.llm.jaccard.shingles import (
    NUM_COUNTERS,
    SimilarityConfig,
    compute_frequency_levels,
    count_vector,
    select_rarest_shingles,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    blank_words,
    documents,
    generate_text,
    add_dirty_data,
)

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(4, Fraction(85, 100))


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[endpoint] for endpoint in edge)
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def find_similar_pairs(
    sets: dict[int, set], threshold: Fraction
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(sets.items(), 2)
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]


def brute_force_clusters(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    width, shingles = similarity.shingle_words, {}
    for doc_id, text in texts.items():
        words = blank_words(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    labels = least_reachable(
        shingles, find_similar_pairs(shingles, similarity.threshold)
    )
    sizes = Counter(labels.values())
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], sizes[labels[doc_id]])
        for doc_id in texts
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicate_texts() -> dict[int, str | None]:
    """Generate near-threshold clusters, edit chains, shared boilerplate, and long and short texts."""
    rng = Random(2)
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 40)
    long_text = generate_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A  b\n",
        "a b b",
        "a b b b",
        "a b b b b",
    ]
    texts += [base_text] * 20 + [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(80)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        apply_random_edits(rng, long_text, 2000),
    ]
    for _ in range(3):
        texts.append(generate_text(rng, 120))
        for _ in range(25):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, tile_rows",
    [
        (NEAR_DUPLICATE_SIMILARITY, 1024),
        (NEAR_DUPLICATE_SIMILARITY, 12),
        (SimilarityConfig(), 30),
    ],
)
def test_components_match_brute_force_across_tile_sizes(spark, similarity, tile_rows):
    texts = generate_near_duplicate_texts()
    components_df = similarity_components(
        add_dirty_data(documents(spark, texts)), similarity, tile_rows
    )
    assert_rows(components_df, brute_force_clusters(texts, similarity))


def test_deduplication_keeps_min_id_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(24)]
    # The texts have 20, 16 and 12 shingles: 16/20 is exactly the 80% threshold; 12/16 is below it.
    texts = [
        "alone",
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[:16]),
        None,
        "",
        "",
    ]
    docs_df = add_dirty_data(documents(spark, [*texts, "ALONE"]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, 0, 1, 3, 4, 5, 6)],
    )


def test_templated_pages_below_threshold_are_pruned_before_comparison(
    spark, monkeypatch
):
    member_counts = []
    original_spanning_links = join.spanning_links

    def count_members(members_df, *args):
        member_counts.append(members_df.count())
        return original_spanning_links(members_df, *args)

    monkeypatch.setattr(join, "spanning_links", count_members)
    template = " ".join(f"w{i}" for i in range(100))
    pages = [
        " ".join([template, *(f"p{page}-{n}" for n in range(12))])
        for page in range(300)
    ]
    components_df = similarity_components(
        documents(spark, pages), NEAR_DUPLICATE_SIMILARITY
    )
    assert_rows(components_df, [(page, 109, page, 1) for page in range(300)])
    assert member_counts == [0, 0]


def test_empty_corpus_returns_no_components(spark):
    assert_rows(similarity_components(documents(spark, [])), [])


def test_rtree_matches_brute_force_with_few_verifications():
    rng = Random(3)
    bases = [rng.sample(range(10**6), rng.randint(1, 300)) for _ in range(150)]
    sets = [
        set(rng.sample(base, round(len(base) * fraction)))
        for base in bases
        for fraction in (1, 0.9, 0.8)
    ]
    tiles = np.array([rng.randrange(2) for _ in sets])
    verified_pairs = []

    def verify(left: int, right: int) -> bool:
        verified_pairs.append((left, right))
        return len(
            sets[left] & sets[right]
        ) >= NEAR_DUPLICATE_SIMILARITY.threshold * len(sets[left] | sets[right])

    counts = np.array(
        [count_vector(np.array(list(tokens), np.uint64)) for tokens in sets]
    )
    labels = np.arange(len(sets))
    CountRTree(tiles, counts.sum(axis=1), counts).connect(
        NEAR_DUPLICATE_SIMILARITY, labels, verify
    )

    edges = [
        (a, b)
        for a, b in find_similar_pairs(
            dict(enumerate(sets)), NEAR_DUPLICATE_SIMILARITY.threshold
        )
        if tiles[a] == tiles[b]
    ]
    assert labels.tolist() == list(least_reachable(range(len(sets)), edges).values())
    assert 50 < len(verified_pairs) < len(sets)


def test_rtree_verifies_each_duplicate_point_once():
    counts = np.ones((3000, 8), int)
    labels = np.arange(3000)
    verified_pairs = []
    tree = CountRTree(np.zeros(3000, int), counts.sum(axis=1), counts)
    tree.connect(
        NEAR_DUPLICATE_SIMILARITY,
        labels,
        lambda *pair: verified_pairs.append(pair) is None,
    )
    assert not labels.any() and len(verified_pairs) == 2999


def test_frequent_shingles_are_selected_last():
    counters = np.full(NUM_COUNTERS, 100)
    counters[[1, 2, 3]] = 5000, 120, 400
    assert select_rarest_shingles(
        np.arange(5, dtype=np.uint64), 4, compute_frequency_levels(counters)
    ).tolist() == [0, 2, 4, 3]


def test_long_shuffled_chain_forms_single_component(spark):
    chain = Random(4).sample(range(1, 200), 40)
    edges = [*zip(chain, chain[1:]), (300, 301), (301, 300), (400, 400)]
    with workspace(spark, "chain") as store:
        components_df = connected_components(
            spark.createDataFrame(edges, "doc_id long, root long"), store
        )
        assert_rows(
            components_df,
            [*((node, min(chain)) for node in chain), (300, 300), (301, 300)],
        )


def test_rejects_float_or_zero_threshold():
    with pytest.raises(TypeError):
        SimilarityConfig(5, 0.8)
    with pytest.raises(ValueError):
        SimilarityConfig(5, Fraction(0))
