"""Tests that length buckets minimize padding and that packing into batches is lossless."""

from itertools import combinations
from random import Random

import pytest

from skyrisk.llm.packing import (
    PackingConfig,
    find_optimal_boundaries,
    pack_documents,
    plan_batches,
    load_tokenizer,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    blank_words,
    documents,
    generate_text,
    add_dirty_data,
)

SMALL_PACKING = PackingConfig(max_length=40, token_budget=200, buckets=4)


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("seed", range(20))
def test_bucket_boundaries_minimize_padding(seed):
    rng = Random(seed)
    lengths = sorted(rng.sample(range(1, 40), rng.randint(1, 10)))
    num_buckets = rng.randint(1, 5)
    histogram = {length: rng.choice([1, 1, 5, 10**12]) for length in lengths}
    boundaries = find_optimal_boundaries(lengths, list(histogram.values()), num_buckets)
    candidates = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
    assert len(boundaries) <= num_buckets
    min_size = min(
        padded_size(histogram, (*candidate, lengths[-1])) for candidate in candidates
    )
    assert padded_size(histogram, boundaries) == min_size


def test_ties_resolve_to_lower_boundaries():
    assert find_optimal_boundaries([1, 2, 3], [1, 1, 1], 2) == [1, 3]


@pytest.fixture(scope="module")
def texts():
    rng = Random(11)
    typical_texts = [
        generate_text(rng, rng.choice([7, 7, rng.randrange(130)]), "é a 😀")
        for _ in range(400)
    ]
    return [*EDGE_CASE_TEXTS, *typical_texts, " lead and trail \n" * 3000]


def test_batches_fill_token_budget_and_preserve_all_text(spark, texts):
    packed = pack_documents(
        add_dirty_data(documents(spark, texts)), SMALL_PACKING
    ).toPandas()
    reassembled = packed.sort_values("part").groupby("doc_id").text.sum()
    assert reassembled.tolist() == [text or "" for text in texts]
    assert packed.n_tokens.tolist() == [len(blank_words(text)) for text in packed.text]
    assert (packed.batch_id.isna() == (packed.n_tokens == 0)).all()

    packed = packed.dropna()
    boundaries = sorted(set(packed.padded_length))
    assert (
        len(boundaries) == SMALL_PACKING.buckets
        and boundaries[-1] == SMALL_PACKING.max_length
    )
    assert packed.padded_length.sum() == padded_size(
        packed.n_tokens.value_counts(), boundaries
    )
    assert set(packed.batch_id) == set(range(packed.batch_id.nunique()))
    last_batch_ids = set(packed.groupby("bucket").batch_id.max())
    for batch_id, batch in packed.groupby("batch_id"):
        (capacity,) = set(SMALL_PACKING.token_budget // batch.padded_length)
        assert sorted(batch.seat) == list(range(len(batch)))
        assert (
            len(batch) == capacity
            or len(batch) < capacity
            and batch_id in last_batch_ids
        )


def test_batch_plan_is_independent_of_partitioning(spark, texts):
    docs_df = documents(spark, texts)
    assert_rows(
        plan_batches(docs_df.repartition(5), SMALL_PACKING),
        collect_sorted_rows(plan_batches(docs_df, SMALL_PACKING)),
    )


def test_packs_with_tokenizer_loaded_from_file(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, "é": 1, "aé": 2}, [("a", "é")])
    )
    tokenizer.save(str(tmp_path / "pairs.json"))
    config = PackingConfig(2, 4, tokenizer=load_tokenizer(str(tmp_path / "pairs.json")))
    packed_df = pack_documents(documents(spark, ["aéaaé", ""]), config)
    assert_rows(
        packed_df.select("part", "n_tokens", "text"),
        [(0, 2, "aéa"), (1, 1, "aé"), (0, 0, "")],
    )


def test_empty_corpus_returns_no_batches(spark):
    assert_rows(pack_documents(documents(spark, [])), [])


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        PackingConfig(max_length=100, token_budget=99)
