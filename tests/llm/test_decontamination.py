"""Tests for suffix-array decontamination against a brute-force sliding-window reference."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest

from skyrisk.llm import decontamination
from skyrisk.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_longest_matches,
    measure_contamination,
)
from skyrisk.llm.queries import benchmark_contamination
from skyrisk.llm.suffix_array import SEPARATOR_TOKEN, SuffixArray
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_rows,
    documents,
    plain_words,
    generate_text,
    table,
    add_dirty_data,
)

QUESTION = " ".join(f"q{i}" for i in range(13))


def item_rows(*items: tuple[int | None, str | None]) -> list[dict]:
    return [{"item_id": item_id, "text": text} for item_id, text in items]


def sliding_window_hits(
    text: str | None, items: list[tuple], window: int
) -> set[tuple[int, int]]:
    words, hits = plain_words(text), set()
    for item_id, item_text in items:
        item_words = plain_words(item_text if item_id is not None else None)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hits |= {(item_id, pos) for pos in range(start, start + size)}
    return hits


@pytest.mark.parametrize("seed", range(5))
def test_suffixes_are_sorted_up_to_next_separator(seed):
    tokens = [
        *Random(seed).choices([SEPARATOR_TOKEN, 0, 1], [1, 30, seed], k=400),
        SEPARATOR_TOKEN,
    ]
    order = SuffixArray(np.array(tokens, np.int32)).order.tolist()
    suffixes = [tokens[pos : tokens.index(SEPARATOR_TOKEN, pos)] for pos in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == [
        pos for pos, token in enumerate(tokens) if token != SEPARATOR_TOKEN
    ]


@pytest.mark.parametrize(
    "overlap, shard_bytes",
    [(OverlapConfig(), 1 << 20), (OverlapConfig(5, block_bytes=300), 900)],
)
def test_hits_match_sliding_window_reference_across_shard_sizes(
    spark, monkeypatch, overlap, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = Random(5)
    items = [
        (item_id, generate_text(rng, rng.choice([3, 12, 13, 30]), "a B é"))
        for item_id in range(9)
    ]
    items += [
        (9, "a " * 40),
        (10, "X"),
        (11, None),
        (12, "?!"),
        (None, "a"),
        items[0],
        (1, "霧"),
    ]
    texts = [*EDGE_CASE_TEXTS, "a " * 5000, "a " * 6, "a " * 7]
    for _ in range(60):
        excerpt = rng.choice(items[:9])[1].split()[
            rng.randrange(2) : rng.randint(3, 30)
        ]
        texts.append(
            f"{generate_text(rng, 20, 'a B é')} {', '.join(excerpt * rng.randint(1, 2))}"
        )

    benchmark_df = table(spark, "benchmark", item_rows(*items))
    rows = measure_contamination(
        add_dirty_data(documents(spark, texts)), benchmark_df, overlap
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        expected = sliding_window_hits(texts[row.doc_id], items, overlap.window)
        actual = {
            (p.item_id, pos) for p in row.passages for pos in range(p.start, p.end)
        }
        assert actual == expected and row.n_hit == len({pos for _, pos in expected})
        assert row.n_words == len(plain_words(texts[row.doc_id]))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    texts = [QUESTION + " z" * 247, QUESTION + " z" * 248, QUESTION[3:], None, ""]
    docs_df = add_dirty_data(documents(spark, texts))
    benchmark_df = table(spark, "benchmark", item_rows((1, QUESTION)))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id"), [(doc_id,) for doc_id in (None, 1, 2, 3, 3, 4)]
    )


def test_finds_longest_match_per_benchmark_item(spark):
    texts = ["one two three", "zero, Two three four five!", "five six"]
    items = item_rows(
        (1, "one two three four five six"), (2, "seven six"), (3, "none"), (4, None)
    )
    matches_df = find_longest_matches(
        documents(spark, texts), table(spark, "benchmark", items)
    )
    assert_rows(matches_df, [(1, 4, 1, 1, 1), (2, 1, 1, 2, 1)])


def test_report_sorts_item_ids_lexicographically(spark, tmp_path):
    items = item_rows((9, "red"), (10, "red green"), (11, "blue"))
    data_dir = write_data_folder(
        tmp_path, documents=document_rows(["Red green red", None]), benchmark=items
    )
    digests = [sha256(item_ids).hexdigest() for item_ids in (b"10,9", b"")]
    expected = [(0, 3, 3, 2, digests[0], True), (1, 0, 0, 0, digests[1], False)]
    assert_rows(benchmark_contamination(spark, data_dir), expected)


def test_empty_tables(spark):
    benchmark_df, empty_df = (
        table(spark, "benchmark", rows) for rows in (item_rows((1, "a")), [])
    )
    assert_rows(measure_contamination(documents(spark, []), benchmark_df), [])
    assert_rows(
        measure_contamination(documents(spark, ["a b"]), empty_df),
        [(0, 2, [], 0, False)],
    )
