"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from skyrisk.llm.personal_data import spans as spans_module
from skyrisk.llm.personal_data.bootstrap import BootstrapConfig
from skyrisk.llm.personal_data.spans import find_personal_data, redact
from skyrisk.llm.queries import personal_data_report
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_rows,
    documents,
    add_dirty_data,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits(value)[-2::-2]]
    return (sum(digits(value)[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *"  \n.-+@_(),é😀a0",
    "a.b@example.com",
    "x@y.example",
    "192.0.2.255",
    "192.0.2.256",
    "0000000000001.2.3.4",
    "99999999999.1.1.1",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "0000000000000",
    "+1 (202) 555-0100",
    "+12345678",
]


def reference_report(doc_id: int, text: str | None) -> tuple:
    matches = {
        kind: [
            match for match in re.finditer(pattern, text or "") if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    }
    serialized_spans = ",".join(
        f"{kind}:{m.start()}:{m.end()}" for kind in matches for m in matches[kind]
    )
    return (
        doc_id,
        *map(len, matches.values()),
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = Random(10)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS[:-1], "a@b.c_d@e.f"]
    data_dir = write_data_folder(tmp_path, documents=document_rows(texts))
    rows = personal_data_report(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        *expected_fields, expected_spans = reference_report(
            row.doc_id, texts[row.doc_id]
        )
        assert list(row[:6]) == expected_fields
        rule_spans = [
            span for span in row.spans.split(",") if span in expected_spans.split(",")
        ]
        assert ",".join(rule_spans) == expected_spans


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 500_000 + ".",
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 200_000 + "c",
    ]
    docs_df = documents(spark, [*texts, "é x@y.example " * 20_000])
    redacted_df = redact(docs_df, find_personal_data(docs_df)).select("text")
    assert_rows(
        redacted_df,
        [(text,) for text in [*texts[:3], "<EMAIL>", "é <EMAIL> " * 20_000]],
    )


@pytest.mark.parametrize("rounds", [1, 2])
def test_bootstrapping_learns_new_identifiers_and_patterns_each_round(spark, rounds):
    local_numbers = [f"555-01{number:02d}" for number in range(12)]
    texts = ["Our fax line 555-0199 is old", "It weighs 1234567 grams"]
    texts += [f"Please call me {number}" for number in local_numbers]
    texts += [f"The fax line {number}" for number in local_numbers]
    texts += [f"Or call me +1 202 555 01{number:02d}" for number in range(90)]
    # One distinct value is insufficient support for a pattern, however often it is duplicated.
    texts += ["It weighs +1 202 555 0100 grams"] * 50

    spans_df = find_personal_data(
        documents(spark, texts), settings=BootstrapConfig(rounds=rounds)
    )
    learned_spans = spans_df.filter("learned").collect()
    values = {
        (row.kind, texts[row.doc_id][row.start : row.end]) for row in learned_spans
    }
    assert values == {
        ("phone", number) for number in local_numbers + ["555-0199"] * (rounds - 1)
    }
    assert all(0.7 <= row.confidence < 1 for row in learned_spans)


def test_custom_seeds_bootstrap_new_pii_type(spark):
    keys = [f"k{i}x9f3a" for i in range(10)]
    seeds_df = spark.createDataFrame(
        [("key", key) for key in [*keys[1:], None]], "kind string, value string"
    )
    docs_df = documents(spark, [f'token = "{key}"' for key in keys])
    redacted_df = redact(docs_df, find_personal_data(docs_df, seeds_df))
    assert_rows(redacted_df.select("text").distinct(), [('token = "<KEY>"',)])


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    spark, monkeypatch
):
    cases = {
        "😀 a@b.example, 192.0.2.1": "😀 <EMAIL>, <IP>",
        "to x192.0.2.1y.192.0.2.2z@b.example now": "to <EMAIL> now",
        "+0000000000000!": "<PHONE>!",
        "nothing in 2024": "nothing in 2024",
        None: None,
        "": "",
    }
    docs_df = add_dirty_data(documents(spark, list(cases)))
    spans_df = find_personal_data(docs_df)
    expected = list(enumerate(cases.values()))
    for broadcast_threshold in (0, 100):
        monkeypatch.setattr(spans_module, "BROADCAST_SPANS", broadcast_threshold)
        redacted_df = redact(docs_df, spans_df)
        assert redacted_df.columns == docs_df.columns
        assert_rows(
            redacted_df.select("doc_id", "text"),
            [*expected, *expected[::3], (None, expected[0][1])],
        )


def test_redacts_rows_with_duplicate_or_null_ids_independently(spark):
    cases = {
        "a long way before first@example.com": "a long way before <EMAIL>",
        "b@c.example or 192.0.2.1": "<EMAIL> or <IP>",
        "short": "short",
        None: None,
    }
    input_rows = [(doc_id, text) for doc_id in (7, None) for text in cases]
    docs_df = spark.createDataFrame(input_rows, "doc_id int, text string")
    redacted_df = redact(docs_df, find_personal_data(docs_df))
    assert_rows(redacted_df, [(doc_id, cases[text]) for doc_id, text in input_rows])


def test_empty_corpus_returns_no_spans(spark, tmp_path):
    assert_rows(personal_data_report(spark, write_data_folder(tmp_path)), [])
