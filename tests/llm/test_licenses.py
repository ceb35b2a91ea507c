"""Tests for the license containment join against brute-force block-to-template comparison."""

import re
from fractions import Fraction
from random import Random

import pytest

from skyrisk.llm.license_notices import LICENSE_TEMPLATES
from skyrisk.llm.licenses import LicenseCatalogue, match_templates, scan_licenses
from skyrisk.llm.queries import license_report
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_rows,
    documents,
    plain_words,
    generate_text,
    add_dirty_data,
)


def brute_force_matches(
    texts: list[str | None], catalogue: LicenseCatalogue
) -> list[tuple]:
    matches, stride = [], catalogue.stride
    for doc_id, words in enumerate(map(plain_words, texts)):
        for start in range(0, max(len(words) - stride, 1), stride):
            for template_id, (label, text) in enumerate(catalogue.templates):
                template_words = set(plain_words(text))
                score = Fraction(
                    len(template_words & set(words[start : start + 2 * stride])),
                    len(template_words),
                )
                if score >= catalogue.containment:
                    matches.append((doc_id, start, template_id, label, float(score)))
    return matches


@pytest.mark.parametrize("containment", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_containment_join_matches_brute_force(spark, containment):
    rng = Random(15)
    templates = [
        (f"t{i % 9}", generate_text(rng, rng.randint(1, 12), "A é")) for i in range(14)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(90), "a A é") for _ in range(80)),
    ]
    catalogue = LicenseCatalogue(templates=templates, containment=containment)
    expected = brute_force_matches(texts, catalogue)
    assert len(expected) > 50
    assert_rows(match_templates(documents(spark, texts), catalogue), expected)


def test_detects_notices_regardless_of_offset_and_line_wrapping(spark):
    rng = Random(16)
    wrapped_notices = [
        text.upper().replace(" ", "\n * ") for _, text in LICENSE_TEMPLATES
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(200))} {text} {generate_text(rng, 50)}"
        for text in wrapped_notices
    ]
    texts[0] = f"{generate_text(rng, 100_000)} {texts[0]}"
    rows = sorted(scan_licenses(add_dirty_data(documents(spark, texts))).collect())
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    assert all(
        label in row.labels and row.score == 1
        for row, (label, _) in zip(rows, LICENSE_TEMPLATES)
    )


def test_report_counts_whole_word_names_and_includes_notice_labels(spark, tmp_path):
    both_labels = "apache,mit"
    cases = {
        "The MIT-License; mit_license or Apache\nLICENSE": (
            8,
            3,
            1,
            6,
            both_labels,
            both_labels,
            0.5,
        ),
        "submit license, mit licenses, mit license, mİt license": (
            7,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        "General Public License. All rights reserved.": (
            6,
            1,
            0,
            0,
            "gpl",
            "gpl,proprietary",
            1.0,
        ),
        "": (0, 0, None, None, "", "", 0.0),
        None: (0, 0, None, None, "", "", 0.0),
    }
    report_df = license_report(
        spark, write_data_folder(tmp_path, documents=document_rows(list(cases)))
    )
    assert_rows(
        report_df, [(doc_id, *row) for doc_id, row in enumerate(cases.values())]
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_lowercases_only_ascii_letters(spark):
    texts = [
        "KIT Terms É",
        "\u212aIT Terms",
        "K\u0130T Terms",
        "\u212a KIT TERMS",
        "CAFÉ",
        "CAFé",
    ]
    kit = ("kit", "kit terms")
    cafe = ("cafe", "café")
    for entries, expected in (([kit], [0, 3]), ([kit, cafe], [0, 3, 5])):
        rows = sorted(
            scan_licenses(
                documents(spark, texts), LicenseCatalogue(entries, entries)
            ).collect()
        )
        assert [row.doc_id for row in rows if row.named] == expected
        assert [row.doc_id for row in rows if row.matches] == expected


def test_report_tokenizes_text_once(spark, tmp_path):
    report_df = license_report(
        spark, write_data_folder(tmp_path, documents=document_rows(["MIT License"]))
    )
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_tokenizer_regex_has_no_character_ranges(spark, tmp_path):
    report_df = license_report(
        spark, write_data_folder(tmp_path, documents=document_rows(["MIT License"]))
    )
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    (separators,) = re.findall(r"regexp_extract_all\(.*\[\^(.*?)\]\+", plan)
    assert "-" not in separators


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    candidate_chars = [*map(chr, range(0x180)), "\u2003", "\u2028", "\ufffd", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{char}mit{char}license{char}" for char in candidate_chars),
    ]
    report_df = scan_licenses(add_dirty_data(documents(spark, texts))).select(
        "doc_id", "n_words", "labels"
    )
    expected = [
        (doc_id, len(words), ["mit"] if words == ["mit", "license"] else [])
        for doc_id, words in enumerate(map(plain_words, texts))
    ]
    assert_rows(report_df, expected)


def test_prefilter_uses_whole_stage_codegen(spark, tmp_path):
    report_df = license_report(
        spark, write_data_folder(tmp_path, documents=document_rows(["MIT License"]))
    )
    report_df.collect()
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) Project .*arrays_overlap", plan)


def test_detects_names_in_text_without_rare_template_words(spark):
    names = [("common", "the terms"), ("uncounted", "kit deed"), ("mixed", "the pact")]
    catalogue = LicenseCatalogue(names, [("notice", "granted under the terms")])
    texts = [
        "see the terms",
        "a Kit deed",
        "the pact",
        "terms the kit pact",
        "none here",
        "",
        None,
    ]
    report_df = scan_licenses(add_dirty_data(documents(spark, texts)), catalogue)
    matched = [
        (0, 3, [1], ["common"]),
        (1, 3, [1], ["uncounted"]),
        (2, 2, [0], ["mixed"]),
    ]
    unmatched = [(3, 4, [], []), (4, 2, [], []), (5, 0, [], []), (6, 0, [], [])]
    assert_rows(
        report_df.select("doc_id", "n_words", "named.start", "labels"),
        matched + unmatched,
    )


def test_empty_corpus_returns_no_licenses(spark):
    assert_rows(scan_licenses(documents(spark, [])), [])


def test_rejects_template_without_words():
    with pytest.raises(ValueError):
        LicenseCatalogue(templates=[("blank", "--")])
