"""Tests for language identification: held-out accuracy, related languages and undetermined text."""

from random import Random

import numpy as np
import pytest

from skyrisk.llm.corpus import read_corpus_table
from skyrisk.llm.languages import (
    get_language_family,
    fit_language_model,
    identify_languages,
)
from skyrisk.llm.queries import language_predictions
from skyrisk.llm.svm import OneVersusOne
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

# Synthetic syllables for five languages. The three closely related ones differ by one syllable.
SYLLABLES = {
    "da": "ske de en lig hed øj",
    "no": "ske de en lig hed øy",
    "sv": "ske de en lig hed ön",
    "it": "zio ne lla tto ri a",
    "xx": "霧 雨 風 雪",
}


def labelled_rows(docs_per_language: int, seed: int) -> list[dict]:
    rng = Random(seed)
    return [
        {
            "doc_id": doc_id,
            "lang": language,
            "text": generate_text(rng, 30, SYLLABLES[language]),
        }
        for doc_id, language in enumerate(list(SYLLABLES) * docs_per_language)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    labels_df = read_corpus_table(spark, sample_data, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = language_predictions(spark, sample_data).where("held_out")
    results = held_out_df.join(labels_df, "doc_id").toPandas()
    assert (results.lang_pred == results.lang).groupby(
        results.lang
    ).mean().min() >= 0.95
    assert results.score.between(0, 1).all()


def test_distinguishes_related_languages_within_family(spark):
    edge_case_rows = document_rows(dict(enumerate(EDGE_CASE_TEXTS, 1000)))
    model = fit_language_model(
        add_dirty_data(table(spark, "documents", labelled_rows(30, 1) + edge_case_rows))
    )
    assert model.languages["germanic"].weights.shape[1] == 3

    test_rows = labelled_rows(10, 2)
    result_df = identify_languages(table(spark, "documents", test_rows), model).drop(
        "score"
    )
    assert_rows(
        result_df,
        [
            (row["doc_id"], row["lang"], get_language_family(row["lang"]))
            for row in test_rows
        ],
    )

    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        "霧",
        generate_text(Random(3), 200_000, SYLLABLES["no"]),
    ]
    result_df = identify_languages(add_dirty_data(documents(spark, texts)), model)
    expected = [
        (0, "und", False),
        (1, "und", False),
        (2, "und", False),
        (3, "xx", True),
        (4, "no", True),
    ]
    assert_rows(
        result_df.select("doc_id", "lang_pred", result_df.score > 0),
        expected + expected[::3],
    )


def test_downsampling_retains_rare_languages(spark):
    rows = [
        row for row in labelled_rows(300, 4) if row["lang"] == "it" or row["doc_id"] < 5
    ]
    model = fit_language_model(table(spark, "documents", rows), max_examples=20)
    learned_languages = {
        name for family in model.languages.values() for name in family.classes
    }
    assert learned_languages == set(SYLLABLES)


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    rows = labelled_rows(12, 5)
    baseline = collect_sorted_rows(
        language_predictions(
            spark, write_data_folder(tmp_path_factory.mktemp("a"), documents=rows)
        )
    )
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    modified_rows = [
        row | {"lang": "zz"} if row["doc_id"] in held_out_ids else row
        for row in rows[::-1]
    ]
    modified_dir = write_data_folder(
        tmp_path_factory.mktemp("b"), documents=modified_rows
    )
    assert held_out_ids
    assert_rows(language_predictions(spark, modified_dir), baseline)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        (document_rows(["hello"]), [(0, "und", 0.0, None)]),
        (document_rows(["hello"], lang="en-GB"), [(0, "en-GB", 1.0, "germanic")]),
    ],
)
def test_handles_empty_unlabelled_and_single_language_corpora(spark, rows, expected):
    docs_df = table(spark, "documents", rows)
    assert_rows(identify_languages(docs_df, fit_language_model(docs_df)), expected)


def test_one_vs_one_tie_resolves_to_first_class():
    classifier = OneVersusOne.fit(np.eye(2), np.array(["b", "a"]))
    predictions, confidence = classifier.predict(np.array([[1.0, 0.0], [0.0, 0.0]]))
    assert predictions.tolist() == ["b", "a"] and confidence[1] == 0.5
