"""End-to-end pipeline tests on a corpus with injected test cases. The email address is synthetic."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    write_data_folder,
    document_rows,
    documents,
    generate_text,
    add_dirty_data,
)

ORIGINAL, COPY, NEAR_COPY, CONTAMINATED, PERSONAL, LONG, NULL, EMPTY = range(100, 108)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return its input ("given") and each stage's output, keyed by name."""
    rng = Random(17)
    base_dir = tmp_path_factory.mktemp("pipeline")
    question = generate_text(rng, 30)
    original = generate_text(rng, 200)
    texts = {
        n: generate_text(rng, 200) if n % 4 else "BUY!! NOW!! " * 100
        for n in range(100)
    }
    texts |= {
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} {generate_text(rng, 10)}",
        CONTAMINATED: f"{generate_text(rng, 170)} {question}",
        PERSONAL: f"{generate_text(rng, 200)} someone@example.com",
        LONG: generate_text(rng, 5000),
        NULL: None,
        EMPTY: "",
    }
    # Add labelled empty and long examples so the injected cases pass the quality filter.
    texts |= {n: "" if n % 2 else generate_text(rng, 5000) for n in range(200, 212)}
    labels = [
        {"doc_id": n, "quality": int("BUY" not in (texts[n] or ""))} for n in texts
    ]
    data_dir = write_data_folder(
        base_dir, benchmark=[{"item_id": 1, "text": question}], labels=labels
    )
    input_table = add_dirty_data(documents(spark, texts)).toArrow()
    pq.write_table(input_table, base_dir / "documents.parquet")

    corpus_pipeline.run(spark, data_dir, str(base_dir / "out"))
    stage_outputs = {
        path.name.partition("_")[2]: pq.read_table(path)
        for path in (base_dir / "out").iterdir()
    }
    return {"given": input_table, **stage_outputs}


def ids(table) -> set[int | None]:
    return set(table["doc_id"].to_pylist())


def test_each_stage_drops_only_expected_documents(stages):
    names = ["given", *(name for name, _ in corpus_pipeline.STAGES)]
    dropped_ids = [
        ids(stages[before]) - ids(stages[after])
        for before, after in zip(names, names[1:])
    ]
    assert dropped_ids == [
        {None, *range(0, 100, 4)},
        {COPY, NEAR_COPY},
        {CONTAMINATED},
        set(),
        set(),
    ]
    assert all(
        stages[name].column_names == stages["given"].column_names for name in names[:-1]
    )


def test_redaction_changes_only_documents_with_pii(stages):
    before, after = (
        stages[name].to_pylist() for name in ("decontamination", "personal_data")
    )
    (changed,) = [row for row in after if row not in before]
    assert len(after) == len(before) and changed["doc_id"] == PERSONAL
    assert changed["text"].endswith(" <EMAIL>") and changed["n_chars"] == len(
        changed["text"]
    )


def test_batches_contain_each_redacted_text_exactly_once(stages):
    packed = stages["packing"].to_pandas().sort_values("part")
    redacted_texts = {
        row["doc_id"]: row["text"] or "" for row in stages["personal_data"].to_pylist()
    }
    assert packed.groupby("doc_id").text.sum().to_dict() == redacted_texts
    assert packed[packed.doc_id == LONG].n_tokens.tolist() == [2048, 2048, 904]
    assert packed[packed.doc_id.isin([NULL, EMPTY])].batch_id.isna().tolist() == [
        True,
        True,
    ]


def test_empty_corpus_returns_no_batches(spark, tmp_path: Path):
    result_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents=document_rows([]))
    )
    assert result_df.isEmpty() and "batch_id" in result_df.columns
