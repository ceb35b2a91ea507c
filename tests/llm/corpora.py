"""Helpers for building small test corpora. All content, including personal data, is synthetic."""

import re
import string
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é É",
    "\x00a\x00",
    "😀 霧 😀",
    "KK İ",
    "w" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket count digest end group key kind label listed_id n_words score shard size slot "
    "owner spans start summary text_key turn value word words"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Texts = Mapping[int, str | None] | Iterable[str | None]


def blank_words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def plain_words(text: str | None) -> list[str]:
    """Tokenize on non-alphanumeric ASCII characters, lowercasing ASCII letters only."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka to mi ren sul o fa ne"
) -> str:
    """Generate `n_words` random words, each made of one to four of the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def document_rows(texts: Texts, **columns: object) -> list[dict]:
    """Build `documents` rows, assigning IDs from 0 unless `texts` maps IDs to texts."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), **columns}
        for doc_id, text in id_text_pairs
    ]


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the table `name` and at most three partitions."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[name])
    ).coalesce(3)


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a `documents` DataFrame from the given texts."""
    return table(spark, "documents", document_rows(texts))


def add_dirty_data(df: DataFrame) -> DataFrame:
    """Duplicate every third document, and add a null-ID row and columns with conflicting names."""
    null_id_df = df.filter("doc_id = 0").withColumn("doc_id", lit(None).cast("long"))
    combined_df = df.union(df.filter("doc_id % 3 = 0")).union(null_id_df).coalesce(3)
    return combined_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write each table to `folder` as Parquet; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
