"""Locate and redact spans of personal data in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    split,
    struct,
    upper,
    when,
    zip_with,
)

from skyrisk.llm.corpus import evaluate_once, readable, workspace
from skyrisk.llm.personal_data.bootstrap import BootstrapConfig, expand_seed_values
from skyrisk.llm.personal_data.mentions import CANDIDATE, find_mentions, text_key
from skyrisk.session import truncate_lineage

# Broadcast join threshold: this many spans take about 30 MB as a hash table.
BROADCAST_SPANS = 250_000


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return spans as `doc_id`, `kind`, `start`, `end`, `learned`, `confidence`, `text_key`.

    Offsets are zero-based, end-exclusive and in code points. Rules detect `email`, `ip`, `card` and
    `phone` with confidence 1; spans of different kinds may overlap. Rule matches and optional
    `seeds` (`kind`, `value`) bootstrap the patterns that add `learned` spans, which never overlap
    other spans. Null or empty texts have no spans, and duplicate rows yield their spans once. Rows
    with a null id, or an id shared with another text, also get spans, identified by `text_key`.
    """
    with workspace(documents.sparkSession, "personal-data") as materialize:
        mentions = materialize(find_mentions(documents))
        rule_matches = mentions.filter(col("kind") != CANDIDATE)
        seed_values = rule_matches.select("kind", "value")
        if seeds is not None:
            seed_values = seed_values.union(seeds.select("kind", "value").dropna())
        known_values = expand_seed_values(mentions, seed_values, settings, materialize)

        learned = (
            mentions.filter(col("kind") == CANDIDATE)
            .drop("kind")
            .join(known_values, "value")
        )
        spans = rule_matches.withColumns(
            {"learned": lit(False), "confidence": lit(1.0)}
        ).unionByName(learned.withColumn("learned", lit(True)))
        columns = (
            "doc_id",
            "kind",
            "start",
            "end",
            "learned",
            "confidence",
            "text_key",
        )
        return truncate_lineage(spans.select(*columns))


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace the spans from `find_personal_data` with placeholders such as `<EMAIL>`.

    Overlapping spans merge into the earliest span's placeholder. Rows without spans, including
    those with null text, are unchanged. Small span tables are broadcast to avoid shuffling texts.
    """
    doc_spans = spans.groupBy(struct("doc_id", "text_key").alias("owner")).agg(
        sort_array(collect_list(struct("start", "end", "kind"))).alias("spans")
    )
    if spans.count() <= BROADCAST_SPANS:
        doc_spans = broadcast(doc_spans)
    characters = split(readable(documents["text"]), "")
    redacted = evaluate_once(
        characters, lambda chars: _mask_spans(chars, doc_spans["spans"])
    )
    text = when(doc_spans["spans"].isNull(), documents["text"]).otherwise(redacted)
    join_key = struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        text_key(documents).alias("text_key"),
    )
    joined = documents.join(doc_spans, join_key == doc_spans["owner"], "left")
    return joined.withColumn("text", text).drop(doc_spans["owner"], doc_spans["spans"])


def _mask_spans(characters: Column, spans: Column) -> Column:
    """Replace sorted spans with placeholders, merging overlaps, in time linear in the text length.

    The n-th smallest start begins a new merged span if it is at or past the (n-1)-th smallest end.
    """

    def slice_text(start: Column, end: Column) -> Column:
        segment = F.slice(
            characters, (start + 1).cast("int"), (end - start).cast("int")
        )
        return array_join(segment, "")

    def render_segment(span: Column, prev_end: Column) -> Column:
        placeholder = concat(lit("<"), upper(span.kind), lit(">"))
        return when(span.isNull(), slice_text(prev_end, size(characters))).when(
            span.start >= prev_end,
            concat(slice_text(prev_end, span.start), placeholder),
        )

    prev_ends = array_prepend(sort_array(spans.getField("end")), lit(0).cast("long"))
    return array_join(zip_with(spans, prev_ends, render_segment), "")
