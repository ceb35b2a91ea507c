"""Score the bipartite graph of lexical patterns and the values they surround.

A pattern is two words next to a mention: both before it, both after it, or one on each side. Its
confidence for a kind is the fraction of its distinct values known to be of that kind, weighted by
their confidence. A value inherits the confidence of its best pattern. Seeds start at 1, and each
round uses newly found values as evidence for more patterns. Confidence decays with each hop from
the seeds, which prevents semantic drift. Duplicate documents do not increase confidence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    struct,
)

from skyrisk.llm.corpus import Materializer


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings.

    A trusted pattern has at least `min_support` known values and scores at least `min_confidence`.
    """

    rounds: int = 3
    min_support: int = 5
    min_confidence: float = 0.7


def expand_seed_values(
    mentions: DataFrame,
    seeds: DataFrame,
    settings: BootstrapConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return `value`, `kind` and `confidence` for seeds and values matched by trusted patterns."""
    edges = materialize(_build_pattern_value_edges(mentions))
    pattern_counts = materialize(
        edges.groupBy("pattern").count().filter(col("count") >= settings.min_support)
    )
    seed_values = materialize(
        _select_most_confident(
            seeds.select("value", "kind", lit(1.0).alias("confidence"))
        )
    )
    known_values = seed_values
    for _ in range(settings.rounds):
        trusted_patterns = materialize(
            _find_trusted_patterns(edges, pattern_counts, known_values, settings)
        )
        if trusted_patterns.isEmpty():
            break
        matched_values = edges.join(trusted_patterns, "pattern").select(
            *seed_values.columns
        )
        known_values = materialize(
            _select_most_confident(seed_values.union(matched_values))
        )
    return known_values


def _build_pattern_value_edges(mentions: DataFrame) -> DataFrame:
    """Return the distinct pairs of a context `pattern` and a `value` it surrounds."""
    before, after = col("before"), col("after")
    patterns = array(
        concat(get(before, 1), lit(" "), get(before, 0), lit(" _")),
        concat(get(before, 0), lit(" _ "), get(after, 0)),
        concat(lit("_ "), get(after, 0), lit(" "), get(after, 1)),
    )
    tokenized = mentions.select(
        "value",
        reverse(_tokenize_context("before")).alias("before"),
        _tokenize_context("after").alias("after"),
    )
    return (
        tokenized.select(explode(patterns).alias("pattern"), "value")
        .dropna()
        .distinct()
    )


def _tokenize_context(context_col: str) -> Column:
    return regexp_extract_all(lower(context_col), lit(r"[\p{L}\p{N}]+|[:=#]"), 0)


def _find_trusted_patterns(
    edges: DataFrame,
    pattern_counts: DataFrame,
    known_values: DataFrame,
    settings: BootstrapConfig,
) -> DataFrame:
    evidence = (
        edges.join(known_values, "value")
        .groupBy("pattern", "kind")
        .agg(count("*").alias("support"), F.sum("confidence").alias("evidence"))
        .filter(col("support") >= settings.min_support)
    )
    # Round so that floating-point summation order cannot push a pattern across the threshold.
    confidence = F.round(col("evidence") / (col("count") + 1), 9).alias("confidence")
    scored = evidence.join(pattern_counts, "pattern").select(
        "pattern", "kind", confidence
    )
    return scored.filter(col("confidence") >= settings.min_confidence)


def _select_most_confident(scored_values: DataFrame) -> DataFrame:
    """Select the highest-confidence kind per value. Ties go to the alphabetically last kind."""
    best = scored_values.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")
