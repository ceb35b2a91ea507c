"""Extract seed entities and identifier-like candidates with their offsets and context.

The regexes use possessive quantifiers and only match from the start of a character run, so they
take linear time and cannot overflow the stack on texts of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    desc,
    flatten,
    forall,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyrisk.llm.corpus import evaluate_once, readable

CANDIDATE = "candidate"
MIN_CANDIDATE_LENGTH = 6

_CONTEXT_CHARS = 48


class DetectionRule(NamedTuple):
    """A regex `pattern` and its match validator `valid`, applied only to texts containing `sign`."""

    pattern: str
    sign: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


SEED_RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": DetectionRule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_valid_ipv4
    ),
    "card": DetectionRule(r"[0-9](?:[ -]?[0-9])++", "", _is_valid_card_number),
    "phone": DetectionRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# Alphanumeric runs joined by punctuation and containing a digit or @, plus trailing digit groups.
_CANDIDATE_RULE = DetectionRule(
    r"(?<![A-Za-z0-9._%+@/-])(?=[A-Za-z._%+/-]*+[0-9@])"
    r"[+@]?[A-Za-z0-9]++(?:[._%+@/-][A-Za-z0-9]++)*+"
    r"(?:(?<=[0-9])\)? \(?[0-9]++(?:[.-][0-9]++)*+)*+",
    "",
    lambda value: (length(value) >= MIN_CANDIDATE_LENGTH) & value.rlike("[0-9@]"),
)


def text_key(documents: DataFrame) -> Column:
    """Hash each row's id and text, to distinguish texts with duplicate or null ids."""
    return xxhash64(documents["doc_id"].cast("long"), readable(documents["text"]))


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return mentions as `doc_id`, `text_key`, `kind`, `start`, `end`, `value`, `before`, `after`.

    `before` and `after` hold the surrounding context. Matches are leftmost and non-overlapping
    within a kind. Invalid matches are dropped without rescanning their text. Candidates that
    overlap a seed are also dropped.
    """
    key_cols = ("doc_id", "text_key")
    texts = documents.select(
        col("doc_id").cast("long"),
        text_key(documents).alias("text_key"),
        readable("text").alias("text"),
    )
    rules = {**SEED_RULES, CANDIDATE: _CANDIDATE_RULE}
    matches = flatten(
        array_compact(array(*(_extract_matches(*rule) for rule in rules.items())))
    )
    raw_matches = texts.filter(col("text").rlike("[0-9@]")).select(
        *key_cols, inline(matches)
    )

    kind_window = Window.partitionBy(*key_cols, "kind").orderBy("number")
    valid_matches = (
        raw_matches.repartition(*key_cols)
        .distinct()
        .withColumn("end", F.sum(col("gap") + length("value")).over(kind_window))
        .withColumn("start", col("end") - length("value"))
        .filter("valid")
    )

    is_seed = col("kind") != CANDIDATE
    asc_window = Window.partitionBy(*key_cols).orderBy("start")
    desc_window = Window.partitionBy(*key_cols).orderBy(desc("start"))
    overlaps_prev = F.max(when(is_seed, col("end"))).over(asc_window) > col("start")
    overlaps_next = F.min(when(is_seed, col("start"))).over(desc_window) < col("end")
    flagged = valid_matches.withColumn(
        "kept", is_seed | ~coalesce(overlaps_prev | overlaps_next, lit(False))
    )
    return flagged.filter("kept").select(
        *key_cols, "kind", "start", "end", "value", "before", "after"
    )


def _extract_matches(kind: str, rule: DetectionRule) -> Column:
    """Return the matches in `text`, each with the length of the preceding `gap`, or null if none."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                rule.valid(value).alias("valid"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = split("text", rule.pattern)
        return when(
            size(values) > 0,
            evaluate_once(gaps, lambda parts: build_match_structs(values, parts)),
        )

    values = regexp_extract_all("text", lit(rule.pattern), 0)
    return when(col("text").contains(rule.sign), evaluate_once(values, add_context))
