"""Licence scans by an exact set-containment join, without Python in tasks.

Texts are cut into blocks that overlap by half, so a notice of up to half a block lies wholly in
one. A block matches a template if it holds a given share of the template's distinct words. Words
are ordered by their frequency in the whole corpus, rarest first. In that order, a match must
share a word of both prefixes, be long enough, and have enough words left after the first shared
one; pairs that pass these three filters are verified. No match is missed. The texts are read twice:
once for the frequencies, and once for everything else.

Words are runs of ASCII letters, digits and anything beyond ASCII, with A to Z lowered, and are
numbered from 0.
"""

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from skyrisk.llm.corpus import select_texts
from skyrisk.llm.license_notices import LICENSE_NAMES, LICENSE_TEMPLATES

# The catalogue is broadcast, so its size is limited.
MAX_TEMPLATE_WORDS = 100_000
# The score of a document that names a licence but holds no template.
MENTION_SCORE = 0.5

# Listed one by one: Java looks single characters up in a table, but tests each range in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# The only character beyond ASCII whose lower case is all ASCII.
_KELVIN_SIGN = "\u212a"


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_LOWER_CASE))


@dataclass(frozen=True)
class LicenseCatalogue:
    """What to look for: `names` and `templates` are pairs of a label and a text."""

    names: Sequence[tuple[str, str]] = LICENSE_NAMES
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES
    containment: Fraction = Fraction(9, 10)

    def __post_init__(self) -> None:
        lengths = [len(_tokenize(text)) for _, text in (*self.names, *self.templates)]
        if not (
            self.names and self.templates and all(lengths) and 0 < self.containment <= 1
        ):
            raise ValueError(
                "need names and templates with words, and 0 < containment <= 1"
            )
        if sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"a catalogue holds at most {MAX_TEMPLATE_WORDS} words")

    @property
    def stride(self) -> int:
        """Half a block: the length of the longest template."""
        return max(len(_tokenize(text)) for _, text in self.templates)

    @property
    def is_ascii(self) -> bool:
        """Whether no name or template has a character beyond ASCII."""
        return all(text.isascii() for _, text in (*self.names, *self.templates))


class _PrefixEntry(NamedTuple):
    """One word of a template's prefix, with how many of its words remain from there."""

    word: str
    remaining: int
    template: int
    label: str
    required: int
    template_words: list[str]


def match_templates(
    documents: DataFrame, catalogue: LicenseCatalogue = LicenseCatalogue()
) -> DataFrame:
    """Every match: `doc_id`, `block_start`, the `template`'s number, its `label`, `containment`.

    A block exactly at the threshold matches. A null or empty text has no blocks. Only word counts
    are shuffled, so a repeated row has its matches again.
    """
    findings = _scan_texts(select_texts(documents), catalogue)
    return findings.filter(col("match").isNotNull()).select("doc_id", "match.*")


def _scan_texts(texts: DataFrame, catalogue: LicenseCatalogue) -> DataFrame:
    """Rows of a `doc_id` with a `match`, a `summary` of the text, or both. Every text has some."""
    vocabulary = _build_vocabulary(texts, catalogue)
    entries = _build_prefix_entries(catalogue, vocabulary)
    index = texts.sparkSession.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in entries])
    )
    fewest = min(entry.required for entry in entries)

    size = F.size("block_words")
    blocks = _split_into_blocks(
        texts, catalogue, vocabulary, {entry.word for entry in entries}
    )
    prefix = F.slice("block_words", 1, greatest(size - fewest + 1, lit(0)))
    probes = blocks.select("*", posexplode_outer(prefix).alias("place", "probe"))

    in_both_prefixes = col("probe") == col("word")
    long_enough = size >= col("required")
    enough_left = least(size - col("place"), "remaining") >= col("required")
    shared = array_intersect("block_words", "template_words")
    # A pair meets once for each shared word of its prefixes, and is kept at the first.
    first_meeting = array_position(shared, col("word")) == 1
    verified = (F.size(shared) >= col("required")) & first_meeting
    joined = probes.join(
        broadcast(index),
        in_both_prefixes & long_enough & enough_left & verified,
        "left",
    )

    matched = col("template").isNotNull()
    containment = (F.size(shared) / F.size("template_words")).alias("containment")
    match = when(matched, struct("block_start", "template", "label", containment))
    kept = joined.filter(matched | col("summary").isNotNull())
    return kept.select("doc_id", "summary", match.alias("match"))


def _tokenize_text_column(catalogue: LicenseCatalogue) -> Column:
    """The words of `text`, in a case in which they can be compared with the catalogue's.

    `lower` is far faster than `translate`, but also changes letters beyond ASCII. It is used
    wherever that can neither make nor break a word of the catalogue.
    """
    text = col("text")
    if catalogue.is_ascii:
        harmless = ~text.contains(_KELVIN_SIGN)
    else:
        harmless = octet_length(text) == length(text)
    folded = when(harmless, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(folded, lit(_WORD_PATTERN), 0)


def _build_vocabulary(texts: DataFrame, catalogue: LicenseCatalogue) -> list[str]:
    """The words of the templates by their frequency in the corpus. No other word can be shared."""
    vocabulary = sorted(
        {word for _, text in catalogue.templates for word in _tokenize(text)}
    )
    words = texts.select(explode(_tokenize_text_column(catalogue)).alias("word"))
    counts = dict(
        words.filter(col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _build_prefix_entries(
    catalogue: LicenseCatalogue, vocabulary: list[str]
) -> list[_PrefixEntry]:
    ranks = {word: rank for rank, word in enumerate(vocabulary)}
    entries = []
    for number, (label, text) in enumerate(catalogue.templates):
        words = sorted(set(_tokenize(text)), key=ranks.get)
        required = math.ceil(catalogue.containment * len(words))
        for place, word in enumerate(words[: len(words) - required + 1]):
            entries.append(
                _PrefixEntry(word, len(words) - place, number, label, required, words)
            )
    return entries


def _split_into_blocks(
    texts: DataFrame,
    catalogue: LicenseCatalogue,
    vocabulary: list[str],
    prefix_words: set[str],
) -> DataFrame:
    """Each block's template words, rarest first. A text's first row carries its `summary`.

    A text without any prefix word cannot match, and gets one row without a block.
    """
    words, stride = col("words"), catalogue.stride

    def block(start: Column) -> Column:
        held = array_intersect(lit(vocabulary), F.slice(words, start + 1, 2 * stride))
        return struct(
            start.cast("long").alias("block_start"), held.alias("block_words")
        )

    latest_start = greatest(F.size(words) - stride - 1, lit(0))
    starts = sequence(lit(0), latest_start, lit(stride))
    promising = arrays_overlap(words, lit(sorted(prefix_words)))
    blocks = when(promising, transform(starts, block)).otherwise(array())
    named = concat(
        *(_find_name_mentions(words, label, name) for label, name in catalogue.names)
    )
    summary = struct("n_words", named.alias("named"))
    rows = inline(arrays_zip(array(summary), blocks)).alias("summary", "block")
    worded = _prefilter_texts(
        texts, catalogue, prefix_words | _get_rarest_name_words(catalogue, vocabulary)
    )
    return worded.select("doc_id", rows).select("doc_id", "summary", "block.*")


def _get_rarest_name_words(
    catalogue: LicenseCatalogue, vocabulary: list[str]
) -> set[str]:
    """One word of each name: the rarest, or one that is in no template and so was not counted."""
    ranks = {word: rank for rank, word in enumerate(vocabulary)}
    phrases = (_tokenize(name) for _, name in catalogue.names)
    return {min(phrase, key=lambda word: ranks.get(word, -1)) for phrase in phrases}


def _prefilter_texts(
    texts: DataFrame, catalogue: LicenseCatalogue, clues: set[str]
) -> DataFrame:
    """Each text's `n_words`, and its `words` if one of the `clues` is among them.

    This test runs as generated code. The searches for names and blocks are interpreted, so they
    are spared the words of texts in which they can find nothing.
    """
    words = col("words")
    kept = when(arrays_overlap(words, lit(sorted(clues))), words).otherwise(array())
    worded = texts.select("doc_id", _tokenize_text_column(catalogue).alias("words"))
    return worded.select(
        "doc_id", F.size(words).cast("long").alias("n_words"), kept.alias("words")
    )


def _find_name_mentions(words: Column, label: str, name: str) -> Column:
    """The `start` and `label` of every place where the words of a name stand in a row."""
    phrase = _tokenize(name)

    def place(word: Column, start: Column) -> Column:
        here = (word == phrase[0]) & (
            F.slice(words, start + 1, len(phrase)) == lit(phrase)
        )
        return when(here, struct(start.alias("start"), lit(label).alias("label")))

    possible = reduce(operator.and_, (array_contains(words, word) for word in phrase))
    return when(possible, array_compact(transform(words, place))).otherwise(array())


def scan_licenses(
    documents: DataFrame, catalogue: LicenseCatalogue = LicenseCatalogue()
) -> DataFrame:
    """One row per `doc_id`: `n_words`, `named`, `matches`, `labels` and `score`.

    `named` lists the `start` and `label` of each name of a licence, `matches` the rows of
    `match_templates`, and `labels` the sorted labels of both. The score is the best containment,
    or 0.5 for a mere name, or 0. A null or empty text has no words and empty lists.
    """
    found = _scan_texts(select_texts(documents), catalogue).groupBy("doc_id")
    merged = found.agg(
        F.max("summary.n_words").alias("n_words"),
        sort_array(F.max("summary.named")).alias("named"),
        sort_array(collect_set("match")).alias("matches"),
    )
    labels = sort_array(array_union("named.label", "matches.label"))
    mention = when(F.size("named") > 0, MENTION_SCORE).otherwise(0.0)
    score = coalesce(array_max("matches.containment"), mention)
    return merged.withColumns({"labels": labels, "score": score})
