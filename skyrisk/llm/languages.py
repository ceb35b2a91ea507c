"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed byte n-grams and words. Each per-family classifier
is trained only on that family's texts, so it learns the features that distinguish closely related
languages. Predictions depend only on the text.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyrisk.llm.batches import Columns, map_chunks
from skyrisk.llm.corpus import select_texts
from skyrisk.llm.examples import FEATURE_ROWS, collect_examples, sampling_key
from skyrisk.llm.svm import OneVersusOne
from skyrisk.llm.words import NON_ALNUM_BYTES, Words
from skyrisk.operators import aggregate_for_skew_join

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_LETTER_PATTERN = r"\p{L}"
_NON_LETTER_BYTES = NON_ALNUM_BYTES + b"0123456789"
_LETTER_MASK_TABLE = bytes.maketrans(_NON_LETTER_BYTES, bytes(len(_NON_LETTER_BYTES)))
# The odd number nearest 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier plus one language classifier per family."""

    families: OneVersusOne
    languages: Mapping[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, score (product of both stages' confidences) and family."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        families = np.full(len(texts), None, object)
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.languages and len(valid_indices):
            features = text_features(texts.take(valid_indices))
            families[valid_indices], scores[valid_indices] = self.families.predict(
                features
            )
            for family, classifier in self.languages.items():
                in_family = families[valid_indices] == family
                languages[valid_indices[in_family]], confidence = classifier.predict(
                    features[in_family]
                )
                scores[valid_indices[in_family]] *= confidence
        return languages, scores, families


def text_features(texts: pa.Array) -> np.ndarray:
    """Return L2-normalized square roots of hashed word, byte bigram and byte trigram counts.

    Digits and ASCII symbols are treated as whitespace, and A to Z are lowercased.
    """
    words = Words.of(texts, _NON_LETTER_BYTES)
    masked_bytes = words.data.tobytes().translate(_LETTER_MASK_TABLE)
    letters = np.frombuffer(masked_bytes, np.uint8)
    num_bytes = words.text_starts[-1]
    row_offsets = np.arange(len(texts)) * _NUM_FEATURES
    byte_row_offsets = np.repeat(row_offsets, np.diff(words.text_starts))

    bigrams = (
        letters[:num_bytes].astype(np.uint32) << 8 | np.roll(letters, 1)[:num_bytes]
    )
    trigrams = (bigrams << 8 | letters[1 : num_bytes + 1] | 1 << 24) * (
        letters[:num_bytes] > 0
    )
    hashed_words = (words.hashes() >> (64 - _FEATURE_BITS)).astype(np.intp)
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    for flat_indices in (
        byte_row_offsets + (bigrams * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)),
        byte_row_offsets + (trigrams * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)),
        row_offsets[words.owners()] + hashed_words,
    ):
        counts += np.bincount(flat_indices, minlength=len(counts))
    counts = counts.reshape(-1, _NUM_FEATURES)
    # Ignore feature 0, since all runs of whitespace hash to it.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def get_language_family(
    language: str, families: Mapping[str, tuple[str, ...]] = FAMILIES
) -> str:
    """Return the family of a language code such as `pt` or `pt-BR`."""
    code = re.split("[-_]", language.lower())[0]
    return next((family for family, codes in families.items() if code in codes), code)


def fit_language_model(
    documents: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel:
    """Train on rows with a non-null `lang` and at least one letter in their text.

    At most `max_examples` rows are sampled by id hash, balanced across languages until the rare
    ones are exhausted. Conflicting labels resolve to the alphabetically first one.
    """
    labelled = documents.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    labels = (
        labelled.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min("lang").alias("label"))
    )
    label_counts = aggregate_for_skew_join(labels, ["label"], count("*").alias("count"))
    sampling_order = labels.join(label_counts, "label").select(
        "doc_id", "label", (sampling_key() * col("count")).alias("turn")
    )
    features, languages = collect_examples(
        documents, sampling_order, max_examples, text_features, _NUM_FEATURES
    )
    family_labels = np.array(
        [get_language_family(language, families) for language in languages], object
    )
    language_classifiers = {
        family: OneVersusOne.fit(
            features[family_labels == family], languages[family_labels == family]
        )
        for family in sorted(set(family_labels))
    }
    return LanguageModel(
        OneVersusOne.fit(features, family_labels), language_classifiers
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score` (0 to 1) and `family`, without a shuffle.

    A text that is null or has no letters gets `und`, with score 0 and a null family. The same
    applies to every text if the model had no training examples.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        predictions = zip(
            ("lang_pred", "score", "family"), model.predict(batch["text"])
        )
        return {"doc_id": batch["doc_id"], **dict(predictions)}

    schema = "doc_id long, lang_pred string, score double, family string"
    return map_chunks(
        select_texts(documents), predict_batch, schema, max_rows=FEATURE_ROWS
    )
