"""Language identification with a naive Bayes model over byte trigrams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from playmart.llm.arrays import list_sums, parent_indices
from playmart.llm.batches import arrow_schema, named, record_batch, slice_batches
from playmart.llm.words import TextBytes
from playmart.operators.frames import aggregate_by

DOCUMENTS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 256
UNDETERMINED = "und"

_FEATURE_BITS = 16
# Trigrams overlap, so every byte would otherwise be counted three times.
_OVERLAP = 3
# Weight of the pooled distribution when it is interpolated with each language's probabilities.
_SMOOTHING_WEIGHT = 0.01
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b) in string.ascii_letters else 0 for b in range(256)
)


@dataclass(frozen=True)
class TrigramModel:
    """Trigram log-probabilities: ``log_chances`` has a row per language and a column per hash."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihoods, relative to its top language, and trigram count."""
        features, offsets = _hash_trigrams(texts)
        sums = [
            list_sums(log_probs[features], offsets, np.float64)
            for log_probs in self.log_chances
        ]
        scores = np.column_stack(sums) / _OVERLAP
        return scores - scores.max(axis=1, keepdims=True), np.diff(offsets)


def train_trigram_model(
    labelled_docs: DataFrame,
    *,
    language_column: str = "lang",
    text_column: str = "text",
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> TrigramModel:
    """Fit the model on the full text of about ``documents_per_language`` rows per label.

    Rows are sampled by text hash and deduplicated. Rows with no label or no letters are ignored; if
    none remain, the model's only language is ``UNDETERMINED``. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` labels.
    """
    docs = labelled_docs.select(
        named(language_column).cast("string").alias("language"),
        named(text_column).cast("string").alias("text"),
    ).filter("language != ''")
    distinct_counts = aggregate_by(
        docs, ["language"], texts="count(DISTINCT xxhash64(text))"
    )
    sizes = distinct_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} labels")
    strides = map_from_arrays(
        lit([language for language, _ in sizes]).cast("array<string>"),
        lit([-(-size // documents_per_language) for _, size in sizes]).cast(
            "array<bigint>"
        ),
    )
    sample = docs.filter(
        pmod(xxhash64("text"), strides[col("language")]) == 0
    ).distinct()

    ddl = "language string, feature int, uses bigint"
    schema = arrow_schema(ddl)

    def count_trigrams(batches):
        totals = {}
        for batch in slice_batches(batches):
            features, offsets = _hash_trigrams(batch["text"])
            labels = batch["language"].dictionary_encode()
            feature_labels = labels.indices.to_numpy()[parent_indices(np.diff(offsets))]
            for label, language in enumerate(labels.dictionary.to_pylist()):
                freqs = np.bincount(
                    features[feature_labels == label], minlength=2**_FEATURE_BITS
                )
                totals[language] = totals.get(language, 0) + freqs
        for language, freqs in totals.items():
            seen = np.flatnonzero(freqs)
            columns = {
                "language": [language] * len(seen),
                "feature": seen,
                "uses": freqs[seen],
            }
            yield record_batch(schema, columns)

    counts = aggregate_by(
        sample.mapInArrow(count_trigrams, ddl),
        ["language", "feature"],
        uses="sum(uses)",
    )
    return _build_smoothed_model(counts.toArrow())


def _build_smoothed_model(counts: pa.Table) -> TrigramModel:
    languages = sorted(pc.unique(counts["language"]).to_pylist())
    if not languages:
        return TrigramModel(
            (UNDETERMINED,), np.zeros((1, 2**_FEATURE_BITS), np.float32)
        )
    probs = np.zeros((len(languages), 2**_FEATURE_BITS), np.float32)
    language_idx = pc.index_in(counts["language"], pa.array(languages)).to_numpy()
    probs[language_idx, counts["feature"].to_numpy()] = counts["uses"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    pooled = (probs.mean(axis=0) + 2.0**-_FEATURE_BITS) / 2
    return TrigramModel(
        tuple(languages), np.log(probs + _SMOOTHING_WEIGHT * (pooled - probs))
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and the per-text offsets."""
    source = TextBytes.of(pc.utf8_lower(texts))
    letters = source.translated(_LETTERS_ONLY)
    centres = np.flatnonzero(letters != 0)
    uint32_view = np.ndarray(len(letters), "<u4", np.pad(letters, (1, 2)), strides=1)
    hashed = (uint32_view[centres] & 0xFFFFFF) * np.uint32(
        0x9E3779B1
    ) >> 32 - _FEATURE_BITS
    return hashed.astype(np.intp), np.searchsorted(centres, source.offsets)
