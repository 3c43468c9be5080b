"""Compute per-language text likelihoods using naive Bayes over hashed character unigrams and trigrams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.llm.batches import fold, apply_in_batches, parent_indices, iter_slices
from linkledger.llm.columns import text_or_empty

# The model is a languages-by-buckets matrix capped at MAX_MODEL_CELLS entries (32 MB) regardless of the training data.
# Above 256 languages the bucket count shrinks; all 18,252 possible codes would still get 256 buckets each.
HASH_BUCKETS = 1 << 15
MAX_MODEL_CELLS = 1 << 23

# Weight of the uniform component in each language's distribution, so features unseen in training favour no language.
_SMOOTHING = 0.01

# Corrects for overcounting: each letter appears in one unigram and three trigrams, which are highly correlated.
_COUNTS_PER_LETTER = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EVIDENCE_TYPE = pa.struct(
    [("n_letters", pa.int64()), ("log_likelihoods", pa.list_(pa.float64()))]
)


def parse_language_code(tag: Column) -> Column:
    """Return the lowercase primary subtag of a language tag such as "en-GB", or null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit("")
    )


@dataclass(frozen=True, eq=False)
class TextModel:
    languages: list[str]
    log_probabilities: np.ndarray

    def evidence(self, text: Column) -> Column:
        """Return a struct of the text's ``n_letters`` and its ``log_likelihoods``, in the order of ``languages``."""
        return apply_in_batches(self._evidence, text, _EVIDENCE_TYPE)

    def _evidence(self, texts: pa.Array) -> pa.Array:
        features, offsets = _extract_features(texts, self.log_probabilities.shape[1])
        row_indices = parent_indices(offsets)
        totals = np.zeros((len(texts), len(self.languages)))
        for lang_index, log_probs in enumerate(self.log_probabilities):
            totals[:, lang_index] = np.bincount(
                row_indices, log_probs.take(features).sum(axis=0), len(texts)
            )
        list_offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.languages)
        log_likelihoods = pa.ListArray.from_arrays(
            list_offsets, totals.ravel() / _COUNTS_PER_LETTER
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), log_likelihoods], fields=list(_EVIDENCE_TYPE)
        )


def train_text_model(docs: DataFrame) -> TextModel:
    """Train a model on ``text`` labelled by ``lang``. Counts are pre-aggregated per partition, so no text is shuffled.

    Rows with a null or malformed ``lang`` are excluded, as are languages whose texts contain no letters.
    """
    labelled = docs.select(
        parse_language_code(F.col("lang")).alias("lang"), text_or_empty().alias("text")
    ).dropna()
    languages = sorted(code for (code,) in labelled.select("lang").distinct().collect())
    n_buckets = min(HASH_BUCKETS, MAX_MODEL_CELLS >> (len(languages) - 1).bit_length())

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), n_buckets), np.int64)
        for batch in batches:
            for code in batch["lang"].unique().to_pylist():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], code))
                ):
                    features, _ = _extract_features(texts, n_buckets)
                    counts[languages.index(code)] += np.bincount(
                        features.ravel(), minlength=n_buckets
                    )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    cell_counts = (
        labelled.mapInArrow(count_features, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    count_matrix = np.zeros((len(languages), n_buckets))
    count_matrix.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    nonzero_rows = np.flatnonzero(count_matrix.sum(axis=1))
    probs = count_matrix[nonzero_rows] / count_matrix[nonzero_rows].sum(
        axis=1, keepdims=True
    )
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING / n_buckets
    return TextModel(
        [languages[i] for i in nonzero_rows], np.log(smoothed).astype(np.float32)
    )


def _extract_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each letter's unigram and centred trigram as two rows, plus per-text offsets."""
    code_points, offsets, _ = fold(
        texts.to_pylist(), lambda character: unicodedata.category(character)[0] in "LM"
    )
    letter_indices = np.flatnonzero(code_points != ord(" "))
    unigram_hashes = code_points * _HASH_MULTIPLIER
    trigram_hashes = (
        (unigram_hashes ^ np.roll(code_points, 1)) * _HASH_MULTIPLIER
        ^ np.roll(code_points, -1)
    ) * _HASH_MULTIPLIER
    return np.stack(
        [unigram_hashes[letter_indices], trigram_hashes[letter_indices]]
    ) // np.uint32(2**32 // n_buckets), letter_indices.searchsorted(offsets)
