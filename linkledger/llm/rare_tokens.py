"""Estimate the probability of out-of-vocabulary tokens from their corpus counts.

Given N occurrences of T distinct out-of-vocabulary tokens, a token seen c times has the probability

    (max(c - 1, 0) + (T + 1) * P(its spelling)) / (N + 1)

This is absolute discounting (Ney, Essen and Kneser, 1994) with a discount of 1. A rare but real word scores higher
than its spelling alone suggests, while gibberish that occurs once gains nothing from its own count. The counts grow
with the corpus, so they stay in a DataFrame and are joined. Only the most frequent tokens, which would be hot keys
in that join, go into an in-memory lookup sent to every task. Both paths give the same score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.batches import apply_in_batches
from linkledger.operators.scratch import materialize

TOKEN_COUNTS_TYPE = pa.list_(pa.struct([("token", pa.binary()), ("n", pa.int64())]))


class TokenGainLookup:
    """In-memory lookup from ``token`` to ``gain``, serialized as an Arrow table and indexed once per task."""

    def __init__(self, table: pa.Table) -> None:
        self._table = table.combine_chunks()

    def __len__(self) -> int:
        return len(self._table)

    def look_up(
        self, tokens: pa.Array, row_indices: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each row's total gain for tokens in the lookup, and its counts of the tokens not found."""
        encoded = tokens.dictionary_encode()
        distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        gains = np.fromiter(
            map(self._index.get, distinct_tokens, repeat(np.nan)), np.float64
        )[encoded.indices.to_numpy()]
        is_missing = np.isnan(gains)
        totals = np.bincount(row_indices[~is_missing], gains[~is_missing], n_rows)
        return totals, _count_tokens_per_row(
            tokens.filter(is_missing), row_indices[is_missing], n_rows
        )

    @cached_property
    def _index(self) -> dict[bytes, float]:
        return dict(
            zip(
                self._table["token"].to_numpy(), self._table["gain"].to_numpy().tolist()
            )
        )


@dataclass(frozen=True)
class RareTokenModel:
    """Count-based adjustments to the log-probability of a token's spelling.

    Attributes:
        log_novelty: log-probability that a rare token is previously unseen. Added for every token.
        held: in-memory lookup of the additional ``gain`` per ``token`` for the most frequent repeated tokens.
        joined: DataFrame of the additional ``gain`` per ``token`` for all other tokens seen more than once.
    """

    log_novelty: float
    held: TokenGainLookup
    joined: DataFrame

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        total_count: int,
        score_spelling: Callable[[pa.Array], np.ndarray],
        max_lookup_size: int,
    ) -> RareTokenModel:
        """Build the model from a count ``n`` per ``token``.

        Occurrences in ``total_count`` that ``counts_df`` does not cover are treated as tokens seen once. A repeated
        token goes into the in-memory lookup if its share of occurrences exceeds ``1 / max_lookup_size``, so the
        lookup has fewer than ``max_lookup_size`` entries.
        """
        repeated_df = counts_df.filter("n > 1")
        n_distinct = total_count - (
            repeated_df.agg(F.sum(F.col("n") - 1)).first()[0] or 0
        )
        spelling_log_prob = apply_in_batches(
            lambda tokens: pa.array(score_spelling(tokens)),
            F.col("token"),
            pa.float64(),
        )
        log_odds = F.log((F.col("n") - 1) / (n_distinct + 1)) - F.col("spelled")
        gain = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
        gains_df = materialize(
            repeated_df.withColumn("spelled", spelling_log_prob).select(
                "token", "n", gain.alias("gain")
            )
        )
        is_frequent = F.col("n") > total_count // max_lookup_size
        frequent_df, infrequent_df = (
            gains_df.filter(condition).drop("n")
            for condition in (is_frequent, ~is_frequent)
        )
        return cls(
            math.log((n_distinct + 1) / (total_count + 1)),
            TokenGainLookup(frequent_df.toArrow()),
            infrequent_df,
        )

    def total_gains(self, token_counts_df: DataFrame) -> DataFrame:
        """Sum ``gain`` per ``row`` over the token counts in ``tally``. Rows with no match in ``joined`` are omitted."""
        matched_df = token_counts_df.select("row", F.inline("tally")).join(
            self.joined.hint("merge"), "token"
        )
        return matched_df.groupBy("row").agg(
            F.sum(F.col("n") * F.col("gain")).alias("gain")
        )


def _count_tokens_per_row(
    tokens: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Return each row's distinct tokens with their occurrence counts."""
    encoded = tokens.cast(pa.binary()).dictionary_encode()
    packed_keys, counts = np.unique(
        row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    entries = [encoded.dictionary.take(packed_keys & 0xFFFFFFFF), counts]
    offsets = np.searchsorted(packed_keys >> 32, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(entries, fields=list(TOKEN_COUNTS_TYPE.value_type)),
    )
