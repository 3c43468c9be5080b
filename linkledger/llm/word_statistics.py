"""Count the words, symbols and repetitions in a text. Words are split on ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from linkledger.llm.batches import flatten_bytes, apply_in_batches

SYMBOLS = b"#*$%&|<>"

_COUNTS_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
)


def word_statistics(text: Column) -> Column:
    """Return a struct of the following counts, all 0 for an empty text.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """
    return apply_in_batches(_compute_counts, text, _COUNTS_TYPE)


def _compute_counts(texts: pa.Array) -> pa.Array:
    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    words, word_rows = _flatten_non_blank(pc.ascii_split_whitespace(texts))
    lines, line_rows = _flatten_non_blank(pc.split_pattern(texts, "\n"))
    is_duplicate_line = (
        pd.DataFrame({"row": line_rows, "line": _dictionary_encode(lines)})
        .duplicated()
        .to_numpy()
    )
    data, offsets = flatten_bytes(texts)
    counts = [
        count_per_text(word_rows),
        count_per_text(word_rows, pc.utf8_length(words).to_numpy()),
        np.diff(
            np.searchsorted(
                np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data]), offsets
            )
        ),
        count_per_text(line_rows[is_duplicate_line]),
        count_per_text(
            word_rows[_repeated_ngram_mask(_dictionary_encode(words), word_rows)]
        ),
    ]
    return pa.StructArray.from_arrays(counts, fields=list(_COUNTS_TYPE))


def _flatten_non_blank(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-blank strings with their parent row indices."""
    values = lists.flatten()
    is_non_blank = pc.and_not(pc.not_equal(values, ""), pc.ascii_is_space(values))
    return (
        values.filter(is_non_blank),
        pc.list_parent_indices(lists).filter(is_non_blank).to_numpy(),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _repeated_ngram_mask(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigrams = pd.DataFrame(
        {
            "row": row_indices[starts],
            **{offset: word_ids[starts + offset] for offset in range(3)},
        }
    )
    mask = np.zeros(len(word_ids), bool)
    mask[starts[trigrams.duplicated(keep=False).to_numpy(), None] + np.arange(3)] = True
    return mask
