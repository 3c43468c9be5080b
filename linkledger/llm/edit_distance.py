"""Myers' bit-parallel algorithm (1999) for finding the substring with the minimum edit distance to a pattern."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

LANE_BITS = 64


def _advance_column[Bits: (int, np.ndarray)](
    eq: Bits, v_pos: Bits, v_neg: Bits, last_bit: Bits
) -> tuple[Bits, ...]:
    """Advance the distance matrix by one text character. ``eq`` is the bitmask of pattern positions it matches.

    ``v_pos`` and ``v_neg`` are the bitmasks of positive and negative vertical deltas in the current column. Returns
    both for the next column, and flags for whether the distance in the ``last_bit`` row increased or decreased.
    """
    diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    h_pos_shifted = h_pos << 1
    row_mask = last_bit | (last_bit - 1)
    v_pos = (h_neg << 1) | ~(diag_zero | h_pos_shifted)
    v_neg = h_pos_shifted & diag_zero
    return (
        v_pos & row_mask,
        v_neg & row_mask,
        (h_pos & last_bit) != 0,
        (h_neg & last_bit) != 0,
    )


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a non-empty pattern of any length."""
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    v_pos = -1
    v_neg = 0
    last_bit = 1 << (len(pattern) - 1)
    distance = len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        v_pos, v_neg, increased, decreased = _advance_column(
            char_masks[character], v_pos, v_neg, last_bit
        )
        distance += increased - decreased
        if distance < best[0]:
            best = (distance, end)
    return best


def batch_min_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distances for a batch of short patterns, each searched in its own text.

    Args:
        patterns: one row of ``LANE_BITS`` code points per search, of which only the first ``lengths`` are used.
        texts: one row of code points per search.
    """
    last_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
    v_pos = ~np.zeros_like(last_bit)
    v_neg = np.zeros_like(last_bit)
    distance = best = lengths
    for characters in texts.T:
        eq = np.packbits(patterns == characters[:, None], bitorder="little").view("<u8")
        v_pos, v_neg, increased, decreased = _advance_column(eq, v_pos, v_neg, last_bit)
        distance = distance + increased - decreased
        best = np.minimum(best, distance)
    return best
