"""Apply NumPy functions to a column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Limits Python worker memory, since intermediate arrays use tens of bytes per byte of text.
SLICE_SIZE = 1 << 20


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split a string or list array on row boundaries, at most ``slice_size`` bytes or elements plus one row each."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = lengths_to_offsets(lengths.to_numpy())[:-1] // slice_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: pa.DataType,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to slices of a column that has no nulls. ``func`` must return one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                yield func(batch_slice)

    return F.arrow_udf(apply, from_arrow_type(return_type))(column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts as one read-only array, along with each text's offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` into byte strings at the given start offsets, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(data)).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def fold(
    texts: list[str], is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by a single space.

    Returns:
        The concatenated code points of the normalized texts, the offsets of the texts in that array, and the
        position of each code point in its original text.
    """
    codes = to_code_points(" ".join([*texts, ""]))
    lookup = np.bincount(codes).astype(np.uint32)
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = [
        ord(char.lower()[0] if is_word_char(char) else " ")
        for char in map(chr, unique_codes)
    ]
    codes = lookup[codes]
    word_mask = codes != ord(" ")
    keep_indices = np.flatnonzero(word_mask | np.roll(word_mask, 1))
    starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(keep_indices, starts)
    return (
        codes[keep_indices],
        offsets,
        keep_indices - np.repeat(starts[:-1], np.diff(offsets)),
    )
