"""Vectorised SentencePiece BPE encoding and decoding that produces the same ids as the SentencePiece library.

The distinct words of a batch are stored in one flat array of symbols. Each round finds the minimum pair rank in
every word, merges those pairs in all words at once, leftmost first, and compacts the array, until no mergeable pair
remains. Rows are never shuffled. The model is serialized with the tasks, and its size depends only on the model file.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.batches import (
    to_code_points,
    split_bytes,
    flatten_bytes,
    apply_in_batches,
    lengths_to_offsets,
)
from linkledger.llm.columns import make_struct, text_or_empty, with_struct_fields
from linkledger.llm.piece_model import SPACE_MARK, SentencePieceModel

_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("ids", _IDS_TYPE), ("decoded", pa.string())])
_SPACE = ord(" ")


def encode(
    docs: DataFrame, model: SentencePieceModel, add_end: bool = True
) -> DataFrame:
    """Add an ``ids`` column with each text's piece ids. Null or empty texts get only the end id, if ``add_end``."""
    ids = apply_in_batches(
        lambda texts: encode_texts(model, texts, add_end), text_or_empty(), _IDS_TYPE
    )
    return with_struct_fields(docs, make_struct(ids=ids))


def decode(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    Null lists, null ids and control ids produce no text. Each byte piece that is not part of valid UTF-8 decodes
    to U+FFFD. An id outside the vocabulary raises an error.
    """
    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    return with_struct_fields(
        df,
        make_struct(
            decoded=apply_in_batches(
                lambda id_lists: decode_ids(model, id_lists), ids, pa.string()
            )
        ),
    )


def encode_and_decode(
    docs: DataFrame, model: SentencePieceModel, add_end: bool = True
) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single round trip to the Python worker."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(model, texts, add_end)
        return pa.StructArray.from_arrays(
            [ids, decode_ids(model, ids)], fields=list(_ROUND_TRIP_TYPE)
        )

    return with_struct_fields(
        docs, apply_in_batches(round_trip, text_or_empty(), _ROUND_TRIP_TYPE)
    )


def encode_texts(
    model: SentencePieceModel, texts: pa.Array, add_end: bool = True
) -> pa.Array:
    """Encode each text in a batch as a list of piece ids."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    if model.dummy_prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    data, offsets = flatten_bytes(texts)
    is_space = data == _SPACE
    is_word_start = np.append(is_space & ~np.roll(is_space, 1), False)
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start[:-1])
    words = split_bytes(data, word_starts).dictionary_encode()
    encoded = _encode_words(model, words.dictionary).take(words.indices)
    ids = encoded.values.to_numpy()
    id_offsets = encoded.offsets.to_numpy()[np.searchsorted(word_starts, offsets)]
    if add_end:
        ids = np.insert(ids, id_offsets[1:], model.end_id)
        id_offsets = id_offsets + np.arange(len(id_offsets))
    return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def decode_ids(model: SentencePieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids in a batch to text."""
    ids = id_lists.flatten().to_numpy()
    if ((ids < 0) | (ids >= len(model.surfaces))).any():
        raise ValueError(f"ids must be from 0 to {len(model.surfaces) - 1}")
    data, piece_offsets = flatten_bytes(
        pa.array(model.surfaces, pa.large_binary()).take(ids)
    )
    text_offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    ]
    try:
        # A control id inside a multi-byte character invalidates it, so also validate the bytes split at control ids.
        split_bytes(
            data, np.append(0, piece_offsets[:-1][np.diff(piece_offsets) == 0])
        ).cast(pa.large_string())
        texts = split_bytes(data, text_offsets[:-1]).cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array(
            [_decode_invalid_utf8(model, id_list) for id_list in id_lists.to_pylist()],
            pa.string(),
        )
    if not model.dummy_prefix or not len(ids):
        return texts
    leading_ids = ids.take(
        np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1, mode="clip"
    )
    return pc.if_else(
        model.opens_word[leading_ids] & (np.diff(text_offsets) > 0),
        pc.utf8_replace_slice(texts, 0, 1, ""),
        texts,
    )


def _decode_invalid_utf8(model: SentencePieceModel, ids: list[int]) -> str:
    segments = (
        b"".join(group)
        for _, group in groupby((model.surfaces[piece_id] for piece_id in ids), bool)
    )
    return re.sub(
        "[\udc80-\udcff]",
        "\ufffd",
        "".join(segment.decode(errors="surrogateescape") for segment in segments),
    )


def _encode_words(model: SentencePieceModel, words: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(words)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = to_code_points(data.tobytes().decode())
    symbols = model.symbols_of(code_points)
    is_word_start = ~model.share_a_piece(np.roll(symbols, 1), symbols)
    is_word_start[np.searchsorted(char_offsets, offsets[:-1])] = True
    is_word_start[_find_space_run_splits(model, code_points, is_word_start)] = True
    pieces = _apply_bpe_merges(model, symbols, is_word_start)
    is_unknown = pieces >= len(model.surfaces)
    ids = np.where(
        np.repeat(is_unknown, np.diff(char_offsets, append=len(data))),
        model.byte_ids[data],
        -1,
    )
    ids[char_offsets[~is_unknown]] = pieces[~is_unknown]
    id_positions = np.flatnonzero(ids >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(id_positions, offsets).astype(np.int32), ids[id_positions]
    )


def _apply_bpe_merges(
    model: SentencePieceModel, symbols: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Apply BPE merges and return the final symbol starting at each character, or -1 if none starts there.

    ``is_word_start`` marks the first symbol of each word.
    """
    result = np.full(len(symbols), -1, np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    pair_merges = np.where(
        np.roll(is_word_start, -1), -1, model.merge(symbols, np.roll(symbols, -1))
    )
    while len(symbols):
        word_idx = np.cumsum(is_word_start, dtype=np.int32) - 1
        ranks = model.ranks.take(pair_merges)
        min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_word_start)).take(
            word_idx
        )
        is_active = min_ranks < model.ranks[-1]
        finished_idx = np.flatnonzero(~is_active)
        result[positions[finished_idx]] = symbols[finished_idx]

        merge_idx = _select_non_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        merged = pair_merges[merge_idx]
        follows_merge = (np.diff(merge_idx, prepend=-3) == 2) & ~is_word_start[
            merge_idx
        ]
        left = np.where(
            is_word_start[merge_idx],
            -1,
            model.merge(
                np.where(follows_merge, np.roll(merged, 1), symbols[merge_idx - 1]),
                merged,
            ),
        )
        right = np.where(
            is_word_start.take(merge_idx + 2, mode="wrap"),
            -1,
            model.merge(merged, symbols.take(merge_idx + 2, mode="wrap")),
        )
        # A new pair of equal or lower rank takes priority, so defer the word's remaining merges to a later round.
        preempts = (
            np.minimum(model.ranks[left], model.ranks[right]) <= min_ranks[merge_idx]
        )
        can_merge = (
            np.maximum.accumulate(
                np.append(-1, np.where(preempts, word_idx[merge_idx], -1))
            )[:-1]
            != word_idx[merge_idx]
        )

        merge_idx = merge_idx[can_merge]
        symbols[merge_idx], pair_merges[merge_idx], is_active[merge_idx + 1] = (
            merged[can_merge],
            right[can_merge],
            False,
        )
        pair_merges[merge_idx - 1 - follows_merge[can_merge]] = left[can_merge]
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        pair_merges = pair_merges[active_idx]
        is_word_start = is_word_start[active_idx]
        positions = positions[active_idx]
    return result


def _select_non_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Select every other pair from each run of overlapping pairs, starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
    )
    return pair_idx[(pair_idx - run_start) & 1 == 0]


def _find_space_run_splits(
    model: SentencePieceModel,
    code_points: np.ndarray,
    is_word_start: np.ndarray,
    margin: int = 256,
) -> np.ndarray:
    """Return the positions where long runs of spaces can be split without changing their tokenization.

    Space-only pieces often tie in rank, so a run can take one merge round per space. If the model encodes a run by
    repeating one piece from the left, split it at those piece boundaries, except within ``margin`` spaces of its end.
    """
    space_positions = np.flatnonzero(code_points == _SPACE)
    run_starts = np.flatnonzero(
        is_word_start[space_positions] | (np.diff(space_positions, prepend=-2) > 1)
    )
    run_lengths = np.diff(run_starts, append=len(space_positions))
    is_long = run_lengths > margin
    splits = [space_positions[:0]]
    if is_long.any():
        space_symbols = model.symbols_of(np.full(2 * margin, _SPACE))
        pieces = _apply_bpe_merges(model, space_symbols, np.arange(2 * margin) == 0)[
            :margin
        ]
        if set(pieces) <= {pieces[0], -1}:
            width = len(model.surfaces[pieces[0]])
            for start, length in zip(
                space_positions[run_starts[is_long]], run_lengths[is_long]
            ):
                splits.append(np.arange(start, start + length - margin, width))
    return np.concatenate(splits)
