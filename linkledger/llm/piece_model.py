"""Load the vocabulary of a SentencePiece BPE model into lookup tables."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _END_ID = 3, 24, 35, 42
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


@dataclass(frozen=True, eq=False)
class SentencePieceModel:
    """A SentencePiece vocabulary, with ``SPACE_MARK`` replaced by a plain space in each piece.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    ``ranks`` and ``merged`` end with a sentinel entry for the index -1 returned by a failed lookup.
    """

    surfaces: list[bytes]
    opens_word: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    characters: dict[int, int]
    pairs: pd.Index
    merged: np.ndarray
    neighbours: pd.Index
    end_id: int
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceModel:
        """Load a model file on the driver. The model must be BPE with byte fallback and no normalization."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        unsupported = {
            "a model type other than BPE": trainer.get(_MODEL_TYPE) != _BPE,
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "spaces after letters": trainer.get(_SPACE_AS_SUFFIX)
            or any(" " in text.lstrip(" ") for text in texts),
            "a character map": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "removed or unmarked spaces": normalizer.get(_SQUEEZE_SPACES, 1)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "user-defined or unused pieces": set(kinds)
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"cannot encode with {path}: it has {', '.join(reasons)}")
        piece_ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _NORMAL
        }
        symbols = {
            char: len(texts) + ord(char) for char in set("".join(piece_ids))
        } | piece_ids
        merges = {
            symbols[text[:split_index]] << 32 | symbols[text[split_index:]]: piece_id
            for text, piece_id in piece_ids.items()
            for split_index in range(1, len(text))
            if text[:split_index] in symbols and text[split_index:] in symbols
        }
        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        surfaces = [_surface_bytes(text, kind) for text, kind in zip(texts, kinds)]
        byte_ids = sorted(
            (piece_id for piece_id, kind in enumerate(kinds) if kind == _BYTE),
            key=surfaces.__getitem__,
        )
        return cls(
            surfaces=surfaces,
            opens_word=np.array([text.startswith(" ") for text in texts]),
            ranks=np.append(
                np.unique(-scores, return_inverse=True)[1], len(texts)
            ).astype(np.int32),
            byte_ids=np.array(byte_ids, np.int32),
            characters={
                ord(text): piece_id
                for text, piece_id in piece_ids.items()
                if len(text) == 1
            },
            pairs=pd.Index(list(merges), np.int64),
            merged=np.array([*merges.values(), -1], np.int32),
            neighbours=pd.Index(
                list(
                    {
                        symbols[a] << 32 | symbols[b]
                        for text in piece_ids
                        for a, b in pairwise(text)
                    }
                )
            ),
            end_id=trainer.get(_END_ID, 2),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        )

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its symbol."""
        lookup = np.bincount(code_points).astype(np.int32)
        unique_code_points = np.flatnonzero(lookup).tolist()
        lookup[unique_code_points] = [
            self.characters.get(code, len(self.surfaces) + code)
            for code in unique_code_points
        ]
        return lookup[code_points]

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of symbols, or -1 if the pair cannot be merged."""
        return self.merged[self.pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def share_a_piece(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters is adjacent in any piece."""
        return self.neighbours.get_indexer(left.astype(np.int64) << 32 | right) >= 0


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_NORMAL: text, _UNKNOWN: UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * n for n, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
