"""Find approximate matches of benchmark items in documents, using the pigeonhole principle.

An item with a budget of k edits is split into k + 1 pieces, so any match contains at least one piece unchanged. An
Aho-Corasick automaton finds those exact hits, and Myers' bit-parallel edit distance verifies them in two steps
(Navarro and Baeza-Yates, 1999): first the group of pieces around the hit, since at least one group must have fewer
edits than pieces, and then the whole item. No match within the budget is missed.

Items and documents are normalized to lowercase words, so case, punctuation and line breaks do not count as edits.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.naming import unique_column_name
from linkledger.llm.batches import fold, apply_in_batches, lengths_to_offsets
from linkledger.llm.columns import text_or_empty
from linkledger.llm.edit_distance import (
    LANE_BITS,
    find_best_match_end,
    batch_min_distances,
)
from linkledger.operators.joins import skew_join, split_by_keys
from linkledger.operators.scratch import materialize

ERROR_PERCENT = 10

# The benchmark is searched in blocks of up to this many characters plus one item. Each block scans the corpus once.
BLOCK_CHARS = 4_000_000

_PIECES_PER_GROUP = 4
_CANDIDATE_BATCH_SIZE = 4096
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int32()) for name in ("item", "distance", "budget", "start", "end")]
    )
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document row and benchmark item found in it. Document text is never shuffled.

    The columns are ``doc_id``, ``item_id``, the minimum edit ``distance``, the item's ``budget``, and the ``start``
    and ``end`` of the best match. Ties are broken by earliest end, then shortest length. Null or empty texts and
    items never match. Null ids are preserved, and items are deduplicated.

    Args:
        items: the benchmark, with ``item_id`` and ``text``. Exclude items of only a few characters, since they
            match almost every document.
        error_percent: the character edit budget as a percentage of the item's length, rounded down.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = (
        items.select("item_id", text_or_empty().alias("text"))
        .distinct()
        .withColumn("digest", F.sha2("text", 256))
    )
    indexed = _assign_blocks(items.select("digest", "text").distinct(), block_chars)
    block_matches = []
    for (block,) in indexed.select("block").distinct().collect() or [("",)]:
        texts = [
            text
            for _, text in sorted(
                indexed.where(F.col("block") == block).select("item", "text").collect()
            )
        ]
        matches = apply_in_batches(
            PieceIndex(texts, error_percent).search, text_or_empty(), _MATCHES_TYPE
        )
        block_matches.append(
            materialize(
                docs.select("doc_id", F.lit(block).alias("block"), F.inline(matches))
            )
        )
    item_ids = items.join(indexed, "digest").select("block", "item", "item_id")
    leaks = skew_join(
        reduce(DataFrame.union, block_matches), item_ids, ["block", "item"]
    )
    return leaks.select("doc_id", "item_id", "distance", "budget", "start", "end")


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, unchanged. Filtering depends only on the text, not on ids."""
    key = unique_column_name("key", docs)
    leak_key = unique_column_name("leaked", docs)
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("digest")))
    leaks = find_leaks(
        keyed.select(F.col(key).alias("doc_id"), "text"),
        items,
        error_percent,
        block_chars,
    )
    leaked = materialize(leaks.select(F.col("doc_id").alias(key)).distinct())
    candidates, clean = split_by_keys(keyed, leaked)
    return clean.union(
        candidates.join(
            leaked.toDF(leak_key), F.col(key) == F.col(leak_key), "left_anti"
        )
    ).drop(key)


def _assign_blocks(items: DataFrame, block_chars: int) -> DataFrame:
    """Assign each text a ``block`` and a zero-based ``item`` index in it. Hash shards keep window partitions small."""
    n_shards = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (
        16 * block_chars
    ) + 1
    shard = F.pmod(F.xxhash64("digest"), F.lit(n_shards))
    char_offset = F.sum(F.length("text")).over(
        Window.partitionBy("shard").orderBy("digest")
    ) - F.length("text")
    block = F.concat_ws("/", "shard", F.floor(char_offset / block_chars))
    item = F.row_number().over(Window.partitionBy("block").orderBy("digest")) - 1
    return materialize(
        items.withColumn("shard", shard)
        .withColumn("block", block)
        .withColumn("item", item)
    )


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


class PieceIndex:
    """Search index over the pieces of one block of benchmark items."""

    def __init__(self, items: list[str], error_percent: int) -> None:
        self.codes, self.offsets, _ = fold(items, _is_word_char)
        self.items = [
            _decode_code_points(self.codes[start:end]).rstrip(" ")
            for start, end in pairwise(self.offsets)
        ]
        self.lengths = np.array([len(item) for item in self.items], np.int64)
        self.budgets = self.lengths * error_percent // 100
        piece_ids: dict[str, int] = {}
        postings = []
        for item in np.flatnonzero(self.lengths):
            n_pieces = self.budgets[item] + 1
            bounds = (np.arange(n_pieces + 1) * self.lengths[item] // n_pieces).tolist()
            for group in np.array_split(
                np.arange(n_pieces), -(-n_pieces // _PIECES_PER_GROUP)
            ):
                start, end = bounds[group[0]], bounds[group[-1] + 1]
                for i in group:
                    piece_id = piece_ids.setdefault(
                        self.items[item][bounds[i] : bounds[i + 1]], len(piece_ids)
                    )
                    postings.append(
                        (
                            piece_id,
                            item,
                            bounds[i + 1],
                            start,
                            min(end - start, LANE_BITS),
                            len(group) - 1,
                        )
                    )
        table = np.array(sorted(postings), np.int32).reshape(-1, 6)
        self.uses = table[:, 1:]
        self.first_use = lengths_to_offsets(np.bincount(table[:, 0]))
        self.pieces = list(piece_ids)
        self._automaton = None

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match of each item found in each text."""
        codes, offsets, positions = fold(texts.to_pylist(), _is_word_char)
        normalized = _decode_code_points(codes)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start, end in self._windows(codes, normalized, offsets):
            distance, length = find_best_match_end(
                self.items[item], normalized[start:end]
            )
            if distance <= self.budgets[item]:
                match = (distance, start + length, start)
                best[row, item] = min(match, best.get((row, item), match))
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item), (distance, end, min_start) in best.items():
            min_start = max(min_start, end - self.lengths[item] - distance)
            _, length = find_best_match_end(
                self.items[item][::-1], normalized[min_start:end][::-1]
            )
            matches[row].append(
                (
                    item,
                    distance,
                    self.budgets[item],
                    positions[end - length],
                    positions[end - 1] + 1,
                )
            )
        return pa.array(matches, _MATCHES_TYPE)

    def _hits(self, normalized: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets of exact piece matches and their rows of ``uses``, in batches of bounded size."""
        if not self.pieces:
            return
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for piece_id, piece in enumerate(self.pieces):
                self._automaton.add_word(piece, piece_id)
            self._automaton.make_automaton()
        last_pos, pieces = (
            np.fromiter(chain.from_iterable(self._automaton.iter(normalized)), np.int32)
            .reshape(-1, 2)
            .T
        )
        offsets = lengths_to_offsets(
            self.first_use[pieces + 1] - self.first_use[pieces]
        )
        for start in range(0, offsets[-1], _CANDIDATE_BATCH_SIZE):
            candidates = np.arange(
                start, min(start + _CANDIDATE_BATCH_SIZE, offsets[-1])
            )
            hit = np.searchsorted(offsets, candidates, "right") - 1
            yield last_pos[hit] + 1, self.uses[
                self.first_use[pieces[hit]] + candidates - offsets[hit]
            ]

    def _windows(
        self, codes: np.ndarray, normalized: str, offsets: np.ndarray
    ) -> list[list[int]]:
        """Return disjoint ``[row, item, start, end]`` windows around hits whose piece group passes verification."""
        window_batches = [np.empty((0, 4), np.int64)]
        for ends, postings in self._hits(normalized):
            item, piece_end, group_start, group_length, group_budget = postings.T
            item_start = ends - piece_end
            group = self.codes.take(
                (self.offsets[item] + group_start)[:, None] + np.arange(LANE_BITS),
                mode="clip",
            )
            context_offsets = np.arange((group_length + 2 * group_budget).max())
            context = codes.take(
                (item_start + group_start - group_budget)[:, None] + context_offsets,
                mode="clip",
            )
            verified = batch_min_distances(group, group_length, context) <= group_budget
            item = item[verified]
            item_start = item_start[verified]
            row = np.searchsorted(offsets, ends[verified]) - 1
            start = np.maximum(item_start - self.budgets[item], offsets[row])
            end = np.minimum(
                item_start + self.lengths[item] + self.budgets[item],
                offsets[row + 1] - 1,
            )
            window_batches.append(
                np.unique(np.column_stack([row, item, start, end]), axis=0)
            )
        windows = pd.DataFrame(
            np.unique(np.concatenate(window_batches), axis=0),
            columns=["row", "item", "start", "end"],
        )
        overlaps = windows["start"] <= windows.groupby(["row", "item"])["end"].shift()
        merged = windows.groupby((~overlaps).cumsum()).agg(
            {"row": "min", "item": "min", "start": "min", "end": "max"}
        )
        return merged.to_numpy().tolist()
