"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into d + k blocks, fingerprints within Hamming distance d agree on at least k whole blocks. Every
combination of k blocks is therefore a join key, and distances are checked only within a bucket.

Three optimizations keep large duplicate groups cheap without losing connectivity. Identical fingerprints are
deduplicated before the join. Oversized buckets are split recursively on the bits where their members still differ.
Each bucket emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkledger.functions.naming import unique_column_name
from linkledger.llm.batches import apply_in_batches
from linkledger.llm.columns import make_struct, text_or_empty
from linkledger.operators.components import connected_components, label_components
from linkledger.operators.joins import salted_join, skew_join, split_by_keys
from linkledger.operators.ranking import keep_top
from linkledger.operators.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Three of six blocks give join keys of about 32 bits, so unrelated texts rarely collide even among billions.
KEY_BLOCKS = 3

# Maximum number of distinct fingerprints in a bucket that is compared pairwise.
BUCKET_SIZE = 1024


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so a tie gives 0. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        majority = np.zeros((len(texts), 64), bool)
        for row, content in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            words = content.lower().split()
            shingles = map(
                b" ".join,
                zip(
                    *(words[shift:] for shift in range(min(shingle_words, len(words))))
                ),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            majority[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return pa.array(np.packbits(majority, bitorder="little").view("<i8"))

    return apply_in_batches(compute_fingerprints, text, pa.int64())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Texts are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are null. Null and empty texts
    are linked like any others. Duplicate rows each appear in the output and count towards the component size.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return _with_components(fingerprints_df, max_distance).select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` component, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the text,
    and exact duplicates are reduced to one row. Texts with no near duplicate bypass the shuffle.
    """
    key_col = unique_column_name("key", docs)
    temp_col = unique_column_name("place", docs)
    row_key = make_struct(
        no_id=F.isnull("doc_id"), doc_id=F.col("doc_id"), digest=F.xxhash64("text")
    )
    keyed_df = docs.withColumn(key_col, row_key)
    fingerprints_df = keyed_df.select(
        key_col,
        "doc_id",
        fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    duplicates_df = materialize(
        _with_components(fingerprints_df, max_distance)
        .filter("component_size > 1")
        .select(key_col, "component")
    )
    keep_keys_df = (
        duplicates_df.groupBy("component")
        .agg(F.min(key_col).alias(key_col))
        .select(key_col)
    )
    drop_keys_df = duplicates_df.select(key_col).subtract(keep_keys_df)
    candidates_df, unique_df = split_by_keys(keyed_df, duplicates_df.select(key_col))
    retained_df = candidates_df.join(
        drop_keys_df.toDF(temp_col), F.col(key_col) == F.col(temp_col), "left_anti"
    )
    return unique_df.union(
        keep_top(retained_df, [key_col], [key_col], 1, temp_col).drop(temp_col)
    ).drop(key_col)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_blocks: int = KEY_BLOCKS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` that give the same connected components as all pairs within ``max_distance`` bits.

    Args:
        fingerprints_df: distinct values in a ``fingerprint`` column.
        key_blocks: blocks per join key. Higher values give more keys per fingerprint and smaller buckets.
        bucket_size: buckets above this size are split further. Like ``key_blocks``, it affects only performance.
    """
    if (
        max_distance < 0
        or not 1 <= key_blocks <= 64 - max_distance
        or bucket_size < 2**max_distance
    ):
        raise ValueError(
            "the blocks must fit into 64 bits, and a bucket must hold 2 ** max_distance fingerprints"
        )
    n_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = np.array(
        [sum(combination) for combination in combinations(blocks, key_blocks)],
        np.uint64,
    ).view(np.int64)
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(masks.tolist()).cast("array<bigint>").alias("masks")
    )
    bucket_cols, edge_dfs = ["mask", "key"], []
    while True:
        entries_df = pending_df.select("fingerprint", F.explode("masks").alias("mask"))
        entries_df = entries_df.selectExpr(
            "mask", "fingerprint & mask AS key", "fingerprint"
        )
        oversized_df = materialize(
            entries_df.groupBy(*bucket_cols)
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(F.col("size") > bucket_size)
            .select(*bucket_cols, _refine_masks(max_distance + 1).alias("masks"))
        )
        sorted_df = (
            entries_df.join(oversized_df, bucket_cols, "left_anti")
            .repartition(*bucket_cols)
            .sortWithinPartitions(*bucket_cols)
        )
        edge_dfs.append(
            sorted_df.mapInArrow(
                partial(_self_join_buckets, max_distance), "a BIGINT, b BIGINT"
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        refined_df = (
            entries_df.join(oversized_df, bucket_cols)
            .select("fingerprint", F.explode("masks").alias("mask"))
            .distinct()
        )
        pending_df = materialize(refined_df).select(
            "fingerprint", F.array("mask").alias("masks")
        )


def _with_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    fingerprints_df = materialize(fingerprints_df)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_stats_df = (
        distinct_df.join(components_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("component_id"), F.sum("n").alias("component_size"))
    )
    groups_df = distinct_df.join(
        skew_join(components_df, component_stats_df, ["component"]),
        "fingerprint",
        "left",
    ).selectExpr(
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "coalesce(component_id, first) AS component_id",
        "coalesce(component_size, n) AS component_size",
    )
    return salted_join(fingerprints_df, groups_df, ["fingerprint"])


def _refine_masks(n_blocks: int) -> Column:
    """Split a bucket's ``varying`` bits round-robin into blocks and return its ``mask`` extended by each block."""
    bits_sql = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (varying & bit) != 0)"
    block_sql = f"filter({bits_sql}, (bit, n) -> n % {n_blocks} = block)"
    return F.expr(
        f"transform(sequence(0, {n_blocks - 1}), block -> aggregate({block_sql}, mask, (m, bit) -> m | bit))"
    )


def _self_join_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a merge self-join over entries sorted by bucket. Only the last bucket is buffered between batches."""
    buffered = np.empty((0, 3), np.int64)
    for batch in batches:
        entries = np.concatenate(
            [buffered, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        in_last_bucket = (entries[:, :2] == entries[-1:, :2]).all(axis=1)
        buffered = entries[in_last_bucket]
        yield _spanning_edges(entries[~in_last_bucket], max_distance)
    yield _spanning_edges(buffered, max_distance)


def _spanning_edges(entries: np.ndarray, max_distance: int) -> pa.RecordBatch:
    masks, keys, fingerprints = entries.T
    bucket_starts = (
        np.flatnonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])) + 1
    )
    bucket_ends = np.append(bucket_starts, len(fingerprints))
    left = np.arange(len(fingerprints))
    n_following = np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0)) - left - 1
    pairs = []
    for offset in count(1):
        left = left[n_following[left] >= offset]
        matched = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        pairs.append(np.stack([matched, matched + offset]).astype(np.int32))
        if not len(left):
            break
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = nodes[
        label_components(
            len(nodes), *node_indices.astype(np.int32)[np.concatenate(pairs, axis=1)]
        )
    ]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
