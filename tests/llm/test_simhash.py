"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from linkledger.llm.queries import simhash_groups
from linkledger.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    collect_sorted,
    generate_prose,
)


def plain_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force(spark, tmp_path):
    words = generate_prose(1, 400).split()
    variants = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 400, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        "One Two",
        "one\ntwo",
        "É b c",
        "é b c",
        "a tie of two",
        *[generate_prose(2, 50_000)] * 2,
    ]
    fingerprints = [*map(plain_fingerprint, texts)]
    ids = range(len(texts))
    groups = reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    rows = collect_sorted(
        simhash_groups(
            spark, write_data_dir(tmp_path, documents=documents(spark, texts))
        )
    )
    assert rows == [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            min(groups[doc_id]),
            len(groups[doc_id]),
        )
        for doc_id in ids
    ]
    assert any(
        len({fingerprints[doc_id] for doc_id in group}) > 5 for group in groups.values()
    )


@pytest.mark.parametrize("key_blocks, bucket_size", [(1, 100), (3, 1024)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, configure, key_blocks, bucket_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng = random.Random(2)
    base_hash = rng.getrandbits(64)
    variants = {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(500)
    }
    fingerprints = [value - 2**63 for value in variants]
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        3,
        key_blocks,
        bucket_size,
    )
    expected = reference_components(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3],
    )
    assert (
        reference_components(fingerprints, edges_df.collect()) == expected
        and 1 < len({*map(min, expected.values())}) < 400
    )


def test_keeps_one_row_per_group_regardless_of_ids_and_extra_columns(spark):
    text_a, text_b, text_c = (generate_prose(seed, 80) for seed in range(3))
    texts = [
        text_a,
        text_a.replace(" ", "\n"),
        text_a,
        text_b,
        text_b,
        text_c,
        None,
        "",
    ]
    ids = [5, 3, None, 7, 7, None, 9, 8]
    docs_df = documents(
        spark, texts, ids, _key="mine", fingerprint="mine", component="mine"
    )
    expected = [(3, texts[1]), (7, text_b), (8, ""), (None, text_c)]
    assert collect_sorted(drop_near_duplicates(docs_df)) == [
        (*row, "mine", "mine", "mine") for row in expected
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
