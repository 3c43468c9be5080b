"""Tests for benchmark decontamination, comparing pigeonhole search with brute-force edit distances."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linkledger.llm.decontamination import PieceIndex, drop_leaks, find_leaks
from linkledger.llm.queries import benchmark_leaks
from tests.compare import connect_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def min_edit_distance(pattern, text):
    row = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    text_chars = np.array([*text], "U1")
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "d", "a" + text[position]])
            + text[position + 1 :]
        )
    return text


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("error_percent", [0, 1, 10, 25])
def test_search_finds_exactly_the_matches_within_max_edit_distance(error_percent):
    rng = random.Random(error_percent)

    def random_text(length):
        return "".join(rng.choices("abcé", k=length))

    items = [random_text(length) for length in (9, 30, 63, 64, 65, 150)] + ["ab" * 20]
    texts = ["", items[1][:15], items[1][15:], "ab" * 300]
    for item in items * 12:
        n_edits = rng.randint(0, len(item) * error_percent // 75 + 1)
        texts.append(
            random_text(rng.choice([0, 40]))
            + apply_random_edits(rng, item, n_edits)
            + random_text(rng.choice([0, 40]))
        )
    for text, matches in zip(
        texts, PieceIndex(items, error_percent).search(pa.array(texts)).to_pylist()
    ):
        distances = enumerate(min_edit_distance(item, text) for item in items)
        expected = {
            item: dist
            for item, dist in distances
            if dist <= len(items[item]) * error_percent // 100
        }
        assert {match["item"]: match["distance"] for match in matches} == expected
        for match in matches:
            assert (
                min_edit_distance(
                    items[match["item"]], text[match["start"] : match["end"]]
                )
                == match["distance"]
            )


@pytest.mark.parametrize("block_chars", [150, 10**6])
def test_leak_offsets_refer_to_original_text_for_any_block_size(spark, block_chars):
    first = generate_prose(1, 30)
    second = generate_prose(2, 20)
    padding = generate_prose(3, 200_000)
    reformatted = first.upper().replace(" ", ",\n ")
    texts = [
        f"😀 {reformatted} {first}",
        f"{padding} {second[:50]}x{second[50:]}",
        generate_prose(4, 99),
        first[:99],
        *EDGE_CASE_TEXTS,
    ]
    items = benchmark(
        spark, [first, first, second, second, None, "?!"], [1, 1, 2, None, 3, 4]
    )
    leaks = find_leaks(
        documents(spark, texts, item_id="clash", block="clash"),
        items,
        block_chars=block_chars,
    )
    span = (len(padding) + 1, len(padding) + len(second) + 1)
    actual = sorted(leaks.drop("budget").collect(), key=repr)
    assert actual == [
        (0, 1, 0, 2, len(reformatted) + 1),
        (1, 2, 1, *span),
        (1, None, 1, *span),
    ]


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    item = generate_prose(1, 30)
    clean = generate_prose(2, 30)
    docs = documents(
        spark,
        [item, clean, clean, item, None],
        [1, 1, 1, None, None],
        _key="mine",
        _leaked="mine",
    )
    expected = [(1, clean), (1, clean), (None, None)]
    assert collect_sorted(drop_leaks(docs, benchmark(spark, [item]))) == [
        (*row, "mine", "mine") for row in expected
    ]
    assert drop_leaks(docs, benchmark(spark, [])).count() == 5
    assert find_leaks(docs.limit(0), benchmark(spark, [item])).collect() == []


def test_finds_all_verbatim_leaks_in_sample_with_few_extra_matches(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with connect_duckdb(data_dir) as connection:
        query = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
        verbatim = set(connection.sql(query).fetchall())
    detected = set(
        benchmark_leaks(spark, data_dir).select("doc_id", "item_id").collect()
    )
    assert verbatim and verbatim <= detected and len(detected) < 1.2 * len(verbatim)
