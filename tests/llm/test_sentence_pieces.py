"""Tests that encoding and decoding match the sentencepiece library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from linkledger.llm.piece_model import SentencePieceModel
from linkledger.llm.queries import PIECE_MODEL_FILE, load_piece_model, piece_round_trip
from linkledger.llm.sentence_pieces import decode, decode_ids, encode, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    collect_sorted,
    generate_prose,
)


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return Path(tokenizer_dir, PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))


@pytest.fixture(scope="module")
def model(path):
    return load_piece_model(path)


def test_encode_matches_library_on_random_texts_with_ties_and_overlapping_pairs(
    model, library
):
    rng = random.Random(1)
    parts = [*"abeth \n\r\0▁é梦😀𝔘-=.*", "  ", " " * 13, "in", "the", "<s>"]
    texts = [
        "".join(rng.choices(rng.sample(parts, rng.randint(1, 6)), k=rng.randrange(60)))
        for _ in range(3000)
    ]
    assert encode_texts(model, pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


def test_encode_matches_library_on_long_character_runs(model, library):
    texts = [
        f"{prefix}{' ' * n}{suffix}"
        for n in range(240, 300)
        for prefix in ("", "x")
        for suffix in ("", "a", "\n")
    ]
    texts += [
        " " * 100_003 + "a",
        "a" * 100_001,
        "".join(random.Random(2).choices("ACGT", k=50_000)),
    ]
    assert encode_texts(
        model, pa.array(texts), add_end=False
    ).to_pylist() == library.encode(texts)


def test_decode_matches_library_on_arbitrary_ids(model, library):
    rng = random.Random(3)
    special_ids = [0, 1, 2, 259, 264, 28705, *(3 + byte for byte in " é▁".encode())]
    id_lists = [
        [
            rng.choice([*special_ids, rng.randrange(32_000)])
            for _ in range(rng.randrange(7))
        ]
        for _ in range(2000)
    ]
    for batch in (id_lists, [[3 + 0xC3, 2, 3 + 0xA9]], [[]]):
        assert decode_ids(model, pa.array(batch, pa.list_(pa.int32()))).to_pylist() == [
            *map(library.decode, batch)
        ]
    with pytest.raises(ValueError, match="ids must be"):
        decode_ids(model, pa.array([[32_000]]))


def test_round_trip_digests_match_library_on_edge_case_and_long_texts(
    spark, tmp_path, library
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 200_000), generate_prose(2, 30)]
    rows = collect_sorted(
        piece_round_trip(
            spark, write_data_dir(tmp_path, documents=documents(spark, texts))
        )
    )
    for row, ids in zip(
        rows, library.encode([text or "" for text in texts], add_eos=True), strict=True
    ):
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        ]
        assert list(row[1:]) == [len(ids), *digests]


def test_duplicate_rows_column_collisions_nulls_and_empty_input(spark, model):
    docs = documents(
        spark,
        ["a b", "a b", None],
        ids=[1, 1, None],
        IDS="old",
        decoded="old",
        _found="mine",
    )
    rows = collect_sorted(decode(encode(docs, model), model))
    assert [(row.decoded, row["_found"]) for row in rows] == [
        ("a b", "mine"),
        ("a b", "mine"),
        ("", "mine"),
    ]
    ids_with_nulls = spark.sql("SELECT explode(array(NULL, array(NULL, 264))) AS ids")
    assert [row.decoded for row in decode(ids_with_nulls, model).collect()] == ["", "a"]
    assert encode(docs.limit(0), model).collect() == []


def test_load_rejects_non_bpe_model(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="other than BPE"):
        SentencePieceModel.load(tmp_path / "empty.model")
