"""Tests for the corpus pipeline on synthetic documents that each trigger one stage. The secret token is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkledger.llm.queries import load_piece_model
from linkledger.llm.sentence_pieces import decode
from tests.llm.corpus import write_data_dir, documents, collect_sorted, generate_prose

ITEM = generate_prose(0, 30)


def folder(spark, path, docs):
    return write_data_dir(
        path,
        documents=docs,
        benchmark=documents(spark, [ITEM]).withColumnRenamed("doc_id", "item_id"),
    )


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_dir):
    clean, other, third = (generate_prose(seed, 100) for seed in (1, 2, 3))
    texts = [
        f"Home | About | Contact\n{clean}",
        clean.replace(". ", ".  "),
        other.replace(" ", "$$$ "),
        f"{other} {ITEM[:80]}x{ITEM[80:]}",
        f'{third} Set token = "0123abcd4567" first.',
        None,
    ]
    encoded = corpus_pipeline.run(
        spark, folder(spark, tmp_path, documents(spark, texts))
    )
    rows = collect_sorted(decode(encoded, load_piece_model()))
    assert {row.doc_id: row.decoded for row in rows} == {
        0: clean,
        4: f'{third} Set token = "[SECRET]" first.',
    }
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)


@pytest.mark.parametrize("number, survivors", list(enumerate([2, 2, 4, 4, 4])))
def test_stage_handles_nulls_duplicates_and_column_collisions(
    spark, tmp_path, tokenizer_dir, number, survivors
):
    text = f"Menu\n{generate_prose(1, 100)} My password: 0123456789 it is."
    colliding_columns = dict.fromkeys(
        [
            "kept",
            "clean_text",
            "document",
            "component_id",
            "secrets",
            "n_tokens",
            "a.b c",
        ],
        "mine",
    )
    docs = documents(
        spark, [text, text, None, ""], [1, 1, None, 2], lang=None, **colliding_columns
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    result = corpus_pipeline.STAGES[number][1](
        spark, docs, folder(spark, tmp_path, docs)
    )
    rows = collect_sorted(result)
    assert len(rows) == survivors
    if number < 4:
        assert result.dtypes == docs.dtypes and rows[0].n_chars == len(rows[0].text)
        assert all(row[name] == "mine" for row in rows for name in colliding_columns)


def test_empty_input(spark, tmp_path, tokenizer_dir):
    assert (
        corpus_pipeline.run(
            spark, folder(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )
