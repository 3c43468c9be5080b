"""Tests for behavior shared by all text operators."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from linkledger.llm.__main__ import main
from linkledger.llm.batches import iter_slices
from linkledger.llm.columns import running_totals
from linkledger.llm.line_cleaning import clean_lines
from tests.llm.corpus import write_data_dir, documents


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.sql(
        "SELECT concat('It is ', CAST(X'FF' AS STRING), '.') AS text"
    )
    assert clean_lines(malformed_df).select("word_chars", "clean_text").first() == (
        6,
        "It is \N{REPLACEMENT CHARACTER}.",
    )


def test_filter_on_udf_output_does_not_evaluate_udf_twice(spark, capsys):
    clean_lines(documents(spark, ["a"])).filter("kept").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_slices_are_bounded_and_never_split_a_text():
    texts = pa.array(["ab", "", "cd", "a longer text", "e", ""])
    assert [batch.to_pylist() for batch in iter_slices(texts, 4)] == [
        ["ab", "", "cd"],
        ["a longer text"],
        ["e", ""],
    ]
    assert list(iter_slices(texts[:0])) == []


def test_running_totals_across_chunks(spark):
    lengths = [0, 1, 255, 256, 257, 1000]
    arrays_df = spark.createDataFrame(
        pa.table({"numbers": [list(range(length)) for length in lengths]})
    )
    totals = arrays_df.select(
        running_totals(F.col("numbers").cast("array<int>"))
    ).collect()
    assert [sums for (sums,) in totals] == [
        list(accumulate(range(length))) for length in lengths
    ]


def test_cli_writes_query_result(spark, tmp_path):
    source = write_data_dir(tmp_path, documents=documents(spark, ["MIT License"]))
    main(["license_labels", "--source", source, "--target", str(tmp_path / "labels")])
    assert spark.read.parquet(str(tmp_path / "labels")).first().labels == "mit"
