"""From raw documents to token ids: clean, deduplicate, decontaminate, mask secrets and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last
preserve their input columns, whatever their names, and recompute ``n_chars`` if the text changes.
Null ids and nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.decontamination import drop_leaks
from linkledger.llm.line_cleaning import clean_lines
from linkledger.llm.queries import load_piece_model, read
from linkledger.llm.secret_scan import mask_secrets
from linkledger.llm.sentence_pieces import encode_and_decode
from linkledger.llm.simhash import drop_near_duplicates
from linkledger.operators.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including documents with null or empty text."""
    valid_docs = clean_lines(
        docs.select(F.struct("*").alias("document"), "text")
    ).filter("kept")
    cleaned = valid_docs.select(
        F.col("document").withField("text", F.col("clean_text")).alias("document")
    )
    return _recompute_n_chars(cleaned.select("document.*"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret. No documents are dropped, and null text stays null."""
    return _recompute_n_chars(mask_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` (including EOS), ``n_tokens`` and a ``lossless`` round-trip flag per row.

    Null text is encoded as an empty string.
    """
    return encode_and_decode(docs, load_piece_model()).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
