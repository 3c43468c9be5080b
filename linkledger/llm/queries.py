"""Queries that run the text operators on a data directory with default parameters and return flat columns."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.columns import make_struct
from linkledger.llm.decontamination import find_leaks
from linkledger.llm.language_id import identify_languages
from linkledger.llm.language_text import train_text_model
from linkledger.llm.license_scan import scan_licenses
from linkledger.llm.license_signatures import PLAIN_NAMES, SIGNATURES
from linkledger.llm.line_cleaning import clean_lines
from linkledger.llm.masked_lm import score_documents, train_masked_model
from linkledger.llm.piece_model import SentencePieceModel
from linkledger.llm.secret_scan import KINDS, RANDOM, SECRET_PATTERNS, scan_secrets
from linkledger.llm.sentence_pieces import encode_and_decode
from linkledger.llm.simhash import near_duplicate_groups
from linkledger.llm.surrogates import replace_personal_data
from linkledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    SITE,
    classify_urls,
    site_rules,
    standard_rules,
)
from linkledger.sources.readers import table_path

logger = logging.getLogger(__name__)

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Session config holding the key used to generate surrogates. Spark redacts configs with "secret" in the name from logs.
SURROGATE_KEY_SETTING = "spark.linkledger.surrogateSecret"
DEMO_SURROGATE_KEY = "public key for trials"

SITE_VERDICTS = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_piece_model(path: str | None = None) -> SentencePieceModel:
    """Load the model at ``path``, defaulting to ``PIECE_MODEL_FILE`` under ``$TOKENIZER_DIR``."""
    return SentencePieceModel.load(
        path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the replacement count and spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    if key == DEMO_SURROGATE_KEY:
        logger.warning(
            "%s is not set, so anyone can trace these surrogates", SURROGATE_KEY_SETTING
        )
    pseudonymized_df = replace_personal_data(
        read(spark, data_dir, "documents").select("doc_id", "text"), key.encode()
    )
    spans = F.col("surrogates")
    return pseudonymized_df.select(
        "doc_id",
        "text",
        _array_size(spans).alias("n_replaced"),
        _listed(spans).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item, its edit distance and its position."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, line removal metrics and quality flags."""
    return clean_lines(read(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        _array_size(F.col("removed_lines")).alias("n_removed_lines"),
        "lost_share",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the matching ``rule`` in ``SITE_VERDICTS``, falling back to a standard ``pattern``."""
    rules = site_rules(spark, SITE_VERDICTS).union(standard_rules(spark))
    is_site_rule = F.col("category") == SITE
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).select(
        *(
            "page_id",
            "host",
            "path",
            F.when(is_site_rule, F.col("rule")).alias("rule"),
            "verdict",
        ),
        *(F.when(~is_site_rule, F.col("rule")).alias("pattern"), "category"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per known pattern, a hash of their spans, and the spans of all secrets.

    A span covers the full match, so for an assignment it runs from the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(_listed(_full_match_spans(filter_by_kind(*SECRET_PATTERNS))), 256).alias(
            "base_sha256"
        ),
        _listed(_full_match_spans(F.col("secrets"))).alias("spans"),
        _array_size(filter_by_kind(RANDOM)).alias("n_random"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``PLAIN_NAMES`` match positions and labels, all license labels and confidence score."""
    plain_name_indices = [SIGNATURES.index(signature) for signature in PLAIN_NAMES]
    plain_name_matches = F.filter(
        "detections", lambda detection: detection.signature.isin(plain_name_indices)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        *("doc_id", "n_words", _array_size(plain_name_matches).alias("n_base")),
        F.array_min(plain_name_matches.first_word).cast("long").alias("first_word"),
        F.array_max(plain_name_matches.first_word).cast("long").alias("last_word"),
        format_labels(plain_name_matches.label).alias("base_labels"),
        format_labels(F.concat(plain_name_matches.label, "licenses")).alias("labels"),
        "score",
        format_labels(F.col("licenses")).alias("resolved_labels"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's language and supporting evidence, using a text model trained on the documents."""
    return identify_languages(
        read(spark, data_dir, "pages"),
        train_text_model(read(spark, data_dir, "documents")),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the hashes of its token ids and decoded text."""
    return encode_and_decode(
        read(spark, data_dir, "documents"), load_piece_model(model_path)
    ).select(
        "doc_id",
        _array_size(F.col("ids")).alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint, and the size and minimum id of its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on all documents."""
    docs = read(spark, data_dir, "documents")
    scored_df = score_documents(docs, train_masked_model(docs))
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "n_unknown",
        "pseudo_log_likelihood",
        "mean_log_probability",
    )


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")


def _full_match_spans(secrets: Column) -> Column:
    """Return the full match span of each secret, sorted by start offset and then by the order of ``KINDS``."""

    def to_match_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(KINDS), secret.kind)
        return make_struct(
            start=secret.match_start, rank=rank, end=secret.end, kind=secret.kind
        )

    return F.sort_array(F.transform(secrets, to_match_span))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
