"""Tests for line-cleaning rules on hand-written pages, and for word counts against a brute-force reference."""

import random
import re
from collections import Counter

from linkledger.llm.line_cleaning import LINE_RULES, clean_lines
from linkledger.llm.queries import line_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    collect_sorted,
    generate_prose,
)

REJECTED_LINES = {
    "Home | News | Sport | Weather": "navigation.menu",
    "« Back to top »": "navigation.control",
    "https://example.com/a?b=c": "navigation.link",
    "1,204 likes": "boilerplate.counter",
    "This site USES COOKIES to work.": "boilerplate.cookies",
    "Please enable JavaScript.": "boilerplate.scripts",
    "© 2020. Tous droits réservés.": "boilerplate.legal",
    "Subscribe to our newsletter!": "boilerplate.promotion",
    "Lorem ipsum dolor sit amet.": "boilerplate.filler",
    "buy$$$ now### or*** never.": "punctuation.symbols",
    "WOW!! SO!! CHEAP!!": "punctuation.shouting",
    "A heading without an end": "punctuation.missing",
}


def reference_word_statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if frequencies[trigram] > 1
            for j in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (*counts, n_repeated, len(words) < 50 or 100 * n_repeated > 50 * len(words))


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark, tmp_path):
    rng = random.Random(1)
    parts = ["a", "a", "b", "é#", " ", " ", "\n", "\r\n", "\xa0", "<|"]
    texts = [*EDGE_CASE_TEXTS, "a a", "a a", generate_prose(1, 300_000), "a\n" * 20_000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(200)]
    rows = collect_sorted(
        line_quality(spark, write_data_dir(tmp_path, documents=documents(spark, texts)))
    )
    assert [row[1:7] for row in rows] == [
        reference_word_statistics(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_rule_removes_only_its_matching_line(spark):
    valid_lines = [
        generate_prose(1, 200),
        "",
        f"  {generate_prose(2, 60)} Sites use cookies. It breaks off",
        "“Is it so?”\r",
        "これで終わりです。",
    ]
    (row,) = clean_lines(
        documents(spark, ["\n".join([*REJECTED_LINES, *valid_lines])])
    ).collect()
    assert row.removed_lines == list(enumerate(REJECTED_LINES.values())) and set(
        REJECTED_LINES.values()
    ) == set(LINE_RULES)
    assert (row.clean_text, row.kept) == ("\n".join(valid_lines), True)


def test_rejects_document_only_when_removed_fraction_exceeds_threshold(spark):
    body = generate_prose(3, 200)[:699] + "."
    rows = collect_sorted(
        clean_lines(
            documents(spark, [f"{body}\n{'x' * n_removed}" for n_removed in (300, 301)])
        )
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(
        spark, [None, None], ids=[None, None], KEPT="old", n_words="old", _found="mine"
    )
    result = clean_lines(docs).select(
        "doc_id", "kept", "n_words", "_found", "clean_text", "lost_share"
    )
    assert result.collect() == [(None, False, 0, "mine", "", 0.0)] * 2
    assert clean_lines(docs.limit(0)).collect() == []


def test_filter_decisions_match_sample_labels(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    labeled_results = (
        line_quality(spark, str(data_root / "sf0.01"))
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert (
        labeled_results.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
    )
