"""Tests for license signatures on typical notices, and for plain-name matching against a brute-force reference."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkledger.llm.license_scan import (
    Match,
    LicenseScanner,
    scan_licenses,
    resolve_overlapping_matches,
)
from linkledger.llm.license_signatures import PLAIN_NAMES, SIGNATURES
from linkledger.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    collect_sorted,
    generate_prose,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa-4.0",
        "all-rights-reserved",
    ],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the\n"
    " * License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "This is not released under the MIT License but under the GPLv3.": ["gpl-3.0"],
    "Ein Fahrer mit Lizenz. Submit license plates. The Apache of Arizona.": [],
}


@pytest.mark.parametrize("text", NOTICES)
def test_keeps_most_specific_license_match(text):
    (scan,) = LicenseScanner(SIGNATURES).scan(pa.array([text])).to_pylist()
    labels = [
        match["label"]
        for match in scan["detections"]
        if match["label"] and not match["suppressed"]
    ]
    assert labels == NOTICES[text]


def test_resolves_overlaps_by_containment_then_priority():
    inner = Match(0, 1, 2)
    outer = Match(2, 0, 4)
    same_span = Match(3, 0, 4)
    overlapping = Match(4, 3, 6)
    trailing = Match(5, 5, 7)
    assert resolve_overlapping_matches(
        [trailing, same_span, overlapping, inner, outer]
    ) == {outer, trailing}


@settings(
    max_examples=600,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_prefilter_has_no_false_negatives(data):
    signature = data.draw(st.sampled_from(SIGNATURES))
    assert (
        signature.keyword
        in f" {data.draw(st.from_regex(signature.pattern, fullmatch=True))} "
    )


def test_plain_names_match_brute_force_on_edge_case_and_long_texts(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "GNU general_Public ",
        "License",
        "license ",
        "MIT-",
        "apache\n",
        "CC ",
        "by ",
        "é",
        "\xa0",
        " ",
        "2",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(1, 200_000)} MIT license",
        "cc by " * 5000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)]
    rows = collect_sorted(
        license_labels(
            spark, write_data_dir(tmp_path, documents=documents(spark, texts))
        )
    )
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(
            "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
        )
        phrases = {name.label: name.pattern.split() for name in PLAIN_NAMES}
        matches = [
            (i, label)
            for label, phrase in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row.n_words, row.n_base, row.base_labels) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert (
            set(labels) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
            and (row.score > 0) == bool(row.labels)
        )


def test_spans_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(
        spark, ["😀 é: The MIT  License."] * 2, [None, None], score="old", _found="mine"
    )
    first, second = scan_licenses(docs).collect()
    assert first == second and (first.licenses, first.score, first["_found"]) == (
        ["mit"],
        0.7,
        "mine",
    )
    assert [first.text[match.start : match.end] for match in first.detections] == [
        "MIT  License"
    ]
    assert scan_licenses(docs.limit(0)).collect() == []
