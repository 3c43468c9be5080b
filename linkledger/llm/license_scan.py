"""Detect license statements using prioritized signature rules.

A single Aho-Corasick pass finds the keywords in each text, and only the regular expressions for those keywords are
evaluated. Overlaps are then resolved in two steps: a detection contained in a longer one is suppressed (e.g. "CC BY"
in "CC BY-NC 4.0"), and among the remaining overlaps the signature listed first takes priority. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.batches import to_code_points, apply_in_batches
from linkledger.llm.columns import text_or_empty, with_struct_fields
from linkledger.llm.license_signatures import SIGNATURES, Signature

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_DETECTION_TYPE = pa.struct(
    [
        *(
            (name, pa.int32())
            for name in ("signature", "first_word", "end_word", "start", "end")
        ),
        *(
            ("label", pa.string()),
            ("confidence", pa.float64()),
            ("suppressed", pa.bool_()),
        ),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("detections", pa.list_(_DETECTION_TYPE))]
)


class Match(NamedTuple):
    signature: int
    first_word: int
    end_word: int


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add license detection columns to each document. Null and empty texts have no words and no detections.

    * ``n_words``: the word count, where a word is a run of ASCII alphanumeric or non-ASCII characters.
    * ``detections``: all matches in text order, each with the index, ``label`` and ``confidence`` of its
      ``signature``, its word and character offsets, and a ``suppressed`` flag. For matches with the same
      span, the signature listed first takes priority.
    * ``licenses``: the distinct, sorted labels of the unsuppressed detections.
    * ``score``: the highest confidence among those detections, or 0 if there are none.
    """
    scanned = with_struct_fields(
        docs,
        apply_in_batches(
            LicenseScanner(signatures).scan, text_or_empty(), _SCAN_RESULT_TYPE
        ),
    )
    accepted = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    return scanned.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(accepted.label)),
            "score": F.coalesce(F.array_max(accepted.confidence), F.lit(0.0)),
        }
    )


def resolve_overlapping_matches(matches: Sequence[Match]) -> set[Match]:
    """Drop matches contained in another match, then resolve the remaining overlaps by signature priority."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda m: (m.first_word, -m.end_word, m.signature)
    ):
        if match.end_word > max_end:
            outermost.append(match)
            max_end = match.end_word
    accepted = set()
    covered_mask = np.zeros(max_end, bool)
    for match in sorted(outermost):
        span_mask = covered_mask[match.first_word : match.end_word]
        if not span_mask.any():
            span_mask[:] = True
            accepted.add(match)
    return accepted


class LicenseScanner:
    """Match license signatures against texts, using a keyword prefilter to skip irrelevant patterns."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        if not signatures:
            raise ValueError("there must be at least one signature")
        self.signatures = list(signatures)
        self.patterns = [
            re.compile(f" (?:{signature.pattern})(?= )", re.ASCII)
            for signature in signatures
        ]
        self.gated: dict[str, list[int]] = defaultdict(list)
        for index, signature in enumerate(signatures):
            self.gated[signature.keyword].append(index)

    def scan(self, texts: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for keyword in self.gated:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        results = []
        for content in texts.cast(pa.large_binary()).to_pylist():
            normalized = content.translate(_NORMALIZATION_TABLE)
            words = normalized.split()
            search_text = b" ".join([b"", *words, b""]).decode()
            matched_keywords = {keyword for _, keyword in automaton.iter(search_text)}
            matches = (
                list(self._matches(search_text, matched_keywords))
                if matched_keywords
                else []
            )
            results.append(
                (
                    len(words),
                    self._detections(matches, normalized.decode()) if matches else [],
                )
            )
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _matches(self, search_text: str, keywords: set[str]) -> Iterator[Match]:
        space_offsets = np.flatnonzero(to_code_points(search_text) == ord(" "))
        for index in (index for keyword in keywords for index in self.gated[keyword]):
            for regex_match in self.patterns[index].finditer(search_text):
                yield Match(
                    index, *space_offsets.searchsorted(regex_match.span()).tolist()
                )

    def _detections(self, matches: list[Match], normalized: str) -> list[tuple]:
        word_boundaries = np.flatnonzero(
            np.diff(to_code_points(normalized) != ord(" "), prepend=False, append=False)
        )
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        accepted = resolve_overlapping_matches(matches)

        def build_detection(match: Match) -> tuple:
            signature = self.signatures[match.signature]
            span = (starts[match.first_word], ends[match.end_word - 1])
            return (
                *match,
                *span,
                signature.label,
                signature.confidence,
                match not in accepted,
            )

        return [
            build_detection(match)
            for match in sorted(matches, key=lambda m: (m.first_word, m.signature))
        ]
