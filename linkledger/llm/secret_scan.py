"""Detect and mask secrets using only Spark's built-in functions.

In addition to matching known secret patterns, the scan runs the ``randomness`` tests on every long token that could
be an encoded key. A token is dismissed if the tests reject randomness, and reported otherwise. Among millions of real
keys some look structured by chance, so the Benjamini-Hochberg procedure (1995) sets the thresholds over the whole
corpus. This controls the false discovery rate: the expected share of dismissed tokens that are actually random.
Test power depends on token length, so each combination of encoding and power-of-two length bucket is a test family
with its own threshold.

The texts are scanned twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.naming import unique_column_name
from linkledger.llm.columns import (
    let,
    make_struct,
    running_totals,
    text_or_empty,
    with_struct_fields,
)
from linkledger.llm.randomness import (
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)


class SecretPattern(NamedTuple):
    """A known secret format: 16 or more token characters, or a capture ``group`` at the end of an assignment."""

    pattern: str
    group: int
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": SecretPattern("[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
KINDS = [*SECRET_PATTERNS, RANDOM]

FALSE_DISCOVERY_RATE = 0.02
MIN_LENGTH = 20
MIN_BITS = 80

# Match maximal runs of URL-safe characters, and maximal base64 runs that contain "+" or "/". A run with no digit
# and no lowercase-to-uppercase transition is treated as a word, regardless of length.
_CANDIDATE_PATTERNS = tuple(
    rf"(?<!{charset})(?={charset}{{{MIN_LENGTH}}}){lookahead}(?={charset}*?(?:[0-9]|[a-z][A-Z])){charset}+"
    for charset, lookahead in (
        ("[A-Za-z0-9_-]", ""),
        ("[A-Za-z0-9+/]", "(?=[A-Za-z0-9]*+[+/])"),
    )
)

# Prefilter: every pattern except the assignment one matches only inside such a run, so it can skip the other text.
_LONG_RUN_PATTERN = r"(?<![\w+/-])[\w+/-]{16,}"

# P-values are rounded up to one of these levels to bound the size of each family's histogram.
_LEVELS_PER_HALVING = 16
_LEVELS = 1024


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    The kind is either a key of ``SECRET_PATTERNS`` (each matched leftmost and without overlap) or ``RANDOM``, which
    also sets ``encoding`` and ``p_value``. Findings of different kinds may overlap, but a random token with exactly
    the same span as a pattern match is dropped. Findings are sorted by start, with ties in ``KINDS`` order. Null
    and empty texts have no findings.

    For an assignment, ``start`` is the offset of the value to mask and ``match_start`` is the offset of the name.
    For the other kinds the two are equal.
    """
    thresholds = compute_rejection_thresholds(docs, false_discovery_rate)
    return with_struct_fields(
        docs,
        make_struct(
            secrets=let(text_or_empty(), lambda text: _find_secrets(text, thresholds))
        ),
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Mask the findings of ``scan_secrets`` in ``text``. Overlapping or adjacent findings share one mask.

    Other columns and texts with no findings, including null texts, are unchanged.
    """
    thresholds = compute_rejection_thresholds(docs, false_discovery_rate)
    masked_col = unique_column_name("masked", docs)

    def mask_text(text: Column) -> Column:
        return let(
            _find_secrets(text, thresholds),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
        )

    masked_df = with_struct_fields(
        docs, make_struct(**{masked_col: let(text_or_empty(), mask_text)})
    )
    return masked_df.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)


def compute_rejection_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return each family's minimum quantized p-value level at which tokens count as structured.

    Families with no rejections are omitted. Each distinct token is one hypothesis, so duplicate documents do not
    affect the thresholds. There are at most 32 families per encoding.
    """
    tokens = let(
        _extract_long_runs(text_or_empty()),
        lambda runs: F.concat(
            *(_found(runs, pattern) for pattern in _CANDIDATE_PATTERNS)
        ),
    )
    distinct_tokens_df = docs.select(F.explode(tokens).alias("token")).distinct()
    tested_df = with_struct_fields(
        distinct_tokens_df, _test_randomness(F.col("token"))
    ).filter("family IS NOT NULL")
    family_window = Window.partitionBy("family")
    cumulative_share = F.sum("count").over(
        family_window.orderBy(F.desc("level"))
    ) / F.sum("count").over(family_window)
    histogram_df = (
        tested_df.groupBy("family", _quantize_p_value(F.col("p_value")).alias("level"))
        .count()
        .withColumn("share", cumulative_share)
    )
    p_value = F.pow(0.5, F.col("level") / _LEVELS_PER_HALVING)
    rejected_df = histogram_df.filter(p_value <= false_discovery_rate * F.col("share"))
    return dict(rejected_df.groupBy("family").agg(F.min("level")).collect())


def _quantize_p_value(p_value: Column) -> Column:
    min_p_value = 0.5 ** (_LEVELS / _LEVELS_PER_HALVING)
    return F.floor(
        -F.log2(F.greatest(p_value, F.lit(min_p_value))) * _LEVELS_PER_HALVING
    )


def _test_randomness(token: Column) -> Column:
    """Return a token's ``encoding``, ``family`` and ``p_value``, or null if it has too few bits to be a key."""

    def run_tests(encoding: Column) -> Column:
        result = make_struct(
            encoding=encoding["name"],
            family=F.concat_ws("/", encoding["name"], F.length(F.bin(F.length(token)))),
            p_value=combined_p_value(run_randomness_tests(token, encoding.alphabet)),
        )
        return F.when(
            F.length(token) * F.log2(F.length(encoding.alphabet)) >= MIN_BITS, result
        )

    return let(infer_encoding(token), run_tests)


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _extract_long_runs(text: Column) -> Column:
    return F.array_join(_found(text, _LONG_RUN_PATTERN), " ")


def _matches(text: Column, excerpt: Column, pattern: str, group: int = 0) -> Column:
    """Return each match's ``start``, ``end`` and captured ``token``. ``excerpt`` must contain every match."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        tokens = _found(text, pattern, group) if group else matches
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: make_struct(start=end - F.length(match), end=end),
        )
        token_spans = F.zip_with(
            tokens,
            spans,
            lambda token, span: make_struct(
                token=token, start=span.start, end=span.end
            ),
        )
        return F.when(F.size(matches) > 0, token_spans).otherwise(F.array())

    return let(_found(excerpt, pattern), locate_matches)


def _find_secrets(text: Column, thresholds: Mapping[str, int]) -> Column:
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    ).cast("map<string, int>")
    null_test_result = F.lit(None).cast(
        "struct<encoding: string, family: string, p_value: double>"
    )

    def make_finding(kind: str, match: Column, test_result: Column) -> Column:
        start = match.end - F.length(match.token)
        return make_struct(
            start=start,
            kind=F.lit(KINDS.index(kind)),
            end=match.end,
            test=test_result,
            match_start=match.start,
        )

    def scan_pattern(kind: str, secret_pattern: SecretPattern, runs: Column) -> Column:
        excerpt = (
            F.when(text.contains("=") | text.contains(":"), text).otherwise("")
            if secret_pattern.group
            else runs
        )
        matches = _matches(text, excerpt, secret_pattern.pattern, secret_pattern.group)
        valid_matches = F.filter(
            matches, lambda match: F.length(match.token) >= secret_pattern.min_length
        )
        return F.transform(
            valid_matches, lambda match: make_finding(kind, match, null_test_result)
        )

    def looks_random(finding: Column) -> Column:
        is_structured = _quantize_p_value(finding.test.p_value) >= F.try_element_at(
            threshold_map, finding.test.family
        )
        return finding.test.isNotNull() & ~is_structured.eqNullSafe(True)

    def deduplicate(findings: Column) -> Column:
        def should_keep(finding: Column, index: Column) -> Column:
            preceding = F.array(
                *(F.get(findings, index - lag) for lag in range(1, len(KINDS) + 1))
            )
            is_duplicate = F.exists(
                preceding,
                lambda other: other.start.eqNullSafe(finding.start)
                & (other.end == finding.end),
            )
            return finding.test.isNull() | ~is_duplicate

        return F.filter(findings, should_keep)

    def format_finding(finding: Column) -> Column:
        return make_struct(
            kind=F.lit(KINDS)[finding.kind],
            start=finding.start,
            end=finding.end,
            encoding=finding.test.encoding,
            p_value=finding.test.p_value,
            match_start=finding.match_start,
        )

    def get_sorted_findings(runs: Column) -> Column:
        candidates = F.concat(
            *(_matches(text, runs, pattern) for pattern in _CANDIDATE_PATTERNS)
        )
        random_findings = F.filter(
            F.transform(
                candidates,
                lambda match: make_finding(
                    RANDOM, match, _test_randomness(match.token)
                ),
            ),
            looks_random,
        )
        return F.sort_array(
            F.concat(
                *(
                    scan_pattern(kind, secret_pattern, runs)
                    for kind, secret_pattern in SECRET_PATTERNS.items()
                ),
                random_findings,
            )
        )

    return F.transform(
        let(let(_extract_long_runs(text), get_sorted_findings), deduplicate),
        format_finding,
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans in ``text`` with ``mask``, merging overlapping or adjacent spans.

    When starts and ends are sorted independently, each unmasked gap lies between an end and the next start.
    """
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), F.sort_array(spans.end)),
        F.concat(F.sort_array(spans.start), F.array(F.length(text))),
        lambda start, end: make_struct(start=start, end=end),
    )
    unmasked_gaps = F.filter(
        gaps,
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(spans)),
    )

    def join_gaps(utf32_bytes: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan from the start. Prepend a BOM, since decoding strips one.
        def extract_gap(gap: Column) -> Column:
            content = F.substring(
                utf32_bytes, 4 * gap.start + 1, 4 * (gap.end - gap.start)
            )
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), content), "UTF-32")

        return F.array_join(F.transform(unmasked_gaps, extract_gap), mask)

    return let(F.encode(text, "UTF-32"), join_gaps)
