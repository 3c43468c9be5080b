"""Line-level quality filtering, based on C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023).

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are removed. A
document is rejected if it loses too much of its text. Rows are processed independently, without a shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.llm.columns import let, make_struct, text_or_empty, with_struct_fields
from linkledger.llm.word_statistics import word_statistics

# A rule returns true if a line fails. Its input is a struct of the trimmed ``text``, its ``length``, and ``brief``:
# the lowercased text if it is short enough to be a notice, else "", so that keyword rules do not match long prose.
LineRule = Callable[[Column], Column]

NOTICE_CHARS = 200
FRAGMENT_CHARS = 80
MENU_ITEM_CHARS = 30

_WHITE_SPACE = " \t\x0b\x0c\r"
_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»«)\]」]{0,3}"""


def _contains_any(*phrases: str) -> LineRule:
    return lambda line: reduce(
        operator.or_, (line.brief.contains(phrase) for phrase in phrases)
    )


def _fullmatch_any(*patterns: str) -> LineRule:
    return lambda line: line.brief.rlike(rf"(?U)^\W*+(?:{'|'.join(patterns)})\W*+$")


def _is_menu(line: Column) -> Column:
    separator_count = F.regexp_count(line.text, F.lit(r"[|•·›»>](?<=\|| .)"))
    return let(
        separator_count,
        lambda count: (count >= 2) & (line.length < (count + 1) * MENU_ITEM_CHARS),
    )


def _is_unpunctuated(line: Column) -> Column:
    """Flag lines without terminal punctuation, except long lines that contain a sentence boundary."""
    is_unterminated = ~F.right(line.text, F.lit(4)).rlike(f"{_SENTENCE_END}$")
    return is_unterminated & (
        (line.length < FRAGMENT_CHARS)
        | ~line.text.rlike(rf"{_SENTENCE_END}\s|[。！？]")
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation.menu": _is_menu,
    "navigation.control": _fullmatch_any(
        r"home|menu|search|back to top|skip to (?:main )?content|(?:read|show|load) more|(?:log|sign) ?(?:in|out|up)",
        r"(?:next|previous) (?:page|post|article)|page \d+ of \d+",
        r"startseite|weiterlesen|nach oben|anmelden",
        r"accueil|lire la suite|haut de page|page (?:suivante|précédente)",
        r"inicio|leer más|volver arriba|iniciar sesión",
    ),
    "navigation.link": _fullmatch_any(r"(?:https?://|www\.)\S++"),
    "boilerplate.counter": _fullmatch_any(
        r"\d[\d.,]*+k? (?:likes?|shares?|comments?|views?|replies|followers)"
    ),
    "boilerplate.cookies": _contains_any(
        "uses cookies",
        "use cookies",
        "accept cookies",
        "cookie policy",
        "verwendet cookies",
        "utilise des cookies",
        "utiliza cookies",
    ),
    "boilerplate.scripts": _contains_any(
        "enable javascript", "javascript is disabled", "browser does not support"
    ),
    "boilerplate.legal": _contains_any(
        "all rights reserved",
        "privacy policy",
        "terms of use",
        "terms of service",
        "alle rechte vorbehalten",
        "datenschutzerklärung",
        "tous droits réservés",
        "mentions légales",
        "todos los derechos reservados",
        "política de privacidad",
    ),
    "boilerplate.promotion": _contains_any(
        "subscribe to our",
        "our newsletter",
        "follow us on",
        "share this",
        "click here",
        "add to cart",
    ),
    "boilerplate.filler": lambda line: F.lower(F.left(line.text, F.lit(11)))
    == "lorem ipsum",
    "punctuation.symbols": lambda line: F.regexp_count(
        line.text, F.lit(r"[#*$%&|<>{}~^\\]")
    )
    > 0.15 * line.length,
    "punctuation.shouting": lambda line: F.regexp_count(line.text, F.lit("[!?][!?]+"))
    > 1 + line.length / 50,
    "punctuation.missing": _is_unpunctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    *,
    max_loss: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the cleaned text and quality flags to each document.

    Adds the ``word_statistics`` counts for the original text, plus:

    * ``clean_text``: the lines that pass every rule, unchanged. Blank lines are never removed.
    * ``removed_lines``: the zero-based index of each removed ``line``, and the first ``rule`` it fails.
    * ``lost_share``: the fraction of characters removed, measured on trimmed lines; 0 for blank text.
    * ``base_failed``: there are fewer than ``min_words`` words, or over ``max_repeat_percent`` percent are repeats.
    * ``kept``: not ``base_failed``, and ``lost_share`` is at most ``max_loss`` (inclusive).

    Null text is treated as empty and is therefore rejected.
    """

    def find_first_failed_rule(line: Column) -> Column:
        failed_rule = F.when(line.length == 0, F.lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(line), name)
        return failed_rule

    def evaluate_line(raw_line: Column, index: Column) -> Column:
        features = let(F.btrim(raw_line, F.lit(_WHITE_SPACE)), _compute_line_features)
        return let(
            features,
            lambda line: make_struct(
                raw=raw_line,
                line=index,
                length=line.length,
                rule=find_first_failed_rule(line),
            ),
        )

    stats_df = with_struct_fields(docs, word_statistics(text_or_empty()))
    cleaned_df = with_struct_fields(
        stats_df,
        let(
            F.transform(F.split(text_or_empty(), "\n"), evaluate_line),
            _remove_failed_lines,
        ),
    )
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    return cleaned_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("lost_share") <= max_loss),
        }
    )


def _compute_line_features(text: Column) -> Column:
    def build_features(length: Column) -> Column:
        return make_struct(
            text=text,
            length=length,
            brief=F.when(length <= NOTICE_CHARS, F.lower(text)).otherwise(""),
        )

    return let(F.length(text).cast("long"), build_features)


def _remove_failed_lines(lines: Column) -> Column:
    def sum_lengths(line_array: Column) -> Column:
        return F.aggregate(
            line_array, F.lit(0).cast("long"), lambda total, line: total + line.length
        )

    failed_lines = F.filter(lines, lambda line: line.rule.isNotNull())
    return make_struct(
        clean_text=F.array_join(
            F.filter(lines, lambda line: line.rule.isNull()).raw, "\n"
        ),
        removed_lines=F.transform(
            failed_lines, lambda line: make_struct(line=line.line, rule=line.rule)
        ),
        lost_share=sum_lengths(failed_lines) / F.greatest(sum_lengths(lines), F.lit(1)),
    )
