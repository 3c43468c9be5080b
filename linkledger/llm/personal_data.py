"""Detect personally identifiable information (PII).

Covers names, dates of birth and credentials; street, email, IP and MAC addresses; and bank account, card, social
security and phone numbers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from ipaddress import IPv6Address
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from linkledger.llm.batches import apply_in_batches
from linkledger.llm.personal_names import (
    FAMILY,
    FAMILY_NAME_SUFFIXES,
    GENDER_BY_NAME,
    INTRODUCTIONS,
    NAME_PARTICLES,
    ROLE_WORDS,
    TITLES,
    infer_given_name_gender,
)

EMAIL = "email"
CREDENTIAL = "credential"
IBAN = "iban"
CARD = "card"
SSN = "ssn"
IPV4 = "ipv4"
PHONE = "phone"
IPV6 = "ipv6"
MAC = "mac"
STREET = "street"
BIRTH_DATE = "birth_date"

# Street type keywords in English, German, French and Spanish, and the particles that follow them.
_STREET_EN = "Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd|Blvd"
_STREET_DE = "straße|strasse|gasse|allee|platz|weg"
_STREET_FR = "rue|avenue|boulevard|chemin|impasse|quai"
_STREET_ES = "Calle|Avenida|Plaza|Paseo"
_PARTICLES = "de|du|des|del|la|las|los"
STREET_WORDS = regex.compile(
    rf"(?i)((?:\b(?:{_STREET_EN}|{_STREET_FR}|{_STREET_ES}|{_PARTICLES})|{_STREET_DE})\b)"
)

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("kind", pa.string()),
            ("value", pa.string()),
        ]
    )
)


class Mention(NamedTuple):
    """One occurrence of an entity. ``value`` is normalized for spacing, case and digit representation."""

    start: int
    end: int
    kind: str
    value: str


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def canonicalize_entity(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of an entity, or None for an invalid IPv6 address or date."""
    if kind in (IBAN, PHONE, CARD, SSN, MAC):
        return "".join(
            str(int(char)) if char.isdecimal() else char
            for char in raw_value.lower()
            if char.isalnum()
        )
    try:
        if kind == IPV6:
            return ":".join(
                f"{int(group, 16):x}"
                for group in IPv6Address(raw_value).exploded.split(":")
            )
        if kind == BIRTH_DATE:
            return date(
                **dict(
                    zip(
                        infer_date_order(raw_value),
                        map(int, re.findall(r"\d+", raw_value)),
                    )
                )
            ).isoformat()
    except ValueError:
        return None
    return raw_value if kind == CREDENTIAL else raw_value.lower()


def infer_date_order(date_text: str) -> tuple[str, str, str]:
    """Infer the order of a date's three fields. Ambiguous slash-separated dates are read as month-first."""
    first_field = re.match(r"\d+", date_text)[0]
    if len(first_field) == 4:
        return "year", "month", "day"
    return (
        ("month", "day", "year")
        if "/" in date_text and int(first_field) <= 12
        else ("day", "month", "year")
    )


def _is_plausible_secret(value: str) -> bool:
    """Check whether a value looks like a secret, rejecting short values and plain or dot-separated words."""
    without_dots = value.replace(".", "")
    return (
        len(value) >= 8
        and any(map(str.isalnum, value))
        and not (without_dots.isalpha() and without_dots[1:].islower())
    )


def _compile_number_pattern(pattern: str) -> regex.Pattern:
    return regex.compile(rf"(?<![A-Za-z\d]|\d[.-])(?:{pattern})(?![A-Za-z\d]|[.-]\d)")


# Phone matches start after the country code, which is not identifying and is therefore preserved.
_COUNTRY_CODE = (
    r"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
)

_CREDENTIAL_NAME = "(?i:password|passwd|secret|token|api_?key)"
_DOTTED_KEY = r"[A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9+/_-]++)*+"
_PHONE_CUE = (
    r"(?i:\b(?:t[eé]l|t[eé]l[eé]phone|phone|mobile|fax|call|telefon|teléfono))\.? ?:? "
)
_BIRTH_CUE = r"(?i:\b(?:born(?: on)?|date of birth|dob|geboren am|geburtsdatum|née? le|nacid[oa] el)):? "
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}"
_HEX = "[0-9A-Fa-f]"
_HOUSE_NUMBER = "[1-9][0-9]{0,4}[a-z]?"
_PROPER_NOUN = r"\p{Lu}\p{Ll}{1,30}"

# In English, a year-like house number only matches after "at", to avoid false positives like "in 2008 Wall Street".
_STREET_PATTERNS = (
    rf"(?:(?<=\bat )|(?!(?:19|20)\d\d )){_HOUSE_NUMBER}(?: {_PROPER_NOUN}){{1,3}} (?:{_STREET_EN})",
    rf"{_PROPER_NOUN}(?:{_STREET_DE}) {_HOUSE_NUMBER}",
    rf"{_HOUSE_NUMBER},? (?:{_STREET_FR})(?: (?:{_PARTICLES})){{0,2}}(?: {_PROPER_NOUN}){{1,3}}",
    rf"(?:{_STREET_ES})(?: (?:{_PARTICLES})){{0,2}}(?: {_PROPER_NOUN}){{1,3}},? {_HOUSE_NUMBER}",
)

# (kind, pattern, validator) in order of precedence. Any 16-digit number is accepted as a card, since
# a mistyped number leaks nearly as much as a valid one.
_ENTITY_FORMATS: tuple[tuple[str, regex.Pattern, Callable[[str], bool]], ...] = (
    (
        EMAIL,
        regex.compile(
            r"(?<![\w%+-])\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}"
        ),
        bool,
    ),
    (
        CREDENTIAL,
        regex.compile(
            rf"""{_CREDENTIAL_NAME}["']? *+[:=] *+["']?\K{_DOTTED_KEY}|AKIA\K[A-Z0-9]{{12,}}"""
        ),
        _is_plausible_secret,
    ),
    (
        IBAN,
        _compile_number_pattern(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})?"
        ),
        lambda value: iban_remainder(value) == 1,
    ),
    (
        MAC,
        regex.compile(
            rf"(?<!\w|\b{_HEX}{{2}}[:-]){_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}(?![:-]?\w)"
        ),
        bool,
    ),
    (
        IPV6,
        regex.compile(rf"(?<![\w:]){_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{2,7}}(?![:.]?\w)"),
        lambda value: any(map(str.isdigit, value[:4])),
    ),
    (BIRTH_DATE, _compile_number_pattern(rf"{_BIRTH_CUE}\K(?:{_DATE})"), bool),
    (
        IPV4,
        _compile_number_pattern(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        lambda value: max(map(int, value.split("."))) < 256,
    ),
    (
        PHONE,
        _compile_number_pattern(
            r"(?:\+?1[ .-]?)?\K(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        bool,
    ),
    (
        PHONE,
        _compile_number_pattern(rf"{_COUNTRY_CODE}\K\(?\d(?:\)?[ .-]?\d){{6,11}}"),
        bool,
    ),
    (
        PHONE,
        _compile_number_pattern(
            rf"(?=\(?0)(?<={_PHONE_CUE})\(?0(?:\)?[ ./-]?\d){{8,11}}"
        ),
        bool,
    ),
    (
        CARD,
        _compile_number_pattern(
            r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}"
        ),
        lambda value: len(value) == 16 or luhn_checksum(value) == 0,
    ),
    (SSN, _compile_number_pattern(r"\d{3}-\d{2}-\d{4}"), bool),
    (
        STREET,
        regex.compile(
            rf"(?<!\w)(?=[\p{{Lu}}1-9])(?:{'|'.join(_STREET_PATTERNS)})(?!\w)"
        ),
        bool,
    ),
)

_CAPITALIZED_WORD = regex.compile(
    r"(?<!\w)\p{Lu}(?:['’](?=\p{Lu}))?[\p{L}\p{M}]{1,40}(?:-\p{Lu}\p{L}{1,40})?(?!\w)"
)
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTIONS)})"
_AFTER_CUE = regex.compile(
    rf"(?<=(?<!\w)(?:(?P<title>{'|'.join(TITLES)})\.?|{_INTRODUCTION}) )"
)
_NAME_SEPARATOR = regex.compile(
    rf" (?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}"
)
_NAME_IN_EMAIL = regex.compile(r"@(?<=(?<!\w)(\p{L}{2,40})[._](\p{L}{2,40})\d{0,4}@)")
_WORDS_PER_NAME = 3
_STEM = re.compile(rf"(?i)(.{{3,}}?)(?:{'|'.join(FAMILY_NAME_SUFFIXES)})|.+")
_PREFILTER_PATTERN = "|".join(
    [
        r"[\p{Nd}@]",
        f"[:-]{_HEX}{{2}}[:-]",
        "AKIA",
        _CREDENTIAL_NAME,
        _INTRODUCTION,
        *TITLES,
    ]
    + [*map(str.title, GENDER_BY_NAME), *map(str.upper, GENDER_BY_NAME)]
)


def mentions(text: Column) -> Column:
    """Return the PII in a text column as an array of non-overlapping ``Mention`` structs, ordered by position."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return pa.array(
            [
                find_mentions(scalar.as_py()) if is_candidate else []
                for scalar, is_candidate in zip(texts, candidate_mask)
            ],
            _MENTIONS_TYPE,
        )

    return apply_in_batches(scan_batch, text, _MENTIONS_TYPE)


def find_mentions(text: str) -> list[Mention]:
    covered_mask, accepted = bytearray(len(text)), []
    for mention in (*_find_structured_mentions(text), *_find_name_mentions(text)):
        if not any(covered_mask[mention.start : mention.end]):
            covered_mask[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            accepted.append(mention)
    return sorted(accepted)


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern, is_valid in _ENTITY_FORMATS:
        for match in pattern.finditer(text):
            if (value := canonicalize_entity(kind, match[0])) and is_valid(value):
                yield Mention(*match.span(), kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield every occurrence of the person names detected in a text, excluding initials and particles.

    Family name mentions exclude gendered suffixes, so that relatives share the same value.
    """
    words = [word for word in _CAPITALIZED_WORD.finditer(text) if word[0] not in TITLES]
    given_name_kinds, family_stems = {}, set()
    for title, given_name, other_names in _find_people(text, words):
        if given_name:
            given_name_kinds.setdefault(
                given_name, infer_given_name_gender(given_name, title)
            )
        family_stems.update(_stem_family_name(name).lower() for name in other_names)
    for word in words:
        if word[0].lower() in given_name_kinds:
            yield Mention(
                *word.span(), given_name_kinds[word[0].lower()], word[0].lower()
            )
        elif (
            family_stems
            and (stem := _stem_family_name(word[0])).lower() in family_stems
        ):
            yield Mention(word.start(), word.start() + len(stem), FAMILY, stem.lower())


def _find_people(
    text: str, words: list[regex.Match]
) -> Iterator[tuple[str | None, str | None, list[str]]]:
    """Yield the title, lowercased given name and remaining names of each person in the capitalized ``words``.

    A person is detected by a known given name, a title, an introductory phrase, or a matching email local part.
    """
    email_names = {
        (first.lower(), last.lower()) for first, last in _NAME_IN_EMAIL.findall(text)
    }
    personal_email_names = set(filter(ROLE_WORDS.isdisjoint, email_names))
    for index, word in enumerate(words):
        name, cue = word[0].lower(), _AFTER_CUE.match(text, word.start())
        title, other_names = cue and cue["title"], list(
            _iter_following_names(text, words[index : index + _WORDS_PER_NAME])
        )
        if title and not other_names and name not in GENDER_BY_NAME:
            yield title, None, [word[0]]
        elif (
            cue
            or name in GENDER_BY_NAME
            or any(
                (name, other.lower()) in personal_email_names for other in other_names
            )
        ):
            yield title, name, other_names


def _iter_following_names(text: str, words: list[regex.Match]) -> Iterator[str]:
    """Yield the words after the first while they are separated only by a space, initials and particles."""
    for prev_word, word in pairwise(words):
        if not _NAME_SEPARATOR.fullmatch(text, prev_word.end(), word.start()):
            return
        yield word[0]


def _stem_family_name(family_name: str) -> str:
    return _STEM.fullmatch(family_name)[1] or family_name
