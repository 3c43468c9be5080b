"""Generate a surrogate value for an entity and format it to match each of the entity's mentions."""

from __future__ import annotations

import calendar
import hmac
import re
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import count
from string import ascii_lowercase, ascii_uppercase, digits

from linkledger.llm.personal_data import (
    BIRTH_DATE,
    CARD,
    CREDENTIAL,
    EMAIL,
    IBAN,
    IPV4,
    IPV6,
    MAC,
    STREET,
    STREET_WORDS,
    infer_date_order,
    iban_remainder,
    luhn_checksum,
    canonicalize_entity,
)
from linkledger.llm.personal_names import (
    GIVEN_NAMES,
    NAME_KINDS,
    SCRIPTS,
    detect_script,
)

# Widen the format by one character or syllable after this many collisions, so that an unused surrogate is found
# even when every value of the original format is taken.
ATTEMPTS_PER_WIDTH = 6

_HEX_DIGITS = digits + "abcdef"
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}

# Each credential character is replaced from the first class that contains it, so hexadecimal stays hexadecimal.
_CHARACTER_CLASSES = (digits, "abcdef", "ABCDEF", ascii_lowercase, ascii_uppercase)

Chooser = Callable[[Sequence], object]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate that cannot be traced to the original value without the key."""
    random_ints = (
        int.from_bytes(_hmac_digest(key, kind, value, attempt, counter))
        for counter in count()
    )

    def choose(options: Sequence) -> object:
        return options[next(random_ints) % len(options)]

    extra_width = attempt // ATTEMPTS_PER_WIDTH
    if kind in NAME_KINDS:
        known_names = GIVEN_NAMES.get((detect_script(value), kind), [])
        if attempt == 0 and value in known_names:
            return _permute_value(key, known_names, value)
        return _generate_name(choose, kind, value, extra_width)
    if kind == BIRTH_DATE:
        year_start = date(int(value[:4]), 1, 1)
        return _permute_value(
            key,
            [
                str(year_start + timedelta(day))
                for day in range(365 + calendar.isleap(year_start.year))
            ],
            value,
        )
    if kind == STREET:
        return _generate_street_address(choose, value, extra_width)
    if kind == MAC:
        return "".join(choose(_HEX_DIGITS) for _ in value)
    if kind == IPV6:
        return _generate_hex_address(choose, value, extra_width)
    if kind == EMAIL:
        prefix, _, tld = value.rpartition(".")
        return (
            f"{_randomize_characters(choose, prefix[0] * extra_width + prefix)}.{tld}"
        )
    if kind == CREDENTIAL:
        char_classes = (
            next(
                (char_class for char_class in _CHARACTER_CLASSES if char in char_class),
                char,
            )
            for char in value + "0" * extra_width
        )
        return "".join(map(choose, char_classes))
    if kind == IPV4:
        return _address(choose, value, extra_width)
    symbols = "".join(
        choose(digits if symbol in digits else ascii_lowercase)
        for symbol in value + "0" * extra_width
    )
    if kind == IBAN:
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{symbols[4:]}'):02d}{symbols[4:]}"
    if kind == CARD:
        payload = value[0] + symbols[1:-1]
        return payload + str((luhn_checksum(value) - luhn_checksum(payload + "0")) % 10)
    return ("0" if value[0] == "0" else choose("2345678")) + symbols[1:]


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format the surrogate to match the case, separators and digit script of ``mention``."""
    if kind in NAME_KINDS:
        return surrogate.upper() if mention.isupper() else surrogate.title()
    if kind in (CREDENTIAL, IPV4):
        return surrogate
    if kind == BIRTH_DATE:
        date_parts = (
            getattr(date.fromisoformat(surrogate), part)
            for part in infer_date_order(mention)
        )
        width = min(map(len, re.findall("[0-9]+", mention)))
        return re.sub(
            "[0-9]+",
            lambda match: str(next(date_parts)).zfill(
                4 if len(match[0]) == 4 else width
            ),
            mention,
        )
    if kind == STREET:
        word_pairs = zip(mention.split(" "), surrogate.split(" "))
        return " ".join(
            new.capitalize() if old[0].isupper() else new for old, new in word_pairs
        )
    if kind in (MAC, IPV6):
        formatted = _format_hex_groups(kind, mention, surrogate)
        return formatted.upper() if mention.isupper() else formatted
    if kind == EMAIL:
        padded_mention = mention.rjust(len(surrogate), mention[0])
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(padded_mention, surrogate)
        )
    symbols = iter(surrogate.upper())

    def replace_char(char: str) -> str:
        if char.isdecimal():
            return chr(ord(char) - int(char) + int(next(symbols)))
        return next(symbols) if char.isalpha() else char

    return "".join(map(replace_char, mention)) + "".join(symbols)


def _hmac_digest(key: bytes, *parts: object) -> bytes:
    return hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256")


def _permute_value(key: bytes, values: Sequence[str], value: str) -> str:
    """Map ``value`` to its cyclic predecessor in ``values`` sorted by HMAC. The mapping is one-to-one."""
    sorted_values = sorted(values, key=lambda candidate: _hmac_digest(key, candidate))
    return sorted_values[sorted_values.index(value) - 1]


def _generate_name(choose: Chooser, kind: str, value: str, extra_width: int) -> str:
    script = SCRIPTS[detect_script(value) or "LATIN"]

    def generate_part(length: int) -> str:
        syllables = [
            choose(script.consonants) + choose(script.vowels)
            for _ in range(max(2, length // 3) + extra_width)
        ]
        return (
            "".join(syllables)
            + choose(script.consonants)
            + choose(script.endings.get(kind, [""]))
        )

    return "-".join(generate_part(len(part)) for part in value.split("-"))


def _randomize_characters(choose: Chooser, text: str) -> str:
    """Replace digits with random digits, and vowels and consonants with random ones from the same script."""

    def randomize_char(char: str) -> str:
        if not char.isalnum():
            return char
        if char.isdecimal():
            return choose(digits)
        if script_name := detect_script(char):
            is_vowel = (
                unicodedata.normalize("NFD", char)[0] in SCRIPTS[script_name].vowels
            )
            return choose(
                SCRIPTS[script_name].vowels
                if is_vowel
                else SCRIPTS[script_name].consonants
            )
        block = map(chr, range(ord(char) & ~31, (ord(char) | 31) + 1))
        return choose(
            [
                candidate
                for candidate in block
                if unicodedata.category(candidate) == unicodedata.category(char)
            ]
        )

    return "".join(map(randomize_char, text))


def _generate_street_address(choose: Chooser, value: str, extra_width: int) -> str:
    """Randomize the street name and house number, preserving the words matched by ``STREET_WORDS``."""
    parts = STREET_WORDS.split(value)
    parts[::2] = [_randomize_characters(choose, part) for part in parts[::2]]
    leading_digits = "".join(choose(digits[1:]) for _ in range(1 + extra_width))
    return re.sub("[0-9]", leading_digits, "".join(parts), count=1)


def _generate_hex_address(choose: Chooser, value: str, extra_width: int) -> str:
    """Randomize an IPv6 address except for its first group, which does not identify a network.

    Group widths and zero groups are preserved unless the format has been widened.
    """

    def randomize_group(group: str) -> str:
        if group == "0" and not extra_width:
            return group
        width = 4 if extra_width else len(group)
        return f"{choose(range(16 ** (width - 1), 16**width)):x}"

    first_group, *other_groups = value.split(":")
    return ":".join([first_group, *map(randomize_group, other_groups)])


def _format_hex_groups(kind: str, mention: str, surrogate: str) -> str:
    """Format a MAC or IPv6 surrogate with the separators, leading zeros and omitted groups of ``mention``."""
    if kind == MAC:
        symbols = iter(surrogate)
        return re.sub(r"\w", lambda _: next(symbols), mention)
    if canonicalize_entity(kind, mention).split(":").count("0") != surrogate.split(
        ":"
    ).count("0"):
        return surrogate
    groups = (group for group in surrogate.split(":") if group != "0")
    return re.sub(
        r"\w+",
        lambda match: (
            next(groups).zfill(len(match[0])) if int(match[0], 16) else match[0]
        ),
        mention,
    )


def _address(choose: Chooser, value: str, extra_width: int) -> str:
    """Generate an IPv4 address with the same octet widths as ``value``.

    As ``extra_width`` grows, fall back to octets of any width, then to an IPv6 address in the documentation range.
    """
    if extra_width > 3:
        return ":".join(
            ["2001", "db8", *(f"{choose(range(1 << 16)):x}" for _ in range(6))]
        )
    return ".".join(
        str(choose(range(1, 255) if extra_width else _OCTETS[len(octet)]))
        for octet in value.split(".")
    )
