"""Reference data and helpers for detecting personal names and generating surrogate names."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"
NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY)

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """amanda angela anna barbara brigitte camila carolina catherine charlotte chiara claudia
        elizabeth emily emma fatima francesca gabriela giulia hannah isabel isabelle jennifer jessica julia karen
        katharina laura lucía margaret maria maría marie mary melissa michelle monika nathalie olivia patricia
        priya rebecca sabine sarah sofia sophie stephanie susan sylvie ursula valentina""".split(),
    (
        "LATIN",
        MALE,
    ): """ahmed alejandro andrew anthony antonio brian carlos charles christopher daniel david diego
        edward fernando françois george giovanni giuseppe hiroshi jacques james javier john jorge joseph josé juan
        jürgen kevin klaus luis matthew michael miguel mohammed pablo paul pedro peter philippe rahul richard
        robert stefan steven thomas timothy william wolfgang""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): """александра анастасия анна валентина виктория галина дарья екатерина елена ирина ксения
        людмила марина мария наталья оксана ольга светлана татьяна юлия""".split(),
    (
        "CYRILLIC",
        MALE,
    ): """александр алексей андрей борис василий виктор владимир дмитрий евгений иван игорь
        константин максим михаил николай олег павел пётр сергей юрий""".split(),
    (
        "GREEK",
        FEMALE,
    ): "αγγελική αικατερίνη αναστασία άννα δήμητρα ελένη ευαγγελία ιωάννα κωνσταντίνα μαρία".split(),
    (
        "GREEK",
        MALE,
    ): "αθανάσιος βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος παναγιώτης χρήστος".split(),
}
GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Honorifics, mapped to the kind of given name that may follow them.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа госпожа Κυρία κυρία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος".split(),
        MALE,
    ),
    **dict.fromkeys("Dr Prof Mx".split(), GIVEN),
}

# Phrases that precede a given name.
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "mein name ist",
    "je m'appelle",
    "me llamo",
    "меня зовут",
)

# Particles that precede a family name.
NAME_PARTICLES = "van von der den de del della di da dos du la le bin ibn".split()

# Words that mark an email address such as customer.service as role-based rather than personal.
ROLE_WORDS = frozenset(
    "admin contact customer desk help info office press sales service support team".split()
)

# Final letters that usually indicate the gender of a given name.
GIVEN_NAME_SUFFIXES = {**dict.fromkeys("aаяαάηή", FEMALE), **dict.fromkeys("oйς", MALE)}

# Gendered suffixes of Slavic and Greek family names.
FAMILY_NAME_SUFFIXES = "ская ский ова ева ина ов ев ин όπουλος οπούλου ίδης ίδου ος ου ης ας ová ska ski".split()


class Script(NamedTuple):
    consonants: str
    vowels: str
    endings: dict[str, tuple[str, ...]]


SCRIPTS = {
    "LATIN": Script(
        "bcdfghklmnprstvz",
        "aeiou",
        {FEMALE: ("a", "ina", "ella"), MALE: ("o", "us", "an")},
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрстф",
        "аеиоу",
        {FEMALE: ("а", "ина", "ия"), MALE: ("ий", "ан", "ей")},
    ),
    "GREEK": Script(
        "βγδθκλμνπρστφχ",
        "αεηιου",
        {FEMALE: ("ία", "ίνα", "ούλα"), MALE: ("ός", "ής", "άς")},
    ),
}


def infer_given_name_gender(name: str, title: str | None) -> str:
    """Look up the gender of a lowercased given name, falling back to its title and then its final letter."""
    kind = GENDER_BY_NAME.get(name) or TITLES.get(title, GIVEN)
    return GIVEN_NAME_SUFFIXES.get(name[-1], GIVEN) if kind == GIVEN else kind


def detect_script(text: str) -> str | None:
    """Return the script of the first character, or None if it is not in ``SCRIPTS``."""
    script_name = unicodedata.name(text[0], "").partition(" ")[0]
    return script_name if script_name in SCRIPTS else None
