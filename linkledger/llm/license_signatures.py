"""License signatures, in priority order.

Patterns match whole words in normalized text (lowercase words separated by single spaces), so "GPL-3.0+" becomes
"gpl 3 0". A signature's keyword is a substring that every match must contain, with a space marking a word boundary.
Labels are lowercase SPDX identifiers, or the license family name when the version is unspecified.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. Rules without a ``label`` report no license and only suppress nested detections."""

    label: str | None
    keyword: str
    pattern: str
    confidence: float


def _build_signatures(
    confidence: float, *rows: tuple[str | None, str, str]
) -> list[Signature]:
    return [Signature(*row, confidence) for row in rows]


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GNU_VERSION_PREFIX = f"{_LICENSE} (?:as published by the free software foundation )?(?:either )?{_VERSION_PREFIX}"
_CC = "creative commons (?:licen[cs]e )?attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_OSI = "opensource org licenses?"
_SPDX = "spdx license identifier"
_FAMILY = "(?:gnu (?:lesser |affero )?general public|mozilla public|apache|mit|bsd|isc)"
_NEGATION = "(?:not|never|no longer|isn t) (?:licen[cs]ed|released|distributed|available|covered)"
_BSD_GRANT = "redistribution and use in source and binary forms with or without modification are permitted"

NEGATIONS = _build_signatures(
    0.0,
    (
        None,
        " licen",
        f"{_NEGATION} (?:under|by) (?:the |an? )?{_FAMILY} {_LICENSE}(?: {_VERSION_PREFIX}[1-3](?: [01])?)?",
    ),
    (
        None,
        "gpl",
        f"{_NEGATION} (?:under|by) (?:the )?(?:gnu )?[al]?gpl(?: ?v?[1-3](?: [01])?)?",
    ),
    (
        None,
        " cc by",
        f"{_NEGATION} (?:under|by) (?:the |a )?cc by(?: nc)?(?: sa| nd)?(?: [1-4] [05])?",
    ),
    (
        None,
        "public domain",
        "(?:not|never|no longer|isn t) (?:yet )?in the public domain",
    ),
)

SPDX_IDENTIFIERS = _build_signatures(
    1.0,
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{_SPDX} busl 1 1"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
)

LICENSE_TEXTS = _build_signatures(
    0.95,
    (
        "agpl-3.0",
        "remote network",
        "remote network interaction use with the gnu general public license",
    ),
    (
        "apache-2.0",
        "software foundation",
        "licensed to the apache software foundation (?:asf )?under one or more",
    ),
    (
        "apache-2.0",
        "reproduction and",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "software foundation",
        "includes software developed by the apache software foundation",
    ),
    (
        "artistic",
        "artistic control",
        "maintains some (?:semblance of )?artistic control over the development",
    ),
    ("beerware", "a beer", "you can buy (?:me|us) a beer in return"),
    (
        "blueoak-1.0.0",
        "much permission",
        "gives everyone as much permission to work with this software as possible",
    ),
    (
        "bsd-4-clause",
        "binary forms",
        rf"{_BSD_GRANT}(?: \S+){{0,90}}? all advertising materials mentioning features",
    ),
    (
        "bsd-3-clause",
        "binary forms",
        rf"{_BSD_GRANT}(?: (?!advertising)\S+){{0,110}}? to endorse or promote products",
    ),
    ("bsd-2-clause", "binary forms", _BSD_GRANT),
    (
        "bsl-1.0",
        "hereby granted",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "busl-1.1",
        "change date",
        "effective on the change date or the fourth anniversary",
    ),
    (
        "cc0-1.0",
        "waived all",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    ("cddl", "cddl header", "cddl header (?:start|end)"),
    (
        "elastic-2.0",
        "managed service",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited permission",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "hpnd",
        "without fee",
        "distribute this software and its documentation for any purpose and without fee",
    ),
    ("ijg", "jpeg group", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "without fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    ("0bsd", "without fee", "for any purpose with or without fee is hereby granted"),
    ("json", "not evil", "the software shall be used for good not evil"),
    ("llvm-exception", "llvm exception", "(?:with )?llvm exceptions?"),
    (
        "classpath-exception",
        "classpath",
        "(?:with|subject to) (?:the )?(?:gnu )?classpath exception",
    ),
    ("gcc-exception", "gcc runtime", "gcc runtime library exception"),
    ("lppl", "lppl maintenance", "has the lppl maintenance status"),
    (
        "mit",
        "hereby granted",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "the mpl", "if a copy of the mpl was not distributed with this file"),
    ("ncsa", "deal with the", "to deal with the software without restriction"),
    (
        "ofl",
        "font software",
        "neither the font software nor any of its individual components",
    ),
    (
        "openssl",
        "openssl project",
        "includes software developed by the openssl project",
    ),
    ("php", "php software", "this product includes php software freely available"),
    (
        "postgresql",
        "without fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "python-2.0",
        "python software",
        "license agreement is between the python software foundation",
    ),
    ("blessing", "a blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("vim", "charityware", "vim is charityware"),
    (
        "x11",
        "x consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

LICENSE_URLS = _build_signatures(
    0.9,
    ("agpl-3.0", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource org", f"{_OSI} bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource org", f"{_OSI} bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("cc-by-4.0", "creativecommons", f"{_CC_SITE} by 4 0"),
    ("cc-by-sa-4.0", "creativecommons", f"{_CC_SITE} by sa 4 0"),
    ("cc-by-nd-4.0", "creativecommons", f"{_CC_SITE} by nd 4 0"),
    ("cc-by-nc-4.0", "creativecommons", f"{_CC_SITE} by nc 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", f"{_CC_SITE} by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "creativecommons", f"{_CC_SITE} by nc nd 4 0"),
    ("cc-by-3.0", "creativecommons", f"{_CC_SITE} by 3 0"),
    ("cc-by-sa-3.0", "creativecommons", f"{_CC_SITE} by sa 3 0"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu org", "gnu org (?:licenses|copyleft) gpl"),
    ("isc", "opensource org", f"{_OSI} isc"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu org", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lppl", "latex project", "latex project org lppl"),
    ("mit", "opensource org", f"{_OSI} mit(?: license)?"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil org", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

VERSIONED_NAMES = _build_signatures(
    0.85,
    (
        "afl-2.1",
        "academic free",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        "academic free",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero general public {_GNU_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{_LICENSE}|lizenz) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache ?{_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}|licencia|under|under the) apache {_VERSION_PREFIX}2 0",
    ),
    (
        "apsl-2.0",
        "apple public",
        f"apple public source {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "artistic-1.0",
        "artistic licen",
        f"artistic {_LICENSE} {_VERSION_PREFIX}1(?: 0)?",
    ),
    (
        "artistic-2.0",
        "artistic licen",
        f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("0bsd", "bsd", f"(?:0bsd|bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    (
        "bsl-1.0",
        "boost software",
        f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    (
        "busl-1.1",
        "business source",
        f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?",
    ),
    ("cc-by-2.0", " cc by", "cc by 2 0"),
    ("cc-by-2.5", " cc by", "cc by 2 5"),
    ("cc-by-3.0", " cc by", "cc by 3 0"),
    ("cc-by-4.0", " cc by", "cc by 4 0"),
    ("cc-by-sa-2.0", " cc by", "cc by sa 2 0"),
    ("cc-by-sa-2.5", " cc by", "cc by sa 2 5"),
    ("cc-by-sa-3.0", " cc by", "cc by sa 3 0"),
    ("cc-by-sa-4.0", " cc by", "cc by sa 4 0"),
    ("cc-by-nd-3.0", " cc by", "cc by nd 3 0"),
    ("cc-by-nd-4.0", " cc by", "cc by nd 4 0"),
    ("cc-by-nc-3.0", " cc by", "cc by nc 3 0"),
    ("cc-by-nc-4.0", " cc by", "cc by nc 4 0"),
    ("cc-by-nc-sa-3.0", " cc by", "cc by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", " cc by", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-3.0", " cc by", "cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", " cc by", "cc by nc nd 4 0"),
    ("cc-by-3.0", "creative commons", f"{_CC} 3 0(?: unported)?"),
    ("cc-by-4.0", "creative commons", f"{_CC} 4 0(?: international)?"),
    ("cc-by-sa-3.0", "creative commons", f"{_CC} {_SA} (?:{_LICENSE} )?3 0"),
    ("cc-by-sa-4.0", "creative commons", f"{_CC} {_SA} (?:{_LICENSE} )?4 0"),
    ("cc-by-nd-4.0", "creative commons", f"{_CC} {_ND} 4 0"),
    ("cc-by-nc-4.0", "creative commons", f"{_CC} {_NC} 4 0"),
    ("cc-by-nc-sa-4.0", "creative commons", f"{_CC} {_NC} {_SA} 4 0"),
    ("cc-by-nc-nd-4.0", "creative commons", f"{_CC} {_NC} {_ND} 4 0"),
    ("cc0-1.0", " cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "creative commons", "creative commons (?:zero|cc0)(?: v?1 0)?"),
    (
        "cddl-1.0",
        "common development",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "common development",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    (
        "cdla-sharing-1.0",
        " sharing",
        "(?:cdla|community data license agreement) sharing",
    ),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("elastic-2.0", "elastic licen", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "epl-1.0",
        "eclipse public",
        f"eclipse public {_LICENSE} (?:epl )?{_VERSION_PREFIX}1(?: 0)?",
    ),
    (
        "epl-2.0",
        "eclipse public",
        f"eclipse public {_LICENSE} (?:epl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    (
        "gfdl-1.2",
        "free documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "free documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "gpl-2.0-or-later",
        "general public",
        rf"gnu general public {_GNU_VERSION_PREFIX}2(?: \S+){{0,4}}? or (?:\S+ ){{0,4}}?later",
    ),
    (
        "gpl-3.0-or-later",
        "general public",
        rf"gnu general public {_GNU_VERSION_PREFIX}3(?: \S+){{0,4}}? or (?:\S+ ){{0,4}}?later",
    ),
    (
        "gpl-1.0",
        "general public",
        f"(?:gnu )?general public {_GNU_VERSION_PREFIX}1(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general public",
        f"(?:gnu )?general public {_GNU_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "gpl-3.0",
        "general public",
        f"(?:gnu )?general public {_GNU_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "gpl-2.0-or-later",
        "gpl",
        f"(?:gnu )?gpl ?{_VERSION_PREFIX}2(?: 0)? or (?:any )?later",
    ),
    (
        "gpl-3.0-or-later",
        "gpl",
        f"(?:gnu )?gpl ?{_VERSION_PREFIX}3(?: 0)? or (?:any )?later",
    ),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl ?{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.0",
        "general public",
        f"(?:gnu )?library general public {_GNU_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "general public",
        f"(?:gnu )?lesser general public {_GNU_VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-3.0",
        "general public",
        f"(?:gnu )?lesser general public {_GNU_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lppl-1.3c",
        "latex project",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3c?",
    ),
    ("mit-0", " mit no", f"mit no attribution(?: {_LICENSE})?"),
    (
        "mpl-1.1",
        "mozilla public",
        f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla public",
        f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-2.0", " mpl", "mpl(?: ?v2(?: 0)?| 2 0)"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan ?(?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "ofl-1.1",
        "open font",
        f"(?:sil )?open font {_LICENSE} (?:ofl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "ogl-uk-3.0",
        "open government",
        f"open government licence {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "osl-3.0",
        "open software",
        f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("php-3.01", "php licen", f"php {_LICENSE} {_VERSION_PREFIX}3 01"),
    (
        "sspl-1.0",
        "side public",
        f"server side public {_LICENSE}(?: {_VERSION_PREFIX}1(?: 0)?)?",
    ),
    (
        "upl-1.0",
        "universal permissive",
        f"universal permissive {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    ("zpl-2.1", "zope public", f"zope public {_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
)

# The four basic license names. Reports count their occurrences separately, even when another match suppresses them.
PLAIN_NAMES = _build_signatures(
    0.7,
    ("gpl", "general public", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", " cc by", "cc by"),
    ("mit", " mit li", "mit license"),
)

OTHER_NAMES = _build_signatures(
    0.7,
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    (
        "apache",
        "apache",
        f"apache (?:software {_LICENSE}|licence|{_LICENSE}d|lizenz)|licen(?:ce|cia) apache",
    ),
    ("artistic", "artistic licen", f"(?:perl|under the) artistic {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?(?:{_LICENSE}d?|lizenz)|licen(?:ce|cia) bsd"),
    ("cc-by-sa", " cc by", "cc by sa"),
    ("cc-by-nd", " cc by", "cc by nd"),
    ("cc-by-nc", " cc by", "cc by nc"),
    ("cc-by-nc-sa", " cc by", "cc by nc sa"),
    ("cc-by-nc-nd", " cc by", "cc by (?:nc nd|nd nc)"),
    (
        "cc-by",
        "creative commons",
        f"{_CC}|creative commons (?:namensnennung|paternité|reconocimiento|atribución)",
    ),
    (
        "cc-by-sa",
        "creative commons",
        f"{_CC} (?:{_SA}|partage dans les mêmes conditions)",
    ),
    (
        "cc-by-sa",
        "creative commons",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "creative commons",
        "creative commons (?:reconocimiento|atribución) compartir ?igual",
    ),
    ("cc-by-nd", "creative commons", f"{_CC} (?:{_ND}|pas de modification)"),
    (
        "cc-by-nc",
        "creative commons",
        f"{_CC} (?:{_NC}|pas d[ ’]utilisation commerciale)",
    ),
    (
        "cc-by-nc",
        "creative commons",
        "creative commons namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        "creative commons",
        "creative commons (?:reconocimiento|atribución) no ?comercial",
    ),
    ("cc-by-nc-sa", "creative commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "creative commons", f"{_CC} {_NC} {_ND}"),
    ("cddl", "common development", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|{_LICENSE} cecill"),
    ("cpal-1.0", "common public", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", "common public", f"common public {_LICENSE}"),
    ("epl", "eclipse public", f"eclipse public {_LICENSE}"),
    ("etalab", "licence ouverte", "licence ouverte(?: open licence| etalab)?"),
    ("eupl", "union public", f"european union public {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "freie dokumentation", "gnu lizenz für freie dokumentation"),
    ("gpl", "general public", f"general public {_LICENSE}"),
    (
        "gpl",
        "gpl",
        f"gnu gpl|gpl (?:{_LICENSE}d?|lizenz)|under (?:the )?gpl|licen(?:ce|cia) gpl",
    ),
    ("gpl", "licence publique", "licence publique générale (?:de )?gnu"),
    ("gpl", "licencia pública", "licencia pública general (?:de )?gnu"),
    ("ipl-1.0", "ibm public", f"ibm public {_LICENSE}"),
    ("isc", " isc licen", f"isc {_LICENSE}d?"),
    (
        "lgpl",
        "general public",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
    ),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lppl", "latex project", f"latex project public {_LICENSE}"),
    ("mit", " mit li", f"mit (?:licence|{_LICENSE}d)|unter der mit lizenz"),
    (
        "mit",
        " licen",
        f"(?:sous|bajo)(?: la)? licen(?:ce|cia) mit|(?:mit style|expat) {_LICENSE}",
    ),
    ("mpl", "mozilla public", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft public", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa open", f"(?:university of illinois )?ncsa open source {_LICENSE}"),
    ("odbl-1.0", "open database", f"open database {_LICENSE}(?: odbl)?"),
    ("odc-by-1.0", "data commons", f"open data commons attribution {_LICENSE}"),
    ("ofl", "open font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl-canada", "open government", "open government licence canada"),
    ("ogl-uk", "open government", "open government licence"),
    ("openrail", "rail", f"open ?rail(?: m)? {_LICENSE}"),
    ("osl", "open software", f"open software {_LICENSE}"),
    ("pddl-1.0", "public domain", f"public domain dedication and {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}(?: {_LICENSE})?"),
    ("postgresql", "postgresql licen", f"postgresql {_LICENSE}"),
    ("python-2.0", "python software", f"python software foundation {_LICENSE}"),
    ("qpl-1.0", " q public", f"q public {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}|under the same terms as ruby"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("w3c", "w3c software", f"w3c software (?:notice and|and document) {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
)

NOTICES = _build_signatures(
    0.5,
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "los derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "os direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "i diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "права защищены", "[Вв]се права защищены"),
    (
        "no-ai-training",
        "not be used",
        "not be used (?:to train|for training) (?:ai|machine learning|language models)",
    ),
    (
        "no-redistribution",
        "no part of",
        r"no part of this \S+ may be (?:reproduced|copied|distributed)",
    ),
    (
        "no-redistribution",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "non-commercial",
        "commercial",
        f"for (?:personal )?(?:and )?{_NC} (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "end user licen", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "unauthori",
        r"unauthori[sz]ed (?:copying|reproduction)(?: \S+){0,8}? is (?:strictly )?prohibited",
    ),
    (
        "public-domain",
        "public domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "public domain",
        "this (?:work|file|code|text|image) is in the public domain",
    ),
)

SIGNATURES = (
    *NEGATIONS,
    *SPDX_IDENTIFIERS,
    *LICENSE_TEXTS,
    *LICENSE_URLS,
    *VERSIONED_NAMES,
    *PLAIN_NAMES,
    *OTHER_NAMES,
    *NOTICES,
)
