"""Patterns for known licence sentences, and ordered rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, American spelling, punctuation replaced by single
spaces, and versions written as ``v2.0``. They quote the opening words of public licence texts and notices. Licences
are named by their SPDX identifiers.
"""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    identifier: str
    pattern: str


class LicenseRule(NamedTuple):
    """``sequence`` lists sentence identifiers that must appear consecutively. A trailing ``?`` marks one as optional."""

    license: str
    category: str
    sequence: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
# A lowercased sentence containing any of these is licence-related even if no sentence pattern matches it.
KEYWORDS = (
    r"licen[cs]|copyright|©|rights\W+reserved|public\W+domain|permission|redistribut|warrant|liab|endorse"
    r"|acknowledg|creative\W*commons|cc0|cc\Wby|gpl|misrepresent|this\W+notice"
)
# These also match ordinary text, such as "Python 3.8 or later", so they apply only to licence-related sentences.
QUALIFIERS = ("or_later", "see_license")

_GRANT_PHRASES = r"(?:licensed|released|distributed|available|provided|published|offered) under|governed by|subject to"
_CUE_PHRASES = rf"{_GRANT_PHRASES}|all advertising|rights reserved|public domain|creative commons|cc by"
# Except for qualifiers, any sentence matched by SENTENCES contains a keyword or one of these cues before normalisation.
CUES = _CUE_PHRASES.replace(" ", "[^a-z0-9]++")

_GRANT = rf"(?<!not )(?:{_GRANT_PHRASES}|license identifier|^license) .{{0,60}}?\b"
_GNU = {
    "GPL": r"(?<!lesser |library |affero )\b(?:general public license|gpl)",
    "LGPL": r"(?:(?:lesser|library) general public license|\blgpl)",
    "AGPL": r"(?:affero general public license|\bagpl)",
}
_GNU_CATEGORIES = {"GPL": "copyleft", "LGPL": "weak_copyleft", "AGPL": "copyleft"}
_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv\\w*)",
    "SA": "(?:sa|share ?alike)",
}
_CC_KINDS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
# Licences that a single sentence can grant by name, mapped to (name pattern, category).
_NAMED = {
    "MIT": (r"(?:mit|expat)\b", "permissive"),
    "ISC": (r"isc\b", "permissive"),
    "Zlib": (r"zlib\b", "permissive"),
    "BSD-2-Clause": (r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSD-3-Clause": (
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "permissive",
    ),
    "Apache-2.0": (r"apache (?:software )?(?:license )?v2\.0", "permissive"),
    "BSL-1.0": (r"(?:boost software license|bsl) v1\.0", "permissive"),
    "MPL-2.0": (r"(?:mozilla public license|mpl) v2\.0", "weak_copyleft"),
    "EPL-2.0": (r"(?:eclipse public license|epl) v2\.0", "weak_copyleft"),
    "CC0-1.0": (r"(?:cc0|creative commons zero)\b", "public_domain"),
    "Unlicense": (r"unlicense\b", "public_domain"),
}


def _build_gnu_grant_pattern(family: str, version: str) -> str:
    return rf"(?:{_GRANT}|under the terms of .{{0,60}}?){_GNU[family]}(?:(?! v\d).){{0,100}} v{version}\b"


def _build_cc_grant_pattern(kind: str) -> str:
    terms = "".join(f" {_CC_TERMS[term]}" for term in kind.split("-")[1:])
    name = rf"(?:{_GRANT}(?:cc by|creative commons attribution)|creativecommons org licenses by)"
    return rf"{name}{terms}\b(?! (?:{'|'.join(_CC_TERMS.values())})\b)"


SENTENCES = (
    SentencePattern(
        "copyright", r"^copyright (?:c )?(?:copyright )?.{0,60}?\b(?:19|20)\d\d\b"
    ),
    SentencePattern("rights_reserved", r"\ball rights reserved\b"),
    SentencePattern(
        "mit_permission",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    SentencePattern(
        "mit_notice",
        r"copyright notice and this permission notice .{0,40}?shall be included in all copies",
    ),
    SentencePattern(
        "mit_as_is", r"the software is provided as is without warranty of any kind"
    ),
    SentencePattern(
        "isc_permission",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    ),
    SentencePattern(
        "isc_as_is",
        r"the software is provided as is and .{1,60}? disclaims? all warranties",
    ),
    SentencePattern(
        "bsd_permission",
        r"redistribution and use in source and binary forms with or without modification are",
    ),
    SentencePattern(
        "bsd_source",
        r"redistributions of source code must retain the (?:above )?copyright notice",
    ),
    SentencePattern(
        "bsd_binary",
        r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    SentencePattern(
        "bsd_advertising",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    SentencePattern(
        "bsd_endorsement",
        r"be used to endorse or promote products derived from this software without",
    ),
    SentencePattern("bsd_as_is", r"as is and any express(?:ed)? or implied warranties"),
    SentencePattern(
        "zlib_permission",
        r"permission is granted to anyone to use this software for any purpose including",
    ),
    SentencePattern(
        "zlib_origin", r"the origin of this software must not be misrepresented"
    ),
    SentencePattern(
        "unlicense_release",
        r"this is free and unencumbered software released into the public domain",
    ),
    SentencePattern(
        "public_domain",
        r"(?<!not )(?:is|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    *(
        SentencePattern(f"grant_{name}", _GRANT + pattern)
        for name, (pattern, _) in _NAMED.items()
    ),
    *(
        SentencePattern(
            f"grant_{family}-{version}", _build_gnu_grant_pattern(family, version)
        )
        for family, version in _GNU_VERSIONS
    ),
    SentencePattern(
        "or_later", r"v\d\.\d (?:of the license )?or (?:at your option )?(?:any )?later"
    ),
    *(
        SentencePattern(f"grant_CC-{kind}", _build_cc_grant_pattern(kind))
        for kind in _CC_KINDS
    ),
    *(
        SentencePattern(
            f"cc_{version}", rf"(?:\bcc by|creative ?commons).{{0,70}}? v{version}\b"
        )
        for version in _CC_VERSIONS
    ),
    SentencePattern(
        "apache_compliance",
        r"you may not use this file except in compliance with the license",
    ),
    SentencePattern(
        "apache_as_is",
        r"distributed under the license is distributed on an as is basis",
    ),
    SentencePattern(
        "gnu_as_is",
        r"distributed in the hope that it will be useful but without any warranty",
    ),
    SentencePattern(
        "no_liability",
        r"in no event (?:shall|will) .{1,100}? be (?:held )?liable for any",
    ),
    SentencePattern(
        "see_license",
        r"(?:may obtain|should have received) a copy of|see the .{0,40}?license for (?:more|the)",
    ),
)

# Earlier rules consume the sentences they match, so a longer licence must precede any licence that it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary bsd_as_is"
    ),
    LicenseRule(
        "MIT", "permissive", "mit_permission mit_notice mit_as_is? no_liability?"
    ),
    LicenseRule("ISC", "permissive", "isc_permission isc_as_is"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unlicense_release public_domain"),
    *(
        LicenseRule(
            f"{family}-{version}-{scope}",
            _GNU_CATEGORIES[family],
            f"grant_{family}-{version} {qualifier}",
        )
        for family, version in _GNU_VERSIONS
        for scope, qualifier in (("or-later", "or_later"), ("only", ""))
    ),
    *(
        LicenseRule(f"CC-{kind}-{version}", category, f"grant_CC-{kind} cc_{version}")
        for kind, category in _CC_KINDS.items()
        for version in _CC_VERSIONS
    ),
    *(
        LicenseRule(f"LicenseRef-CC-{kind}", category, f"grant_CC-{kind}")
        for kind, category in _CC_KINDS.items()
    ),
    *(
        LicenseRule(name, category, f"grant_{name}")
        for name, (_, category) in _NAMED.items()
    ),
    LicenseRule("LicenseRef-public-domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-all-rights-reserved", "proprietary", "rights_reserved"),
)
# The standard opening of a notice, which every rule consumes along with its own sentences.
PREAMBLE = "copyright? rights_reserved?"
