"""Sentence patterns for the licence scanner, and the rules that map them to licences.

Patterns are matched against a normalised sentence: lowercased, with all punctuation except decimal
points replaced by single spaces, and "licence" spelled "license". They are characteristic phrases
from public licence texts and their standard notices. Licences are named by SPDX identifier.
"""

# A sentence must contain one of these keywords to count as a licence sentence.
LEGAL_KEYWORDS = (
    "licens",
    "copyright",
    "rights reserved",
    "permission",
    "permitted",
    "warrant",
    "be liable",
    "redistribut",
    "public domain",
    "advertising materials",
    "misrepresented",
    "this notice",
    "later version",
    "released under",
    "distributed under",
    "available under",
    "published under",
)

_LICENSED_UNDER_PATTERN = (
    r"(?<!not )(?<!never )(?<!no longer )(?:licensed|released|distributed|available|published)"
    r" under (?:the terms of )?(?:the |an? )?"
)
_NOTICE_PREFIX = rf"(?:{_LICENSED_UNDER_PATTERN}|^spdx license identifier )"
_GNU_PREFIX = rf"(?:{_NOTICE_PREFIX}|redistribute it and or modify it under the terms of the )(?:gnu )?"
_CREATIVE_COMMONS_PREFIX = rf"{_NOTICE_PREFIX}(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?derivatives|no ?derivs)"

_GNU_FAMILIES = {
    "AGPL": (r"(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        r"(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": (r"(?:general public license|gpl)", ("2.0", "3.0")),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "",
    "BY-SA": _SA,
    "BY-ND": _ND,
    "BY-NC": _NC,
    "BY-NC-SA": _NC + _SA,
    "BY-NC-ND": _NC + _ND,
}


def _version_pattern(version: str) -> str:
    """Build a regex for common spellings of a version, such as "version 2.0", "v2" or "2"."""
    major, minor = version.split(".")
    return rf" ?(?:version |v ?)?{major}(?:\.{minor}){'?' * (minor == '0')}(?![.\d])"


_GNU_GRANT_PATTERNS = {
    f"{family}-{version}": (
        rf"{_GNU_PREFIX}{name_pattern}(?: [al]?gpl)?(?: as published by the free software foundation)?"
        rf"(?: either)?{_version_pattern(version)}"
    )
    for family, (name_pattern, versions) in _GNU_FAMILIES.items()
    for version in versions
}

# Single-sentence notices that state which licence applies.
_NOTICE_PATTERNS = {
    "Apache-2.0": rf"{_NOTICE_PREFIX}apache(?: software)?(?: license)?{_version_pattern('2.0')}",
    "MIT": rf"{_NOTICE_PREFIX}(?:mit|expat)\b(?! 0\b| no attribution)",
    "MIT-0": rf"{_NOTICE_PREFIX}mit (?:0|no attribution)\b",
    "Zlib": rf"{_NOTICE_PREFIX}zlib\b",
    "ISC": rf"{_NOTICE_PREFIX}isc\b",
    "BSD-2-Clause": rf"{_NOTICE_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "BSD-3-Clause": rf"{_NOTICE_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
    "BSL-1.0": rf"{_NOTICE_PREFIX}(?:boost software license|bsl{_version_pattern('1.0')})",
    "EPL-2.0": rf"{_NOTICE_PREFIX}(?:eclipse public license|epl){_version_pattern('2.0')}",
    "MPL-2.0": (
        rf"(?:{_NOTICE_PREFIX}|subject to the terms of the )(?:mozilla public license|mpl){_version_pattern('2.0')}"
    ),
    "CC0-1.0": rf"{_NOTICE_PREFIX}(?:creative commons )?(?:cc0|cc zero)\b",
    "Unlicense": (
        rf"free and unencumbered software released into the public domain|{_NOTICE_PREFIX}unlicense\b"
    ),
    "LicenseRef-Public-Domain": (
        r"(?:is|are|hereby) (?:placed in|dedicated to|released into|in) the public domain"
    ),
    **{
        f"CC-{terms}-{version}": rf"{_CREATIVE_COMMONS_PREFIX}{pattern}(?: license)?{_version_pattern(version)}"
        for terms, pattern in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    },
}

SENTENCE_PATTERNS = {
    "Copyright": r"\bcopyright (?:c\b|\d{4})",
    "AllRightsReserved": r"\ball rights reserved\b",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitKeepNotice": r"above copyright notice and this permission notice shall be included in all",
    "MitAsIs": r"software is provided as is without warranty of any kind",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "IscAsIs": r"provided as is and the authors? disclaims? all warranties",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"to endorse or promote products derived from .{0,80}written permission",
    "BsdAsIs": r"as is and any express(?:ed)? or implied warranties",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": r"origin of this software must not be misrepresented",
    "ZlibAltered": r"altered source versions must be plainly marked .{0,40}misrepresented",
    "ZlibKeepNotice": r"this notice may not be removed or altered",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "ApacheAsIs": r"distributed under the license is distributed on an as is basis",
    "GnuNoWarranty": r"in the hope that it will be useful but without any warranty",
    "GnuCopy": r"should have received a copy of the gnu (?:\w+ )?general public license",
    "OrLater": r"any later version|\d or (?:later|newer|higher)",
    "NoLiability": r"in no event (?:shall|will) .{0,120}be liable",
    **{
        f"Grants:{name}": pattern
        for name, pattern in (_GNU_GRANT_PATTERNS | _NOTICE_PATTERNS).items()
    },
}

# "All rights reserved" immediately before a licence grant is a formality and is ignored.
RESERVED_BEFORE_GRANT_PATTERN = r"<AllRightsReserved>(?=<\w+Grant>)"

# Each rule pairs a licence with its sentence sequence. Rules run in order and consume the sentences
# they match, so a licence must precede any whose sequence is contained in its own.
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        ("BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    ("BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorsement")),
    ("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdAsIs")),
    ("MIT", ("MitGrant", "MitKeepNotice")),
    ("MIT-0", ("MitGrant", "MitAsIs")),
    ("ISC", ("IscGrant", "IscAsIs")),
    ("Zlib", ("ZlibGrant", "ZlibOrigin", "ZlibAltered", "ZlibKeepNotice")),
    *(
        (f"{name}-or-later", (f"Grants:{name}", "OrLater"))
        for name in _GNU_GRANT_PATTERNS
    ),
    *((f"{name}-only", (f"Grants:{name}",)) for name in _GNU_GRANT_PATTERNS),
    *((name, (f"Grants:{name}",)) for name in _NOTICE_PATTERNS),
    ("LicenseRef-All-Rights-Reserved", ("AllRightsReserved",)),
)

# Licence name prefixes for each category, ordered from most to least restrictive.
LICENSE_CATEGORIES = {
    "restricted": r"LicenseRef-All-Rights-Reserved|CC-BY-(?:NC|ND)",
    "copyleft": r"[AL]?GPL|MPL|EPL|CC-BY-SA",
    "permissive": r"Apache|MIT|ISC|BSD|BSL|Zlib|CC-BY",
    "public_domain": r"CC0|Unlicense|LicenseRef-Public-Domain",
}
