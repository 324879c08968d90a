"""Sentence patterns, matching rules and licence classes used by the licence scanner.

Patterns match normalised sentences: lower-case words and numbers delimited by single spaces, with
"the" and "version" removed. "Apache License, Version 2.0" becomes " apache license 2 0 ".
"""

from itertools import product

# Prefilter: only sentences containing one of these stems are matched. Every known sentence has one.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "endorse",
    "advertising",
    "misrepresented",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
    "released",
    "distributed",
)
# An unrecognised sentence is reported only if it contains explicit licensing terms.
LEGAL_WORDING = r" (licens\w*|redistribut\w+|permission is \w+|warrant(y|ies)) "

# Phrases that grant, or deny, the licences named in the same sentence.
GRANT_PATTERN = (
    r" (\w*licensed|released|distributed|available|published|provided|offered) (\w+ ){0,4}under "
    r"| (under|subject to) terms | (covered|governed) by | (in|into|to) public domain "
    r"| license identifier |^ license "
)
DENIAL_PATTERN = r" (not|never|no longer|isn t) (\w+ )?(\w*licensed|released|distributed|available) under "

# Patterns for sentences in common licence texts and notices, keyed by sentence identifier.
SENTENCE_PATTERNS = {
    "copyright": r" copyright (c |copyright )?\d{4} ",
    "rights-reserved": " all rights reserved ",
    "any-later": r" (or|any) later | gpl \d( \d)? plus ",
    "mit-grant": " permission is hereby granted free of charge to any person obtaining a copy ",
    "mit-notice": " above copyright notice and this permission notice .{0,40}shall be included ",
    "boost-grant": " permission is hereby granted free of charge to any person or organization ",
    "bsd-grant": " redistribution and use in source and binary forms with or without modification ",
    "bsd-source": " redistributions of source code must retain ",
    "bsd-binary": " redistributions in binary form must reproduce ",
    "bsd-advertising": " all advertising materials mentioning features or use ",
    "bsd-endorsement": " be used to endorse or promote products derived from ",
    "isc-grant": " permission to use copy modify and (or )?distribute this software for any ",
    "isc-notice": " copyright notice and this permission notice appear in all copies ",
    "zlib-grant": " permission is granted to anyone to use this software for any purpose ",
    "zlib-origin": " origin of this software must not be misrepresented ",
    "zlib-altered": " altered source versions must be plainly marked as such and must not be mis",
    "unlicense-grant": " free and unencumbered software released into public domain ",
    "where-to-get": r" (may obtain|should have received|if) a copy of (\w+ ){0,5}(license|mpl) ",
    "see-license": r" see (\w+ ){0,5}license (file )?for ",
    "as-is": r" as is .{0,60}warrant| without any warranty ",
}

_GNU_LICENSE_FAMILIES = {
    "GPL": (
        "gpl|(?<!lesser |library |affero )general public license",
        ("1.0", "2.0", "3.0"),
    ),
    "LGPL": ("lgpl|(lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "AGPL": ("agpl|affero general public license", ("3.0",)),
    "GFDL": ("gfdl|free documentation license", ("1.2", "1.3")),
}
_VERSIONED_FAMILIES = _GNU_LICENSE_FAMILIES | {
    "Apache": ("apache( software)?", ("1.1", "2.0")),
    "MPL": ("mpl|mozilla public", ("1.1", "2.0")),
    "EPL": ("epl|eclipse public", ("1.0", "2.0")),
}
_BEFORE_VERSION = (
    r"( \w?gpl)?( license)?( as published by free software foundation)?( either)?"
)
_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w+",
    "SA": "sa|share ?alike",
}
_CC_VARIANTS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" {major}(?! [1-9] ) " if minor == "0" else f" {major} {minor} "


# Patterns for licence names in a grant sentence, keyed by SPDX identifier.
NAME_PATTERNS = {
    "MIT": " (under|identifier|license|of|or|and) mit (?!0 )| mit license ",
    "ISC": " isc ",
    "Zlib": " (under|identifier) zlib | zlib license ",
    "Unlicense": " unlicense ",
    "BSL-1.0": " bsl 1 | boost software license ",
    "BSD-2-Clause": " bsd 2 clause | (2 clause|simplified) bsd ",
    "BSD-3-Clause": " bsd 3 clause | (3 clause|new|modified|revised) bsd ",
    "CC0-1.0": " cc0 | creative commons zero ",
    "LicenseRef-Public-Domain": " (is in|placed in|placed into|dedicated to) public domain ",
    **{
        f"{family}-{version}": f" ({name_pattern}){_BEFORE_VERSION}{_version_pattern(version)}"
        for family, (name_pattern, versions) in _VERSIONED_FAMILIES.items()
        for version in versions
    },
    **{
        "-".join(["CC-BY", *terms, version]): " (cc|creative commons) (by|attribution)"
        + "".join(f" ({_CC_TERMS[term]})" for term in terms)
        + _version_pattern(version)
        for terms, version in product(_CC_VARIANTS, _CC_VERSIONS)
    },
}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
_GNU_NAME = rf"names:((?:{'|'.join(_GNU_LICENSE_FAMILIES)})-\S+)"

# Ordered rules mapping sequences of sentence identifiers to licences. A rule consumes the
# identifiers it matches, so longer sequences must precede the shorter ones they contain.
RULES = (
    ("bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement", "BSD-4-Clause"),
    ("bsd-grant bsd-source bsd-binary bsd-endorsement", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary as-is", "BSD-2-Clause"),
    ("mit-grant mit-notice", "MIT"),
    ("mit-grant as-is", "MIT-0"),
    ("isc-grant isc-notice", "ISC"),
    ("isc-grant as-is", "0BSD"),
    ("zlib-grant zlib-origin (?:unknown )?zlib-altered", "Zlib"),
    ("boost-grant", "BSL-1.0"),
    ("unlicense-grant", "Unlicense"),
    (f"{_GNU_NAME} (?:copyright )?any-later", "$1-or-later"),
    (_GNU_NAME, "$1-only"),
    (r"names:(\S+)", "$1"),
)

# Maps each licence class to a regex over SPDX identifiers, most restrictive first.
LICENSE_CLASSES = {
    "reserved": RIGHTS_RESERVED,
    "non-commercial": "-NC-",
    "no-derivatives": "-ND-",
    "copyleft": "GPL|GFDL|MPL|EPL|-SA-",
    "permissive": ".",
}
