"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns match characteristic phrases from the public licence texts. They expect normalised text:
lowercase words and numbers separated by single spaces, with "licence" spelt "license". Licences
are named by their SPDX identifier where one exists.
"""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# Prefilter: sentences and documents with none of these keywords are skipped. Every phrase matched
# by GRANT_PATTERN or SENTENCE_PATTERNS must therefore contain one within a single word. This does
# not apply to licence names.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "distribut",
    "warrant",
    "liable",
    "domain",
    "commons",
    "advertising",
    "misrepresented",
    "released",
    "gpl",
    "cc0",
    "under",
    "terms",
    "governed",
    "covered",
    "provided",
    "endorse",
    "gnu",
)


class LicenceRule(NamedTuple):
    """A licence, its category and the ids of the consecutive sentences that identify it."""

    licence: str
    category: str
    sentences: tuple[str, ...]


def _build_gnu_patterns() -> list[tuple[str, str, str]]:
    gpl_name = "general public license"
    families = (
        ("AGPL", "copyleft", f"affero {gpl_name}|agpl", ("3.0",)),
        (
            "LGPL",
            "weak_copyleft",
            f"(lesser|library) {gpl_name}|lgpl",
            ("2.0", "2.1", "3.0"),
        ),
        (
            "GPL",
            "copyleft",
            f"(?<!affero |lesser |library )({gpl_name}|gpl)",
            ("2.0", "3.0"),
        ),
    )
    version_prefix = "( [al]?gpl)?( license)?( as published by the free software foundation)?( either)?"
    version_prefix += " ?(version |v ?)?"
    patterns = []
    for family, category, name, versions in families:
        patterns += [
            (
                f"{family}-{v}",
                category,
                f"({name}){version_prefix}{_build_version_pattern(v)}",
            )
            for v in versions
        ]
        known_versions = "|".join(map(_build_version_pattern, versions))
        patterns.append(
            (family, category, rf"({name})(?!{version_prefix}({known_versions})\b)")
        )
    return patterns


def _build_creative_commons_patterns() -> list[tuple[str, str, str]]:
    term_patterns = {
        "NC": "(nc|non ?commercial)",
        "SA": "(sa|share ?alike)",
        "ND": r"(nd|no ?deriv\w+)",
    }
    variants = (
        ((), "permissive"),
        (("SA",), "copyleft"),
        (("ND",), "no_derivatives"),
        (("NC",), "non_commercial"),
        (("NC", "SA"), "non_commercial"),
        (("NC", "ND"), "non_commercial"),
    )
    versions = ("2.0", "2.5", "3.0", "4.0")
    suffix_pattern = "|".join(
        [*term_patterns.values(), *map(_build_version_pattern, versions)]
    )
    patterns = []
    for terms, category in variants:
        licence = "-".join(["CC-BY", *terms])
        name = " ".join(
            ["(cc|creative commons) (by|attribution)", *map(term_patterns.get, terms)]
        )
        for version in versions:
            pattern = f"{name}( license)? {_build_version_pattern(version)}"
            patterns.append((f"{licence}-{version}", category, pattern))
        patterns.append(
            (licence, category, rf"{name}(?!( license)? ({suffix_pattern})\b)")
        )
    return patterns


def _build_version_pattern(number: str) -> str:
    major, minor = number.split(".")
    return rf"{major}(?! [1-9]\b)" if minor == "0" else f"{major} {minor}"


# Licences that a single sentence can grant by name, as (licence, category, name pattern).
_NAMED_LICENCES = (
    ("MIT", "permissive", "(mit|expat)(?= license| or | and |$)"),
    ("Apache-2.0", "permissive", "apache( software)?( license)? (version |v ?)?2"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|(2 clause|simplified) bsd"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|(3 clause|new|revised) bsd"),
    ("BSD", "permissive", "(?<!clause |simplified |new |revised )bsd( style)? license"),
    ("ISC", "permissive", "isc"),
    ("BSL-1.0", "permissive", "boost software license|bsl 1 0"),
    ("Zlib", "permissive", "zlib"),
    ("MPL-2.0", "weak_copyleft", "(mozilla public license|mpl) (version |v ?)?2"),
    ("EPL-1.0", "weak_copyleft", "(eclipse public license|epl) (version |v ?)?1"),
    ("EPL-2.0", "weak_copyleft", "(eclipse public license|epl) (version |v ?)?2"),
    ("ODbL-1.0", "copyleft", "open database license|odbl"),
    ("GFDL", "copyleft", "gnu free documentation license|gfdl"),
    ("CC0-1.0", "public_domain", "cc0|creative commons zero"),
    ("Unlicense", "public_domain", "unlicense"),
    *_build_gnu_patterns(),
    *_build_creative_commons_patterns(),
)

# Phrases that distinguish a licence grant from a plain mention or a negation.
GRANT_PATTERN = (
    r"(?<!not |never |no longer |n t )\b"
    r"(licensed|released|distributed|available|provided|published|shared|modify it|to you) under\b"
    r"|(?<!not )\b(subject to the terms of|governed by|covered by)\b"
    r"|\bspdx license identifier\b|^license\b"
)

# Patterns for the licence name that follows a grant phrase, keyed by sentence id.
LICENCE_NAME_PATTERNS = {
    licence: rf"\b({pattern})\b" for licence, _, pattern in _NAMED_LICENCES
}

# Patterns for boilerplate sentences, keyed by sentence id.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (c )?(19|20)\d\d\b",
    "rights_reserved": r"\ball rights reserved\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice .{0,40}shall be included in all",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the (above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "isc_grant": "permission to use copy modify and (or )?distribute this software for any purpose",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "as_is": r"\b(software|program|work) is provided .{0,80}\bas is\b",
    "no_liability": r"in no event (shall|will) .{0,80}\bliable\b",
    "dedication": r"(?<!not )\b(released|dedicated|placed) (into|to|in) the public domain",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "distributed under the license is distributed on an as is basis",
    "apache_see": "see the license for the specific language governing permissions",
    "gnu_no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "gnu_see": "see the gnu .{0,30}license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "no_copying": (
        "(no part of|may not be) .{0,80}(reproduced|copied).{0,240}without .{0,30}permission"
    ),
}

_BSD_BASE_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")
# Rules are applied in order and consume the sentences they match, so longer sequences come first.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_BASE_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenceRule("BSD-3-Clause", "permissive", (*_BSD_BASE_CLAUSES, "bsd_endorsement")),
    LicenceRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenceRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenceRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenceRule("ISC", "permissive", ("isc_grant", "as_is")),
    LicenceRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenceRule("Apache-2.0", "permissive", ("apache_as_is", "apache_see")),
    LicenceRule("Unlicense", "public_domain", ("dedication", "unlicense_grant")),
    LicenceRule("Public-Domain", "public_domain", ("dedication",)),
    *(
        LicenceRule(licence, category, (licence,))
        for licence, category, _ in _NAMED_LICENCES
    ),
    LicenceRule("All-Rights-Reserved", "proprietary", ("no_copying",)),
    LicenceRule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)
