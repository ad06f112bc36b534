"""Default license sentence patterns and matching rules for ``scan_licenses``.

Patterns are regular expressions over normalized sentences: lowercased, without punctuation, and
with versions reduced to bare numbers, so "Version 2.0" becomes ``2``. Licenses use their SPDX IDs.
"""

# License classes, ordered from least to most restrictive.
LICENSE_CLASSES = (
    "none",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)

_GRANT_VERBS = "(?:licensed|released|distributed|published|available|provided|offered)"

# Matches a sentence stating that a license does not apply.
NEGATED_GRANT = rf"\b(?:not|never|no longer|isn t) (?:be |been )?{_GRANT_VERBS} under\b"

# Context before a license name that distinguishes a grant from a mention.
_GRANT_PREFIX = (
    r"(?<=\b(?:under|(?:under|governed by) (?:the|an?)|(?:terms of|subject to|or) the"
    "|license|identifier|or|and) )"
)

# Text after "under" that only refers to a license named elsewhere.
_LICENSE_REFERENCE = (
    " (?:the terms of )?(?:the|this|that|these|those|such|the same) licens"
)

# Ambiguous names, such as "mit" (also a German word), match only near the word "license".
_NEAR_LICENSE = "(?:(?<=licens.{0,60})|(?=.{0,40}licens))"

# Licenses with a single common name: (SPDX ID, class, pattern).
_NAMED_LICENSES = (
    ("MIT", "permissive", f"mit{_NEAR_LICENSE}"),
    ("ISC", "permissive", f"isc{_NEAR_LICENSE}"),
    ("Apache-2.0", "permissive", "apache (?:software )?(?:license )?2"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|3 clause bsd|(?:new|modified) bsd"),
    ("BSD", "permissive", "bsd (?:style )?license"),
    ("BSL-1.0", "permissive", "boost software license|bsl 1"),
    ("Zlib", "permissive", f"zlib{_NEAR_LICENSE}"),
    ("Artistic-2.0", "permissive", "artistic (?:license )?2"),
    ("MPL-1.1", "weak_copyleft", r"(?:mozilla public license|mpl) 1\.1"),
    ("MPL-2.0", "weak_copyleft", "(?:mozilla public license|mpl) 2"),
    ("EPL-1.0", "weak_copyleft", "(?:eclipse public license|epl) 1"),
    ("EPL-2.0", "weak_copyleft", "(?:eclipse public license|epl) 2"),
    ("EUPL-1.2", "copyleft", r"(?:european union public license|eupl) 1\.2"),
    ("ODbL-1.0", "copyleft", "open database license|odbl"),
    ("Unlicense", "public_domain", "unlicense"),
)

# GNU licenses: (family, class, pattern, versions).
_GNU_LICENSES = (
    ("AGPL", "copyleft", "affero general public license|agpl", ("3.0",)),
    (
        "LGPL",
        "weak_copyleft",
        "(?:lesser|library) general public license|lgpl",
        ("2.0", "2.1", "3.0"),
    ),
    ("GPL", "copyleft", "general public license|gpl", ("1.0", "2.0", "3.0")),
    ("GFDL", "copyleft", "free documentation license|gfdl", ("1.2", "1.3")),
)
_PUBLISHER = (
    "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
)
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"

# Creative Commons licenses: (conditions, class, pattern), longest first.
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_CC_LICENSES = (
    ("BY-NC-SA", "noncommercial", f" {_NC} {_SA}"),
    ("BY-NC-ND", "noncommercial", f" {_NC} {_ND}"),
    ("BY-NC", "noncommercial", f" {_NC}"),
    ("BY-SA", "copyleft", f" {_SA}"),
    ("BY-ND", "no_derivatives", f" {_ND}"),
    ("BY", "permissive", ""),
)
_ATTRIBUTION = "(?:cc by|creative commons attribution|creativecommons org licenses by)"


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.") + r"(?!\.)"


# Licenses granted by a single-sentence notice: (name, class, pattern).
_NOTICES = (
    *(
        (name, kind, f"{_GRANT_PREFIX}(?:{pattern})")
        for name, kind, pattern in _NAMED_LICENSES
    ),
    *(
        (
            f"{family}-{version}-{scope}",
            kind,
            f"{_GRANT_PREFIX}(?:gnu )?(?:{pattern}){_PUBLISHER} {_version_pattern(version)}{suffix}",
        )
        for family, kind, pattern, versions in _GNU_LICENSES
        for version in versions
        for scope, suffix in (("or-later", _OR_LATER), ("only", ""))
    ),
    *(
        (family, kind, f"{_GRANT_PREFIX}(?:gnu )?(?:{pattern})")
        for family, kind, pattern, _ in _GNU_LICENSES
    ),
    *(
        (f"CC-{conditions}{suffix}", kind, f"{_ATTRIBUTION}{pattern}{version}")
        for conditions, kind, pattern in _CC_LICENSES
        for suffix, version in (("-4.0", " 4"), ("-3.0", " 3"), ("", ""))
    ),
    ("CC0-1.0", "public_domain", "cc0|creative commons zero"),
    (
        "Public-Domain",
        "public_domain",
        r"(?:released|dedicated|placed) \w+ the public domain",
    ),
)

# Long licenses quoted in full: (name, class, title pattern, closing sentence IDs). GNU licenses
# end with a sample notice, which must not be treated as a grant.
_FULL_TEXT_LICENSES = (
    ("Apache-2.0", "permissive", "apache license 2 january 2004", "APACHE_END"),
    ("MPL-1.1", "weak_copyleft", r"^mozilla public license 1\.1$", "MPL_END"),
    ("MPL-2.0", "weak_copyleft", "^mozilla public license 2$", "MPL_END"),
    *(
        (
            f"{family}-{version}-only",
            kind,
            f"gnu (?:{pattern}) {_version_pattern(version)} (?:[0-9]+ )?[a-z]+ (?:19|20)[0-9][0-9]$",
            ("GFDL_END" if family == "GFDL" else "TERMS_END")
            + f" {family}-{version}-or-later?",
        )
        for family, kind, pattern, versions in _GNU_LICENSES
        for version in versions
    ),
)

# Known sentences: (ID, pattern). The long patterns quote the license texts.
SENTENCES = (
    ("COPYRIGHT", "copyright (?:c )?[0-9]{4}"),
    ("RESERVED", "all rights reserved"),
    (
        "GRANT",
        f"(?:licensed under|{_GRANT_VERBS} under(?= .{{0,80}}license))(?!{_LICENSE_REFERENCE})"
        "|spdx license identifier",
    ),
    (
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_NOTICE",
        "this permission notice (?:including the next paragraph )?shall be included",
    ),
    (
        "ISC_GRANT",
        "permission to use copy modify and (?:or )?distribute this software for any",
    ),
    ("ISC_NOTICE", "this permission notice appear in all copies"),
    (
        "BSD_GRANT",
        "redistribution and use in source and binary forms with or without modification",
    ),
    ("BSD_SOURCE", "redistributions of source code must retain"),
    ("BSD_BINARY", "redistributions in binary form must reproduce"),
    (
        "BSD_ADVERTISING",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD_ENDORSEMENT",
        "be used to endorse or promote products derived from this software",
    ),
    ("UNLICENSE_GRANT", "free and unencumbered software"),
    ("AS_IS", "software is provided .{0,80}as is"),
    ("APACHE_END", "your accepting any such warranty or additional liability"),
    ("MPL_END", "^exhibit a (?:source code form|mozilla public) license"),
    ("GFDL_END", "how to use this license for your documents"),
    ("TERMS_END", "end of terms and conditions"),
    *((name, pattern) for name, _, pattern in _NOTICES),
    *((f"{name}_TITLE", title) for name, _, title, _ in _FULL_TEXT_LICENSES),
)

# Every known sentence contains one of these keywords before normalization; sentences without one
# are skipped. A space matches any separator. Short names are derived from the license tables.
PREFILTER_KEYWORDS = (
    "licen",
    "right",
    "©",
    "permi",
    "redistribution",
    "warrant",
    "software",
    "domain",
    "commons",
    "cc by",
    "cc0",
    "end of terms",
    *dict.fromkeys(
        name.partition("-")[0].lower()
        for name, _, pattern, *_ in (*_NAMED_LICENSES, *_GNU_LICENSES)
        if _NEAR_LICENSE not in pattern
    ),
)

# "All rights reserved" just before a grant is part of its header and does not restrict the grant.
_HEADING = "RESERVED? COPYRIGHT?"
_BSD = f"{_HEADING} BSD_GRANT BSD_SOURCE BSD_BINARY"

# Rules in precedence order: (license, class, sequence of sentence IDs). "?" marks an optional ID,
# and "..." matches any IDs in between, such as other licenses mentioned in a full license text.
RULES = (
    *(
        (name, kind, f"{name}_TITLE ... {end_ids}")
        for name, kind, _, end_ids in _FULL_TEXT_LICENSES
    ),
    # LGPL-3.0 has no closing sentence, so match its reference to the GPL, which it supplements.
    ("LGPL-3.0-only", "weak_copyleft", "LGPL-3.0-only_TITLE ... GPL"),
    *((name, kind, f"{name}_TITLE") for name, kind, _, _ in _FULL_TEXT_LICENSES),
    ("MPL-1.1", "weak_copyleft", "GRANT? MPL-1.1 COPYRIGHT? RESERVED"),
    ("BSD-4-Clause", "permissive", f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT"),
    ("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT"),
    ("BSD-2-Clause", "permissive", _BSD),
    ("MIT", "permissive", f"{_HEADING} MIT_GRANT MIT_NOTICE"),
    ("MIT-0", "permissive", f"{_HEADING} MIT_GRANT AS_IS"),
    ("ISC", "permissive", f"{_HEADING} ISC_GRANT ISC_NOTICE"),
    ("0BSD", "permissive", f"{_HEADING} ISC_GRANT AS_IS"),
    ("Unlicense", "public_domain", "UNLICENSE_GRANT Public-Domain"),
    *((name, kind, f"RESERVED? GRANT? {name}") for name, kind, _ in _NOTICES),
    *(
        ("Unknown", "unknown", grant)
        for grant in ("GRANT", "MIT_GRANT", "ISC_GRANT", "BSD_GRANT")
    ),
    ("All-Rights-Reserved", "proprietary", "RESERVED"),
)
