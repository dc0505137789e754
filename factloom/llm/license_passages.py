"""The passages by which texts state their license.

Three kinds: short notices that name a license ("under the MIT License"), file
headers, and the grants or openings of full license texts. Each comes with a
pattern that tells its license from those with nearly the same wording.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Passage(NamedTuple):
    license: str  # SPDX identifier
    wording: str
    tells: str  # a regular expression that must match in or beside the passage: words in lower case, one blank between


def plain(text: str) -> str:
    """A text as the patterns see it: lower-case words with one blank between."""
    return " ".join(re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower()))


#: What stands before the name of a license in a notice.
UNDER = "(?:^| )under (?:(?:the|a|an) )?(?:terms (?:and conditions )?of (?:(?:the|a|an) )?)?"
END = "(?= |$)"
LATER = " or (?:at your option )?(?:any )?later"

#: SPDX identifiers and names in use for them.
NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License v2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0"),
]

#: Stands below the title of each GNU license, after its owner's address.
VERBATIM = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed"

#: GNU licenses: short name, full name, version, date of the text.
GNU = [
    ("GPL", "General", "2", "June 1991"),
    ("GPL", "General", "3", "29 June 2007"),
    ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3", "29 June 2007"),
    ("AGPL", "Affero General", "3", "19 November 2007"),
]

#: Creative Commons licenses: short and full names.
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Headers, grants and openings of full texts.
TEXTS = [
    Passage(
        "MIT",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
        "furnished to do so subject to the following conditions",
    ),
    Passage("ISC", f"{_ANY_PURPOSE}, provided that the above copyright notice and this permission notice appear in all copies", "hereby granted provided that"),
    Passage("0BSD", f"{_ANY_PURPOSE}. The software is provided as is", "with or without fee is hereby granted the software is provided"),
    Passage("BSD-2-Clause", _BINARY, "with the distribution this software is provided"),
    Passage("BSD-3-Clause", _BINARY, "with the distribution (?:3 )?neither the names? of"),
    Passage("BSD-4-Clause", _BINARY, "with the distribution (?:3 )?all advertising materials"),
    Passage(
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        "apache license version 2 0 january 2004",
    ),
    Passage(
        "MPL-2.0",
        "Contributor means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software",
        "creation of or owns covered software",
    ),
    Passage(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "subject to the terms of the mozilla public license v 2 0",
    ),
    Passage(
        "BSL-1.0",
        "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "accompanying documentation covered by this license",
    ),
    Passage("Unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Passage(
        "Zlib",
        "In no event will the authors be held liable for any damages arising from the use of this software. "
        "Permission is granted to anyone to use this software for any purpose",
        "permission is granted to anyone to use this software",
    ),
]


def _gnu(short: str, kind: str, version: str, dated: str) -> list[Passage]:
    """Notices, headers and the opening of a GNU license.

    Its text alone doesn't say whether later versions may be used: the identifier then has no ending.
    """
    spdx = f"{short}-{version if '.' in version else version + '.0'}"
    number = plain(version) + ("" if "." in version else "(?: 0)?+(?! [1-9](?: |$))") + "(?: of the license)?+"
    full = f"GNU {kind} Public License"
    names = [
        (f"{full}, version {version}", f"{plain(full)} (?:version |v )"),
        (f"{full} v{version}", f"{plain(full)} v"),
        (f"GNU {short}v{version}", f"gnu {short.lower()}v"),
    ]
    published = f"{full} as published by the Free Software Foundation"
    made = [
        Passage(spdx, VERBATIM, f"{plain(full)} version {plain(version)} {plain(dated)}"),
        Passage(f"{spdx}-or-later", f"{published}, either version {version} of the License, or (at your option) any later version", f"{plain(published)} either version {number}{LATER}"),
        Passage(f"{spdx}-only", f"{published}, version {version}", f"{plain(published)} version {number}{END}(?!{LATER})"),
    ]
    for name, before in names:
        made.append(Passage(f"{spdx}-or-later", name, f"{UNDER}{before}{number}{LATER}"))
        made.append(Passage(f"{spdx}-only", name, f"{UNDER}{before}{number}{END}(?!{LATER})"))
    return made


def _creative_commons(short: str, full: str, version: str) -> list[Passage]:
    spdx = f"CC-{short}-{version}"
    short, full = f"CC {short} {version}", f"Creative Commons {full} {version}"
    opening = "You accept and agree to be bound by the terms and conditions of this"
    return [
        Passage(spdx, short, f"{UNDER}{plain(short)}{END}"),
        Passage(spdx, full, f"{UNDER}{plain(full)}{END}"),
        Passage(spdx, f"{opening} {full} International Public License", f"conditions of this {plain(full)}{END}"),
    ]


PASSAGES = [
    *(Passage(spdx, name, f"{UNDER}{plain(name)}{END}") for spdx, name in NAMES),
    *TEXTS,
    *(p for row in GNU for p in _gnu(*row)),
    *(p for row in CREATIVE_COMMONS for version in ("3.0", "4.0") for p in _creative_commons(*row, version)),
]
