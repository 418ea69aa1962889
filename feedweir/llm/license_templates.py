"""Text templates used to detect common licenses."""

from __future__ import annotations

from dataclasses import dataclass

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
TERMS_BY_STRICTNESS = (PERMISSIVE, COPYLEFT, RESTRICTED)


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. Every word in ``essential``, such as the name or version, must match."""

    license: str
    terms: str
    text: str
    essential: str = ""


# SPDX identifier, terms, and a mapping from each alias of the license to its distinguishing keywords.
_LICENSE_NAMES = (
    ("MIT", PERMISSIVE, {"the MIT License": "MIT"}),
    ("ISC", PERMISSIVE, {"the ISC License": "ISC"}),
    ("BSD-2-Clause", PERMISSIVE, {"the BSD 2-Clause License": "BSD 2"}),
    ("BSD-3-Clause", PERMISSIVE, {"the BSD 3-Clause License": "BSD 3"}),
    (
        "Apache-2.0",
        PERMISSIVE,
        {
            "the Apache License, Version 2.0": "Apache 2",
            "the Apache 2.0 License": "Apache 2",
        },
    ),
    ("CC0-1.0", PERMISSIVE, {"CC0 1.0": "CC0"}),
    (
        "CC-BY-4.0",
        PERMISSIVE,
        {
            "CC BY 4.0": "CC BY 4",
            "a Creative Commons Attribution 4.0 License": "Attribution 4",
        },
    ),
    ("MPL-2.0", COPYLEFT, {"the Mozilla Public License, v. 2.0": "Mozilla 2"}),
    (
        "GPL-2.0",
        COPYLEFT,
        {"the GNU General Public License, version 2": "GNU 2", "the GPLv2": "GPLv2"},
    ),
    (
        "GPL-3.0",
        COPYLEFT,
        {"the GNU General Public License, version 3": "GNU 3", "the GPLv3": "GPLv3"},
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        {"the GNU Lesser General Public License, version 3": "Lesser 3"},
    ),
    (
        "AGPL-3.0",
        COPYLEFT,
        {"the GNU Affero General Public License, version 3": "Affero 3"},
    ),
    (
        "CC-BY-SA-4.0",
        COPYLEFT,
        {
            "CC BY-SA 4.0": "SA 4",
            "a Creative Commons Attribution-ShareAlike 4.0 License": "ShareAlike 4",
        },
    ),
    (
        "CC-BY-NC-4.0",
        RESTRICTED,
        {
            "CC BY-NC 4.0": "NC 4",
            "a Creative Commons Attribution-NonCommercial 4.0 License": "NonCommercial 4",
        },
    ),
    (
        "CC-BY-ND-4.0",
        RESTRICTED,
        {
            "CC BY-ND 4.0": "ND 4",
            "a Creative Commons Attribution-NoDerivatives 4.0 License": "NoDerivatives 4",
        },
    ),
    (
        "CC-BY-NC-SA-4.0",
        RESTRICTED,
        {
            "CC BY-NC-SA 4.0": "NC SA 4",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License": "NonCommercial ShareAlike 4",
        },
    ),
)

# Phrases that precede the license name in a license grant.
_GRANT_PHRASES = ("Licensed under", "Released under", "Distributed under")

# The published texts of short licenses, and the standard file header notices of longer ones.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License.
"""
MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {variant} General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, terms, f"{grant_phrase} {alias}", essential)
        for spdx_id, terms, aliases in _LICENSE_NAMES
        for alias, essential in aliases.items()
        for grant_phrase in _GRANT_PHRASES
    ),
    LicenseTemplate("MIT", PERMISSIVE, MIT_TEXT, "sublicense"),
    LicenseTemplate("ISC", PERMISSIVE, ISC_TEXT, "fee"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, BSD_TEXT, "Redistributions"),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, BSD_TEXT + BSD_THIRD_CLAUSE, "endorse"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, APACHE_NOTICE, "Apache 2"),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
        "domain",
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, MOZILLA_NOTICE, "Mozilla 2"),
    LicenseTemplate(
        "GPL-2.0", COPYLEFT, GNU_NOTICE.format(variant="", version=2), "GNU 2"
    ),
    LicenseTemplate(
        "GPL-3.0", COPYLEFT, GNU_NOTICE.format(variant="", version=3), "GNU 3"
    ),
    LicenseTemplate(
        "LGPL-3.0", COPYLEFT, GNU_NOTICE.format(variant="Lesser", version=3), "Lesser 3"
    ),
    LicenseTemplate(
        "AGPL-3.0", COPYLEFT, GNU_NOTICE.format(variant="Affero", version=3), "Affero 3"
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        RESTRICTED,
        "All rights reserved.",
        "All rights reserved",
    ),
)
