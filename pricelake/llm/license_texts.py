"""Texts of common licences and the short statements that name one.

Longer texts are files in the folder ``license_files``; their names start with the SPDX identifier.
"""

import re
from pathlib import Path

FILES = Path(__file__).with_name("license_files")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_CLOSING = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

SHORT_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_OPENING + BSD_CLOSING,
    "BSD-3-Clause": BSD_OPENING + BSD_THIRD + BSD_CLOSING,
}

CREATIVE_COMMONS = (("Creative Commons Corporation (", "Creative Commons Attribution", "By exercising"),
                    ("Creative Commons is not a party to its public",))
GNU = ("Everyone is permitted", "Preamble"), ("END OF TERMS AND CONDITIONS", "How to Apply These Terms")

#: Where copies of the longer texts also start, without a heading or preamble, and where they also end, without appendices.
BOUNDS = {
    "Apache-2.0": (("TERMS AND CONDITIONS FOR USE", "1. Definitions"), ("END OF TERMS AND CONDITIONS", "APPENDIX:")),
    "MPL-2.0": (("1. Definitions",), ("Exhibit A - Source",)),
    "GPL-2.0": GNU,
    "GPL-3.0": GNU,
    "LGPL-3.0": (("Everyone is permitted", "This version of"), ()),
    "CC-BY-4.0": CREATIVE_COMMONS,
    "CC-BY-SA-4.0": CREATIVE_COMMONS,
    "CC0-1.0": (("CC0 1.0 Universal", "CREATIVE COMMONS CORPORATION", "Statement of Purpose"), ()),
}

#: What statements call each licence, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0"),
}

OPENINGS = (
    "", "Licensed under", "Licensed under the", "Released under", "Released under the", "Distributed under",
    "Distributed under the", "This work is licensed under", "This work is licensed under the", "This work is licensed under a",
    "This software is licensed under the", "This file is licensed under the", "This project is licensed under the",
)


#: Wordings and marks that differ between the copies in use.
WORDINGS = (
    ("Copyright [yyyy]", "Copyright 2000"),  # an appendix that was filled in
    ("licenses/why-not-lgpl", "philosophy/why-not-lgpl"), ("GNU Lesser General", "GNU Library General"),
    ("THE AUTHOR", "THE COPYRIGHT HOLDER"),
)
POINTS = {"Apache-2.0": r"(?m)^ *\([a-d]\) ", "BSD-2-Clause": r"(?m)^\d\. ", "BSD-3-Clause": r"(?m)^\d\. "}


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of every licence, with and without its heading, in all wordings."""
    found = set()
    for spdx, text in SHORT_TEXTS.items():
        names = (*NAMES[spdx], spdx)
        headings = ("", *names, *(f"The {name}" for name in names), *(f"{the}{NAMES[spdx][0]} ({spdx})" for the in ("", "The ")))
        found |= {(spdx, f"{heading}\n\n{text}") for heading in headings}
    for spdx, (starts, ends) in BOUNDS.items():
        for file in FILES.glob(f"{spdx}[._]*"):
            text = file.read_text(encoding="utf-8")
            found |= {(spdx, text[start:end]) for start in (0, *map(text.index, starts)) for end in (len(text), *map(text.index, ends))}
    for usual, other in WORDINGS:
        found |= {(spdx, text.replace(usual, other)) for spdx, text in found}
    return sorted(found | {(spdx, re.sub(POINTS[spdx], "", text)) for spdx, text in found if spdx in POINTS})


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of every known licence and statement."""
    statements = [(spdx, f"{opening} {name}") for spdx, names in NAMES.items() for name in (*names, spdx) for opening in OPENINGS]
    identifiers = [(spdx, f"SPDX-License-Identifier: {spdx}{more}") for spdx in NAMES for more in ("", "-only", "-or-later")]
    return [*full_texts(), *statements, *identifiers]
