"""Built-in reference texts for licence scanning. These are data to match against, not this library's licence.

Each file is named after an SPDX id and contains the licence text, or the standard header for a long licence.
The ``entire`` directory contains licences as published, including titles and appendices. The text of a GNU
licence alone does not permit later versions, so it uses the id ending in "only".
"""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# Aliases used for each licence in notices and titles.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPL v3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPL v3"],
    "GPL-3.0-or-later": [
        "GNU General Public License, version 3 or later",
        "GPL v3 or later",
    ],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPL v3",
    ],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# Phrases that precede the licence name in a one-line notice.
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
NOTICE_VERBS = ["licensed under", "released under", "distributed under"]
NOTICE_ARTICLES = ["", "a", "the"]

ALL_RIGHTS_RESERVED = "All rights reserved."
# Only instructions for applying the licence follow this line, so copies often end just before or after it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def iter_license_variants() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for each full text, with and without a title, and for each one-line notice."""
    aliases_by_id = LICENSE_NAMES | {
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            f"Creative Commons {terms} 4.0 International License",
        ]
        for code, terms in CREATIVE_COMMONS_TERMS.items()
    }
    for file in files(__name__).iterdir():
        if file.name.endswith(".txt"):
            license_id, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
            titles = [
                "",
                *(
                    article + alias
                    for alias in aliases_by_id[license_id]
                    for article in ("", "The ")
                ),
            ]
            for parts in product(titles, ["", ALL_RIGHTS_RESERVED], [text]):
                yield license_id, "\n".join(parts)
    for file in (files(__name__) / "entire").iterdir():
        license_id, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end_marker, _ = text.partition(END_OF_TERMS)
        yield from (
            (license_id, variant)
            for variant in dict.fromkeys([text, terms + end_marker, terms])
        )
    for license_id, aliases in aliases_by_id.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        yield from (
            (license_id, " ".join(parts))
            for parts in product(
                NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES, aliases
            )
        )
    yield "LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED
