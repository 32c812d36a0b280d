"""Templates for license detection: full texts, standard headers and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

_LICENSE_TEXTS_DIR = Path(__file__).parent / "license_texts"


class Template(NamedTuple):
    license: str
    text: str


# SPDX identifier -> phrases commonly found in that license's notices.
_NOTICES = {
    "Apache-2.0": (
        "under the Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "ISC": ("under the ISC License",),
    "MIT": ("under the MIT License", "terms of the MIT License"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

# Standard notices or opening sentences that identify these licenses, whose full texts also mention other licenses.
_IDENTIFYING_STATEMENTS = {
    "LGPL-3.0": "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
    "version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "MPL-1.1": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); '
    "you may not use this file except in compliance with the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
    "If a copy of the MPL was not distributed with this file, You can obtain one at",
    **{
        f"GFDL-{version}": "Permission is granted to copy, distribute and/or modify this document under the terms of "
        f"the GNU Free Documentation License, Version {version} or any later version"
        for version in ("1.2", "1.3")
    },
}

# Variant -> (base license, text replacements). Each variant needs its own template to avoid being
# misidentified as its nearly identical base license.
_LICENSE_VARIANTS = {
    "0BSD": (
        "ISC",
        {
            ", provided that the above copyright notice and this permission notice appear in all copies": ""
        },
    ),
    "AGPL-3.0": ("GPL-3.0", {"GNU General": "GNU Affero General"}),
    "BSD-4-Clause": (
        "BSD-3-Clause",
        {
            "3. Neither": "3. All advertising materials mentioning features or use of this software must display the "
            "following acknowledgement: This product includes software developed by the organization. 4. Neither"
        },
    ),
    "GPL-1.0": ("GPL-2.0", {"version 2": "version 1"}),
    "JSON": (
        "MIT",
        {
            "of the Software.": "of the Software. The Software shall be used for Good, not Evil."
        },
    ),
    "LGPL-2.0": ("GPL-2.0", {"GNU General": "GNU Library General"}),
    "LGPL-2.1": (
        "GPL-2.0",
        {"GNU General": "GNU Lesser General", "version 2": "version 2.1"},
    ),
    "LGPL-3.0": ("GPL-3.0", {"GNU General": "GNU Lesser General"}),
    "MIT-0": (
        "MIT",
        {
            ", subject to the following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software": ""
        },
    ),
}

# Names, conditions and versions used to generate the GNU and Creative Commons notices.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
}
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_notice_templates() -> Iterator[Template]:
    for name, phrases in _NOTICES.items():
        yield from (Template(name, phrase) for phrase in phrases)
    for code, (name, versions) in _GNU_LICENSES.items():
        yield Template(code, name)
        for version in versions:
            for number in dict.fromkeys((version, version.removesuffix(".0"))):
                phrases = (
                    f"{name}, version {number}",
                    f"{name} v{number}",
                    f"GNU {code} v{number}",
                )
                yield from (Template(f"{code}-{version}", phrase) for phrase in phrases)
    for code in _CC_LICENSES:
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        for version in _CC_VERSIONS:
            for name in (
                f"CC {code}",
                f"Creative Commons {full_name}",
                f"creativecommons.org/licenses/{code}",
            ):
                yield Template(f"CC-{code}-{version}", f"{name} {version}")


def _build_variant_templates(texts: dict[str, str]) -> Iterator[Template]:
    for name, (base_license, replacements) in _LICENSE_VARIANTS.items():
        text = " ".join(texts[base_license].split())
        for old, new in replacements.items():
            text = text.replace(old, new)
        yield Template(name, text)


def read_templates(directory: str | Path) -> list[Template]:
    """Read a template from each ``<license>.txt`` in a local directory, such as a copy of the SPDX license list."""
    return [
        Template(path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(directory).glob("*.txt"))
    ]


def _build_long_license_templates() -> Iterator[Template]:
    """Yield the full text of each license too long for a header, plus the terms alone if it has a preamble."""
    for name, text in read_templates(_LICENSE_TEXTS_DIR / "whole"):
        yield Template(name, text)
        preamble, _, terms = text.partition("TERMS AND CONDITIONS")
        if terms and "Preamble" in preamble:
            yield Template(name, terms)


def _spdx_tag_patterns(name: str) -> list[str]:
    """Return phrases that match a license identifier in an SPDX expression.

    A single-word identifier only matches after AND or OR if a version number precedes the operator.
    """
    prefixes = [""] if "-" in name else ["1.0", "2.0", "3.0"]
    return [
        f"License-Identifier: {name}",
        *(f"{prefix} {op} {name}" for prefix in prefixes for op in ("AND", "OR")),
    ]


def load_standard_templates() -> list[Template]:
    """Load templates for common software and content licenses, their SPDX tags and "All rights reserved" notices."""
    texts = read_templates(_LICENSE_TEXTS_DIR)
    texts += _build_variant_templates(dict(texts))
    # Add "library" variants so that "program" vs. "library" in a header doesn't count against the license it names.
    texts += [
        Template(name, text.replace("program", "library"))
        for name, text in texts
        if "This program" in text
    ]
    templates = [
        *texts,
        *_build_long_license_templates(),
        *map(Template._make, _IDENTIFYING_STATEMENTS.items()),
        *_build_notice_templates(),
    ]
    identifiers = dict.fromkeys(
        template.license
        for template in templates
        if template.license not in _GNU_LICENSES
    )
    tags = [
        Template(name, tag) for name in identifiers for tag in _spdx_tag_patterns(name)
    ]
    return [*templates, *tags, Template("All-Rights-Reserved", "All rights reserved")]
