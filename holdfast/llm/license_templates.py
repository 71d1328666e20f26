"""Standard notice templates for common licenses."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """A notice for ``license``, an SPDX identifier. Only the best match in a ``family`` of similar notices is kept."""

    license: str
    family: str
    text: str


# SPDX identifier -> (family, license name as written after "under the").
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU", "GNU Affero General Public License, version 3"),
    "Apache-2.0": ("Apache", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("BSD", "BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD", "BSD 3-Clause License"),
    "BSL-1.0": ("Boost", "Boost Software License, Version 1.0"),
    "EPL-2.0": ("Eclipse", "Eclipse Public License 2.0"),
    "GFDL-1.3": ("GFDL", "GNU Free Documentation License, Version 1.3"),
    "GPL-2.0": ("GNU", "GNU General Public License, version 2"),
    "GPL-3.0": ("GNU", "GNU General Public License, version 3"),
    "ISC": ("ISC", "ISC License"),
    "LGPL-2.1": ("GNU", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("GNU", "GNU Lesser General Public License, version 3"),
    "MIT": ("MIT", "MIT License"),
    "MPL-2.0": ("Mozilla", "Mozilla Public License, version 2.0"),
}
# Creative Commons 4.0 license code -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# Required boilerplate and distinctive sentences from the license texts.
_GRANTS = (
    Template("LicenseRef-All-Rights-Reserved", "Reserved", "All rights reserved"),
    Template("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "BSD-2-Clause",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "BSD-3-Clause",
        "BSD",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    Template(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "MPL-2.0",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
)


def _generate_notice_templates() -> Iterator[Template]:
    for license_id, (family, name) in _LICENSE_NAMES.items():
        yield Template(license_id, family, f"under the {name}")
        yield Template(license_id, family, f"under the terms of the {name}")
        yield Template(license_id, family, f"SPDX-License-Identifier: {license_id}")
        if family == "GNU":
            title, version = name.split(", ")
            header = f"{title} as published by the Free Software Foundation, either {version} of"
            yield Template(license_id, family, header)
    for code, name in _CREATIVE_COMMONS.items():
        yield Template(f"CC-{code}-4.0", "Creative Commons", f"CC {code} 4.0")
        yield Template(
            f"CC-{code}-4.0", "Creative Commons", f"Creative Commons {name} 4.0"
        )


TEMPLATES = (*_generate_notice_templates(), *_GRANTS)
