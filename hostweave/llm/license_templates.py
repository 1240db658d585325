"""Text templates for common licences and their notices, labelled with SPDX identifiers where available."""

from importlib import resources
from importlib.resources.abc import Traversable

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. The Software is provided "as is", without warranty of any kind, express or implied, including
but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the
Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_TERMS = """The software is provided "as is" and the author disclaims all warranties with regard to this software
including all implied warranties of merchantability and fitness. In no event shall the author be liable for any special,
direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits,
whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""
_BSD_CLAUSES = """Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_FAMILIES = {
    "GPL": ("the GNU General Public License", ("2", "3")),
    "LGPL": ("the GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("the GNU Affero General Public License", ("3",)),
}
_GNU_LICENSES = [
    (f"{family}-{float(version)}", name, version)
    for family, (name, versions) in _GNU_FAMILIES.items()
    for version in versions
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# A one-line notice is one of these prefixes followed by a licence name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Under the terms of",
)
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *((family, name) for family, (name, _) in _GNU_FAMILIES.items()),
    *(
        (license_id, f"{name}, version {version}")
        for license_id, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-{version}", f"CC {terms} {version}")
        for terms in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
    *(
        (f"CC-{terms}-4.0", f"a Creative Commons {name} 4.0 International License")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
]

NOTICES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    ("ISC", _ISC_GRANT),
    ("ISC", f"{_ISC_GRANT} {_ISC_TERMS}"),
    ("BSD", _BSD_GRANT),
    ("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    (
        "BSD-3-Clause",
        f"{_BSD_GRANT} {_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    ),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("All-Rights-Reserved", "All rights reserved."),
    *(
        (license_id, _GNU_HEADER.format(name=name, version=version))
        for license_id, name, version in _GNU_LICENSES
    ),
    *(
        (license_id, f"{prefix} {name}")
        for license_id, name in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
)


def read_templates(folder: Traversable) -> list[tuple[str, str]]:
    """Read each ``.txt`` file in ``folder`` as a ``(license_id, text)`` pair, using the file stem as the id."""
    files = (file for file in folder.iterdir() if file.name.endswith(".txt"))
    return sorted(
        (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in files
    )


def load_standard_templates() -> list[tuple[str, str]]:
    """Load the built-in notices, the bundled full licence texts and an SPDX tag for each of those licences."""
    templates = [
        *NOTICES,
        *read_templates(resources.files(__package__) / "license_texts"),
    ]
    return templates + [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in sorted(dict(templates))
    ]
