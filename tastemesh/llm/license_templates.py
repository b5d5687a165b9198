"""Templates for common license texts and the short notices that reference them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Template:
    """Reference text used to detect a ``license``.

    A match must contain at least ``min_coverage`` of the template's words in order, including all
    the ``telling`` words, which distinguish it from similar licenses. A template that requires full
    coverage is a *notice*.
    """

    license: str
    text: str
    min_coverage: float = 0.6
    telling: tuple[str, ...] = ()

    def tolerates(self, extra_words: set[str]) -> bool:
        """Return whether ``extra_words`` can be inserted without changing the license's meaning."""
        is_notice = self.min_coverage == 1
        return (
            extra_words <= _FILLER_WORDS
            if is_notice
            else extra_words.isdisjoint(_RESTRICTION_WORDS)
        )


# The only extra words allowed within a notice. Any other could be a qualifier such as "Lesser".
_FILLER_WORDS = frozenset("a an the either license licence public version v".split())
# Words that turn a grant into a different license when inserted.
_RESTRICTION_WORDS = frozenset(
    "no not non noncommercial nonprofit only solely except".split()
)


_MIT_0 = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so
"""

_MIT = f"""{_MIT_0.rstrip()}, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""

_JSON = f"{_MIT}The Software shall be used for Good, not Evil."

_BSD_0 = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted
"""

_ISC = f"""{_BSD_0.rstrip()}, provided that the above copyright notice and this permission notice
appear in all copies.
"""

_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_BSD_3 = f"{_BSD_2}3. {_NO_ENDORSEMENT}"

_BSD_4 = f"""{_BSD_2}
3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
4. {_NO_ENDORSEMENT}
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# License grant clauses. Warranty disclaimers are omitted because many licenses share them.
_GRANTS = (
    Template("MIT", _MIT),
    Template("MIT-0", f"{_MIT_0} THE SOFTWARE IS PROVIDED", 0.9, telling=("provided",)),
    Template("JSON", _JSON, telling=("evil",)),
    Template("ISC", _ISC, telling=("notice",)),
    Template("0BSD", f"{_BSD_0} THE SOFTWARE IS PROVIDED AS IS", 0.9, telling=("as",)),
    Template("BSD-2-Clause", _BSD_2),
    Template("BSD-3-Clause", _BSD_3, telling=("endorse",)),
    Template("BSD-4-Clause", _BSD_4, telling=("advertising",)),
    Template("Apache-2.0", _APACHE, telling=("apache", "2")),
    Template("MPL-2.0", _MPL, telling=("mozilla", "2")),
    Template("Unlicense", _UNLICENSE),
)

# Maps each GNU license title to its identifier prefix and versions.
_GNU = {
    "GNU General Public License": ("GPL", "1.0 2.0 3.0"),
    "GNU Library General Public License": ("LGPL", "2.0"),
    "GNU Lesser General Public License": ("LGPL", "2.1 3.0"),
    "GNU Affero General Public License": ("AGPL", "3.0"),
    "GNU Free Documentation License": ("GFDL", "1.1 1.2 1.3"),
}

# Spelling variants of each Creative Commons term, as used in license titles across versions.
_CC_TERMS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"),
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _generate_notices() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for short notices in which every word must match."""
    for license_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"):
        yield license_id, f"under the {license_id} License"
        yield license_id, f"terms of the {license_id} License"
    yield "Apache-2.0", "Apache License, Version 2.0"
    yield "MPL-2.0", "Mozilla Public License, Version 2.0"
    yield "CC0-1.0", "Creative Commons CC0 1.0"
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved"
    spdx_ids = [*(grant.license for grant in _GRANTS), "CC0-1.0"]
    for title, (family, versions) in _GNU.items():
        for version in versions.split():
            license_id = f"{family}-{version}"
            short_version = version.removesuffix(".0")
            spdx_ids.append(license_id)
            yield license_id, f"{title}, version {short_version}"
            yield license_id, f"{title} as published by the Free Software Foundation, version {short_version}"
            yield license_id, f"{title} v{short_version}"
    for kind, version in product(_CC_KINDS, _CC_VERSIONS):
        spdx_ids.append(license_id := f"CC-{kind}-{version}")
        yield license_id, f"licensed under CC {kind} {version}"
        for terms in product(*map(_CC_TERMS.get, kind.split("-"))):
            yield license_id, f"Creative Commons {'-'.join(terms)} {version}"
    for license_id in spdx_ids:
        yield license_id, f"SPDX-License-Identifier: {license_id}"


TEMPLATES = (
    *_GRANTS,
    *(
        Template(license_id, text, min_coverage=1.0)
        for license_id, text in _generate_notices()
    ),
)
