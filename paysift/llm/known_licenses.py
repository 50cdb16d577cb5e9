"""Built-in licence texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib import resources
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class _License(NamedTuple):
    identifier: str
    category: str
    names: list[str]


def _build_versioned_names(version: str, *names: str) -> list[str]:
    version_numbers = sorted({version, version.removesuffix(".0")})
    return [
        f"{name} {prefix}{number}"
        for name, prefix, number in product(
            names, ("", "v", "version "), version_numbers
        )
    ]


def _build_gnu_license(short_name: str, long_name: str, version: str) -> _License:
    names = _build_versioned_names(
        version, short_name, f"GNU {short_name}", f"GNU {long_name} Public License"
    )
    return _License(
        f"{short_name}-{version}",
        "copyleft",
        [*names, f"{short_name}v{version.removesuffix('.0')}"],
    )


def _build_cc_license(
    short_name: str, long_name: str, category: str, version: str
) -> _License:
    names = [f"CC {short_name} {version}", f"Creative Commons {long_name} {version}"]
    edition = "International" if version == "4.0" else "Unported"
    return _License(
        f"CC-{short_name}-{version}", category, [*names, f"{names[1]} {edition}"]
    )


_LICENSES = [
    _License("MIT", "permissive", ["MIT"]),
    _License("ISC", "permissive", ["ISC"]),
    _License(
        "BSD-2-Clause", "permissive", ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"]
    ),
    _License("BSD-3-Clause", "permissive", ["BSD 3-Clause", "3-Clause BSD", "New BSD"]),
    _License(
        "Apache-2.0",
        "permissive",
        _build_versioned_names("2.0", "Apache", "Apache License"),
    ),
    _License(
        "MPL-2.0",
        "copyleft",
        _build_versioned_names("2.0", "MPL", "Mozilla Public License"),
    ),
    _License("Unlicense", "public-domain", ["Unlicense"]),
    _License("CC0-1.0", "public-domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]),
    _build_gnu_license("GPL", "General", "2.0"),
    _build_gnu_license("GPL", "General", "3.0"),
    _build_gnu_license("LGPL", "Lesser General", "2.1"),
    _build_gnu_license("LGPL", "Lesser General", "3.0"),
    _build_gnu_license("AGPL", "Affero General", "3.0"),
    *(
        _build_cc_license(*variant, version)
        for version in ("3.0", "4.0")
        for variant in (
            ("BY", "Attribution", "permissive"),
            ("BY-SA", "Attribution-ShareAlike", "copyleft"),
            ("BY-ND", "Attribution-NoDerivatives", "restricted"),
            ("BY-NC", "Attribution-NonCommercial", "restricted"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
        )
    ),
]

# Notices follow the template: subject, verb, article, licence name, suffix.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
_NOTICE_ARTICLES = ("", "the", "a")
_NOTICE_SUFFIXES = ("", "License")

# Official texts of the licences that are short enough to include in full. Others are in license_texts/.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

FULL_TEXTS = {
    "MIT": MIT_TEXT,
    "ISC": ISC_TEXT,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
}

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License");',
    "you may not use this file except in compliance with the License.",
    "You may obtain a copy of the License at",
    "http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
    on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
    the specific language governing permissions and limitations under the License.""",
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
)
_HEADERS = {
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
_GNU_VARIANTS = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_SOURCES = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licences as rows of `license_id`, `category` and `text`.

    Append rows, such as the SPDX licence list, to recognise more licences.
    """
    return spark.createDataFrame(
        pa.table(
            list(zip(*iter_license_texts())), names=["license_id", "category", "text"]
        )
    )


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (identifier, category, text) for each known licence text, notice and header."""
    yield "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
    for identifier, category, names in _LICENSES:
        yield identifier, category, f"SPDX-License-Identifier: {identifier}"
        for notice_parts in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, names, _NOTICE_SUFFIXES
        ):
            yield identifier, category, " ".join(filter(None, notice_parts))
        if text := FULL_TEXTS.get(identifier):
            name = f"{names[0]} License"
            for title in ("", name, f"The {name}", f"The {name} ({identifier})"):
                yield identifier, category, f"{title}\n\n{text}"
        for text in _iter_license_file_texts(identifier):
            yield identifier, category, text
        for header_parts in _iter_license_headers(identifier):
            for end in range(1, len(header_parts) + 1):
                yield identifier, category, " ".join(header_parts[:end])


def _iter_license_file_texts(identifier: str) -> Iterator[str]:
    """Yield a bundled licence text with and without its "how to apply" appendix, which copies often omit."""
    license_file = (
        resources.files("paysift.llm") / "license_texts" / f"{identifier}.txt"
    )
    if license_file.is_file():
        yield (text := license_file.read_text(encoding="utf-8"))
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield from (terms, terms + end_marker)


def _iter_license_headers(identifier: str) -> Iterator[tuple[str, ...]]:
    """Yield each standard header as a tuple of parts.

    The first part names the licence, and a copied header may be truncated after any part.
    """
    if identifier in _HEADERS:
        yield _HEADERS[identifier]
    family, _, version = identifier.removesuffix(".0").partition("-")
    if family in _GNU_VARIANTS:
        name = f"GNU {_GNU_VARIANTS[family]} Public License"
        exact_version = f"version {version} of the License"
        version_clauses = (
            f"either {exact_version}, or (at your option) any later version",
            exact_version,
            f"version {version}",
        )
        for work_type, version_clause, source in product(
            ("program", "library"), version_clauses, _GNU_SOURCES
        ):
            yield (
                f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the {name} "
                f"as published by the Free Software Foundation, {version_clause}.",
                f"This {work_type} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
                f"See the {name} for more details.",
                f"You should have received a copy of the {name} along with this {work_type}. If not, {source}",
            )
