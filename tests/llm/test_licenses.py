"""Test that licence digests ignore formatting differences but distinguish changed terms."""

import hashlib
import textwrap
from importlib import resources

from paysift.llm import queries
from paysift.llm.corpus import read_documents
from paysift.llm.known_licenses import FULL_TEXTS, MIT_TEXT, known_licenses
from paysift.llm.licenses import scan_licenses
from tests.llm.texts import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows_equal, table

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
KNOWN_LICENSES_SCHEMA = "license_id string, category string, text string"


def test_matches_license_variants_but_not_changed_terms(spark):
    # The copyright holders below are fictional.
    bsd = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("HOLDER", "OWNER")
        .replace("above copyright", "above\ncopyright")
    )
    bulleted = bsd.replace("1. ", " * ").replace("2. ", " * ").replace("3. ", " * ")
    commented = textwrap.indent(
        textwrap.fill(MIT_TEXT.upper().replace(" AND ", " & ").replace('"', "”"), 40),
        "// ",
    )
    cases = [
        (
            f"The MIT Licence\n\nCopyright © 2020 Jo Example\n\n{MIT_TEXT}",
            ["MIT"],
            "permissive",
            "text",
        ),
        (f"// (C) 1999 Example Ltd\r\n{commented}", ["MIT"], "permissive", "text"),
        (
            f"Copyright (c) 2001 Example. All rights reserved.\n\n{bulleted}",
            ["BSD-3-Clause"],
            "permissive",
            "text",
        ),
        (FULL_TEXTS["BSD-2-Clause"], ["BSD-2-Clause"], "permissive", "text"),
        (
            f"{make_prose(1, 30_000)}\nreleased under the MIT licence",
            ["MIT"],
            "permissive",
            "part",
        ),
        (
            "Start\n\nLicensed under the Apache\nLicense, Version 2.0\n \nEnd",
            ["Apache-2.0"],
            "permissive",
            "part",
        ),
        (
            "SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
            "part",
        ),
        (
            f"{make_prose(3, 40)}\n© 2024 Example Inc. All Rights Reserved.",
            [ALL_RIGHTS_RESERVED],
            "proprietary",
            "part",
        ),
        (MIT_TEXT.replace("free of charge", "for a fee"), [], None, None),
        ("Not released under the MIT License.", [], None, None),
        ("Licensed under the Apache License, Version 1.0.", [], None, None),
    ]
    rows = [
        make_document(i, case[0]) for i, case in enumerate(cases)
    ] + make_edge_case_documents()
    actual = scan_licenses(
        create_documents_df(spark, rows, ("digest", "category", "canonical")),
        known_licenses(spark),
    )
    expected = {row[0]: ([], None, None) for row in rows} | {
        i: case[1:] for i, case in enumerate(cases)
    }
    assert_rows_equal(
        actual.drop("text_digest"),
        [(doc_id, *outcome) for doc_id, outcome in expected.items()],
    )


def test_long_licenses_match_on_full_text(spark):
    categories = {
        "copyleft": [
            "GPL-2.0",
            "GPL-3.0",
            "LGPL-2.1",
            "LGPL-3.0",
            "MPL-2.0",
            "CC-BY-SA-3.0",
            "CC-BY-SA-4.0",
        ],
        "permissive": ["Apache-2.0", "CC-BY-3.0"],
        "public-domain": ["CC0-1.0", "Unlicense"],
    }
    cases = []
    for category, license_ids in categories.items():
        for license_id in license_ids:
            text = (
                resources.files("paysift.llm") / "license_texts" / f"{license_id}.txt"
            ).read_text(encoding="utf-8")
            terms = textwrap.indent(text.partition("END OF TERMS")[0].upper(), "# ")
            cases += [
                (text, [license_id], category, "text"),
                (terms, [license_id], category, "text"),
            ]
    # These altered terms are synthetic test data.
    cases.append((cases[1][0].replace("VERBATIM", "ALTERED"), [], None, None))
    documents = create_documents_df(
        spark, [make_document(i, case[0]) for i, case in enumerate(cases)]
    )
    actual = scan_licenses(documents, known_licenses(spark)).drop("text_digest")
    assert_rows_equal(actual, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_detects_licenses_from_standard_headers(spark):
    gnu_header = (
        "# This program is free software; you can redistribute it and/or modify it under the terms of the\n"
        "# GNU {} Public License as published by the Free Software Foundation; either version {} of\n"
        "# the License, or (at your option) any later version."
    )
    mozilla_header = (
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
        " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"
    )
    cases = [
        (
            'Licensed under the Apache License, Version 2.0 (the "License");',
            ["Apache-2.0"],
        ),
        (mozilla_header, ["MPL-2.0"]),
        (gnu_header.format("General", 2), ["GPL-2.0"]),
        (gnu_header.format("Lesser General", 2.1), ["LGPL-2.1"]),
        (gnu_header.format("Affero General", 3), ["AGPL-3.0"]),
        (gnu_header.format("General", 1), []),
    ]
    rows = [
        make_document(i, f"{header}\n\n{make_prose(i, 40)}")
        for i, (header, _) in enumerate(cases)
    ]
    actual = scan_licenses(
        create_documents_df(spark, rows), known_licenses(spark)
    ).select("doc_id", "licenses")
    assert_rows_equal(
        actual, [(i, license_ids) for i, (_, license_ids) in enumerate(cases)]
    )


def test_handles_ambiguous_duplicate_and_null_reference_texts(spark):
    license_rows = [
        ("A", "permissive", "Use it."),
        *[("B", "copyleft", "USE IT")] * 2,
        ("C", None, None),
    ]
    documents = create_documents_df(
        spark, [make_document(1, "use - it!"), make_document(2, None)]
    )
    text_digest, empty_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"useit", b"")
    )
    expected = [
        (1, ["A", "B"], "copyleft", "text", text_digest),
        (2, [], None, None, empty_digest),
    ]
    assert_rows_equal(
        scan_licenses(documents, table(spark, license_rows, KNOWN_LICENSES_SCHEMA)),
        expected,
    )
    assert_rows_equal(
        scan_licenses(documents, table(spark, [], KNOWN_LICENSES_SCHEMA)).select(
            "licenses"
        ),
        [([],)] * 2,
    )
    assert_rows_equal(
        scan_licenses(
            create_documents_df(spark, []),
            table(spark, license_rows, KNOWN_LICENSES_SCHEMA),
        ),
        [],
    )


def test_query_finds_all_declared_licenses(spark, larger_sample_dir):
    license_by_keyword = {
        "MIT Li": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
        "rights": ALL_RIGHTS_RESERVED,
    }
    expected = [
        (
            row.doc_id,
            " AND ".join(
                sorted(
                    license_id
                    for keyword, license_id in license_by_keyword.items()
                    if keyword in row.text
                )
            ),
        )
        for row in read_documents(spark, larger_sample_dir).collect()
    ]
    assert_rows_equal(
        queries.license_findings(spark, larger_sample_dir).select("doc_id", "licenses"),
        expected,
    )
