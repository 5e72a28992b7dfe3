"""Tests for license detection and inheritance on a synthetic source tree."""

from itertools import product
from textwrap import fill, indent

from pyspark.sql.functions import concat_ws

from streamlens.llm import corpus
from streamlens.llm.license_templates import ALL_RIGHTS_RESERVED
from streamlens.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.corpora import index_by_id, with_conflicting_columns

FILES_SCHEMA = "doc_id long, path string, text string"
MIT_LICENSE_TEXT = """Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so."""
APACHE_TITLE = "Apache License\nVersion 2.0, January 2004"
GPL_HEADER = """/* Copyright 1999 Some Body. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */
int main() {}"""
BSD_GRANT = [
    "Copyright (c) 2011, Some Body. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "* Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
]
BSD_THIRD_CLAUSE = (
    "* Neither the name of Some Body nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DAMAGES."
)

# Each case is (path, text, expected license, expected origin, expected license_path).
FILE_TREE_CASES = [
    ("a/LICENSE", MIT_LICENSE_TEXT, "MIT", "notice", "a/LICENSE"),
    ("a/x.py", "pass", "MIT", "inherited", "a/LICENSE"),
    ("/a//deep/./er/y.py", None, "MIT", "inherited", "a/LICENSE"),
    ("a/own.c", GPL_HEADER, "GPL-2.0", "notice", "a/own.c"),
    (
        "a/license.py",
        "# SPDX-License-Identifier: MPL-2.0",
        "MPL-2.0",
        "notice",
        "a/license.py",
    ),
    (
        "a/vendor/COPYING.txt",
        APACHE_TITLE,
        "Apache-2.0",
        "notice",
        "a/vendor/COPYING.txt",
    ),
    ("a/vendor/lib/z.py", "", "Apache-2.0", "inherited", "a/vendor/COPYING.txt"),
    (
        "a/vendor2/z.py",
        "He lost his driving license again.",
        "MIT",
        "inherited",
        "a/LICENSE",
    ),
    (
        "a/secret/LICENSE.md",
        "Ask our lawyers.",
        UNRECOGNIZED,
        "inherited",
        "a/secret/LICENSE.md",
    ),
    ("a/secret/k.py", "pass", UNRECOGNIZED, "inherited", "a/secret/LICENSE.md"),
    ("ab/x.py", "pass", None, None, None),
    ("b/LICENSE-1", "ISC License", "ISC", "notice", "b/LICENSE-1"),
    ("b/LICENSE-2", "ISC License", "ISC", "notice", "b/LICENSE-2"),
    ("b/tie.txt", "words", "ISC", "inherited", "b/LICENSE-2"),
    (
        "c/long.txt",
        "words\n" * 200_000 + "Licensed under CC BY-SA 4.0.",
        "CC-BY-SA-4.0",
        "notice",
        "c/long.txt",
    ),
    (None, "All rights reserved.", ALL_RIGHTS_RESERVED, "notice", None),
    (None, None, None, None, None),
]


def test_file_notice_overrides_nearest_license_file(spark):
    rows = [
        (doc_id, path, text) for doc_id, (path, text, *_) in enumerate(FILE_TREE_CASES)
    ]
    files = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, rows[0], (None, "LICENSE", MIT_LICENSE_TEXT)], FILES_SCHEMA
        )
    )
    actual = [
        (row.license, row.origin, row.license_path)
        for row in scan_licenses(files).orderBy("doc_id").collect()
    ]
    assert actual == [case[2:] for case in [FILE_TREE_CASES[0], *FILE_TREE_CASES]]


def test_line_wrapped_license_headers_are_matched_in_full(spark):
    # The copyright holder and the code after each header are synthetic.
    headers = {
        "BSD-2-Clause": [*BSD_GRANT, BSD_DISCLAIMER],
        "BSD-3-Clause": [*BSD_GRANT, BSD_THIRD_CLAUSE, BSD_DISCLAIMER],
    }
    comment_styles = [
        lambda header: indent(header, "# ", lambda _: True),
        lambda header: indent(header, "// ", lambda _: True).replace(
            "\n", "\r\n//\r\n"
        ),
        lambda header: "/*\n" + header.replace("\n", "\n\n") + " */",
        lambda header: f'"""{header}"""',
        lambda header: indent(header, "dnl ") + "\n",
        lambda header: "# filler\n" * 20_000 + f"\n{header}\n",
    ]
    code = "".join(f"\nvalue{n} = compute({n})" for n in range(3000)) + "\nversion = 1"
    cases = list(product(headers, comment_styles, [40, 72]))
    rows = [
        (
            doc_id,
            f"src/{doc_id}",
            style(
                "\n\n".join(fill(paragraph, width) for paragraph in headers[license_id])
            )
            + code,
        )
        for doc_id, (license_id, style, width) in enumerate(cases)
    ]
    actual = (
        scan_licenses(spark.createDataFrame(rows, FILES_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.origin) for row in actual] == [
        (license_id, "notice") for license_id, *_ in cases
    ]


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).collect() == []


def test_detects_license_notices_in_sample_documents(spark, sample_dir):
    license_by_notice = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    documents = corpus.read(spark, sample_dir, "documents")
    actual = index_by_id(
        scan_licenses(documents.withColumn("path", concat_ws("/", "source", "doc_id")))
    )
    for doc_id, document in index_by_id(documents).items():
        assert actual[doc_id].license == next(
            (
                license_id
                for notice, license_id in license_by_notice.items()
                if notice in document.text
            ),
            None,
        )
