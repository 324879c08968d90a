import pytest

from oddbeat.llm import queries
from oddbeat.llm.licenses import scan_licenses
from oddbeat.sources.small import create_dataframe
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, apply_and_check_operator
from tests.support.compare import get_executed_plan, collect_rows

# Clauses from public license texts, shortened for the tests.
BSD = [
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n *\n",
    " * 1. Redistributions of source code must retain the above copyright notice.\n",
    " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n",
    " * 3. Neither the name of the holder nor the names of its contributors may be used\n"
    " *    to endorse or promote products derived from this software.\n",
    ' * THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
MIT = (
    "Copyright (c) 2020 Someone. All rights reserved.\n\nPermission is hereby granted, free of\n"
    "charge, to any person obtaining a copy of this software, subject to the following "
    "conditions:\n\nThe above copyright notice and this permission notice shall be included."
)
GNU = (
    "# You can redistribute it under the terms of the GNU {}General Public\n"
    "# License as published by the Free Software Foundation; either version {} of the\n"
    "# License, or (at your option) any later version."
)
CASES = {
    "".join(BSD): ("BSD-3-Clause", "permissive"),
    "".join(BSD[:3] + BSD[4:]): ("BSD-2-Clause", "permissive"),
    "".join([BSD[0], BSD[2], BSD[1], BSD[4]]): ("", "unknown"),
    MIT: ("MIT", "permissive"),
    GNU.format("", "2"): ("GPL-2.0-or-later", "copyleft"),
    GNU.format("Lesser ", "2.1"): ("LGPL-2.1-or-later", "copyleft"),
    "Distributed under AGPLv3": ("AGPL-3.0-only", "copyleft"),
    "// SPDX-License-Identifier: GPL-2.0+\nint main": ("GPL-2.0-or-later", "copyleft"),
    "SPDX-License-Identifier: MIT OR Apache-2.0": ("Apache-2.0,MIT", "permissive"),
    "It is subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "Available under Creative Commons Attribution-ShareAlike 3.0.": (
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.": (
        "CC-BY-NC-4.0,MIT",
        "non-commercial",
    ),
    "© 2024 Someone. ALL RIGHTS RESERVED": (
        "LicenseRef-All-Rights-Reserved",
        "reserved",
    ),
    "This file is not licensed under the MIT License.": ("", "unknown"),
    "Licensed under the terms that we agreed on.": ("", "unknown"),
    "She studied at MIT and released an album. Er kam mit der Bahn.": ("", "none"),
}
SAMPLE_LINES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_rows(
        scan_licenses(create_dataframe(spark, enumerate(CASES), DOCS_SCHEMA)).orderBy(
            "doc_id"
        )
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_classifies_license_notices(scanned, number):
    row = scanned[number]
    assert (",".join(row["licenses"]), row["license_class"]) == CASES[row["text"]]


def test_license_sentences_preserve_text_order(scanned):
    expected = ["copyright", "rights-reserved", "mit-grant", "mit-notice"]
    assert scanned[list(CASES).index(MIT)]["license_sentences"] == expected


def test_handles_edge_case_rows(awkward):
    for row in apply_and_check_operator(awkward, scan_licenses):
        assert (row["licenses"], row["license_class"], row["license_sentences"]) == (
            [],
            "none",
            [],
        )


def test_scans_sample_corpus_without_python_udfs(
    spark, medium_dir, sample_docs, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "rdd", None)
    result_df = queries.document_licenses(spark, medium_dir)
    assert "Python" not in get_executed_plan(result_df)
    expected = {
        doc["doc_id"]: ",".join(
            name for line, name in SAMPLE_LINES.items() if line in doc["text"]
        )
        for doc in sample_docs
    }
    assert {
        row["doc_id"]: row["licenses"] for row in collect_rows(result_df)
    } == expected
