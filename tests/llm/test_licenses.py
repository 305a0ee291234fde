"""Tests for license scanning on notices held out from the templates. All works and authors are fictional."""

import random

import pytest

from tests.builders import values
from tests.llm.corpus import (
    LONG_TEXT,
    collect_and_assert_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tierflow.llm.licenses import UNKNOWN, scan_licenses, train_license_classifier

HELD_OUT_NOTICES = {
    "This library is released under the MIT license, see the file COPYING.": "MIT",
    "Copyright 2020 Jo Example. All rights reserved. Licensed under the MIT License.": "MIT",
    "The code is licensed under the Apache Licence (version 2.0).": "Apache",
    "This program is free software: you can redistribute it\nand/or modify it under the terms of the\nGNU General "
    "Public License as published by the Free Software Foundation.": "GPL",
    "Frobnicator is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Photos are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Photos are licensed under CC BY-NC-SA 4.0 unless noted.": "CC-BY-NC-SA",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "© 2021 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "They studied at MIT and lost their license.": UNKNOWN,
    "The Apache License is discussed in the next chapter.": UNKNOWN,
    "This work is licensed under the Example Community License.": UNKNOWN,
    "Rights of way are reserved for all walkers.": UNKNOWN,
}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(12)
    texts = [
        f"{generate_text(rng, 30)} of the work.\n{generate_text(rng, 9)}."
        for _ in range(100)
    ]
    return train_license_classifier(
        documents(spark, [*texts, "Released under the MIT License."])
    )


def test_classifies_held_out_notices_and_rejects_hard_negatives(spark, classifier):
    scanned_rows = scan_licenses(
        documents(spark, HELD_OUT_NOTICES), classifier
    ).collect()
    assert {row.text: row.license for row in scanned_rows} == HELD_OUT_NOTICES


def test_finds_all_notice_offsets_in_long_text(spark, classifier):
    notices = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    text = f"Größe.\r\n{notices[0]}\r\n{LONG_TEXT}\n\n{notices[1]}"
    detected_notices = (
        scan_licenses(documents(spark, ["é", None, text]).coalesce(1), classifier)
        .collect()[2]
        .notices
    )
    assert [
        text[notice.start : notice.start + notice.length] for notice in detected_notices
    ] == notices
    assert all(
        notice.probability > 0.9 and notice.similarity == 1
        for notice in detected_notices
    )


def test_template_similarity_threshold_overrides_classifier(spark, classifier):
    corpus = documents(spark, ["Made available under MIT License terms."])
    assert values(
        scan_licenses(corpus, classifier, min_probability=0, min_similarity=0),
        "license",
    ) == ["MIT"]
    assert values(
        scan_licenses(corpus, classifier, min_probability=0, min_similarity=1),
        "license",
    ) == [UNKNOWN]


def test_handles_edge_case_rows(spark, classifier):
    scanned_rows = collect_and_assert_preserved(
        scan_licenses(edge_case_documents(spark), classifier)
    )
    assert all((row.license, row.notices) == (UNKNOWN, []) for row in scanned_rows)


def test_handles_custom_templates_and_empty_input(spark):
    empty_df = documents(spark, [])
    custom_classifier = train_license_classifier(
        empty_df, {"internal": ["For use within the company only."]}
    )
    assert values(
        scan_licenses(
            documents(spark, ["For use within the company only"]), custom_classifier
        ),
        "license",
    ) == ["internal"]
    assert scan_licenses(empty_df, custom_classifier).collect() == []
