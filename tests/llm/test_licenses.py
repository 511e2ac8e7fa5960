"""The license notices in this module are synthetic test data and do not license anything."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from castlake.llm import licenses, queries
from castlake.llm.corpus import read_table
from castlake.llm.license_rules import RULES
from tests.llm.samples import (
    tokenize_alphanumeric,
    documents,
    make_edge_case_documents,
    generate_text,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

LICENSE_STATEMENTS = {
    "// SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache Licence, Version 2.0.": ["apache-2.0"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 3": [
        "gpl-3.0-or-later"
    ],
    "Dual: GPLv2 or the MIT license.": ["gpl-2.0", "mit"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Neither the name of Example Corp. nor the names of its contributors may be used to endorse or promote": [
        "bsd-3-clause"
    ],
    "This is not licensed under the GNU General Public License.": [],
    "© 2021 Beispiel. Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Ich gehe mit dir; submit licenses; an Apache helicopter.": [],
}


def reference_license_report(doc_id, text):
    words = tokenize_alphanumeric(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(
    deadline=None,
    database=None,
    max_examples=8,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
@pytest.mark.parametrize("part", range(10))
def test_keyword_prefilter_has_no_false_negatives(part, data):
    for rule in RULES[part::10]:
        assert rule.keyword in data.draw(
            st.from_regex(re.compile(rule.pattern), fullmatch=True)
        ), rule


def test_most_specific_rule_takes_precedence(spark):
    scanned = (
        licenses.scan_licenses(documents(spark, list(enumerate(LICENSE_STATEMENTS))))
        .orderBy("doc_id")
        .collect()
    )
    assert {
        text: row.labels for text, row in zip(LICENSE_STATEMENTS, scanned)
    } == LICENSE_STATEMENTS
    assert all((0 < row.score <= 1) == bool(row.labels) for row in scanned)


def test_suppressed_detections_are_still_reported():
    detections = licenses.LicenseScanner(RULES).detections(" see cc by nc nd ")
    assert [
        (start, end, label, is_accepted)
        for start, end, label, _, _, is_accepted in detections
    ] == [
        (1, 3, "cc-by", False),
        (1, 4, "cc-by-nc", False),
        (1, 5, "cc-by-nc-nd", True),
    ]


def test_base_phrase_report_matches_brute_force(spark, sample_dir, tmp_path):
    rows = (
        make_edge_case_documents()
        + read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows += [
        (-1, f"CC_BY cc by, écc by {generate_text(0, 50_000)} ALL\nrights-reserved")
    ]
    rows += [(-2, "lesser general public license")]
    documents(spark, [tuple(row) for row in rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.license_report(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in report) == Counter(
        reference_license_report(*row) for row in rows
    )
    assert [row.labels for row in report if row.doc_id == -2] == ["gpl,lgpl"]


def test_empty_input(spark):
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
