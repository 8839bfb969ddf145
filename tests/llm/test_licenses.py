"""Tests for license rules, keyword prefilters and overlap resolution. All notices are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, corpus
from tests.support import assert_rows_equal
from worktrail.llm.licenses.rules import RULES, parse_rules
from worktrail.llm.licenses.scan import (
    LicenseScanner,
    Notice,
    resolve_matches,
    scan_licenses,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "cc-by-nc",
        "all-rights-reserved",
    ],
    "Shared as CC BY-NC-SA 3.0": ["cc-by-nc-sa"],
    "the GNU Lesser General\n * Public License": ["lgpl"],
    "GNU Affero General Public License v3.0 or later": ["agpl-3.0-or-later"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "/* SPDX-License-Identifier: GPL-2.0 OR BSD-3-Clause */": [
        "gpl-2.0",
        "bsd-3-clause",
    ],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "“Creative Commons Attribution–NoDerivatives”": ["cc-by-nd"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "This is not released under the MIT License.": [],
    "Sie kam mit Lizenz; an Apache helicopter; a permit license; cc by Friday": [],
}


@pytest.mark.parametrize("text", NOTICES)
def test_most_specific_rule_determines_license(text):
    assert [notice.label for notice in LicenseScanner().scan(text)[2]] == NOTICES[text]


@settings(max_examples=5)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 10))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 10]:
        simplified_pattern = (
            rule.pattern.pattern.replace(" ++", " ")
            .replace(" *+", " ?")
            .replace(r"\w+", "x")
        )
        match = data.draw(
            st.from_regex(simplified_pattern.replace("(?=", "(?:"), fullmatch=True)
        )
        assert all(f" {keyword}" in f" {match}" for keyword in rule.keywords), rule


def test_resolves_overlaps_by_containment_then_priority_then_order():
    outer = Notice("outer", 0, 20, 10)
    inner = Notice("inner", 5, 20, 90)
    low_priority = Notice("weak", 30, 40, 10)
    high_priority = Notice("strong", 35, 45, 50)
    later_tie = Notice("late", 35, 45, 50)
    adjacent = Notice("touching", 45, 50, 5)
    assert resolve_matches(
        [adjacent, inner, outer, low_priority, high_priority, later_tie]
    ) == [outer, high_priority, adjacent]


def test_scan_reports_code_point_offsets_and_keeps_suppressed_mentions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\U0001f600İ " * 50_000 + "Lesser General Public License",
    ]
    notice = {"label": "lgpl", "start": 150_000, "end": 150_029, "priority": 70}
    matched_row = ([{"label": "gpl", "word": 50_001}], [notice], ["gpl", "lgpl"], 0.7)
    expected = [([], [], [], 0.0)] * len(EDGE_CASE_TEXTS) + [matched_row]
    assert_rows_equal(
        scan_licenses(corpus(spark, texts)),
        expected,
        "mentions",
        "notices",
        "labels",
        "score",
    )


def test_scan_accepts_custom_rules(spark):
    rules = parse_rules("house  acme+licen  acme (?:internal )?LIC", 60)
    result_df = scan_licenses(
        corpus(spark, ["ACME licence, MIT license"]), rules=rules, phrases={}
    )
    assert_rows_equal(result_df, [(["house"], 0.6)], "labels", "score")
