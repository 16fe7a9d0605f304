"""Test the license scan against a brute-force reference and check the labels of realistic notices."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from smeltlake.llm.license_rules import RULES
from smeltlake.llm.licenses import license_findings, scan_licenses
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    split_normalized_words,
    generate_text,
    read_sample_texts,
    make_dirty_documents,
    with_edge_case_texts,
)

BASE_LICENSES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Synthetic notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
    "Apache License, Version 2.0, or the 3-clause BSD license": "apache-2.0,bsd-3-clause",
    "Copyright (c) 2019 Nobody. ALL RIGHTS\nRESERVED!": "copyright,reserved",
    "This code is not licensed under the GPL.": "",
    "The film takes artistic license with history.": "",
    "Alle Rechte vorbehalten. Das geht mit Links.": "reserved",
    "small rights reserved, acc by, cc bye": "",
}


def reference_scan(text: str | None) -> dict:
    """Apply every rule without the keyword prefilter and resolve overlapping matches pairwise."""
    words = split_normalized_words(text)
    phrases = (
        (pos, " ".join(words[pos : pos + length]))
        for pos in range(len(words))
        for length in (2, 3)
    )
    base_matches = sorted(
        {
            (pos, BASE_LICENSES[phrase])
            for pos, phrase in phrases
            if phrase in BASE_LICENSES
        }
    )
    line, matches = f" {' '.join(words)} ", []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", line):
            matches.append(
                (
                    line.count(" ", 0, match.start()),
                    line.count(" ", 0, match.end()) - 1,
                    rule_index,
                    rule,
                )
            )

    def is_suppressed(first, last, rule_index, rule) -> bool:
        return any(
            (
                other_rule.priority > rule.priority
                and other_first <= last
                and first <= other_last
            )
            or (
                other_rule.priority == rule.priority
                and other_last >= last
                and (other_first, -other_last, other_index) < (first, -last, rule_index)
            )
            for other_first, other_last, other_index, other_rule in matches
        )

    matched_rules = [
        match[-1] for match in matches if match[-1].label and not is_suppressed(*match)
    ]
    return {
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": base_matches[0][0] if base_matches else None,
        "last_word": base_matches[-1][0] if base_matches else None,
        "base_labels": ",".join(sorted({label for _, label in base_matches})),
        "labels": ",".join(
            sorted(
                {label for _, label in base_matches}
                | {rule.label for rule in matched_rules}
            )
        ),
        "score": max((rule.confidence for rule in matched_rules), default=0.0),
    }


def assert_findings_match(findings: dict, texts: dict) -> None:
    assert findings.keys() == texts.keys()
    for doc_id, row in findings.items():
        expected = reference_scan(texts[doc_id])
        assert {name: row[name] for name in expected} == expected


@settings(
    deadline=None,
    database=None,
    max_examples=8,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_rule_match_contains_its_keyword(data):
    assert len(RULES) > 200
    for rule in RULES:
        assert rule.keyword in data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        ).split(" ")


def test_assigns_most_specific_labels(spark):
    findings = collect_by_doc_id(scan_licenses(corpus(spark, dict(enumerate(NOTICES)))))
    assert {
        notice: findings[doc_id]["labels"] for doc_id, notice in enumerate(NOTICES)
    } == NOTICES
    assert findings[4]["detections"] == [
        {"first_word": 2, "last_word": 8, "label": "lgpl-2.1"}
    ]


def test_scan_matches_reference_on_edge_cases_and_multiple_notices(strained):
    notice_texts = [
        " ".join(NOTICES),
        "cc by " * 200 + "cc",
        f"{generate_text(1, 5000)} all rights reserved",
        "cc by",
        "cc by",
    ]
    texts = with_edge_case_texts(notice_texts)
    assert_findings_match(
        collect_by_doc_id(scan_licenses(make_dirty_documents(corpus(strained, texts)))),
        texts,
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(corpus(spark, {})).count() == 0


def test_scan_matches_reference_on_sample_corpus(spark, small_dir):
    findings = collect_by_doc_id(license_findings(spark, small_dir))
    assert_findings_match(findings, read_sample_texts(small_dir))
    assert any(row["labels"] for row in findings.values())
