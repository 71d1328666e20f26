"""Tests for license scanning, checked against brute-force matching of every template to every document."""

from __future__ import annotations

import re
from random import Random

import pytest
import regex

from holdfast.llm import jobs
from holdfast.llm.license_templates import TEMPLATES, Template
from holdfast.llm.licenses import rows_per_band, scan_licenses
from tests.comparison import assert_same_rows, rows
from tests.llm.texts import prose, replace_words
from tests.test_plan_shapes import get_query_plan


def shingles(text: str) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_template_matches(docs: list[tuple]) -> set[tuple]:
    template_shingles = [(template, shingles(template.text)) for template in TEMPLATES]
    matches = set()
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        candidates = [
            (template, containment)
            for template, shingle_set in template_shingles
            if (containment := len(shingle_set & doc_shingles) / len(shingle_set))
            >= 0.8
        ]
        best_by_family = {
            template.family: containment
            for template, containment in sorted(candidates, key=lambda match: match[1])
        }
        matches |= {
            (doc_id, template.license, containment)
            for template, containment in candidates
            if containment == best_by_family[template.family]
        }
    return matches


def test_detects_every_template_at_every_alignment_and_with_one_word_changed(
    documents, as_at_scale
):
    rng, notices = Random(3), []
    for template in TEMPLATES:
        notices += [template.text.upper().replace(" ", "\n# ")] * 4
        notices += [
            replace_words(template.text, rng.randrange(len(template.text.split())))
            for _ in range(4)
        ]
    docs = [
        (n, f"{prose(n, n % 4 + 4 * (n % 3))} {notice} {prose(-n, n % 7)}")
        for n, notice in enumerate(notices)
    ]
    expected = brute_force_template_matches(docs)
    assert {name for _, name, _ in expected} == {
        template.license for template in TEMPLATES
    }
    assert_same_rows(scan_licenses(documents(*docs)), expected)


def test_reports_best_match_per_family_and_detects_dual_licenses(documents):
    dual_license = (
        "Under the MIT License, or under the GNU General Public License, version 2."
    )
    near_miss = "Rights are reserved for all under the license."
    docs_df = documents(
        (1, dual_license), (1, dual_license), (None, "CC BY-NC-SA 4.0"), (2, near_miss)
    )
    assert_same_rows(
        scan_licenses(docs_df),
        [(1, "MIT", 1.0), (1, "GPL-2.0", 1.0), (None, "CC-BY-NC-SA-4.0", 1.0)],
    )


def test_detects_long_template_at_end_of_long_document(documents):
    license_text = prose("terms", 1_002)
    docs_df = documents(
        (1, f"{prose(1, 50_000)} {replace_words(license_text, 300, 600)}"),
        (2, license_text[: len(license_text) // 2]),
    )
    templates = [Template("Own", "Own", license_text), Template("Tiny", "Tiny", "no")]
    assert_same_rows(scan_licenses(docs_df, templates), [(1, "Own", 0.994)])


def test_longer_templates_get_more_selective_bands():
    assert [rows_per_band(size, 80) for size in (1, 2, 4, 5, 500)] == [1, 1, 2, 2, 2]
    assert rows_per_band(500, 100) == 3 and rows_per_band(500, 1) == 1


def test_handles_edge_cases_and_empty_input_and_rejects_oversized_templates(
    odd_docs, documents
):
    assert (
        rows(scan_licenses(odd_docs))
        == rows(scan_licenses(documents()))
        == rows(scan_licenses(odd_docs, []))
        == []
    )
    with pytest.raises(ValueError, match="templates within"):
        scan_licenses(odd_docs, [Template("Huge", "Huge", "word " * 200_000)])


def test_job_finds_every_notice_without_python_udfs(spark, medium, sql_rows):
    result_df = jobs.license_notices(spark, medium)
    expected = brute_force_template_matches(
        sql_rows(medium, "SELECT doc_id, text FROM documents")
    )
    assert expected and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )
    assert_same_rows(result_df, expected)
