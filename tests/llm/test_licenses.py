"""Tests for license scanning against a brute-force search and on realistic notices."""

import random
import re

import pytest

from meterhouse.llm.license_notices import BASE_PHRASES, NOTICES, Template
from meterhouse.llm.licenses import LicenseIndex, license_word_idf, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    add_conflicting_columns,
    documents,
    generate_long_text,
)

LICENSE_PHRASES = [
    ["cc", "by"],
    ["general", "public", "license"],
    ["all", "rights", "reserved"],
]


def run_license_scan(spark, texts, *templates):
    rows = scan_licenses(documents(spark, list(enumerate(texts))), *templates).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_finds_all_base_phrase_occurrences(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "general public",
        "License",
        "All",
        "rights reserved",
        "é",
        "by²",
        "ccby",
    ]
    separators = [" ", "-", ".\n", "_", "\u00a0", ""]

    def generate_text():
        count = rng.randrange(60)
        return "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(count)
        )

    rows = [
        *enumerate(generate_text() for _ in range(299)),
        *EDGE_CASE_ROWS,
        (299, f"{generate_long_text()} cc by"),
    ]
    rows += [(300 + n, "by and cc") for n in range(9)]
    docs_df = add_conflicting_columns(documents(spark, rows))
    result = scan_licenses(docs_df, BASE_PHRASES).collect()
    for row in result:
        lowercase_text = (row.text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        expected = [
            (start, template_id)
            for start in range(len(words))
            for template_id, phrase in enumerate(LICENSE_PHRASES)
            if words[start : start + len(phrase)] == phrase
        ]
        assert [(match.start, match.template) for match in row.matches] == expected
        assert (row.n_words, row.license_score) == (len(words), bool(expected))
        assert row.licenses == sorted(
            {BASE_PHRASES[template_id].label for _, template_id in expected}
        )
    assert sum(len(row.matches) for row in result) > 50
    assert_preserves_columns(docs_df, result, "matches")


def test_detects_every_verbatim_notice(spark):
    texts = [
        re.sub("[{}]", "", f"Some words. {notice.wording} More.") for notice in NOTICES
    ]
    for notice, row in zip(NOTICES, run_license_scan(spark, texts)):
        assert (notice.label in row.licenses, row.license_score) == (True, 1)


def test_fuzzy_matching_allows_rewording_but_requires_key_phrases(spark):
    mit_prefix = (
        "# Permission is hereby granted, free of charge, to any kind person\n# obtaining a copy of "
        'this library and associated documentation files (the "Software"), to deal in the Software '
    )
    cases = {
        f"{mit_prefix} without restriction": ["mit"],
        f"{mit_prefix} for private use only": [],
        "Licensed under the Apache License, v 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "under the GNU General Public License, version 3 or later": ["gpl", "gpl-3.0"],
        "Photo: CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc", "cc-by-nc-sa"],
        "The license plate of the MIT bus, under the Apache trail": [],
    }
    rows = run_license_scan(spark, cases)
    assert [row.licenses for row in rows] == list(cases.values())
    assert 0.6 < rows[2].license_score < 1


def test_inverted_index_contains_only_rare_terms(spark):
    templates = [Template("open", "{open door}")]
    for common, rare in (("open", "door"), ("door", "open")):
        docs_df = documents(
            spark, [(1, f"{common} {common}"), (2, "open door"), (3, None)]
        )
        idf = license_word_idf(docs_df, templates)
        postings = LicenseIndex(templates, idf, 0.6).postings
        assert idf[common] < idf[rare]
        assert [list(idf)[term] for term in postings] == [rare]


def test_reports_overlapping_matches(spark):
    (row,) = run_license_scan(spark, ["la la la la"], [Template("song", "{la la}")])
    assert [match.start for match in row.matches] == [0, 1, 2]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        run_license_scan(spark, [], [Template("vague", "some words")])


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []
