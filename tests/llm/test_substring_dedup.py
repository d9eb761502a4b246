"""Tests for substring deduplication, checked against a brute-force index of all word windows."""

import random
import re
from collections import Counter

import pytest

from meterhouse.llm import substring_dedup
from meterhouse.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    add_conflicting_columns,
    documents,
    generate_long_text,
    to_multiset,
    words,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substring_dedup(rows, size):
    def get_windows(text):
        tokens = split(text)
        return [
            tuple(tokens[start : start + size])
            for start in range(len(tokens) - size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        first_doc_ids = dict.fromkeys(get_windows(text), doc_id) | first_doc_ids
    result = Counter()
    for doc_id, text in rows:
        starts = (
            n
            for n, window in enumerate(get_windows(text))
            if doc_id and first_doc_ids[window] < doc_id
        )
        removed = {start + offset for start in starts for offset in range(size)}
        remaining = tuple(
            word for pos, word in enumerate(split(text)) if pos not in removed
        )
        result[doc_id, len(remaining) + len(removed), len(removed), remaining] += 1
    return result


def kept(cleaned):
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split(r.text))) for r in cleaned
    )


def test_removes_only_duplicate_passages_of_at_least_window_length(spark):
    rng = random.Random(1)
    passages = [words(rng, size) for size in (13, 30, 49, 50, 51, 75, 200)]

    def generate_text():
        parts = (rng.choice([*passages, *[words(rng, 20)] * 7]) for _ in range(4))
        return "".join(word + rng.choice(" \n\t") for part in parts for word in part)

    rows = [(n, generate_text()) for n in range(1, 120)] + [
        (n, "echo " * 90) for n in (200, 201)
    ]
    rows += [
        rows[50],
        (51, generate_text()),
        (None, rows[0][1]),
        (-3, rows[9][1]),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(documents(spark, rows, partitions=5))
    cleaned = remove_repeated_passages(docs).collect()
    assert kept(cleaned) == brute_force_substring_dedup(rows, 50)
    assert_preserves_columns(docs, cleaned, "text")
    assert {(row.doc_id, row.text) for row in cleaned if not row.n_removed} <= set(rows)


@pytest.mark.parametrize(("window", "levels"), [(1, 3), (7, 1), (8, 4)])
def test_matches_brute_force_on_repetitive_text_across_batches(
    spark, configure, window, levels
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "6"})
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(1, 80)
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), window, levels).collect()
    assert kept(cleaned) == brute_force_substring_dedup(rows, window)


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    rows = enumerate(
        ["x y z", " a\n\nx y  z b\tx y z\n", "x y z c ", " x y z ", "X y z"], start=1
    )
    cleaned = remove_repeated_passages(documents(spark, rows), 3, levels=1).collect()
    assert set(to_multiset(cleaned, "doc_id", "text", "removed")) == {
        (1, "x y z", ()),
        (2, " a\n\nb", ((1, 4), (5, 8))),
        (3, "c ", ((0, 3),)),
        (4, "", ((0, 3),)),
        (5, "X y z", ()),
    }


def test_finds_duplicate_passage_at_end_of_long_text(spark):
    text = generate_long_text()
    suffix = " ".join(split(text)[-60:])
    cleaned = remove_repeated_passages(documents(spark, [(1, suffix), (2, text)]))
    assert set(collect_multiset(cleaned, "n_words", "n_removed")) == {
        (60, 0),
        (400_000, 60),
    }


def test_drops_only_fully_duplicated_documents(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "x y"), (2, "x y"), (3, "x y z"), (4, ""), (5, None)])
    )
    cleaned = drop_repeated_passages(docs, 2, levels=1)
    assert cleaned.columns == docs.columns
    assert set(collect_multiset(cleaned, "doc_id", "text")) == {
        (1, "x y"),
        (3, "z"),
        (4, ""),
        (5, None),
    }


def test_level_lengths_double_up_to_window_length():
    assert substring_dedup.level_lengths(50, 3) == [13, 26, 50]
    assert substring_dedup.level_lengths(64, 4) == [8, 16, 32, 64]
    with pytest.raises(ValueError, match="positive"):
        substring_dedup.level_lengths(0, 3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
