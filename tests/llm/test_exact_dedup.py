"""Tests comparing quotient filters with a Counter, and exact deduplication with grouping by text."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower, spark_partition_id

from meterhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from meterhouse.llm.quotient_filter import QuotientFilter
from tests.builders import collect_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    generate_long_text,
    generate_sentence,
)


def brute_force_dedup(rows):
    groups, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0))
        digest = hashlib.sha256(content.encode()).digest()
        for rank, (doc_id, _) in enumerate(members):
            result[doc_id, members[0][0], len(members), rank == 0, digest] += 1
    return result


@given(st.data(), st.sampled_from([3, 5, 9, 20, 62]))
@settings(deadline=None, database=None)
def test_quotient_filter_merge_is_lossless_for_any_size(data, bits):
    fingerprint = st.integers(0, 2**bits - 1) | st.integers(2**bits - 6, 2**bits - 1)
    counts = st.dictionaries(
        fingerprint, st.sampled_from([1, 1, 2, 5, 300]), max_size=30
    )
    parts = data.draw(st.lists(counts.map(Counter), min_size=1, max_size=4))
    filters = [
        QuotientFilter.of(np.array([*part.elements()], np.int64), bits)
        for part in parts
    ]
    merged = QuotientFilter.merge(
        (QuotientFilter.from_bytes(f.to_bytes()) for f in filters), bits
    )
    assert list(zip(*merged.items())) == sorted(sum(parts, Counter()).items())


def test_quotient_filter_stores_duplicates_compactly():
    assert len(QuotientFilter.of(np.full(10**6, 12345), 48).to_bytes()) < 50


@pytest.mark.parametrize("bits", [48, 4], ids=["usual", "all_colliding"])
def test_duplicate_groups_and_canonical_rows_match_brute_force(spark, bits):
    rng = random.Random(1)
    long_text = generate_long_text()
    texts = [generate_sentence(rng) for _ in range(60)]
    separators = ["", " ", "\t\n"]
    variants = (
        rng.choice(texts).replace(" ", rng.choice(separators)) for _ in range(99)
    )
    rows = [
        *enumerate(variants),
        *((200 + n, "a hot text") for n in range(80)),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (300, long_text),
        (301, long_text + " "),
        (302, long_text + "x"),
        (303, "a\u00a0hot text"),
    ]
    rows += [(None, "a hot text"), (304, "éé  x"), (305, "é é x"), (9005, "one  id")]
    result_df = find_exact_duplicates(
        add_conflicting_columns(documents(spark, rows, 4)), fingerprint_bits=bits
    )
    assert collect_multiset(result_df.drop("row_key")) == brute_force_dedup(rows)


def test_identical_rows_are_spread_across_partitions(spark):
    rows = [(7, "the same row")] * 600 + [(n, f"text {n}") for n in range(100, 1300)]
    result_df = find_exact_duplicates(documents(spark, rows, 4)).withColumn(
        "task", spark_partition_id()
    )
    duplicates = [row for row in result_df.collect() if row.doc_id == 7]
    assert Counter(row.kept for row in duplicates) == {True: 1, False: 599}
    assert len({row.task for row in duplicates}) > 1


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9005, "one  id")])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert not collect_multiset(deduped_df) - collect_multiset(docs_df)
    expected_rows = [EDGE_CASE_ROWS[i] for i in (2, 3, 5, 8)]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [*expected_rows, (9005, "one  id")]
    )


def test_supports_custom_normalisation(spark):
    docs_df = documents(spark, [(1, "Ab"), (2, "aB"), (3, "a b")])
    assert values(drop_exact_duplicates(docs_df, lower), "doc_id") == [1, 3]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
