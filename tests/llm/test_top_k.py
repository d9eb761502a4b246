"""Tests for impact-ordered top-k search, checked against brute-force pairwise scoring."""

from collections import Counter

import numpy as np
import pytest

from meterhouse.llm import top_k
from meterhouse.session import create_small_dataframe
from tests.builders import collect_multiset
from tests.llm.corpus import add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query in query_ids:
        scores = (
            (-sum(int(a) * int(b) for a, b in zip(vectors[query], vector)), candidate)
            for candidate, vector in vectors.items()
            if candidate != query
        )
        ranked = enumerate(sorted(scores)[:k], start=1)
        rows += [
            (query, rank, candidate, -score) for rank, (score, candidate) in ranked
        ]
    return rows


def generate_vectors(kind):
    rng = np.random.default_rng(1)
    return {
        "dense": rng.normal(0, 130, (600, 24)),
        "sparse": rng.exponential(300, (600, 60)) * (rng.random((600, 60)) < 0.1),
        "ties": rng.integers(-1, 2, (600, 3)),
        "one_giant": np.vstack([rng.normal(0, 9, (599, 8)), np.full(8, 5e8)]),
        "zeros": np.zeros((600, 4)),
    }[kind].astype(np.int64)


@pytest.mark.parametrize("kind", ["dense", "sparse", "ties", "one_giant", "zeros"])
@pytest.mark.parametrize("k", [1, 10, 700])
def test_shard_search_returns_exact_top_k(kind, k):
    vectors = generate_vectors(kind)
    ids = np.random.default_rng(2).permutation(600)
    shard = top_k.ImpactShard.from_bytes(top_k.ImpactShard.of(ids, vectors).to_bytes())
    actual = shard.search(ids[-12:], vectors[-12:], k).tolist()
    expected = brute_force_top_k(dict(zip(ids, vectors)), ids[-12:], k)
    assert sorted(actual) == sorted(
        [query, candidate, score] for query, _, candidate, score in expected
    )


def test_segments_are_in_descending_impact_order_and_rescoring_is_bounded():
    vectors = generate_vectors("dense")
    ids = np.arange(600)
    shard = top_k.ImpactShard.of(ids, vectors)
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    candidates = shard.possible_members(ids[:50], vectors[:50], 3)
    assert max(map(len, candidates.values())) <= 3 * top_k.RESCORED_PER_RESULT


def test_early_termination_skips_low_impact_segments():
    vectors = np.random.default_rng(3).integers(-40, 40, (500, 16))
    vectors[:3, 0] = 1000
    shard = top_k.ImpactShard.of(np.arange(500), vectors)
    shard.postings[shard.bounds[1] :] = 9999
    assert set(shard.search(np.array([0]), vectors[:1], 2)[:, 1]) == {1, 2}


def test_search_handles_edge_cases_across_shards_and_blocks(spark):
    values = np.random.default_rng(4).normal(0, 0.2, (240, 6))
    values[100:180] = values[0]
    valid_rows = [
        *enumerate(values.tolist()),
        (300, []),
        (310, [0.5]),
        (320, [0.01] * 5000),
    ]
    invalid_vectors = [[1.0, None], [float("nan")], [float("inf")], [1e30], None]
    rows = [
        *valid_rows,
        valid_rows[7],
        (310, [0.25]),
        (None, [9.0]),
        *enumerate(invalid_vectors, start=400),
    ]

    vectors = top_k.quantize_embeddings(
        add_conflicting_columns(create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA)),
        1024,
    )
    index = top_k.build_index(vectors, shard_rows=70)
    actual = top_k.search(index, vectors.filter("vec_id % 10 = 0"), 5, block_rows=10)

    quantized = {
        vec_id: np.floor(np.multiply(vector, 1024)) for vec_id, vector in valid_rows
    }
    assert index.count() == 4
    assert collect_multiset(actual) == Counter(
        brute_force_top_k(quantized, [n for n in quantized if n % 10 == 0], 5)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    vectors = top_k.quantize_embeddings(
        create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA), 1024
    )
    assert top_k.search(top_k.build_index(vectors), vectors, 10).collect() == []
