"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm import jaccard_join
from meterhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    join_similar_documents,
)
from meterhouse.llm.shingles import build_shingle_sets
from meterhouse.llm.support import components, steps
from meterhouse.llm.support.arrays import sizes_to_bounds
from meterhouse.llm.voronoi import Region
from meterhouse.session import create_small_dataframe
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    generate_long_text,
    words,
)

JACCARD_THRESHOLD = Fraction(4, 5)


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def find_similar_pairs(keyed_sets, threshold):
    pairs = combinations(keyed_sets, 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y and len(x & y) >= threshold * len(x | y)
    ]


def label_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_components(rows, threshold=JACCARD_THRESHOLD, width=5):
    sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    labels = label_connected_components(
        find_similar_pairs([entry for entry in sets if entry[0] is not None], threshold)
    )
    return Counter(
        (doc_id, len(shingle_set), labels.get(doc_id, doc_id))
        for doc_id, shingle_set in sets
    )


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"new{rng.randrange(10**9)}"
    return edited


def generate_near_duplicate_sets(seed):
    """Generate clusters of sets by repeatedly mutating a base set, with many tied distances."""
    rng, sets = random.Random(seed), []
    for _ in range(12):
        cluster = [set(rng.sample(range(150), 20))]
        for _ in range(rng.randrange(40)):
            toggled = {rng.randrange(150), rng.choice(sorted(cluster[-1]))}
            cluster.append(rng.choice(cluster) ^ toggled ^ {rng.randrange(150)})
        sets += cluster
    return sets


def make_region(sets, threshold=JACCARD_THRESHOLD):
    elements = np.array([*chain(*sets)])
    bounds = sizes_to_bounds([len(s) for s in sets])
    return Region(elements, bounds, np.arange(len(sets)), threshold)


@pytest.mark.parametrize("width", [1, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    texts = [
        None,
        "",
        " a ",
        "A",
        "a b",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "x " * 9,
        "b c d e",
    ]
    hashes, bounds = build_shingle_sets(pa.array(texts), width)
    actual = np.split(hashes, bounds[1:-1])
    expected = [shingles(text, width) for text in texts]
    assert [[len(set(a) & set(b)) for b in actual] for a in actual] == [
        [len(a & b) for b in expected] for a in expected
    ]


@pytest.mark.parametrize("least", [JACCARD_THRESHOLD, Fraction(9, 10), Fraction(1, 2)])
@pytest.mark.parametrize("seed", range(3))
def test_similar_sets_share_voronoi_cell_and_component_label(seed, least):
    sets = generate_near_duplicate_sets(seed)
    pairs = find_similar_pairs(list(enumerate(sets)), least)
    members = np.arange(len(sets))
    cells = make_region(sets, least).cells(members[::15], members)
    assert all((cells[:, a] & cells[:, b]).any() for a, b in pairs)
    assert len(cells) > 4

    region = make_region(sets, least)
    expected_labels = label_connected_components(pairs)
    region.join()
    assert region.labels.tolist() == [
        expected_labels.get(member, member) for member in members
    ]


def test_dense_clusters_need_few_comparisons(monkeypatch):
    sets = [
        {*range(start, start + 50), -n}
        for start in range(0, 600, 100)
        for n in range(1, 400)
    ]
    comparison_counts = []
    original_compare = Region.compare

    def compare_spy(region, pivot, candidates):
        comparison_counts.append(len(candidates))
        return original_compare(region, pivot, candidates)

    monkeypatch.setattr(Region, "compare", compare_spy)
    region = make_region(sets)
    region.join()
    assert len(set(region.labels)) == 6
    assert sum(comparison_counts) < 40 * len(sets)


def test_connected_components_label_chains_and_stars_with_min_node(spark):
    edges = [
        *pairwise(random.Random(1).sample(range(60), 60)),
        *pairwise(range(100, 140)),
    ]
    edges += [(999, leaf) for leaf in range(500, 600)] + [(7, 7), (1000, 1000)]
    with steps.scratch_steps(spark, "test") as store:
        result_df = components.find_connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), store
        )
        labels = label_connected_components(edges).items()
        assert collect_multiset(result_df) == {
            (node, min_node): 1 for node, min_node in labels if min_node < node
        }


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of duplicates, edit chains, a shared passage, and threshold and edge cases."""
    rng = random.Random(5)
    base_doc = words(rng, 120)
    passage = words(rng, 70)
    chain_doc = words(rng, 100)
    texts = [apply_random_edits(rng, base_doc, rng.randrange(5)) for _ in range(90)]
    for _ in range(12):
        texts.append(chain_doc := apply_random_edits(rng, chain_doc, 2))
    for _ in range(8):
        cluster_base = passage + words(rng, rng.choice([3, 9, 40]))
        texts += [
            apply_random_edits(rng, cluster_base, rng.randrange(2)) for _ in range(6)
        ]
    full_doc = words(rng, 104)
    texts += [
        full_doc,
        full_doc[:84],
        [word.upper() for word in full_doc[21:]],
        ["a", "b"],
        ["A", "b"],
    ]
    texts += [words(rng, rng.randrange(40)) for _ in range(30)]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (None, " ".join(base_doc)),
        *EDGE_CASE_ROWS,
    ]


def test_components_match_brute_force_with_broadcast_disabled(
    spark, corpus, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", -1)
    result_df = find_near_duplicates(add_conflicting_columns(documents(spark, corpus)))
    assert collect_multiset(result_df.drop("row_key")) == brute_force_components(corpus)


def test_oversized_regions_are_split_without_losing_edges(spark, monkeypatch):
    calls, original_divide = [], jaccard_join._divide
    monkeypatch.setattr(
        jaccard_join,
        "_divide",
        lambda *args: calls.append(args) or original_divide(*args),
    )
    rows = [
        (n, " ".join(map(str, s)))
        for n, s in enumerate(generate_near_duplicate_sets(7))
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), 0.87, width=1, block_shingles=1500
    )
    assert collect_multiset(result_df.drop("row_key")) == brute_force_components(
        rows, Fraction(87, 100), 1
    )
    assert len(calls) > 1


def test_join_returns_all_edges_between_distinct_sets_with_similarity(spark):
    sets = [*generate_near_duplicate_sets(8)[:120], {-1}, {-1}]
    rows = [(n, " ".join(map(str, s))) for n, s in enumerate(sets)]
    result = join_similar_documents(
        documents(spark, rows), width=1, block_shingles=3000
    )
    canonical_ids = {n: sets.index(s) for n, s in enumerate(sets)}
    pairs = find_similar_pairs(
        [(n, sets[n]) for n in sorted(set(canonical_ids.values()))], JACCARD_THRESHOLD
    )
    assert collect_multiset(result.copies) == {
        (n, first_id): 1 for n, first_id in canonical_ids.items() if n != first_id
    }
    assert collect_multiset(result.links) == {
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])): 1 for a, b in pairs
    }


def test_drop_near_duplicates_keeps_one_row_per_group_with_long_documents(spark):
    text = generate_long_text()
    rows = [
        (3, text),
        (2, f"{text} and more"),
        (1, text[: len(text) // 2]),
        *EDGE_CASE_ROWS,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = Counter((doc_id,) for doc_id, _ in set(rows[1:]))
    assert collect_multiset(deduped_df, "doc_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("similarity", "width"), [(0, 5), (1.1, 5), (0.8, 0)])
def test_rejects_invalid_parameters(spark, similarity, width):
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicates(documents(spark, []), similarity, width)
