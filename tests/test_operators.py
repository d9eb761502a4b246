"""Test distributed operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from meterhouse.operators import bloom, graphs, timeline
from meterhouse.operators.communities import find_communities
from meterhouse.operators.components import connected_components
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.operators.profile import profile_columns
from meterhouse.operators.relational import sort_rows
from meterhouse.operators.sampling import stratified_sample
from meterhouse.quality.near_duplicates import cluster_resent_trips
from meterhouse.session import create_small_dataframe
from tests.builders import collect_multiset, make_fact_df, make_timed_trip

START = datetime(2019, 3, 9)
EDGES_SCHEMA = "source bigint, target bigint, weight bigint"


@pytest.fixture
def chance():
    return random.Random(11)


def find_connected_components(edges):
    """Return connected components by merging the endpoints' node sets for each edge."""
    component_by_node = {}
    for source, target in edges:
        merged = component_by_node.get(
            source, frozenset([source])
        ) | component_by_node.get(target, frozenset([target]))
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_of_chain_star_and_random_graphs(spark, chance):
    edges = [
        *itertools.pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1200)),
    ]
    edges += [tuple(chance.sample(range(2000, 2300), 2)) for _ in range(120)]
    nodes_by_component = defaultdict(set)
    edges_df = create_small_dataframe(
        spark, [*edges, *edges[:9], (5000, 5000)], "a int, b int"
    )
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


def test_near_duplicate_clusters_match_pairwise_comparison(spark, chance):
    pickups_near_midnight = (
        START + timedelta(seconds=chance.randint(-60, 60)) for _ in range(350)
    )
    fact_df = make_fact_df(
        spark,
        [
            make_timed_trip(
                pickup,
                chance.randint(3560, 3640),
                fare_amount=chance.choice([7.0, 8.0]),
            )
            for pickup in pickups_near_midnight
        ],
    )
    tolerance = timedelta(seconds=5)
    clusters = find_connected_components(
        (left.trip_id, right.trip_id)
        for left, right in itertools.combinations(fact_df.collect(), 2)
        if abs(left.pickup_datetime - right.pickup_datetime) <= tolerance
        and abs(left.dropoff_datetime - right.dropoff_datetime) <= tolerance
    )
    assert len(clusters) > 5
    expected = Counter(
        (trip_id, min(cluster), len(cluster))
        for cluster in clusters
        for trip_id in cluster
    )
    assert collect_multiset(cluster_resent_trips(fact_df)) == expected


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_percentiles_are_exact(spark, chance, method):
    groups = {
        size: [chance.randint(-5, 40) for _ in range(size)]
        for size in (1, 2, 3, 11, 500)
    }
    rows = [
        (key, value)
        for key, group_values in groups.items()
        for value in [*group_values, None]
    ]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    df = create_small_dataframe(spark, rows, "key int, x bigint")
    result_df = exact_percentiles(
        df, ["key"], "x", quantiles, interpolate=method == "linear"
    )
    for key, count, *percentiles in result_df.collect():
        expected = np.quantile(groups.pop(key), list(quantiles.values()), method=method)
        assert (count, percentiles) == (key, pytest.approx(list(expected)))
    assert not groups


def test_daily_peak_overlap_matches_hourly_counts(spark, chance):
    starts = [chance.randrange(0, 24 * 40, 6) for _ in range(60)]
    hour_ranges = [
        (chance.choice("ab"), s, s + chance.choice([-6, 0, 6, 12, 24, 96]))
        for s in starts
    ]
    expected = {}
    for key, hour in itertools.product("ab", range(24 * 45)):
        timestamp = START + timedelta(hours=hour)
        overlap_count = sum(
            k == key and start <= hour < end for k, start, end in hour_ranges
        )
        if overlap_count > expected.get((key, timestamp.date()), (0,))[0]:
            expected[key, timestamp.date()] = overlap_count, timestamp

    rows = [
        (key, *(START + timedelta(hours=hour) for hour in bounds))
        for key, *bounds in hour_ranges
    ]
    schema = "key string, opens timestamp_ntz, closes timestamp_ntz"
    intervals_df = create_small_dataframe(spark, [*rows, ("a", START, None)], schema)
    peaks_df = timeline.daily_peak_overlap(intervals_df, "key", "opens", "closes")
    assert collect_multiset(peaks_df) == Counter(
        (*group_key, *peak) for group_key, peak in expected.items()
    )


def test_next_event_handles_multi_day_gaps_and_missing_matches(spark, chance):
    def make_events(count):
        offsets = (timedelta(hours=4 * chance.randrange(100)) for _ in range(count))
        return [
            (chance.choice([1, 1, 1, 2, None]), START + offset) for offset in offsets
        ]

    probes, events = make_events(200), make_events(50)
    schema = "key int, at timestamp_ntz"
    result_df = timeline.with_next_event(
        create_small_dataframe(spark, probes, schema),
        "key",
        "at",
        create_small_dataframe(spark, events, schema),
        "next",
    )

    def find_next_event(key, timestamp):
        return min(
            (t for k, t in events if key and k == key and t > timestamp), default=None
        )

    assert collect_multiset(result_df) == Counter(
        (*probe, find_next_event(*probe)) for probe in probes
    )


def test_gap_equal_to_timeout_continues_session(spark):
    timestamps = [
        START + timedelta(seconds=second) for second in (0, 0, 60, 119, 180, 181, 1000)
    ]
    events_df = create_small_dataframe(
        spark, [(1, timestamp) for timestamp in timestamps], "key int, at timestamp_ntz"
    )
    slots_df = timeline.activity_slots(events_df, "key", "at", 60)
    sessions_df = timeline.sessions_from_slots(slots_df, "key", 60)
    assert set(collect_multiset(sessions_df.drop("key"))) == {
        (timestamps[0], timestamps[3], 4),
        (timestamps[4], timestamps[5], 2),
        (timestamps[6], timestamps[6], 1),
    }


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    sizes = {None: 1, 1: 100, 2: 101, 3: 200000}
    strata = (stratum for stratum, size in sizes.items() for _ in range(size))
    population_df = create_small_dataframe(
        spark, enumerate(strata), "id int, stratum int"
    )

    def collect_sample(df, seed):
        return collect_multiset(stratified_sample(df, ["stratum"], ["id"], 0.07, seed))

    sample = collect_sample(population_df, 1)
    assert Counter(stratum for _, stratum, _ in sample) == {
        None: 1,
        1: 7,
        2: 8,
        3: 14000,
    }
    assert sum(weight for _, _, weight in sample) == pytest.approx(sum(sizes.values()))
    assert np.mean([row_id for row_id, _, _ in sample]) == pytest.approx(
        100000, rel=0.02
    )
    assert (
        collect_sample(population_df.repartition(3), 1)
        == sample
        != collect_sample(population_df, 2)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40000).selectExpr(
        "nullif(id, 0) AS key", "id < 20000 AS is_loaded"
    )
    bloom_filter = bloom.build_filter(keys_df.filter("is_loaded"), ["key"], 20000)
    confusion_matrix = collect_multiset(
        bloom.probe_filter(keys_df, ["key"], bloom_filter, "maybe"),
        "is_loaded",
        "maybe",
    )
    assert confusion_matrix[True, True] == 20000
    assert confusion_matrix[False, True] < 200


@pytest.fixture
def graph(chance):
    """Return edge weights for ten nodes, where node 8 has no outgoing edges and 9 is isolated."""
    return {
        (chance.randrange(8), chance.randrange(9)): chance.randint(1, 4)
        for _ in range(22)
    }


def test_page_rank_matches_stationary_distribution(spark, graph):
    weights = np.array(
        [[graph.get((a, b), 0) for b in range(10)] for a in range(10)], dtype=float
    )
    weights[~weights.any(axis=1)] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(np.eye(10) - 0.85 * transitions.T, np.full(10, 0.015))

    edges_df = create_small_dataframe(
        spark, [(*pair, weight) for pair, weight in graph.items()], EDGES_SCHEMA
    )
    scores_df = graphs.page_rank(spark.range(10), edges_df, tolerance=1e-5)
    assert [score for _, score in sorted(scores_df.collect())] == pytest.approx(
        expected, abs=1e-4
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark, graph):
    shortest = defaultdict(
        lambda: (math.inf, 0), {pair: (cost, 1) for pair, cost in graph.items()}
    )
    for via, a, b in itertools.product(range(10), repeat=3):
        shortest[a, b] = min(
            shortest[a, b], tuple(np.add(shortest[a, via], shortest[via, b]))
        )
    expected = [
        (a, b, *path)
        for (a, b), path in shortest.items()
        if a != b and path[0] < math.inf
    ]

    edges_df = create_small_dataframe(
        spark, [(*pair, weight) for pair, weight in graph.items()], EDGES_SCHEMA
    )
    assert collect_multiset(graphs.shortest_paths(edges_df)) == Counter(expected)


def test_communities_split_at_low_weight_bridge(spark):
    cliques = range(6), range(6, 12)
    edges = [
        (a, b, 1 + b % 6)
        for clique in cliques
        for a, b in itertools.combinations(clique, 2)
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, (0, 6, 1), (3, 3, 99)], EDGES_SCHEMA
    )
    assignments = find_communities(
        edges_df, spark.range(12).selectExpr("id", "id % 2")
    ).collect()
    assert {row.node: row.community for row in assignments} == {
        n: min(c) for c in cliques for n in c
    }
    internal_weight = sum(weight for _, _, weight in edges)
    assert assignments[0].modularity == pytest.approx(
        internal_weight / (internal_weight + 1) - 0.5
    )


def test_no_node_move_or_merge_improves_modularity_on_large_graph(spark, chance):
    node_count, clique_size = 2400, 12
    edges = [
        (a, b, 3) for a in range(node_count) for b in range(a - a % clique_size, a)
    ]
    edges += [(*chance.sample(range(node_count), 2), 1) for _ in range(node_count // 2)]
    initial_labels_df = spark.range(node_count).selectExpr("id", "id % 7")
    assignments = sorted(
        find_communities(
            create_small_dataframe(spark, edges, EDGES_SCHEMA), initial_labels_df
        ).collect()
    )

    weights = np.zeros((node_count, node_count))
    for a, b, weight in edges:
        weights[[a, b], [b, a]] += weight
    weights /= weights.sum()
    modularity_matrix = weights - np.outer(weights.sum(axis=1), weights.sum(axis=1))
    labels = np.array([row.community for row in assignments])
    membership = labels[:, None] == np.unique(labels)
    community_matrix = membership.T @ modularity_matrix @ membership
    assert assignments[0].modularity == pytest.approx(community_matrix.trace())
    assert assignments[0].modularity > 0.95

    np.fill_diagonal(modularity_matrix, 0)
    np.fill_diagonal(community_matrix, 0)
    affinity = modularity_matrix @ membership
    assert (
        2
        * max(
            (affinity.max(axis=1) - affinity[membership]).max(), community_matrix.max()
        )
        <= 1e-9
    )


def test_column_profile_counts_signed_zeros_as_one_distinct_value(spark):
    df = create_small_dataframe(
        spark, [(1, 0.0), (1, -0.0), (1, None), (1, 2.0)], "key int, x double"
    )
    assert set(collect_multiset(profile_columns(df, ["key"]))) == {
        (1, "x", 4, 1, 2, 0.0, 2.0, None, None)
    }


@pytest.mark.parametrize(
    ("descending", "order"), [(False, [1, 2, None]), (True, [2, 1, None])]
)
def test_nulls_sort_last_in_either_direction(spark, descending, order):
    df = create_small_dataframe(spark, [(1,), (None,), (2,)], "x int")
    assert [x for (x,) in sort_rows(df, "x", descending=descending).collect()] == order
