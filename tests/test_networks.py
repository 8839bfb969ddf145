"""Tests comparing iterative and approximate career analyses to brute force on the full input."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import (
    careers,
    read_non_null_jobs,
    data_folder,
    make_df,
    collect_rows,
)
from worktrail.careers import queries
from worktrail.operators.communities import _CommunitySearch, detect_communities
from worktrail.operators.set_similarity import nearest_sets
from worktrail.operators.walks import page_rank

EDGE_SCHEMA = "source long, target long, weight long"


def count_transitions(data_dir: str, field: str) -> Counter:
    paths = careers(data_dir, field).values()
    return Counter((a, b) for path in paths for a, b in pairwise(path) if a != b)


def make_edges_df(spark, weights: Counter):
    return make_df(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGE_SCHEMA
    )


def build_adjacency_matrix(weights: Counter) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: idx for idx, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix


def exact_page_rank(weights: Counter) -> dict:
    if not weights:
        return {}
    nodes, matrix = build_adjacency_matrix(weights)
    matrix[matrix.sum(axis=1) == 0] = 1
    transition_matrix = matrix / matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport),
        )
    )


def test_attraction_rank_matches_exact_page_rank(spark, any_folder):
    scores = dict(collect_rows(queries.title_attraction_rank(spark, any_folder)))
    assert scores == pytest.approx(
        exact_page_rank(count_transitions(any_folder, "title")), rel=1e-3
    )


def test_page_rank_converges_on_long_chain_from_hub(spark):
    weights = Counter([*((leaf, 0) for leaf in range(100, 600)), *pairwise(range(25))])
    scores = dict(collect_rows(page_rank(make_edges_df(spark, weights))))
    assert scores == pytest.approx(exact_page_rank(weights), rel=1e-3)


def modularity(weights: Counter, membership: dict) -> float:
    total_weight = sum(weights.values())
    volumes = Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[membership[node]] += weight
    internal_fraction = sum(
        weight / total_weight
        for (a, b), weight in weights.items()
        if membership[a] == membership[b]
    )
    return internal_fraction - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def greedy_modularity(weights: Counter) -> float:
    """Return the modularity after repeatedly merging the community pair with the largest gain."""
    nodes, matrix = build_adjacency_matrix(weights)
    adjacency = matrix + matrix.T
    membership = np.arange(len(nodes))
    while nodes:
        gains = np.triu(
            adjacency
            - np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0)) / adjacency.sum(),
            1,
        )
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= 0:
            break
        for view in (adjacency, adjacency.T):
            view[target] += view[source]
            view[source] = 0
        membership[membership == source] = target
    return modularity(weights, dict(zip(nodes, membership)))


def test_labour_market_modularity_is_comparable_to_greedy_baseline(spark, any_folder):
    weights = count_transitions(any_folder, "location")
    rows = collect_rows(queries.labour_market_areas(spark, any_folder))
    locations, matrix = build_adjacency_matrix(weights)
    assert sorted(row[:2] for row in rows) == list(
        zip(locations, (matrix + matrix.T).sum(axis=0))
    )
    membership = {location: area for location, _, area in rows}
    assert all(
        area <= location and membership[area] == area
        for location, area in membership.items()
    )
    assert modularity(weights, membership) >= greedy_modularity(weights) - 0.03


def _ring_graph() -> Counter:
    return Counter(pairwise([*range(60), 0]))


def _grid_graph() -> Counter:
    horizontal_edges = [(node, node + 1) for node in range(64) if node % 8 < 7]
    return Counter(horizontal_edges + [(node, node + 8) for node in range(56)])


def _random_graph() -> Counter:
    rng = Random(3)
    return Counter(tuple(rng.sample(range(80), 2)) for _ in range(240))


@pytest.mark.parametrize("graph", [_ring_graph, _grid_graph, _random_graph])
def test_detects_communities_in_weakly_clustered_graphs(spark, graph):
    weights = graph()
    membership = dict(
        collect_rows(
            detect_communities(make_edges_df(spark, weights)), "node", "community"
        )
    )
    assert modularity(weights, membership) >= greedy_modularity(weights) - 0.03


def test_community_detection_converges_on_long_chain_with_increasing_weights(spark):
    weights = Counter({(node, node + 1): node + 1 for node in range(2_999)})
    with patch.object(
        _CommunitySearch, "grant", autospec=True, side_effect=_CommunitySearch.grant
    ) as merge_step:
        membership = dict(
            collect_rows(
                detect_communities(make_edges_df(spark, weights)), "node", "community"
            )
        )
    assert merge_step.call_count <= 36
    baseline_membership = {node: node // 50 for node in membership}
    assert (
        modularity(weights, membership)
        >= modularity(weights, baseline_membership) - 0.01
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def compute_similarity_gaps(rows: list[tuple], sets: dict) -> list[float]:
    """Validate the matches; return best minus reported similarity where the best is at least 0.5."""
    assert sorted(row[:2] for row in rows) == sorted(
        (set_id, len(s)) for set_id, s in sets.items()
    )
    gaps = []
    for set_id, _, neighbour_id, similarity in rows:
        if neighbour_id is None:
            assert similarity is None
        else:
            assert (
                neighbour_id != set_id
                and similarity == jaccard(sets[set_id], sets[neighbour_id]) >= 0.5
            )
        max_similarity = max(
            (
                jaccard(sets[set_id], s)
                for other_id, s in sets.items()
                if other_id != set_id
            ),
            default=0,
        )
        if max_similarity >= 0.5:
            gaps.append(max_similarity - (similarity or 0))
    return gaps


def test_similar_careers_mostly_match_brute_force(spark, any_folder):
    titles_by_person = defaultdict(set)
    for person, title in read_non_null_jobs(any_folder, "id", "title"):
        titles_by_person[person].add(title)
    eligible_careers = {
        person: titles
        for person, titles in titles_by_person.items()
        if len(titles) >= 3
    }
    gaps = compute_similarity_gaps(
        collect_rows(queries.similar_careers(spark, any_folder)), eligible_careers
    )
    assert sum(gap <= 0.1 for gap in gaps) >= 0.9 * len(gaps)


def test_similar_careers_are_accurate_across_career_lengths(spark):
    data_dir = data_folder("sf0.1")
    titles_by_person = defaultdict(set)
    for person, title in read_non_null_jobs(data_dir, "id", "title"):
        titles_by_person[person].add(title)
    rows = sorted(collect_rows(queries.similar_careers(spark, data_dir)))
    inverted_index = defaultdict(list)
    for idx, (person, *_) in enumerate(rows):
        for title in titles_by_person[person]:
            inverted_index[title].append(idx)
    sizes = np.array([row[1] for row in rows])
    for min_size, max_size in [(3, 4), (5, 10), (11, sizes.max())]:
        gaps = []
        for idx in np.flatnonzero((sizes >= min_size) & (sizes <= max_size))[:1_000]:
            person, size, _, similarity = rows[idx]
            candidates = np.concatenate(
                [inverted_index[title] for title in titles_by_person[person]]
            )
            overlaps = np.bincount(candidates[candidates != idx], minlength=len(rows))
            if (max_similarity := (overlaps / (sizes + size - overlaps)).max()) >= 0.5:
                gaps.append(max_similarity - (similarity or 0))
        assert sum(gap <= 0.1 for gap in gaps) >= 0.9 * len(gaps) > 0


def collect_nearest_sets(spark, sets: dict) -> list[tuple]:
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    return collect_rows(nearest_sets(make_df(spark, members, "owner long, item long")))


def test_finds_exact_nearest_neighbours_for_small_sets(spark, either_route):
    rng = Random(1)
    sizes = [rng.randint(1, 10) for _ in range(150)]
    sets = {
        set_id: set(rng.sample(range(18), size)) for set_id, size in enumerate(sizes)
    }
    sets |= {set_id: {1, 2, 3} for set_id in range(200, 300)}
    assert set(compute_similarity_gaps(collect_nearest_sets(spark, sets), sets)) == {0}


def test_finds_nearest_neighbours_for_most_large_sets(spark):
    rng, sets = Random(2), {}
    for set_id in range(0, 200, 2):
        items = rng.sample(range(400), rng.randint(12, 60))
        sets[set_id], sets[set_id + 1] = set(items), {
            -set_id,
            *items[len(items) // 3 :],
        }
    gaps = compute_similarity_gaps(collect_nearest_sets(spark, sets), sets)
    assert len(gaps) == len(sets) and gaps.count(0) >= 0.9 * len(sets)


def test_finds_neighbour_when_shared_items_are_far_apart_in_frequency_order(spark):
    sets = {0: {0, 5, 6, 7}, 1: set(range(8))}
    # These sets have no matches. They make items 1-4 more frequent than 0 but rarer than 5-7.
    sets |= {
        set_id: {*range(1, 8), *range(100 * set_id, 100 * set_id + 20)}
        for set_id in (2, 3)
    }
    assert compute_similarity_gaps(collect_nearest_sets(spark, sets), sets) == [0, 0]


def test_finds_exact_nearest_neighbours_with_skewed_items(spark, either_route):
    rng = Random(3)
    sizes = [rng.randint(3, 9) for _ in range(1_500)]
    sets = {
        set_id: {0, *rng.sample(range(1, 25), size)}
        for set_id, size in enumerate(sizes)
    }
    assert set(compute_similarity_gaps(collect_nearest_sets(spark, sets), sets)) == {0}


def test_finds_neighbours_of_half_or_double_size_across_set_sizes(spark):
    sets = {}
    for size in (1, 2, 3, 16, 17, 32, 33, 64, 65, 2_000):
        items = range(10_000 * size, 10_002 * size)
        sets |= {size: {items[0], *items[size + 1 :]}, -size: set(items)}
    # Add two large sets so each pair's first shared item is the rarest and the rest are the most frequent.
    frequent_items = {
        item for items in sets.values() for item in items if item % 10_000
    }
    sets |= {
        set_id: {*frequent_items, *range(-5_000, 0)} for set_id in (10_000, 10_001)
    }
    assert compute_similarity_gaps(collect_nearest_sets(spark, sets), sets) == [
        0
    ] * len(sets)
