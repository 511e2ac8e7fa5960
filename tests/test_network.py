"""Test the iterative graph jobs against single-machine reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from castlake.operators.communities import modularity_communities
from castlake.operators.components import connected_components
from castlake.plans.network import structure
from tests.compare import (
    assert_rows_equal,
    load_current_casts,
    create_df,
    memberships,
    query,
    rows,
    settings,
)

MOST_PUBLISHED_SQL = """
    SELECT id::VARCHAR FROM silver_characters ORDER BY uploaded_at DESC, comics_available DESC, id LIMIT 1
"""


def build_adjacency(casts: dict[int, set[str]]) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for cast in casts.values():
        for member in cast:
            neighbours[member] |= cast
    return dict(neighbours)


def breadth_first_search(
    neighbours: dict[str, set[str]], source: str
) -> dict[str, tuple[int, str | None]]:
    """Return each reachable member's hop count from the source and its smallest shortest-path predecessor."""
    visited = {source: (0, None)} if source in neighbours else {}
    frontier, hops = set(visited), 0
    while frontier:
        hops += 1
        next_frontier = (
            set().union(*(neighbours[member] for member in frontier)) - visited.keys()
        )
        visited |= {
            member: (hops, min(neighbours[member] & frontier))
            for member in next_frontier
        }
        frontier = next_frontier
    return visited


def test_connected_components_match_bfs(spark, data_dir):
    neighbours = build_adjacency(load_current_casts(data_dir))
    expected = {}
    for root in sorted(neighbours):
        if root not in expected:
            component = breadth_first_search(neighbours, root)
            expected |= {member: (member, root, len(component)) for member in component}
    assert_rows_equal(
        structure.character_components(spark, data_dir), list(expected.values())
    )


def test_long_chain_forms_single_component(spark):
    chain = {i: {f"{i:04}", f"{i + 1:04}"} for i in range(1000)}
    components = connected_components(
        memberships(spark, chain | {-1: {"alone"}}), "group", "item"
    )
    assert_rows_equal(
        components.drop("item").distinct(), [("0000", 1001), ("alone", 1)]
    )


def test_degrees_of_separation_match_bfs(spark, data_dir):
    neighbours = build_adjacency(load_current_casts(data_dir))
    bfs_result = breadth_first_search(
        neighbours, rows(query(data_dir, MOST_PUBLISHED_SQL))[0][0]
    )
    expected = [
        (member, *bfs_result.get(member, (None, None))) for member in neighbours
    ]
    assert_rows_equal(structure.degrees_of_separation(spark, data_dir), expected)


@pytest.mark.parametrize("source", ["a0", "stranger"])
def test_shortest_paths_match_bfs_on_ladder_graph(spark, source):
    casts = {i: {f"a{i}", f"b{i}", f"a{i + 1}", f"b{i + 1}"} for i in range(7)}
    neighbours = build_adjacency(casts)
    bfs_result = breadth_first_search(neighbours, source)
    paths_df = structure.compute_shortest_paths(
        memberships(spark, casts), create_df(spark, "item string", [(source,)])
    )
    assert_rows_equal(
        paths_df,
        [(member, *bfs_result.get(member, (None, None))) for member in neighbours],
    )


def test_core_cast_matches_iterative_k_core_pruning(spark, data_dir):
    casts = list(load_current_casts(data_dir).values())
    event_counts = Counter(member for cast in casts for member in cast)
    core_event_counts, previous_casts = event_counts, None
    while casts != previous_casts:
        pruned_casts = [
            {member for member in cast if core_event_counts[member] >= 4}
            for cast in casts
        ]
        previous_casts, casts = casts, [cast for cast in pruned_casts if len(cast) >= 4]
        core_event_counts = Counter(member for cast in casts for member in cast)
    expected = [
        (member, count, event_counts[member])
        for member, count in core_event_counts.items()
    ]
    assert_rows_equal(structure.core_cast(spark, data_dir), expected)


def test_pagerank_matches_exact_solution_within_tolerance(spark, data_dir):
    casts = list(load_current_casts(data_dir).values())
    members = sorted(set().union(*casts))
    incidence = np.array(
        [[member in cast for cast in casts] for member in members], dtype=float
    )
    transition = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    exact = np.linalg.solve(
        np.eye(len(members)) - 0.85 * transition.T,
        np.full(len(members), 0.15 / len(members)),
    )

    ids, event_counts, scores = zip(
        *sorted(structure.character_pagerank(spark, data_dir).collect())
    )

    assert list(ids) == members
    assert list(event_counts) == list(incidence.sum(axis=1))
    assert scores == pytest.approx(exact, rel=0.005)
    assert sum(scores) == pytest.approx(1)


def test_communities_recover_teams_despite_hub_and_crossovers(spark):
    rng = Random(5)
    teams = [[f"{team}{i}" for i in range(8)] for team in "abcde"]
    casts = [
        set(rng.sample(team, 4)) | rng.choice([set(), {"hub"}])
        for team, _ in product(teams, range(30))
    ]
    casts += [{rng.choice(team) for team in teams} for _ in range(6)]
    casts += [{"a1", "a2", "a3", "b1", "guest"}, {"alone"}]

    result = rows(
        structure.detect_communities(memberships(spark, dict(enumerate(casts))))
    )

    labels = {member: label for member, label, _ in result}
    assert labels.keys() == set().union(*casts)
    assert [{labels[member] for member in team} for team in teams] == [
        {team[0]} for team in teams
    ]
    assert (labels["guest"], labels["alone"]) == ("a0", "alone")
    assert {label: size for _, label, size in result} == Counter(labels.values())


def test_communities_preserve_clique_among_many_pairs_and_avoid_pair_explosion(spark):
    clique = {f"c{i:02}" for i in range(20)}
    large_cast = {f"g{i:05}" for i in range(20_000)}
    casts = [clique, large_cast, *({f"p{i}", f"q{i}"} for i in range(2000))] * 2
    result_df = structure.detect_communities(memberships(spark, dict(enumerate(casts))))
    expected = [("c00", 20), ("g00000", 20_000), *((f"p{i}", 2) for i in range(2000))]
    assert_rows_equal(result_df.drop("character_id").distinct(), expected)


def test_no_remaining_merge_improves_modularity_with_single_candidate(spark):
    rng = Random(3)
    casts = [
        {f"{member:02}" for member in rng.sample(range(40), rng.choice([2, 3, 9]))}
        for _ in range(45)
    ]
    labels = dict(
        rows(
            modularity_communities(
                memberships(spark, dict(enumerate(casts))), nominees=1
            )
        )
    )

    volumes = Counter(labels[member] for cast in casts for member in cast)
    edge_weights = Counter()
    for cast in casts:
        for pair in combinations(sorted(map(labels.get, cast)), 2):
            edge_weights[pair] += 1 / (len(cast) - 1)
    assert len(volumes) > 1
    for left, right in combinations(sorted(volumes), 2):
        assert (
            edge_weights[left, right]
            <= volumes[left] * volumes[right] / volumes.total() + 1e-4
        )


def test_community_detection_does_not_broadcast(spark):
    teams = [{"a0", "a1", "a2"}, {"b0", "b1", "b2"}]
    memberships_df = memberships(spark, dict(enumerate([*teams, *teams, {"a0", "b0"}])))
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "1b"}):
        result = rows(modularity_communities(memberships_df, nominees=1))

    members_by_label = defaultdict(set)
    for member, label in result:
        members_by_label[label].add(member)
    assert sorted(members_by_label.values(), key=min) == teams


def test_communities_have_high_modularity(spark, large_dir):
    labels = {
        member: label
        for member, label, _ in rows(structure.character_communities(spark, large_dir))
    }
    label_counts = [
        Counter(map(labels.get, cast))
        for cast in load_current_casts(large_dir).values()
        if len(cast) > 1
    ]
    intra_weight = sum(
        size * (size - 1) / (counts.total() - 1)
        for counts in label_counts
        for size in counts.values()
    )
    volumes = Counter(label for counts in label_counts for label in counts.elements())
    assert (
        intra_weight / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.48
    )
