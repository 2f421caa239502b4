"""Check connected components and PageRank against exact reference solutions."""

import random
from collections import defaultdict

import numpy as np
import pytest

from cinemetry.operators.components import connected_components
from cinemetry.operators.page_rank import page_rank
from cinemetry.operators.teams import TeamNetwork
from cinemetry.plans.catalogue.directors import director_influence
from tests.support import assert_same_rows, read_dataset_rows, create_df, parse_tags


def create_teams_df(spark, teams):
    return create_df(spark, "team array<string>", [(team,) for team in teams])


def build_adjacency(teams):
    adjacency = defaultdict(set)
    for team in teams:
        for node in team if len(team) > 1 else []:
            adjacency[node] |= set(team) - {node}
    return adjacency


def assert_aggregates_each_neighbor_once(network, teams):
    """Check each node's degree and neighbor sum. Node IDs must be numeric strings, as they are also used as shares."""
    actual = network.gather(network.nodes().selectExpr("node", "double(node) AS share"))
    expected = [
        (node, float(node), len(neighbors), sum(map(float, neighbors)))
        for node, neighbors in build_adjacency(teams).items()
    ]
    assert_same_rows(actual, expected)


def compute_exact_pagerank(teams):
    adjacency = build_adjacency(teams)
    index = {node: i for i, node in enumerate(adjacency)}
    matrix = np.eye(len(index))
    for node, neighbors in adjacency.items():
        for neighbor in neighbors:
            matrix[index[node], index[neighbor]] -= 0.85 / len(adjacency[neighbor])
    ranks = np.linalg.solve(matrix, np.full(len(index), 0.15))
    return [(node, len(adjacency[node]), float(ranks[i])) for node, i in index.items()]


def test_components_of_long_chain_star_and_isolated_node(spark, either_scale):
    chain = [f"c{i:03d}" for i in range(300)]
    random.Random(0).shuffle(chain)
    spokes = [f"s{i:03d}" for i in range(200)]
    teams = (
        [chain[i : i + 2] for i in range(299)]
        + [["z-hub", spoke] for spoke in spokes]
        + [["alone"], [], None]
    )
    expected = [(node, "c000") for node in chain] + [
        (node, "s000") for node in [*spokes, "z-hub"]
    ]
    assert_same_rows(
        connected_components(create_teams_df(spark, teams * 2), "team"),
        [*expected, ("alone", "alone")],
    )


def test_page_rank_of_stars_chains_and_cliques(spark, either_scale):
    teams = [["hub", f"s{i}"] for i in range(300)] + [
        [f"c{i}", f"c{i + 1}"] for i in range(40)
    ]
    teams += [["c0", *"abcdef"], [*"abc"], [*"cba"], ["alone"], []]
    assert_same_rows(
        page_rank(create_teams_df(spark, teams), "team"),
        compute_exact_pagerank(teams),
        tolerance=0.005,
    )


def test_page_rank_without_materializing_edges_of_large_teams(spark):
    rng = random.Random(1)
    nodes = [f"p{i}" for i in range(120)]
    teams = [nodes[:40], nodes[1:41], nodes[30:60], nodes[70:80]]
    teams += [rng.sample(nodes, rng.randint(2, 4)) for _ in range(60)]
    ranks = page_rank(create_teams_df(spark, teams), "team", largest_listed_team=4)
    assert_same_rows(ranks, compute_exact_pagerank(teams), tolerance=0.005)


def test_overlapping_large_teams_have_bounded_row_count_per_member(spark):
    nodes = list(map(str, range(400)))
    teams = [
        nodes,
        *(nodes[i * 20 : i * 20 + 20] for i in range(20)),
        *(nodes[i::20] for i in range(20)),
    ]
    network = TeamNetwork.of(
        create_teams_df(spark, teams), "team", largest_listed_team=8
    )
    assert_aggregates_each_neighbor_once(network, teams)
    assert network._circles.drawn.rows.count() == 400 * 7


def test_neighbors_are_counted_once_for_members_of_few_or_many_large_teams(
    spark, as_if_large
):
    rng = random.Random(2)
    nodes = list(map(str, range(150)))
    teams = [
        [*nodes[: rng.randint(0, 3)], *rng.sample(nodes[3:], 12)] for _ in range(16)
    ]
    teams += [rng.sample(nodes, rng.randint(2, 8)) for _ in range(60)] + [
        ["0", "149"],
        ["0", "1"],
    ]
    assert_aggregates_each_neighbor_once(
        TeamNetwork.of(create_teams_df(spark, teams), "team", largest_listed_team=8),
        teams,
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_director_influence(spark, request, data):
    data_dir = request.getfixturevalue(data)
    teams = [
        parse_tags(movie["directors"])
        for movie in read_dataset_rows(data_dir, "movies")
    ]
    assert_same_rows(
        director_influence(spark, str(data_dir)),
        compute_exact_pagerank(teams),
        tolerance=0.005,
    )
