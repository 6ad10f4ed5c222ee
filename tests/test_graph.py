"""Tests comparing the rating graph's k-cores and connected components with brute-force results."""

import random
from collections import Counter, defaultdict

import pytest

from reelrank import schemas, settings
from reelrank.operators import graph
from reelrank.plans.reports import rating_graph_components, rating_graph_core
from reelrank.session import configured
from tests.brute_force import load_finite_ratings
from tests.helpers import assert_same_rows


def _edges(ratings):
    return [(("user", user), ("movie", movie)) for user, movie, *_ in ratings]


def _compute_expected_k_core(edges, min_degree):
    degrees = initial_degrees = Counter(node for edge in edges for node in edge)
    while degrees and min(degrees.values()) < min_degree:
        edges = [edge for edge in edges if min(map(degrees.get, edge)) >= min_degree]
        degrees = Counter(node for edge in edges for node in edge)
    return [
        (*node, degree, node in degrees, degrees[node])
        for node, degree in initial_degrees.items()
    ]


def _compute_expected_components(edges):
    neighbors = defaultdict(set)
    for user, movie in edges:
        neighbors[user].add(movie)
        neighbors[movie].add(user)
    rows = []
    while neighbors:
        component, frontier = set(), {next(iter(neighbors))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbors.pop, frontier)) - component
        users = [node_id for node_type, node_id in component if node_type == "user"]
        rows += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return rows


def _create_ratings_df(spark, pairs):
    return spark.createDataFrame([(*pair, 3.0, 1) for pair in pairs], schemas.RATINGS)


def _generate_path_edges(n_users):
    """Generate a path graph where user i rates movies i and i + 1, using randomized ids."""
    ids = random.Random(0).sample(range(-5_000, 5_000), n_users + 1)
    return [(ids[i], ids[i + offset]) for i in range(n_users) for offset in (0, 1)]


def test_k_core_on_sample_data(spark, site_dir):
    expected = _compute_expected_k_core(_edges(load_finite_ratings(site_dir)), 5)
    assert_same_rows(rating_graph_core(spark, site_dir), expected)


@pytest.mark.parametrize("min_degree", [4, 6])
def test_k_core_across_execution_plans(awkward, awkward_dir, any_limits, min_degree):
    expected = _compute_expected_k_core(
        _edges(load_finite_ratings(awkward_dir)), min_degree
    )
    assert_same_rows(graph.k_core_membership(awkward["ratings"], min_degree), expected)


def test_k_core_pruning_converges_on_long_path(spark):
    cycle_edges = [
        (9_000 + i, 9_000 + (i + offset) % 4) for i in range(4) for offset in (0, 1)
    ]
    pairs = _generate_path_edges(800) + cycle_edges
    assert_same_rows(
        graph.k_core_membership(_create_ratings_df(spark, pairs), 2),
        _compute_expected_k_core(_edges(pairs), 2),
    )


def test_connected_components_on_sample_data(spark, site_dir):
    expected = _compute_expected_components(_edges(load_finite_ratings(site_dir)))
    assert_same_rows(rating_graph_components(spark, site_dir), expected)


def test_connected_components_across_execution_plans(spark, awkward_dir, any_limits):
    expected = _compute_expected_components(_edges(load_finite_ratings(awkward_dir)))
    assert_same_rows(rating_graph_components(spark, awkward_dir), expected)


@pytest.mark.parametrize("rows_per_task", ["30", "500000"])
def test_each_long_path_forms_one_component(spark, rows_per_task):
    pairs = [
        pair
        for index, pair in enumerate(_generate_path_edges(600))
        if index not in (2, 501)
    ]
    with configured(spark, {settings.ROWS_PER_TASK: rows_per_task}):
        assert_same_rows(
            graph.connected_components(_create_ratings_df(spark, pairs)),
            _compute_expected_components(_edges(pairs)),
        )
