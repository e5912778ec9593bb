import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support.compare import make_df, rows
from wardlens.operators.graphs import groups as grouping
from wardlens.operators.graphs import spread
from wardlens.operators.graphs.groups import detect_communities, connected_components
from wardlens.operators.graphs.ranking import page_rank
from wardlens.operators.graphs.spread import earliest_arrivals
from wardlens.sources.folders import Folder, shared_folder

WEIGHTED_EDGE_SCHEMA = "a long, b long, weight long"


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE coalescing disabled, so small graphs span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def groups(labels_df):
    members = defaultdict(set)
    for node, label in rows(labels_df):
        members[label].add(node)
    return sorted(members.values(), key=min)


def list_temp_dirs(spark):
    return set(Folder(spark, f"{shared_folder(spark)}/wardlens").names())


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_finds_chain_star_and_pair(
    scattered, monkeypatch, edges_per_task
):
    monkeypatch.setattr(grouping, "EDGES_PER_CHUNK", edges_per_task)
    dirs_before = list_temp_dirs(scattered)
    edges = [
        *pairwise(range(600)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-5, 2**40),
    ]
    edges_df = make_df(
        scattered, edges + edges[:9] + [(7, 7)], "a long, b long"
    ).repartition(4)
    expected = [{-5, 2**40}, set(range(600)), set(range(1000, 1300))]
    assert groups(connected_components(edges_df)) == expected
    assert len(list_temp_dirs(scattered) - dirs_before) == 1


def test_earliest_arrivals_match_per_second_simulation(scattered):
    rng = random.Random(11)
    starts = [rng.randrange(100) for _ in range(250)]
    contacts = [
        (*rng.sample(range(120), 2), ts, ts + rng.choice([1, 2, 30])) for ts in starts
    ]
    contacts += [(a, b, 60, 61) for a, b in pairwise([0, *range(200, 400)])]
    seeds = {0: 50, 1: 70, 999: 5}

    expected = {}
    for second in range(140):
        expected = {node: ts for node, ts in seeds.items() if ts == second} | expected
        active_edges = [
            {a, b} for a, b, start, end in contacts if start <= second < end
        ]
        while frontier_edges := [
            pair for pair in active_edges if len(pair & expected.keys()) == 1
        ]:
            expected = dict.fromkeys(set.union(*frontier_edges), second) | expected

    arrivals_df = earliest_arrivals(
        make_df(scattered, contacts, "a long, b long, start long, end long"),
        make_df(scattered, list(seeds.items()), "node long, reached long"),
    )
    assert dict(rows(arrivals_df)) == expected


def test_each_iteration_expands_only_frontier_nodes(spark, monkeypatch):
    original_offers = spread._offers
    candidates = []
    dirs_before = list_temp_dirs(spark)

    def spy_offers(contacts, frontier):
        candidates.append(sorted(rows(original_offers(contacts, frontier))))
        return original_offers(contacts, frontier)

    monkeypatch.setattr(spread, "_offers", spy_offers)
    contacts = [(1, 2, 10, 11), (2, 3, 20, 21), (3, 4, 5, 6), (8, 9, 0, 99)]
    earliest_arrivals(
        make_df(spark, contacts, "a long, b long, start long, end long"),
        make_df(spark, [(1, 0)], "node long, reached long"),
    )
    assert candidates == [[(2, 10)], [(1, 10), (3, 20)], [(2, 20)]]
    assert len(list_temp_dirs(spark) - dirs_before) == 1


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(13)
    edges = {tuple(rng.sample(range(20), 2)): rng.randint(1, 50) for _ in range(50)}
    # Add a dangling node and a two-node rank sink that makes power iteration oscillate.
    edges |= {(0, 20): 5, (1, 21): 30, (21, 22): 1, (22, 21): 1}
    nodes = sorted({node for edge in edges for node in edge})
    transitions = np.array(
        [[edges.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport)

    scores = dict(
        rows(
            page_rank(
                make_df(
                    spark, [(*e, w) for e, w in edges.items()], WEIGHTED_EDGE_SCHEMA
                )
            )
        )
    )
    assert scores == pytest.approx(dict(zip(nodes, exact)), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_hub_nodes_do_not_merge_communities(spark):
    rng = random.Random(17)
    teams = [set(range(first, first + 6)) for first in range(0, 60, 10)]
    edges = [
        (*pair, rng.randint(80, 120))
        for team in teams
        for pair in combinations(team, 2)
    ]
    edges += [(node, hub, 30) for team in teams for node in team for hub in (100, 101)]
    communities = groups(
        detect_communities(make_df(spark, edges, WEIGHTED_EDGE_SCHEMA))
    )
    assert [members - {100, 101} for members in communities] == teams


def test_communities_merge_until_convergence(spark):
    # Each level can only merge pairs of adjacent blocks in the chain, so 64 nodes need six levels.
    chain = [
        (node - 1, node, 100 - (node & -node).bit_length()) for node in range(1, 64)
    ]
    dirs_before = list_temp_dirs(spark)
    communities_df = detect_communities(
        make_df(spark, [*chain, (100, 101, 10**9)], WEIGHTED_EDGE_SCHEMA),
        min_share=0.01,
    )
    assert groups(communities_df) == [set(range(64)), {100, 101}]
    assert len(list_temp_dirs(spark) - dirs_before) == 1
