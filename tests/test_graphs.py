"""Tests graph algorithms against reference implementations on a graph with a hub, a long chain and dangling nodes."""

from collections import Counter
from itertools import pairwise
from math import inf
from random import Random
from unittest.mock import Mock

import pandas as pd
import pytest

from daybook.operators import graphs
from daybook.operators.graphs import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
)


def random_edges() -> list[tuple[int, int]]:
    rng = Random(5)
    hub_edges = [
        (150, node) if node % 2 else (node, 150)
        for node in range(100, 220)
        if node != 150
    ]
    chain_edges = list(pairwise(rng.sample(range(300, 420), 120)))
    return (
        hub_edges
        + chain_edges
        + [tuple(rng.sample(range(-20, 110), 2)) for _ in range(90)]
    )


EDGES = random_edges()
NODES = {node for edge in EDGES for node in edge}


def test_components_are_labelled_with_minimum_node_id(either_spark):
    components = {node: {node} for node in NODES}
    for left, right in EDGES:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    edges_df = either_spark.createDataFrame(
        sorted({(min(edge), max(edge)) for edge in EDGES}), "low long, high long"
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(
        (node, min(components[node])) for node in NODES
    )


def test_page_rank_matches_power_iteration(either_spark):
    weights = Counter(EDGES + EDGES[::3])
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(NODES, dangling_mass / len(NODES))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(NODES) + 0.85 * contributions[node] for node in NODES
        }

    edges_df = either_spark.createDataFrame(
        [(*edge, weights[edge]) for edge in weights], ["source", "target", "weight"]
    )
    assert {
        row.node: row.score for row in page_rank(edges_df, 7).collect()
    } == pytest.approx(scores, rel=1e-9)


def test_earliest_arrivals_follow_only_time_respecting_paths(either_spark):
    slow_direct_path = [(1, 6, 9), (6, 7, 9)]
    fast_indirect_paths = [
        (1, 2, 3),
        (2, 3, 3),
        (3, 4, 3),
        (4, 5, 4),
        (5, 6, 4),
        (6, 7, 5),
        (6, 8, 4),
    ]
    early_or_back_edges = [(1, 9, 2), (8, 10, 3), (7, 1, 8)]
    edges_df = either_spark.createDataFrame(
        slow_direct_path + fast_indirect_paths + early_or_back_edges,
        ["source", "target", "time"],
    )
    arrivals_df = find_earliest_arrivals(
        edges_df, either_spark.createDataFrame([(1, 3)], ["node", "arrival"])
    )
    assert sorted(arrivals_df.collect()) == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 3),
        (5, 4),
        (6, 4),
        (7, 5),
        (8, 4),
    ]


def test_shortcutting_preserves_earliest_arrivals_on_long_chain(spark):
    rng = Random(8)
    chain_edges = [(node, node + 1, node // 50) for node in range(500)]
    edges = chain_edges + [
        (rng.randrange(520), rng.randrange(500, 520), rng.randrange(12))
        for _ in range(30)
    ]
    expected = {0: 0}
    while updates := {
        target: time
        for source, target, time in edges
        if expected.get(source, inf) <= time < expected.get(target, inf)
    }:
        expected |= updates

    edges_df = spark.createDataFrame(
        pd.DataFrame(edges, columns=["source", "target", "time"])
    )
    arrivals_df = find_earliest_arrivals(
        edges_df, spark.sql("SELECT 0L AS node, 0L AS arrival"), plain_iterations=1
    )
    assert dict(arrivals_df.collect()) == expected


def test_shortcutting_converges_quickly_despite_later_dead_end_edges(
    spark, monkeypatch
):
    chain_edges = [(node, node + 1, 0) for node in range(500)]
    sink_edges = [(node, 9_999, 1_000 - node) for node in range(501)]
    branch_edges = [
        (node + offset, node + offset + 1_000, 7)
        for node in range(501)
        for offset in (0, 1_000)
    ]
    edges_pdf = pd.DataFrame(
        chain_edges + sink_edges + branch_edges, columns=["source", "target", "time"]
    )
    monkeypatch.setattr(graphs, "_advanced", Mock(wraps=graphs._advanced))

    start_df = spark.sql("SELECT 0L AS node, 0L AS arrival")
    arrivals = dict(
        find_earliest_arrivals(
            spark.createDataFrame(edges_pdf), start_df, plain_iterations=1
        ).collect()
    )
    assert arrivals == {0: 0, 9_999: 500} | {
        target: time for _, target, time in chain_edges + branch_edges
    }
    assert graphs._advanced.call_count < 20
