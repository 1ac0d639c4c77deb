"""Graph algorithms implemented as iterative joins and aggregations.

Any node may be a hub with a large share of all edges, so joins salt hot keys and aggregations
combine map-side. State is staged in shared storage between iterations, so losing an executor
costs at most the current iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    row_number,
    when,
)

from daybook.operators.joins import join_skewed
from daybook.operators.merge import union_all
from daybook.operators.skew import HotKeys
from daybook.scratch import StagedData, stage

# Two 64-bit values per node; converts a node count to a size estimate for the broadcast check.
_NODE_BYTES = 16

# Iterations in the same query plan reuse one shuffle of the edges.
_ITERATIONS_PER_PLAN = 5

# Caps shortcut length at about a million edges; longer chains use several shortcuts.
_DOUBLINGS = 20

# Number of paths per node used to build shortcuts, since any single path may be a dead end.
_PATHS_PER_NODE = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``links`` with its ``component``, identified by the component's smallest node.

    Each edge connects ``low`` and ``high`` (low < high). Alternates the large-star and small-star steps of
    Kiveris et al. (2014) until every node points directly to that smallest node. The edge count never
    grows, and a chain of n nodes converges in about log n iterations.
    """
    state = stage(links.select("high", "low"), links=F.count("*"), moved=F.count("*"))
    while state.figures["moved"]:
        with state:
            size = state.figures["links"] * _NODE_BYTES
            large_star_links = _large_star(state.rows, size)
            small_star_links = _small_star(
                large_star_links, size, HotKeys(state.rows, "high")
            )
            state = stage(small_star_links, links=F.count("*"), moved=count_if("moved"))
    members = state.rows.select(
        col("high").alias("node"), col("low").alias("component")
    )
    return members.union(state.rows.select("low").distinct().select("low", "low"))


def _large_star(links: DataFrame, size: int) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    parents = (
        links.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    return (
        join_skewed(links, parents, ["low"], "left", size=size)
        .groupBy("high", coalesce("parent", "low").alias("low"))
        .agg(bool_or(col("parent").isNotNull()).alias("moved"))
    )


def _small_star(links: DataFrame, size: int, busy: HotKeys) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    parents = links.groupBy("high").agg(F.min("low").alias("parent"))
    needs_relink = col("low") != col("parent")
    return (
        join_skewed(links, parents, ["high"], size=size, busy=busy)
        .select(
            when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
            col("parent").alias("low"),
            (needs_relink | col("moved")).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its ``out_weight``, ``in_weight`` and PageRank ``score`` after ``iterations``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Dangling nodes (no outgoing edges) distribute
    their score uniformly over all nodes. They behave identically, so they are lumped into one pool node until
    the last iteration (Ipsen and Selee, 2007), which avoids collecting their total between iterations.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    with stage(edges) as graph:
        is_sink = col("out_weight") == 0
        nodes = stage(
            _node_weights(graph.rows),
            count=F.count("*"),
            sinks=count_if(is_sink),
            pool=coalesce(F.min(when(is_sink, col("node"))), F.min("node")),
        )
        uniform_prob = 1 / max(nodes.figures["count"], 1)
        pool_node = lit(nodes.figures["pool"])
        lumped_node = when(is_sink, pool_node).otherwise(col("node"))
        lump_mapping = nodes.rows.select(
            col("node").alias("target"), lumped_node.alias("lump")
        )
        pool_transitions = lump_mapping.withColumns(
            {
                "source": pool_node,
                "share": lit(uniform_prob if nodes.figures["sinks"] else 0.0),
                "jump": lit(uniform_prob),
            }
        )
        transitions = stage(
            union_all(
                _build_transitions(graph.rows, nodes.rows, lump_mapping),
                pool_transitions,
            )
        )

    with transitions:
        hot_keys = HotKeys(transitions.rows, "source")
        size = nodes.figures["count"] * _NODE_BYTES
        new_score = F.sum(
            damping * col("share") * col("score") + (1 - damping) * col("jump")
        ).alias("score")
        scores = lump_mapping.groupBy(col("lump").alias("source")).agg(
            (F.count("*") * uniform_prob).alias("score")
        )
        for iteration in range(1, iterations + 1):
            group_key = col("target" if iteration == iterations else "lump").alias(
                "source"
            )
            scores = (
                join_skewed(
                    transitions.rows, scores, ["source"], size=size, busy=hot_keys
                )
                .groupBy(group_key)
                .agg(new_score)
            )
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = stage(scores).rows
    return nodes.rows.join(scores.withColumnRenamed("source", "node"), "node")


def _node_weights(edges: DataFrame) -> DataFrame:
    endpoints = union_all(
        edges.select(col("source").alias("node"), col("weight").alias("out_weight")),
        edges.select(col("target").alias("node"), col("weight").alias("in_weight")),
    )
    return (
        endpoints.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("out_weight", "in_weight")))
        .fillna(0)
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, lump_mapping: DataFrame
) -> DataFrame:
    """Return each edge with its transition probability (``share``) and its target's lumped node (``lump``)."""
    weighted_edges = join_skewed(
        edges, nodes.select(col("node").alias("source"), "out_weight"), ["source"]
    )
    return join_skewed(
        weighted_edges, lump_mapping, ["target"], busy=HotKeys(edges, "target")
    ).select(
        "source",
        "target",
        "lump",
        (col("weight") / col("out_weight")).alias("share"),
        lit(0.0).alias("jump"),
    )


def find_earliest_arrivals(
    edges: DataFrame, start_nodes: DataFrame, plain_iterations: int = 16
) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` in a temporal graph, with its earliest ``arrival``.

    ``start_nodes`` has the same two columns. An edge from ``source`` to ``target`` can be traversed only if
    the source is reached by the edge's ``time``. Each iteration expands only the frontier (nodes whose
    arrival improved in the previous iteration), until the frontier is empty.

    A search that exceeds ``plain_iterations`` indicates a long chain, so later iterations add shortcuts
    of 2, 4, 8... edges (path doubling). These are real paths, so they affect convergence but not the result.
    """
    distinct_edges = stage(edges.select("source", "target", "time").distinct()).rows
    paths = distinct_edges.selectExpr(
        "source", "target", "time AS departs", "time AS arrives"
    )
    hot_sources = HotKeys(paths, "source")
    hot_targets = HotKeys(paths, "target")
    metrics = {"reached": F.count("*"), "improved": count_if("improved")}

    state = stage(start_nodes.withColumn("improved", lit(True)), **metrics)
    shortcuts = None
    for iteration in count(1):
        if not state.figures["improved"]:
            return state.rows.drop("improved")
        with state:
            if iteration >= 4 and iteration.bit_count() == 1:
                paths = stage(_prune_paths(paths, state, hot_targets)).rows
            if 0 < iteration - plain_iterations <= _DOUBLINGS and (
                not shortcuts or shortcuts.figures["paths"]
            ):
                shortcuts = _double_paths(shortcuts.rows if shortcuts else paths)
                paths = paths.unionByName(shortcuts.rows)
            state = stage(_advanced(state, paths, hot_sources), **metrics)


def _advanced(state: StagedData, paths: DataFrame, busy: HotKeys) -> DataFrame:
    """Update arrivals by relaxing every path that departs a frontier node at or after that node's arrival."""
    frontier = state.rows.where("improved").selectExpr("node AS source", "arrival")
    size = state.figures["improved"] * _NODE_BYTES
    traversed = join_skewed(
        paths,
        frontier,
        ["source"],
        "left_semi",
        expr("departs >= arrival"),
        size=size,
        busy=busy,
    )
    earliest = least(F.min("arrival"), F.min("arrives"))
    return (
        union_all(state.rows, traversed.selectExpr("target AS node", "arrives"))
        .groupBy("node")
        .agg(
            earliest.alias("arrival"),
            (~earliest.eqNullSafe(F.min("arrival"))).alias("improved"),
        )
    )


def _prune_paths(paths: DataFrame, state: StagedData, busy: HotKeys) -> DataFrame:
    """Drop paths that cannot improve their target's known arrival. After a few iterations, most cannot."""
    known_arrivals = state.rows.selectExpr("node AS target", "arrival")
    size = state.figures["reached"] * _NODE_BYTES
    return join_skewed(
        paths,
        known_arrivals,
        ["target"],
        "left_anti",
        expr("arrives >= arrival"),
        size=size,
        busy=busy,
    )


def _double_paths(paths: DataFrame) -> StagedData:
    """Build paths of twice the length by self-joining a few extendable paths per node."""
    last_departures = paths.groupBy(col("source").alias("target")).agg(
        F.max("departs").alias("last_departure")
    )
    extendable_paths = join_skewed(
        paths,
        last_departures,
        ["target"],
        "left_semi",
        expr("last_departure >= arrives"),
    )
    latest_first = Window.partitionBy("source").orderBy(
        desc("departs"), "arrives", "target"
    )
    # Spark applies this limit before the shuffle, so each task shuffles only a few paths even for a hub.
    ranked = extendable_paths.withColumn("place", row_number().over(latest_first))
    with stage(ranked.where(col("place") <= _PATHS_PER_NODE)) as segments:
        next_segments = segments.rows.selectExpr(
            "source AS target",
            "target AS next_target",
            "departs AS next_departs",
            "arrives AS next_arrives",
        )
        joined = join_skewed(
            segments.rows,
            next_segments,
            ["target"],
            where=expr("next_departs >= arrives"),
        )
        doubled = joined.selectExpr(
            "source", "next_target AS target", "departs", "next_arrives AS arrives"
        )
        return stage(doubled.where("source != target").distinct(), paths=F.count("*"))
