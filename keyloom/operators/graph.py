"""Iterative graph algorithms for traversals of arbitrary depth.

Each iteration is staged in the shared directory, which truncates the query plan and limits
recomputation after an executor failure to that executor's part of the current iteration. Staged
data is deleted once the next iteration is written. Joins are salted because high-degree nodes
cause skew.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, expr, greatest, least, lit

from keyloom.operators.frames import estimate_scan_bytes, union_all
from keyloom.operators.lookup import Salting, lookup_join
from keyloom.sources.registry import BucketSpec
from keyloom.sources.staging import release, stage, stage_bucketed, stage_with_metrics

# Compact the accumulated frontiers at this threshold to keep the query plan small.
_MAX_FRONTIERS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node in edges ``(high, low)``, ``high > low``.

    The component ID is its minimum node ID. In each iteration, every node picks its minimum
    neighbour as its parent. The edge to that parent is redirected to the grandparent, and all other
    edges are redirected to the parents of their endpoints. The edge count never grows, and path
    lengths halve until every component is a star graph.
    """
    edges = previous_edges = edges.withColumn("moved", lit(True))
    while True:
        edges, metrics = stage_with_metrics(edges, moved=count_if("moved"))
        release(previous_edges)
        previous_edges = edges
        if not metrics["moved"]:
            break
        parents = edges.groupBy("high").agg(F.min("low"))
        parent_lookups = {
            side: parents.toDF(side, f"{side}_parent") for side in ("high", "low")
        }
        edges = (
            lookup_join(edges, **parent_lookups)
            .selectExpr(
                "if(low = high_parent, high, high_parent) AS one",
                "coalesce(low_parent, low) AS other",
                "low != high_parent OR low_parent IS NOT NULL AS moved",
            )
            .filter("one != other")
            .groupBy(
                greatest("one", "other").alias("high"),
                least("one", "other").alias("low"),
            )
            .agg(F.max("moved").alias("moved"))
        )
    component_sizes = edges.groupBy("low").agg((F.count("*") + 1).alias("size"))
    return (
        lookup_join(edges, low=component_sizes)
        .selectExpr("high AS node", "low AS component", "size")
        .union(component_sizes.select("low", "low", "size"))
    )


def resolve_roots(nodes: DataFrame, separator: str) -> DataFrame:
    """Return ``(node, parent, root, depth, trail)`` for nodes ``(node, parent, label)``.

    Each parent must be null or reference another node. ``trail`` concatenates the labels from the
    root to the node. The last three columns are null for nodes whose ancestry contains a cycle.

    Uses pointer jumping, so each iteration doubles the distance covered. Depths are contiguous, so
    if an iteration resolves no new nodes, none of the remaining nodes can reach a root.
    """
    paths = nodes.selectExpr(
        "node",
        "parent",
        "parent AS next",
        "if(parent IS NULL, node, NULL) AS root",
        "0 AS depth",
        "label AS trail",
    )
    previous_resolved_count, previous_paths = 0, paths
    while True:
        paths, metrics = stage_with_metrics(
            paths, rooted=F.count("root"), climbing=F.count("next")
        )
        release(previous_paths)
        previous_paths = paths
        if not metrics["climbing"] or metrics["rooted"] == previous_resolved_count:
            break
        previous_resolved_count = metrics["rooted"]
        ancestors = paths.selectExpr(
            "node AS next", "struct(next, root, depth, trail) AS above"
        )
        extended_paths = lookup_join(
            paths.filter("next IS NOT NULL"), next=ancestors
        ).select(
            "node",
            "parent",
            "above.next",
            "above.root",
            expr("depth + above.depth + 1").alias("depth"),
            concat("above.trail", lit(separator), "trail").alias("trail"),
        )
        paths = paths.filter("next IS NULL").unionByName(extended_paths)
    return paths.selectExpr(
        "node",
        "parent",
        "root",
        "if(root IS NULL, NULL, depth) AS depth",
        "if(root IS NULL, NULL, trail) AS trail",
    )


def find_nearest_goals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, goal, hops)`` for every node that can reach a goal node.

    ``nodes`` is ``(node, name, is_goal)``. An edge ``(node, name, target)`` points to all nodes
    whose name equals its target. Ties in hop count are broken by the lowest goal ID. Both
    DataFrames are read more than once, so stage them first if they are expensive to compute.

    Runs a reverse breadth-first search from the goals, one hop per iteration. Targets are
    aggregated by name, so duplicate names don't cause join fan-out. Edges are bucketed by target
    once and never reshuffled, and each iteration writes only the newly visited nodes.
    """
    salting = Salting.of(edges, "target")
    salted_edges = edges.selectExpr("*", f"{salting.salt('target', 'node')} AS salt")
    bucketed_edges = stage_bucketed(
        salted_edges,
        BucketSpec.for_size(
            edges.sparkSession, estimate_scan_bytes(edges), "target", "salt"
        ),
    )
    visited = [
        nodes.filter("is_goal").selectExpr("node", "name", "node AS goal", "0 AS hops")
    ]
    for hops in count(1):
        targets = (
            visited[-1]
            .groupBy(col("name").alias("target"))
            .agg(F.min("goal").alias("goal"))
            .selectExpr("*", f"explode({salting.all_salts('target')}) AS salt")
        )
        frontier, metrics = stage_with_metrics(
            bucketed_edges.join(targets, ["target", "salt"])
            .groupBy("node", "name")
            .agg(F.min("goal").alias("goal"), lit(hops).alias("hops"))
            .join(union_all(visited), "node", "anti"),
            arrived=F.count("*"),
        )
        if not metrics["arrived"]:
            release(bucketed_edges, frontier)
            return union_all(visited).drop("name")
        if len(visited) == _MAX_FRONTIERS:
            previous_frontiers = visited
            visited = [stage(union_all(visited))]
            release(*previous_frontiers)
        visited.append(frontier)
