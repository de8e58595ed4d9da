"""Explode documents into long format, with one row per terminal node of a traversal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyloom.functions.quoting import identifier
from keyloom.functions.trees import LEAF_PATHS, TreeTraversal
from keyloom.functions.variants import Json


def explode_tree(
    df: DataFrame,
    keep_columns: Sequence[str],
    document: Json,
    traversal: TreeTraversal,
    *,
    with_root: bool = False,
) -> DataFrame:
    """Return ``keep_columns`` and the fields of each terminal node of ``traversal`` in ``document``.

    Levels up to the typical document depth are expanded by chained generators, which support Spark
    code generation. Only deeper nodes fall back to interpreted traversal with no depth limit. No
    shuffle is required.

    With ``with_root``, each input row also emits its root node, so no input row is dropped.
    """
    quoted_columns = [identifier(name) for name in keep_columns]
    child_sql = (
        f"if(_member IS NULL, _node, {traversal.typed(traversal.child)}) AS _node"
    )

    entries_sql = f"map_entries({document.members()})"
    if with_root:
        entries_sql = f"concat(coalesce({entries_sql}, array()), array(NULL))"
    nodes = df.selectExpr(
        *quoted_columns,
        f"{traversal.typed(traversal.root)} AS _node",
        _posexplode_sql(entries_sql),
    )

    # Terminal nodes pass through as a single null member. Other nodes drop their value before the
    # explode; otherwise every child row would contain a copy of the parent's entire subtree.
    parent_sql = (
        f"if(_members IS NULL, _node, {traversal.without_value('_node')}) AS _node"
    )
    for _ in range(traversal.usual_depth - 1):
        nodes = (
            nodes.selectExpr(*quoted_columns, child_sql)
            .selectExpr("*", f"{traversal.members} AS _members")
            .selectExpr(*quoted_columns, parent_sql, "_members")
            .selectExpr(
                *quoted_columns,
                "_node",
                _posexplode_sql("coalesce(_members, array(NULL))"),
            )
        )
    return _explode_remaining_levels(
        nodes.selectExpr(*quoted_columns, child_sql),
        quoted_columns,
        traversal,
        "inline",
    )


def explode_leaf_paths(
    df: DataFrame, keep_columns: Sequence[str], document: Json
) -> DataFrame:
    """Return ``keep_columns`` and the ``path`` of every leaf, without extracting values.

    A single cast to nested maps exposes the upper-level keys without copying values out of the
    document, which is much faster than :func:`explode_tree`. Every input row produces at least one
    output row; the path is null or empty where there is no leaf.
    """
    quoted_columns = [identifier(name) for name in keep_columns]
    depth = LEAF_PATHS.usual_depth
    nested_maps = document.cast("map<string, " * depth + "variant" + ">" * depth)
    path_sql = "CASE WHEN _is_leaf THEN path WHEN _key IS NOT NULL THEN concat(path, array(_key)) END"

    nodes = df.selectExpr(
        *quoted_columns, f"{nested_maps} AS _below", "array() AS path"
    )
    for _ in range(depth):
        nodes = (
            nodes.selectExpr("*", "_below IS NULL AS _is_leaf")
            .selectExpr("*", "explode_outer(_below) AS (_key, _value)")
            .selectExpr(*quoted_columns, "_value AS _below", f"{path_sql} AS path")
        )
    node_sql = f"{LEAF_PATHS.typed('struct(path, _below)')} AS _node"
    return _explode_remaining_levels(
        nodes.selectExpr(*quoted_columns, node_sql),
        quoted_columns,
        LEAF_PATHS,
        "inline_outer",
    ).drop("value")


def _explode_remaining_levels(
    nodes: DataFrame,
    quoted_columns: Sequence[str],
    traversal: TreeTraversal,
    generator: str,
) -> DataFrame:
    """Return the terminal nodes at or below each ``_node``, at any depth."""
    descendants_sql = f"if({traversal.members} IS NULL, NULL, {traversal.ends_from('array(_node)')}) AS _deeper"
    terminal_nodes_sql = f"{generator}(coalesce(_deeper, array(_node)))"
    return nodes.selectExpr("*", descendants_sql).selectExpr(
        *quoted_columns, terminal_nodes_sql
    )


def _posexplode_sql(members_sql: str) -> str:
    return f"posexplode({members_sql}) AS (_at, _member)"
