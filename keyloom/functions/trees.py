"""SQL expressions that traverse an arbitrarily nested document within a single row.

A recursive CTE would run one Spark job per level and is subject to a row limit. Traversing each
document within its row requires no shuffle and no maximum depth setting.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from keyloom.functions.keyed import entries_to_map
from keyloom.functions.parsing import parse_embedded
from keyloom.functions.quoting import let, literal
from keyloom.functions.variants import Json

# Levels are expanded in batches of these sizes, so that a fully traversed document skips the larger
# batches entirely. Their total far exceeds the JSON parser's depth limit.
_RUN_LENGTHS = "array(4, 32, 1024, 32768)"

NODE = Json("_node.value")
MEMBER = Json("_member.value")
MEMBER_TYPE = "struct<key: string, value: variant>"

OBJECT_MEMBERS = f"map_entries({NODE.members()})"
ARRAY_MEMBERS = f"CAST(arrays_zip(array(), {NODE.elements()}) AS array<{MEMBER_TYPE}>)"
ANY_MEMBERS = f"coalesce({OBJECT_MEMBERS}, {ARRAY_MEMBERS})"
MEMBER_POINTER = (
    "concat(_node.pointer, '/',"
    " coalesce(replace(replace(_member.key, '~', '~0'), '/', '~1'), string(_at)))"
)


@dataclass(frozen=True)
class TreeTraversal:
    """A breadth-first traversal of a JSON object, starting from its top-level members.

    Each node is a struct of its ``value`` and the context fields propagated from its parent.

    Attributes:
        carried: Names and types of the context fields, which precede the value.
        root: The node that represents the object itself.
        members: SQL over ``_node`` that returns the array of ``(key, value)`` entries to visit,
            or null for a leaf. Array elements have a null key.
        child: SQL over ``_node``, ``_member`` and its index ``_at`` that builds the child node.
            It may reference the parent's context fields, but not the parent's value.
        usual_depth: Typical nesting depth of the documents. Only affects performance.
    """

    carried: Mapping[str, str]
    root: str
    members: str
    child: str
    usual_depth: int

    @property
    def node_type(self) -> str:
        """The Spark SQL type of a node."""
        fields = "".join(
            f"{name}: {data_type}, " for name, data_type in self.carried.items()
        )
        return f"struct<{fields}value: variant>"

    def typed(self, node: str) -> str:
        """Cast a struct expression to the node type."""
        return f"CAST({node} AS {self.node_type})"

    def without_value(self, node: str) -> str:
        """Set a node's value to null, keeping its context fields."""
        return self.typed(
            f"struct({', '.join(f'{node}.{name}' for name in self.carried)}, NULL)"
        )

    def ends(self, document: Json) -> str:
        """Collect the leaf nodes in breadth-first order. A non-object document has none."""
        top_level_nodes = self._children(f"map_entries({document.members()})")
        return self.ends_from(let("_node", self.typed(self.root), top_level_nodes))

    def ends_from(self, nodes: str) -> str:
        """Collect the leaves of the subtrees rooted at ``nodes``, expanding one level per step."""
        leaves = "filter(_walk.open, (_ended, _i) -> _below[_i] IS NULL)"
        next_state = let(
            "_below",
            f"transform(_walk.open, _node -> {self._children(self.members)})",
            f"struct(concat(_walk.done, {leaves}) AS done, flatten(array_compact(_below)) AS open)",
        )
        has_open_nodes = "size(_walk.open) > 0"
        step = f"if({has_open_nodes}, {next_state}, _walk)"
        step_batch = f"aggregate(sequence(1, _steps), _walk, (_walk, _step) -> {step})"
        state_type = (
            f"struct<done: array<{self.node_type}>, open: array<{self.node_type}>>"
        )
        depth_error = "raise_error('A document is nested too deeply to be walked')"
        return (
            f"aggregate({_RUN_LENGTHS}, CAST(struct(array(), {nodes}) AS {state_type}),"
            f" (_walk, _steps) -> if({has_open_nodes}, {step_batch}, _walk),"
            f" _walk -> if({has_open_nodes}, {depth_error}, _walk.done))"
        )

    def _children(self, members: str) -> str:
        return f"transform({members}, (_member, _at) -> {self.typed(self.child)})"


def _decoding_child() -> str:
    """Build a child node, decoding its value if it is a string-encoded object or array."""
    container_start_pattern = literal(r"^\s*[\[{]")
    may_contain_json = (
        f"NOT {MEMBER.is_object()} AND NOT {MEMBER.is_array()}"
        f" AND {MEMBER.text()} RLIKE {container_start_pattern}"
    )
    raw_node = f"named_struct('p', {MEMBER_POINTER}, 'd', _node.decode_count, 'v', _member.value)"
    decoded_node = (
        f"named_struct('p', {MEMBER_POINTER}, 'd', _node.decode_count + 1, 'v', _inner)"
    )
    decoded_or_raw = let(
        "_inner",
        parse_embedded(MEMBER).variant(),
        f"if(_inner IS NULL, {raw_node}, {decoded_node})",
    )
    return f"if({may_contain_json}, {decoded_or_raw}, {raw_node})"


# A leaf is a non-object reached through objects only: arrays and JSON nulls are leaves, and empty
# objects are dropped. These traversals identify leaves by key path, JSON Pointer and dotted name.
LEAF_PATHS = TreeTraversal(
    carried={"path": "array<string>"},
    root="struct(array(), NULL)",
    members=OBJECT_MEMBERS,
    child="struct(array_append(_node.path, _member.key), _member.value)",
    usual_depth=3,
)
LEAF_POINTERS = TreeTraversal(
    carried={"pointer": "string"},
    root="struct('', NULL)",
    members=OBJECT_MEMBERS,
    child=f"struct({MEMBER_POINTER}, _member.value)",
    usual_depth=3,
)
_LEAF_NAMES = TreeTraversal(
    carried={"key": "string"},
    root="struct(NULL, NULL)",
    members=OBJECT_MEMBERS,
    child="struct(concat_ws('.', _node.key, _member.key), _member.value)",
    usual_depth=3,
)

# Traverses both objects and arrays down to their scalar values.
SCALARS = TreeTraversal(
    carried={"pointer": "string"},
    root="struct('', NULL)",
    members=ANY_MEMBERS,
    child=f"struct({MEMBER_POINTER}, _member.value)",
    usual_depth=5,
)

# Like SCALARS, but also traverses string-encoded JSON and counts the decodes along each path.
DECODED_SCALARS = TreeTraversal(
    carried={"pointer": "string", "decode_count": "int"},
    root="struct('', 0, NULL)",
    members=ANY_MEMBERS,
    child=_decoding_child(),
    usual_depth=3,
)


def flatten_to_map(document: Json) -> str:
    """Flatten a document to a map keyed by dotted path, keeping the deepest leaf on collision."""
    return entries_to_map(_LEAF_NAMES.ends(document))


def unflatten_to_json(leaves: str) -> str:
    """Build compact JSON from a non-empty array of ``(path, value)``, inverting ``LEAF_PATHS``.

    Leaves are sorted by path. Each one closes the objects it doesn't share with the previous leaf
    and opens its own, so serialization takes a single pass regardless of depth.
    """
    serialized_leaf = "struct(_leaf.path AS path, to_json(_leaf.value) AS json)"
    sorted_leaves = f"sort_array(transform({leaves}, _leaf -> {serialized_leaf}))"

    prev_path = "_leaves[_i - 1].path"
    key_matches = (
        f"zip_with(_leaf.path, {prev_path}, (_mine, _other) -> _mine <=> _other)"
    )
    no_common_prefix = f"_i = 0 OR _leaf.path[0] != {prev_path}[0]"
    suffix_start = (
        f"if({no_common_prefix}, 1, int(array_position({key_matches}, false)))"
    )

    closing_braces = (
        f"if(_i = 0, '', concat(repeat('}}', size({prev_path}) - _from), ','))"
    )
    escape_pattern = literal(r'["\\\x00-\x1f]')
    quoted_key = f"""if(_key RLIKE {escape_pattern}, to_json(_key::variant), concat('"', _key, '"'))"""
    suffix_keys = (
        f"transform(slice(_leaf.path, _from, size(_leaf.path)), _key -> {quoted_key})"
    )
    fragment = (
        f"concat({closing_braces}, array_join({suffix_keys}, ':{{'), ':', _leaf.json)"
    )

    fragments = (
        f"transform(_leaves, (_leaf, _i) -> {let('_from', suffix_start, fragment)})"
    )
    final_braces = "repeat('}', size(try_element_at(_leaves, -1).path))"
    return let(
        "_leaves",
        sorted_leaves,
        f"concat('{{', array_join({fragments}, ''), {final_braces})",
    )
