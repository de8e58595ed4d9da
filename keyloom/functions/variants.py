"""Accessors for JSON parsed as a variant. Type mismatches yield null instead of failing the job."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from keyloom.functions.quoting import identifier, let, literal

KeyPath = tuple[str, ...]

# Path segment that selects the first element of an array known to be non-empty.
FIRST = 0

# Casting to an empty struct tests for an object without decoding its members.
OPAQUE = "struct<>"


@dataclass(frozen=True)
class Json:
    """The JSON value at ``path`` within ``root``, a SQL expression of type variant.

    Path navigation adds no cost: the path is compiled into the single cast that reads the value.
    Keys are matched exactly and may contain any character. All methods except ``child`` return SQL.
    """

    root: str
    path: KeyPath = ()

    def child(self, *keys: str) -> Json:
        """Return the nested value at ``keys``, descending one level per key."""
        return Json(self.root, self.path + keys)

    def cast(self, data_type: str) -> str:
        """Cast the value to a Spark type. Parts that can't be cast become null."""
        for key in reversed(self.path):
            type_prefix = "array<" if key == FIRST else f"struct<{identifier(key)}: "
            data_type = f"{type_prefix}{data_type}>"
        accessors = (
            "[0]" if key == FIRST else f".{identifier(key)}" for key in self.path
        )
        return f"try_cast({self.root} AS {data_type}){''.join(accessors)}"

    def variant(self) -> str:
        """Extract the value as a standalone variant."""
        return self.cast("variant") if self.path else self.root

    def text(self) -> str:
        """Cast to string: strings are unquoted, JSON null is null, the rest is compact JSON."""
        return self.cast("string")

    def compact(self) -> str:
        """Serialize to compact JSON with sorted keys, quoted strings and JSON null as ``null``."""
        return f"to_json({self.variant()})"

    def members(self, value_type: str = "variant") -> str:
        """Cast a JSON object to a map."""
        return self.cast(f"map<string, {value_type}>")

    def keys(self) -> str:
        """Extract the keys of a JSON object."""
        return f"map_keys({self.members(OPAQUE)})"

    def elements(self, element_type: str = "variant") -> str:
        """Cast a JSON array to a Spark array."""
        return self.cast(f"array<{element_type}>")

    def is_object(self) -> str:
        """Test whether the value is an object. String-encoded objects don't count."""
        return f"({self.cast(OPAQUE)} IS NOT NULL)"

    def is_array(self) -> str:
        """Test whether the value is an array. String-encoded arrays don't count."""
        return f"({self.elements(OPAQUE)} IS NOT NULL)"

    def kind(self) -> str:
        """Get the JSON type (object, array, string, number, boolean, null); SQL null if absent."""
        if self.path:
            return let("_value", self.variant(), Json("_value").kind())
        return (
            f"CASE WHEN {self.is_object()} THEN 'object' WHEN {self.is_array()} THEN 'array'"
            f" WHEN {self.root} IS NOT NULL THEN coalesce(map('STRING', 'string',"
            f" 'BOOLEAN', 'boolean', 'VOID', 'null')[schema_of_variant({self.root})], 'number') END"
        )

    def if_kind(self, expected_kind: str, data_type: str) -> str:
        """Cast the value to ``data_type`` if its JSON type is ``expected_kind``; otherwise null."""
        return f"if({self.kind()} = {literal(expected_kind)}, {self.cast(data_type)}, NULL)"

    def without(self, keys: Collection[str]) -> str:
        """Serialize an object to compact JSON excluding ``keys``; null if no members remain."""
        remaining = self.members()
        if keys:
            excluded_keys = ", ".join(map(literal, sorted(keys)))
            remaining = f"map_filter({remaining}, (_key, _value) -> _key NOT IN ({excluded_keys}))"
        return let(
            "_others", remaining, "if(size(_others) > 0, to_json(_others), NULL)"
        )
