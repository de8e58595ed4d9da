"""Column groups: strategies for flattening part of a document into columns.

A view consists of the envelope columns followed by a list of groups. Each group defines how to
extract a document's keys for discovery and how to build columns from the discovered keys.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from keyloom.functions.keyed import keyed_object
from keyloom.functions.parsing import parse_embedded, parse_embedded_elements
from keyloom.functions.quoting import identifier, literal
from keyloom.functions.trees import flatten_to_map
from keyloom.functions.variants import OPAQUE, Json, KeyPath
from keyloom.plans.projection import DOCUMENT, ViewColumn
from keyloom.sources.documents import DocType


class ColumnGroup:
    """Base class for column groups. By default a group needs no discovery and replaces no key."""

    def __post_init__(self) -> None:
        if not isinstance(getattr(self, "at", ()), tuple):
            raise TypeError(
                "A place in a document is a tuple of keys, such as ('details',)"
            )

    def key_lists(self) -> str | None:
        """Return SQL that extracts a document's key paths as an array of ``(name, keys)``.

        Each key yields one path, prefixed with the name of its array element if it has one.
        """
        return None

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        """Return the group's columns in order, before name collisions are resolved."""
        raise NotImplementedError

    def name_prefix(self, doc_type: DocType | None) -> str:
        """Return the prefix that precedes the dotted path in a discovered column's name."""
        return ""

    def replaces(self, paths: Collection[KeyPath]) -> str | None:
        """Return the top-level key whose column this group replaces, if any."""
        return None


@dataclass(frozen=True)
class TopLevel(ColumnGroup):
    """One column per top-level key. Nested objects and arrays are kept as JSON strings."""

    def key_lists(self) -> str:
        return f"array(struct(NULL AS name, {DOCUMENT.keys()} AS keys))"

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        return _build_sorted_columns("", DOCUMENT, paths)


@dataclass(frozen=True)
class SubObject(ColumnGroup):
    """One ``<prefix>.<key>`` column per key of the object at ``at``, flattened one level deep.

    With ``in_string``, the object may also be a JSON-encoded string. The column for the first key
    in ``at`` is dropped from the top-level columns.
    """

    at: KeyPath
    prefix: str
    in_string: bool = False

    def key_lists(self) -> str:
        return f"array(struct(NULL AS name, {_part(self.at, self.in_string).keys()} AS keys))"

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        parent = _part(self.at, self.in_string)
        return _build_sorted_columns(self.name_prefix(doc_type), parent, paths, self.at)

    def name_prefix(self, doc_type: DocType | None) -> str:
        return f"{self.prefix}."

    def replaces(self, paths: Collection[KeyPath]) -> str:
        return self.at[0]


@dataclass(frozen=True)
class Declared(ColumnGroup):
    """One column per declared key of the object at ``at``, even if absent from the data."""

    at: KeyPath
    keys: tuple[str, ...]

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        origins = [(*self.at, key) for key in self.keys]
        return [
            ViewColumn(origin[-1], DOCUMENT.child(*origin), origin)
            for origin in origins
        ]


@dataclass(frozen=True)
class KeyedArray(ColumnGroup):
    """One ``<prefix>.<name>.<attribute>`` column per attribute of the named objects in an array.

    The value comes from the last element with that name and attribute. With ``in_string``, the
    array and its elements may also be JSON-encoded strings. If no attributes are discovered in any
    document, the raw array column is retained.
    """

    at: KeyPath
    name_field: str
    prefix: str
    in_string: bool = False

    def key_lists(self) -> str:
        field = literal(self.name_field)
        attributes = f"array_remove(map_keys(_object), {field})"
        if self.in_string:
            entry_sql = (
                f"struct(coalesce(_object[{field}], '') AS name, {attributes} AS keys)"
            )
            return f"transform({self._objects()}, _object -> {entry_sql})"
        # Read names and keys separately to avoid serializing the other values.
        array = DOCUMENT.child(*self.at)
        name = identifier(self.name_field)
        entry_sql = f"struct(coalesce(_named.{name}, '') AS name, {attributes} AS keys)"
        return (
            f"zip_with({array.elements(f'struct<{name}: string>')},"
            f" {array.elements(f'map<string, {OPAQUE}>')}, (_named, _object) -> {entry_sql})"
        )

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        by_name = keyed_object(self._objects(), self.name_field)
        return _build_sorted_columns(
            self.name_prefix(doc_type), by_name, paths, self.at
        )

    def name_prefix(self, doc_type: DocType | None) -> str:
        return f"{self.prefix}."

    def replaces(self, paths: Collection[KeyPath]) -> str | None:
        return self.at[0] if paths else None

    def _objects(self) -> str:
        array = _part(self.at, self.in_string)
        map_type = "map<string, string>"
        return (
            parse_embedded_elements(array, map_type)
            if self.in_string
            else array.elements(map_type)
        )


@dataclass(frozen=True)
class Leaves(ColumnGroup):
    """One ``<type>.<dotted path>`` column per path that is a leaf in any document, at any depth.

    Each column holds the value at its path, even in documents where that value is an object.
    """

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        return _build_sorted_columns(self.name_prefix(doc_type), DOCUMENT, paths)

    def name_prefix(self, doc_type: DocType | None) -> str:
        return _type_prefix(doc_type)


@dataclass(frozen=True)
class Passthrough(ColumnGroup):
    """A source table column, aliased as ``<type>.<label>``."""

    column: str
    label: str

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        return [
            ViewColumn(_type_prefix(doc_type) + self.label, identifier(self.column))
        ]


@dataclass(frozen=True)
class WholeDocument(ColumnGroup):
    """The parsed document as a single variant column, named after the document type."""

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        return [ViewColumn(str(doc_type), DOCUMENT.variant())]


@dataclass(frozen=True)
class LeafObject(ColumnGroup):
    """A map of dotted leaf path to value, named after the type. Drops rows with no leaves."""

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        map_sql = f"explode(filter(array({flatten_to_map(DOCUMENT)}), _flat -> size(_flat) > 0))"
        return [ViewColumn(str(doc_type), map_sql)]


@dataclass(frozen=True)
class Overflow(ColumnGroup):
    """A single JSON column holding all top-level fields whose keys are not in ``known``."""

    name: str
    known: tuple[str, ...]

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        return [ViewColumn(self.name, DOCUMENT.without(self.known))]


def _part(path: KeyPath, in_string: bool) -> Json:
    return parse_embedded(DOCUMENT.child(*path)) if in_string else DOCUMENT.child(*path)


def _type_prefix(doc_type: DocType | None) -> str:
    return "" if doc_type is None else f"{doc_type}."


def _build_sorted_columns(
    prefix: str, parent: Json, paths: Collection[KeyPath], parent_path: KeyPath = ()
) -> list[ViewColumn]:
    named_paths = sorted((prefix + ".".join(path), path) for path in paths)
    return [
        ViewColumn(name, parent.child(*path), parent_path + path)
        for name, path in named_paths
    ]
