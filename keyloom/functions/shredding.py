"""Variant shredding: extract multiple paths from a document with a single cast.

Casting a variant to a nested struct visits each member of the document once, regardless of how many
columns are selected, whereas per-column lookups search the document once per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from keyloom.functions.quoting import identifier
from keyloom.functions.variants import FIRST, KeyPath


class ShreddingSchema:
    """Struct schema for extracting a set of paths, none of which is a prefix of another."""

    def __init__(self, types: Mapping[KeyPath, str]):
        self._fields: dict[KeyPath, str] = {}
        self.keyed_type, self._numbered_type = self._describe(types, (), "")

    def numbered(self, struct: str) -> str:
        """Return SQL that renames the fields of a ``keyed_type`` value to ``f0``, ``f1``, etc.

        Spark resolves field names case-insensitively, so ``Age`` and ``age`` would be ambiguous.
        """
        return f"CAST({struct} AS {self._numbered_type})"

    def field(self, numbered_struct: str, path: KeyPath) -> str:
        """Return SQL that extracts ``path`` from the result of :meth:`numbered`."""
        return numbered_struct + self._fields[path]

    def _describe(
        self, types: Mapping[KeyPath, str], prefix: KeyPath, accessor: str
    ) -> tuple[str, str]:
        if prefix in types:
            if len(types) > 1:
                raise ValueError(
                    f"Cannot read {prefix} and paths below it with one cast"
                )
            self._fields[prefix] = accessor
            return types[prefix], types[prefix]
        branches: dict[str, dict[KeyPath, str]] = {}
        for path, data_type in types.items():
            branches.setdefault(path[len(prefix)], {})[path] = data_type
        if FIRST in branches:
            keyed_type, numbered_type = self._describe(
                types, (*prefix, FIRST), f"{accessor}[0]"
            )
            return f"array<{keyed_type}>", f"array<{numbered_type}>"
        keyed_fields, numbered_fields = [], []
        for index, (key, child_types) in enumerate(branches.items()):
            keyed_type, numbered_type = self._describe(
                child_types, (*prefix, key), f"{accessor}.f{index}"
            )
            keyed_fields.append(f"{identifier(key)}: {keyed_type}")
            numbered_fields.append(f"f{index}: {numbered_type}")
        return (
            f"struct<{', '.join(keyed_fields)}>",
            f"struct<{', '.join(numbered_fields)}>",
        )


def group_disjoint_paths(paths: Iterable[KeyPath]) -> list[list[KeyPath]]:
    """Split ``paths`` into the fewest groups in which no path is a prefix of another."""
    unique_paths = dict.fromkeys(paths)
    groups: dict[int, list[KeyPath]] = {}
    for path in unique_paths:
        ancestor_count = sum(
            path[:length] in unique_paths for length in range(len(path))
        )
        groups.setdefault(ancestor_count, []).append(path)
    return list(groups.values())
