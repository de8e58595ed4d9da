"""Discover the exact keys of every document type and column group in one scan.

All rows are read because sampling would miss rare keys. Each task deduplicates its keys before the
shuffle, so only a schema-sized set of distinct keys is collected to the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keyloom.functions.parsing import may_show_double, parse, parse_structure
from keyloom.functions.quoting import identifier, literal
from keyloom.functions.variants import Json, KeyPath
from keyloom.operators.frames import repartition_if_small, union_all
from keyloom.operators.unfold import explode_leaf_paths
from keyloom.plans.groups import ColumnGroup, KeyedArray, Leaves
from keyloom.plans.projection import DOCUMENT
from keyloom.plans.specs import ViewSpec
from keyloom.sources.documents import ByField, DocType, DocumentTable

# Well above the practical number of columns for a single view.
MAX_KEYS = 100_000

_KEY_LISTS_SCHEMA = "array<struct<name: string, keys: array<string>>>"


class TooManyKeys(RuntimeError):
    """Raised when a document type exceeds the key limit, e.g. when IDs are used as keys."""


@dataclass
class KeySets:
    """The discovered document types and the key paths for each type and column group.

    The type None represents rows without a type, and all rows of a table that isn't split.
    """

    types: set[DocType | None] = field(default_factory=set)
    types_with_payload: set[DocType | None] = field(default_factory=set)
    paths: defaultdict[tuple[DocType | None, ColumnGroup], set[KeyPath]] = field(
        default_factory=lambda: defaultdict(set)
    )

    def of_all_types(self, group: ColumnGroup) -> set[KeyPath]:
        """Return the union of a group's paths across all document types."""
        return set().union(*(self.paths[doc_type, group] for doc_type in self.types))


def discover(
    table: DocumentTable, specs: Sequence[ViewSpec], max_keys: int = MAX_KEYS
) -> KeySets:
    """Discover the keys ``specs`` require, for any number of types with up to ``max_keys`` each."""
    groups = get_column_groups(specs)
    payload = identifier(table.payload)
    keys = collect_keys(
        _distinct_keys(table, specs, groups, parse_structure(payload)), max_keys
    )

    # Document types and array element names are the only values read, and are rarely numeric.
    values = {
        str(doc_type) for doc_type, *_ in keys if isinstance(table.split, ByField)
    }
    values |= {
        path[0]
        for *_, group_no, path in keys
        if path and isinstance(groups[group_no], KeyedArray)
    }
    if any(map(may_show_double, values)):
        keys = collect_keys(
            _distinct_keys(table, specs, groups, parse(payload)), max_keys
        )

    key_sets = KeySets()
    for doc_type, has_payload, group_no, path in keys:
        key_sets.types.add(doc_type)
        if has_payload:
            key_sets.types_with_payload.add(doc_type)
        if path:
            key_sets.paths[doc_type, groups[group_no]].add(tuple(path))
    return key_sets


def get_column_groups(specs: Sequence[ViewSpec]) -> list[ColumnGroup]:
    """Return the distinct column groups of ``specs``, preserving order."""
    return list(dict.fromkeys(group for spec in specs for group in spec.groups))


def build_key_table(table: DocumentTable, specs: Sequence[ViewSpec]) -> DataFrame:
    """Return the keys :func:`discover` finds as ``(doc_type, filled, group_no, path)``, uncapped.

    ``group_no`` indexes into :func:`get_column_groups`. Rows with a null or empty path only record
    that a type exists; ``filled`` indicates whether it has a payload.
    """
    keys = _distinct_keys(
        table, specs, get_column_groups(specs), parse(identifier(table.payload))
    )
    return keys.toDF("doc_type", "filled", "group_no", "path")


def collect_keys(keys: DataFrame, max_keys: int = MAX_KEYS) -> list[Row]:
    """Collect ``keys``, raising if any document type (the first column) exceeds ``max_keys``."""
    doc_type = keys[0]
    row_number = F.row_number().over(Window.partitionBy(doc_type).orderBy(doc_type))
    limited_df = keys.withColumn("_place", row_number).filter(
        f"_place <= {max_keys + 1}"
    )
    rows = limited_df.drop("_place").collect()
    for largest_type, key_count in Counter(row[0] for row in rows).most_common(1):
        if key_count > max_keys:
            raise TooManyKeys(
                f"Type {largest_type} has more than {max_keys} keys;"
                " raise max_keys, or keep the rare ones in an overflow column"
            )
    return rows


def _distinct_keys(
    table: DocumentTable,
    specs: Sequence[ViewSpec],
    groups: Sequence[ColumnGroup],
    parsed: Json,
) -> DataFrame:
    """Return distinct ``(type, filled, group number, path)`` rows, at least one per type."""
    documents = _select_typed_documents(table, specs, parsed)
    scans = []
    if Leaves() in groups:
        leaves = explode_leaf_paths(documents, ["_type", "_filled"], DOCUMENT)
        group_no = str(groups.index(Leaves()))
        scans.append(leaves.selectExpr("_type", "_filled", group_no, "path").distinct())
    if not scans or any(group.key_lists() for group in groups):
        scans.append(_listed_paths(documents, specs, groups))
    return union_all(scans)


def _select_typed_documents(
    table: DocumentTable, specs: Sequence[ViewSpec], parsed: Json
) -> DataFrame:
    """Select the documents covered by any spec, with their ``_type`` and ``_filled`` flag."""
    df = repartition_if_small(table.rows())
    payload = identifier(table.payload)
    doc_type_sql = "string(NULL)"
    if any(spec.per_type for spec in specs):
        if table.split is None:
            raise ValueError(
                f"Table {table.name} needs a split to have a view per type"
            )
        doc_type_sql = table.split.doc_type(DOCUMENT)
    if selected_types := _selected_types(specs):
        df = df.filter(
            " OR ".join(
                table.split.scan_filter(payload, doc_type)
                for doc_type in selected_types
            )
        )

    has_payload_sql = (
        f"{payload} IS NOT NULL"
        if any(spec.needs_payload for spec in specs)
        else "true"
    )
    return df.selectExpr("*", f"{parsed.root} AS {DOCUMENT.root}").selectExpr(
        f"{doc_type_sql} AS _type", f"{has_payload_sql} AS _filled", DOCUMENT.root
    )


def _listed_paths(
    documents: DataFrame, specs: Sequence[ViewSpec], groups: Sequence[ColumnGroup]
) -> DataFrame:
    """Compute :func:`_distinct_keys` rows for the groups that provide key lists."""
    key_list_exprs = []
    for group in groups:
        keys_sql = f"CAST({group.key_lists() or 'NULL'} AS {_KEY_LISTS_SCHEMA})"
        if selected_types := _selected_types(
            [spec for spec in specs if group in spec.groups]
        ):
            keys_sql = f"if(_type IN ({', '.join(map(literal, selected_types))}), {keys_sql}, NULL)"
        key_list_exprs.append(keys_sql)
    return (
        documents.selectExpr(
            "_type", "_filled", f"array({', '.join(key_list_exprs)}) AS _groups"
        )
        .selectExpr(
            "_type", "_filled", "posexplode_outer(_groups) AS (_group_no, _lists)"
        )
        .selectExpr("*", "inline_outer(_lists)")
        .selectExpr(
            "_type", "_filled", "_group_no", "name", "explode_outer(keys) AS _key"
        )
        .distinct()
        .withColumn(
            "path", expr("if(_key IS NULL, NULL, array_compact(array(name, _key)))")
        )
        .drop("name", "_key")
    )


def _selected_types(specs: Sequence[ViewSpec]) -> list[DocType]:
    """Return the types ``specs`` are restricted to, or an empty list if any covers all types."""
    selected_types = [spec.only for spec in specs]
    return [] if None in selected_types else selected_types
