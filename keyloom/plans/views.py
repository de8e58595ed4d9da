"""View definitions: queries over a table's current rows, with a schema fixed at discovery time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace

from keyloom.functions.parsing import diagnose_payload
from keyloom.functions.quoting import identifier
from keyloom.functions.variants import KeyPath
from keyloom.plans.discovery import KeySets, discover
from keyloom.plans.groups import TopLevel
from keyloom.plans.naming import ColumnNamer
from keyloom.plans.projection import DOCUMENT, ViewColumn, build_select_lists
from keyloom.plans.specs import ViewSpec
from keyloom.sources.documents import DocType, DocumentTable


@dataclass(frozen=True)
class View:
    """A named query that scans its table once, parses each row once and requires no shuffle."""

    name: str
    sql: str
    envelope: Sequence[str]
    columns: Sequence[ViewColumn]
    doc_type: DocType | None = None
    catch_up: Callable[[], object] | None = field(default=None, compare=False)

    @property
    def generated(self) -> list[str]:
        """The names of the generated columns, which follow the envelope columns."""
        return [column.name for column in self.columns]

    @property
    def keys(self) -> dict[str, str]:
        """A mapping from column name to source key, for top-level keys only."""
        return {
            column.name: column.origin[0]
            for column in self.columns
            if len(column.origin) == 1
        }

    def cell(self, *origin: str) -> str:
        """Return SQL for the column with source path ``origin``, or a null if there is none."""
        names = [column.name for column in self.columns if column.origin == origin]
        return identifier(names[0]) if names else "string(NULL)"


def plan_views(
    table: DocumentTable, *specs: ViewSpec, keys: KeySets | None = None
) -> list[View]:
    """Build the views for ``specs``, discovering ``keys`` in a single scan if not provided."""
    keys = keys or discover(table, specs)
    views = []
    for spec in specs:
        if not spec.per_type:
            views.append(
                define_view(
                    table, spec, None, list(map(keys.of_all_types, spec.groups))
                )
            )
            continue
        doc_types = keys.types_with_payload if spec.needs_payload else keys.types
        for doc_type in (
            sorted(doc_types - {None}) if spec.only is None else [spec.only]
        ):
            paths = [keys.paths[doc_type, group] for group in spec.groups]
            views.append(define_view(table, spec, doc_type, paths))
    return views


def define_view(
    table: DocumentTable,
    spec: ViewSpec,
    doc_type: DocType | None,
    paths: Sequence[Collection[KeyPath]],
) -> View:
    """Build the view for one type, or for all rows, from the key paths of each column group."""
    columns = _name_columns(table, spec, doc_type, paths)
    sql = f"SELECT * FROM {table.relation}"
    where = None
    if doc_type is not None:
        sql += f" WHERE {table.split.scan_filter(identifier(table.payload), doc_type)}"
        where = table.split.document_filter(DOCUMENT, doc_type)
    for select_list in build_select_lists(
        table.envelope, table.payload, columns, where
    ):
        sql = f"SELECT {', '.join(select_list)} FROM ({sql})"

    name = spec.name.format(
        table=table.name, split=table.split and table.split.name, type=doc_type
    )
    return View(name, sql, table.envelope, columns, doc_type, table.catch_up)


def define_rejects_view(table: DocumentTable) -> View:
    """Build a view of rows whose payload is neither null nor a JSON object, adding ``problem``."""
    problem = (
        f"explode(array_compact(array({diagnose_payload(identifier(table.payload))})))"
    )
    sql = f"SELECT *, {problem} AS problem FROM {table.relation}"
    columns = [ViewColumn("problem", problem)]
    return View(
        f"{table.name}_rejects", sql, table.envelope, columns, catch_up=table.catch_up
    )


def _name_columns(
    table: DocumentTable,
    spec: ViewSpec,
    doc_type: DocType | None,
    paths: Sequence[Collection[KeyPath]],
) -> list[ViewColumn]:
    replaced = {
        (group.replaces(group_paths),) for group, group_paths in zip(spec.groups, paths)
    }
    namer = ColumnNamer(table.envelope, shorten=spec.short_names)
    columns = []
    for group, group_paths in zip(spec.groups, paths):
        selected_paths = (
            set(group_paths) - replaced if isinstance(group, TopLevel) else group_paths
        )
        for column in group.columns(selected_paths, doc_type):
            columns.append(replace(column, name=namer.assign(column.name)))
    return (
        sorted(columns, key=lambda column: column.name) if spec.short_names else columns
    )
