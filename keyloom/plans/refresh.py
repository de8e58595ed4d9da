"""Incrementally refresh per-type views, scanning only the rows appended since the last refresh."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyloom.plans.catalog import ViewCatalog
from keyloom.plans.discovery import discover
from keyloom.plans.specs import ViewSpec
from keyloom.plans.views import View, define_view
from keyloom.sources.documents import DocumentTable
from keyloom.sources.stored import Output


@dataclass(frozen=True)
class ViewChange:
    """A document type's view before and after a refresh; ``before`` is None for a new type."""

    before: View | None
    after: View

    @property
    def action(self) -> str:
        """``created``, ``replaced`` or ``unchanged``. The first two trigger a publish."""
        if self.before is None:
            return "created"
        return "unchanged" if self.before == self.after else "replaced"


def refresh_changed_views(
    table: DocumentTable,
    spec: ViewSpec,
    appended_df: DataFrame,
    key_store: str,
    namespace: str | None = None,
) -> list[ViewChange]:
    """Merge the keys in ``appended_df`` into the stored key sets and republish affected views.

    ``appended_df`` holds the rows appended to ``table`` since the last call, or all rows on the
    first call. The key sets are persisted in the ``key_store`` directory and committed only after
    the views are published, so an interrupted call is safe to retry.
    """
    store = Output(table.spark, key_store)
    stored = {
        doc_type: [set(map(tuple, paths)) for paths in groups]
        for doc_type, groups in store.manifest.get("key_sets", [])
    }
    discovered = discover(
        DocumentTable.from_frame(
            appended_df, table.name, table.envelope, table.payload, table.split
        ),
        [spec],
    )

    doc_types = (
        discovered.types_with_payload if spec.needs_payload else discovered.types
    )
    merged, changes = {}, []
    for doc_type in sorted({*stored, *doc_types} - {None}):
        old_paths = stored.get(doc_type, [set()] * len(spec.groups))
        new_paths = [discovered.paths[doc_type, group] for group in spec.groups]
        merged[doc_type] = [old | new for old, new in zip(old_paths, new_paths)]
        before = (
            define_view(table, spec, doc_type, old_paths)
            if doc_type in stored
            else None
        )
        changes.append(
            ViewChange(before, define_view(table, spec, doc_type, merged[doc_type]))
        )

    catalog = ViewCatalog(table.spark, namespace)
    catalog.publish(
        [
            c.after
            for c in changes
            if c.action != "unchanged" or not catalog.holds(c.after.name)
        ]
    )
    if merged != stored:
        store.commit(
            key_sets=[
                [name, list(map(sorted, paths))] for name, paths in merged.items()
            ]
        )
    return changes
