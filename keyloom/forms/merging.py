"""Form views that coalesce all keys of a renamed question into a single column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from keyloom.forms.renames import suggest_renamed_keys
from keyloom.forms.views import FORM_VIEWS
from keyloom.functions.quoting import literal
from keyloom.functions.variants import KeyPath
from keyloom.plans.catalog import Published, ViewCatalog, union_view_cells
from keyloom.plans.discovery import collect_keys, discover
from keyloom.plans.groups import TopLevel
from keyloom.plans.projection import DOCUMENT, ViewColumn
from keyloom.plans.views import define_view
from keyloom.sources.documents import DocType, DocumentTable
from keyloom.sources.tables import SUBMISSIONS

# Minimum score for merging a suggested rename without manual review.
MIN_MERGE_SCORE = 0.6


@dataclass(frozen=True)
class _MergedKeys(TopLevel):
    """Top-level keys, with each old key in ``renamed`` coalesced into its new key's column."""

    renamed: Mapping[str, str]

    def columns(
        self, paths: Collection[KeyPath], doc_type: DocType | None
    ) -> list[ViewColumn]:
        keys_by_latest = defaultdict(list)
        for history in sorted(
            (self._history(key) for (key,) in sorted(paths)), key=len
        ):
            keys_by_latest[history[-1]].append(history[0])

        columns, superseded = [], []
        for latest, keys in sorted(keys_by_latest.items()):
            exprs = [DOCUMENT.child(key).text() for key in keys]
            value = (
                DOCUMENT.child(latest)
                if keys == [latest]
                else f"coalesce({', '.join(exprs)})"
            )
            columns.append(ViewColumn(latest, value, (latest,)))
            for i, key in enumerate(keys[1:], start=1):
                newer_value = f"coalesce({', '.join(exprs[:i])})"
                superseded.append(
                    f"{literal(key)}, if({newer_value} IS NULL, NULL, {exprs[i]})"
                )
        if superseded:
            non_null = f"map_filter(map({', '.join(superseded)}), (_key, _text) -> _text IS NOT NULL)"
            columns.append(
                ViewColumn("superseded_answers", f"nullif(to_json({non_null}), '{{}}')")
            )
        return columns

    def _history(self, key: str) -> list[str]:
        """Return the rename chain starting at ``key``. Cyclic renames are ignored."""
        history = [key]
        while history[-1] in self.renamed:
            if self.renamed[history[-1]] in history:
                return [key]
            history.append(self.renamed[history[-1]])
        return history


def publish_merged_views(
    submissions: DocumentTable,
    renames: Iterable[tuple[int, str, str]],
    namespace: str | None = None,
) -> list[Published]:
    """Publish one view per form, applying renames given as ``(form_id, old_key, new_key)``.

    A merged column is named after the question's latest key and takes its value from the newest
    key populated in each submission. Any additional answers under older keys are collected in
    ``superseded_answers``.
    """
    renames_by_form = defaultdict(dict)
    for form_id, old_key, new_key in sorted(renames):
        renames_by_form[form_id][old_key] = new_key

    keys = discover(submissions, [FORM_VIEWS])
    views = []
    for form_id in sorted(keys.types - {None}):
        groups = (_MergedKeys(renames_by_form[form_id]),)
        spec = replace(
            FORM_VIEWS, name="{table}_{split}_{type}_merged_view", groups=groups
        )
        views.append(
            define_view(submissions, spec, form_id, [keys.paths[form_id, TopLevel()]])
        )
    return ViewCatalog(submissions.spark, namespace).publish(views)


def publish_auto_merged_views(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish form views that merge the columns of likely renames, and return their cells.

    To merge only manually reviewed pairs, pass them to :func:`publish_merged_views` instead.
    """
    likely_renames = suggest_renamed_keys(spark, data_dir).filter(
        f"score >= {MIN_MERGE_SCORE}"
    )
    renames = collect_keys(likely_renames.select("xform_id", "old_key", "new_key"))
    views = publish_merged_views(
        SUBMISSIONS.by_type(spark, data_dir), renames, namespace
    )
    return union_view_cells(spark, views, "xform_id int", "id bigint")
