"""Flatten a DataFrame directly, without publishing a named view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyloom.plans.groups import ColumnGroup, TopLevel
from keyloom.plans.specs import ViewSpec
from keyloom.plans.views import plan_views
from keyloom.sources.documents import ByColumn, ByField, DocType, DocumentTable


def flatten(
    df: DataFrame, envelope: Sequence[str], payload: str, *groups: ColumnGroup
) -> DataFrame:
    """Return the envelope columns and a string column per discovered key (top-level by default)."""
    table = DocumentTable.from_frame(df, "rows", envelope, payload)
    [view] = plan_views(table, ViewSpec("{table}", groups or (TopLevel(),)))
    return table.spark.sql(view.sql)


def flatten_by_type(
    df: DataFrame,
    envelope: Sequence[str],
    payload: str,
    split: ByColumn | ByField,
    *groups: ColumnGroup,
) -> dict[DocType, DataFrame]:
    """Like :func:`flatten`, but with a separate schema per document type, discovered in one scan.

    Reading each result scans ``df``. To read many types from a large table, store it in a
    ``PartitionedLayout`` and call :func:`tables_by_type`.
    """
    return tables_by_type(
        DocumentTable.from_frame(df, "rows", envelope, payload, split), *groups
    )


def tables_by_type(
    table: DocumentTable, *groups: ColumnGroup
) -> dict[DocType, DataFrame]:
    """Return a wide DataFrame for each document type in ``table``."""
    views = plan_views(
        table, ViewSpec("{type}", groups or (TopLevel(),), per_type=True)
    )
    return {view.doc_type: table.spark.sql(view.sql) for view in views}
