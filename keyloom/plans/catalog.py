"""Publish view definitions as temporary views or in a catalog namespace."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from keyloom.functions.quoting import identifier, literal
from keyloom.operators.cells import (
    PACKED_COLUMNS,
    filled_cells,
    unpivot_with_json_keys,
    pack_cells,
    unpack_cells,
)
from keyloom.operators.frames import create_small_df, union_with_schema
from keyloom.plans.discovery import MAX_KEYS, discover
from keyloom.plans.naming import fold_case
from keyloom.plans.specs import ViewSpec
from keyloom.plans.views import View, plan_views, define_rejects_view
from keyloom.session import map_concurrently
from keyloom.sources.documents import DocumentTable

VIEW_NAMESPACE = "generated_views"

# Leaves room for a suffix within the 128 characters that metastores allow.
_MAX_STORED_NAME_LENGTH = 110


@dataclass(frozen=True)
class Published:
    """A published view that can be queried as ``relation``."""

    spark: SparkSession
    view: View
    stored_name: str
    relation: str

    def read(self) -> DataFrame:
        """Refresh and read the view, including data added by other writers."""
        if self.view.catch_up:
            self.view.catch_up()
        return self.rows()

    def rows(self) -> DataFrame:
        """Read the view as a plain SQL query would, without checking for new files."""
        return self.spark.table(self.relation)

    def cells(self, *keep_exprs: str) -> DataFrame:
        """Return ``keep_exprs`` with the column number, name and value of each non-null cell."""
        return filled_cells(self.rows(), keep_exprs, self.view.generated)

    def fill_counts(self) -> DataFrame:
        """Count ``view_rows`` and non-null ``filled_rows`` per projected top-level ``json_key``."""
        return (
            unpivot_with_json_keys(self.rows(), [], self.view.keys)
            .groupBy("json_key")
            .agg(count("*").alias("view_rows"), count("value").alias("filled_rows"))
        )


class ViewCatalog:
    """Manage persistent views in ``namespace``, or temporary views if it is None.

    Temporary views keep their exact names; persistent names allow only letters, digits and
    underscores. Both are case-insensitive in Spark, so names can collide. The first view published
    keeps the name and later ones get a suffix hashed from their logical name, so reruns never
    rename a view or overwrite a different one.
    """

    def __init__(self, spark: SparkSession, namespace: str | None = None):
        self.spark = spark
        self.namespace = namespace

    def publish(self, views: Sequence[View]) -> list[Published]:
        """Create or replace the given views, leaving all other views unchanged."""
        if self.namespace:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(self.namespace)}"
            )
        assigned_names: dict[str, str] = {}
        published = []
        for view in views:
            name = self._stored_name(view.name, assigned_names)
            assigned_names[fold_case(name)] = view.name
            published.append(Published(self.spark, view, name, self._relation(name)))
        map_concurrently(self.spark, self._create, published)
        return published

    def holds(self, view_name: str) -> bool:
        """Return whether ``view_name`` has been published in this catalog."""
        return self._owner(self._stored_name(view_name, {})) == view_name

    def read(self, view_name: str) -> DataFrame:
        """Read the view published as ``view_name``, resolving its stored name."""
        return self.spark.table(self._relation(self._stored_name(view_name, {})))

    def _stored_name(self, view_name: str, assigned_names: dict[str, str]) -> str:
        base_name = view_name
        if self.namespace:
            base_name = re.sub(r"[^A-Za-z0-9_]", "_", view_name)[
                :_MAX_STORED_NAME_LENGTH
            ].lower()
        suffixed_name = (
            f"{base_name}_{hashlib.sha256(view_name.encode()).hexdigest()[:12]}"
        )
        if self._owner(suffixed_name) == view_name:
            return suffixed_name
        existing_view_name = assigned_names.get(fold_case(base_name)) or self._owner(
            base_name
        )
        return base_name if existing_view_name in (None, view_name) else suffixed_name

    def _relation(self, stored_name: str) -> str:
        return ".".join(
            identifier(part) for part in (self.namespace, stored_name) if part
        )

    def _owner(self, stored_name: str) -> str | None:
        """Return the logical name of the view stored as ``stored_name``, if any."""
        relation = self._relation(stored_name)
        if not self.spark.catalog.tableExists(relation):
            return None
        if self.namespace:
            return self.spark.catalog.getTable(relation).description
        return self.spark.conf.get(_owner_config_key(stored_name), None)

    def _create(self, published: Published) -> None:
        view = published.view
        self.spark.sql(
            f"CREATE OR REPLACE {'' if self.namespace else 'TEMPORARY'} VIEW {published.relation}"
            f" COMMENT {literal(view.name)} AS {view.sql}"
        )
        if not self.namespace:
            self.spark.conf.set(_owner_config_key(published.stored_name), view.name)


def publish(
    table: DocumentTable,
    *specs: ViewSpec,
    namespace: str | None = None,
    strict: bool = False,
    max_keys: int = MAX_KEYS,
) -> list[Published]:
    """Discover the keys of ``table`` in one scan and publish the views defined by ``specs``.

    Raises before publishing anything if ``strict`` is set and a payload is malformed or not a JSON
    object. Also raises if a type has more than ``max_keys`` keys, e.g. when IDs are used as keys.
    """
    if strict and (
        rejected_row := table.spark.sql(define_rejects_view(table).sql).first()
    ):
        key = table.envelope[0]
        raise ValueError(
            f"The payload of {table.name} {key} {rejected_row[key]} is {rejected_row[-1]}"
        )
    views = plan_views(table, *specs, keys=discover(table, specs, max_keys))
    return publish_planned(table, views, namespace)


def publish_planned(
    table: DocumentTable, views: Sequence[View], namespace: str | None = None
) -> list[Published]:
    """Publish views over ``table``, along with a ``<table>_rejects`` view.

    Rows whose payload is malformed or not a JSON object remain in the views with null generated
    columns. The rejects view lists them with their payload and rejection reason.
    """
    return ViewCatalog(table.spark, namespace).publish(
        [*views, define_rejects_view(table)]
    )[:-1]


def union_views(
    spark: SparkSession,
    views: Sequence[Published],
    read_view: Callable[[Published], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``read_view`` to each view and union the results using the given schema."""
    return union_with_schema(spark, map_concurrently(spark, read_view, views), schema)


def union_view_cells(
    spark: SparkSession,
    views: Sequence[Published],
    type_column_ddl: str,
    id_column_ddl: str,
) -> DataFrame:
    """Return the document type, row ID and :meth:`Published.cells` for all views.

    The first two columns are specified as DDL, e.g. ``xform_id int`` and ``id bigint``.
    """
    id_column, _ = id_column_ddl.split()

    def pack_view(index: int) -> DataFrame:
        view = views[index].view
        keep_exprs = [literal(view.doc_type), id_column]
        return pack_cells(views[index].rows(), keep_exprs, view.generated, index)

    packed_dfs = map_concurrently(spark, pack_view, range(len(views)))
    union_df = union_with_schema(
        spark, packed_dfs, f"{type_column_ddl}, {id_column_ddl}, {PACKED_COLUMNS}"
    )
    return unpack_cells(union_df, [published.view.generated for published in views])


def summarize_views(spark: SparkSession, views: Sequence[Published]) -> DataFrame:
    """Return ``view_name``, ``stored_name``, ``column_count`` and ``row_count`` for each view."""
    view_metadata, tagged_dfs = [], []
    for published, df in zip(views, map_concurrently(spark, Published.rows, views)):
        view_metadata.append(
            (published.view.name, published.stored_name, len(df.columns))
        )
        tagged_dfs.append(df.selectExpr(literal(published.view.name)))
    row_counts = (
        union_with_schema(spark, tagged_dfs, "view_name string")
        .groupBy("view_name")
        .count()
    )
    return (
        create_small_df(
            spark,
            view_metadata,
            "view_name string, stored_name string, column_count int",
        )
        .join(row_counts, "view_name", "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS row_count")
    )


def _owner_config_key(stored_name: str) -> str:
    """Return the session config key that stores a temporary view's logical name.

    Temporary views don't retain comments, so the name can't be stored on the view itself.
    """
    return f"keyloom.view.{fold_case(stored_name)}"
