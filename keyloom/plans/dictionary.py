"""Build a data dictionary of planned view columns for any number of document types and keys.

Publishing assigns column names in Python while generating view definitions. This module applies
the same naming rules on the cluster, without collecting to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import concat, expr, lit, row_number

from keyloom.functions.quoting import literal
from keyloom.operators.frames import union_with_schema, union_all
from keyloom.plans.discovery import get_column_groups, build_key_table
from keyloom.plans.groups import TopLevel
from keyloom.plans.naming import with_column_names
from keyloom.plans.specs import ViewSpec
from keyloom.sources.documents import DocumentTable
from keyloom.sources.staging import stage

# Placeholder in name templates, replaced with each row's document type.
_TYPE_PLACEHOLDER = "\N{OBJECT REPLACEMENT CHARACTER}"
_REQUESTED_COLUMNS_SCHEMA = "view_name string, place array<int>, wanted_name string, path array<string>, key string"


def column_dictionary(table: DocumentTable, *specs: ViewSpec) -> DataFrame:
    """Return one row per generated column of the views defined by ``specs``, using one scan.

    The output columns are ``view_name``, ``doc_type`` as a string, ``wanted_name``,
    ``column_name``, the flags ``shortened``, ``prefixed`` and ``suffixed``, and a 1-based
    ``column_no``. A view without generated columns has one row, with only the first two populated.
    """
    keys = stage(
        build_key_table(table, specs).withColumn("doc_type", expr("string(doc_type)"))
    )
    return union_all(
        _build_spec_columns(table, spec, get_column_groups(specs), keys)
        for spec in specs
    )


def build_column_lists(table: DocumentTable, *specs: ViewSpec) -> DataFrame:
    """Return each ``view_name`` and its ordered ``columns`` array, including envelope columns."""
    column_struct_sql = "if(column_no IS NULL, NULL, struct(column_no, column_name))"
    generated_columns = expr(
        f"sort_array(collect_list({column_struct_sql})).column_name"
    )
    return (
        column_dictionary(table, *specs)
        .groupBy("view_name")
        .agg(concat(lit(list(table.envelope)), generated_columns).alias("columns"))
    )


def _build_spec_columns(
    table: DocumentTable, spec: ViewSpec, groups: list, keys: DataFrame
) -> DataFrame:
    split_name = table.split and table.split.name
    view_name_sql = _substitute_type_sql(
        spec.name.format(table=table.name, split=split_name, type=_TYPE_PLACEHOLDER)
    )
    keys = _filter_keys_for_spec(keys, spec).withColumn(
        "view_name", expr(view_name_sql)
    )
    views = keys.filter("filled") if spec.needs_payload else keys
    if spec.only is not None or not spec.per_type:
        views = table.spark.range(1).selectExpr(
            f"string({literal(spec.only)}) AS doc_type"
        )
    views = views.selectExpr(f"{view_name_sql} AS view_name", "doc_type").distinct()

    requested_dfs, replaced_key_dfs = [], []
    for group_index, group in enumerate(spec.groups):
        group_keys = keys.filter(f"group_no = {groups.index(group)} AND size(path) > 0")
        column_name_sql = f"concat({_substitute_type_sql(group.name_prefix(_TYPE_PLACEHOLDER))}, array_join(path, '.'))"
        top_key_sql = "path[0]" if isinstance(group, TopLevel) else "NULL"
        requested_dfs.append(
            group_keys.selectExpr(
                "view_name",
                f"array({group_index}, 0)",
                column_name_sql,
                "path",
                top_key_sql,
            )
        )
        for column_index, static_column in enumerate(
            group.columns((), _TYPE_PLACEHOLDER)
        ):
            column_exprs = (
                f"array({group_index}, {column_index})",
                _substitute_type_sql(static_column.name),
                "array()",
                "NULL",
            )
            requested_dfs.append(views.selectExpr("view_name", *column_exprs))
        for source_df, paths in ((views, ()), (group_keys, [("",)])):
            if (replaced_key := group.replaces(paths)) is not None:
                replaced_key_dfs.append(
                    source_df.selectExpr("view_name", literal(replaced_key))
                )

    replaced_keys = union_with_schema(
        table.spark, replaced_key_dfs, "view_name string, key string"
    )
    visible_columns = (
        union_with_schema(table.spark, requested_dfs, _REQUESTED_COLUMNS_SCHEMA)
        .join(replaced_keys.distinct(), ["view_name", "key"], "anti")
        .repartition("view_name")
        .distinct()
        .selectExpr(
            "view_name", "wanted_name", "struct(place, wanted_name, path) AS turn"
        )
    )
    window = Window.partitionBy("view_name").orderBy(
        "column_name" if spec.short_names else "turn"
    )
    named_columns = with_column_names(visible_columns, table.envelope, spec.short_names)
    numbered_columns = named_columns.withColumn(
        "column_no", row_number().over(window)
    ).drop("turn")
    return views.join(numbered_columns, "view_name", "left")


def _filter_keys_for_spec(keys: DataFrame, spec: ViewSpec) -> DataFrame:
    if not spec.per_type:
        return keys.withColumn("doc_type", expr("string(NULL)"))
    type_condition = (
        "IS NOT NULL" if spec.only is None else f"= {literal(str(spec.only))}"
    )
    return keys.filter(f"doc_type {type_condition}")


def _substitute_type_sql(template: str) -> str:
    fallback_sql = literal(
        template.replace(f"{_TYPE_PLACEHOLDER}.", "").replace(
            _TYPE_PLACEHOLDER, str(None)
        )
    )
    return f"coalesce(replace({literal(template)}, '{_TYPE_PLACEHOLDER}', doc_type), {fallback_sql})"
