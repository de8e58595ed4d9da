"""Select lists that project a payload into columns, shared by views, tables and streams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyloom.functions.numbers import (
    LONG_NUMBER_MARKER,
    record_to_unmarked_json,
    preserve_number_precision,
)
from keyloom.functions.parsing import parse, parse_structure
from keyloom.functions.quoting import identifier
from keyloom.functions.shredding import ShreddingSchema, group_disjoint_paths
from keyloom.functions.variants import FIRST, Json, KeyPath

# Reference to the current row's parsed payload, for use in generated column expressions.
DOCUMENT = Json("_parsed", (FIRST,))


@dataclass(frozen=True)
class ViewColumn:
    """A generated column: either a JSON value rendered as a string or any SQL expression.

    ``origin`` is the source path of the value, made up of keys and array element names.
    """

    name: str
    value: Json | str
    origin: KeyPath = ()


def build_parse_expr(payload: str, where: str | None = None) -> str:
    """Build the select expression for :data:`DOCUMENT`, optionally filtering rows by ``where``.

    Without a predicate this is a plain expression, which is pruned from envelope-only reads. With
    one it is a generator, since Spark would inline the parse into a regular filter and parse twice.
    """
    return _build_document_expr(parse(identifier(payload)), where)


def parse_with_required_keys(
    df: DataFrame, payload: str, /, **required: str
) -> DataFrame:
    """Keep rows with all ``required`` top-level keys, adding their text and :data:`DOCUMENT`."""
    exprs = {name: DOCUMENT.child(key).text() for name, key in required.items()}
    has_all_keys = " AND ".join(f"{expr} IS NOT NULL" for expr in exprs.values())
    parsed_df = df.selectExpr("*", build_parse_expr(payload, where=has_all_keys))
    return parsed_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def build_select_lists(
    envelope: Sequence[str],
    payload: str,
    columns: Sequence[ViewColumn],
    where: str | None = None,
) -> list[list[str]]:
    """Build select lists that parse the payload, apply a few wide casts, and extract the columns.

    ``where`` is a predicate on :data:`DOCUMENT`, as in :func:`build_parse_expr`.
    """
    paths_by_root: dict[str, list[KeyPath]] = {}
    for column in columns:
        if isinstance(column.value, Json):
            paths_by_root.setdefault(column.value.root, []).append(column.value.path)

    casts: list[str] = []
    fields: dict[Json | str, str] = {}
    for root, paths in paths_by_root.items():
        for path_group in group_disjoint_paths(paths):
            schema, index = ShreddingSchema(dict.fromkeys(path_group, "string")), len(
                casts
            )
            casts.append(
                f"{schema.numbered(Json(root).cast(schema.keyed_type))} AS _cast{index}"
            )
            fields |= {
                Json(root, path): schema.field(f"_cells{index}", path)
                for path in path_group
            }

    column_exprs = [
        f"{fields.get(column.value, column.value)} AS {identifier(column.name)}"
        for column in columns
    ]
    # Mark long numbers only if the document is read solely through casts, which can be unmarked.
    mark_numbers = not any(
        isinstance(c.value, str) and DOCUMENT.root in c.value for c in columns
    )
    unmark_exprs = [
        f"if(_is_marked, from_json({record_to_unmarked_json(f'_cast{n}')}, typeof(_cast{n})), _cast{n})"
        f" AS _cells{n}"
        for n in range(len(casts))
    ]
    return [
        [
            "*",
            f"{preserve_number_precision(identifier(payload), mark_numbers)} AS _exact",
        ],
        ["*", _build_document_expr(parse_structure("_exact"), where)],
        ["*", f"contains(_exact, '{LONG_NUMBER_MARKER}') AS _is_marked", *casts],
        ["*", *unmark_exprs],
        [*map(identifier, envelope), *column_exprs],
    ]


def project(
    df: DataFrame, envelope: Sequence[str], payload: str, columns: Sequence[ViewColumn]
) -> DataFrame:
    """Select the envelope and the given columns from a batch or streaming DataFrame."""
    for select_list in build_select_lists(envelope, payload, columns):
        df = df.selectExpr(*select_list)
    return df


def _build_document_expr(parsed: Json, where: str | None) -> str:
    filtered = f"explode(filter(array({parsed.root}), {DOCUMENT.root} -> {where}))"
    return f"{filtered if where else parsed.root} AS {DOCUMENT.root}"
