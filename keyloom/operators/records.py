"""Extract declared JSON fields into columns without key discovery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyloom.functions.parsing import may_contain_text, parse_as
from keyloom.functions.quoting import identifier, literal
from keyloom.functions.shredding import ShreddingSchema
from keyloom.functions.variants import KeyPath


@dataclass(frozen=True)
class Field:
    """The path and target data type of a document field.

    Dots in ``at`` separate nested keys; pass a tuple of keys if a key contains a dot. Casts follow
    Spark's ``try_cast`` semantics, so ``true`` becomes 1 when read as a number.
    """

    at: str | KeyPath
    as_type: str = "string"

    @property
    def path(self) -> KeyPath:
        """The field path as a tuple of keys."""
        return tuple(self.at.split(".")) if isinstance(self.at, str) else self.at


def with_fields(rows: DataFrame, payload: str, /, **fields: str | Field) -> DataFrame:
    """Add a column to ``rows`` for each requested field of the JSON ``payload`` column.

    A field specified as a plain path is read as a string. No rows are dropped: a field is null if
    it is missing or can't be cast, or if the payload is null or malformed.

    The payload is parsed in a generator. Spark can push filters on other columns below it, but
    can't inline the parse into filters on the extracted fields, so each row is parsed once
    regardless of downstream operations.
    """
    field_specs = {
        name: Field(spec) if isinstance(spec, str) else spec
        for name, spec in fields.items()
    }
    schema = ShreddingSchema(
        {field.path: field.as_type for field in field_specs.values()}
    )
    record_sql = schema.numbered(parse_as(identifier(payload), schema.keyed_type))
    columns = [
        f"{schema.field('_record', field.path)} AS {identifier(name)}"
        for name, field in field_specs.items()
    ]
    parsed_df = rows.selectExpr("*", f"explode(array({record_sql})) AS _record")
    return parsed_df.selectExpr("* EXCEPT (_record)", *columns)


def field_text_sql(payload: str, at: str | KeyPath) -> str:
    """Return SQL to extract one field as a string. Parsing is skipped if the result is unused."""
    path = Field(at).path
    schema = ShreddingSchema({path: "string"})
    return schema.field(
        schema.numbered(parse_as(identifier(payload), schema.keyed_type)), path
    )


def filter_by_field(
    rows: DataFrame, payload: str, at: str, value: str, /, **fields: str | Field
) -> DataFrame:
    """Return rows where field ``at`` equals ``value``, extracting ``fields`` in the same parse."""
    candidates_df = rows.filter(may_contain_text(identifier(payload), value))
    parsed_df = with_fields(candidates_df, payload, _wanted=at, **fields)
    return parsed_df.filter(f"_wanted = {literal(value)}").drop("_wanted")
