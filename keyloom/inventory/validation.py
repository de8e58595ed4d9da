"""Detect invalid payloads and nested fields that the views silently show as empty."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keyloom.care.fields import CONTACT_VISIT, EVENT_TYPE, OBSERVATIONS
from keyloom.functions.parsing import (
    parse_embedded,
    parse_embedded_elements,
    parse_structure,
    diagnose_payload,
)
from keyloom.functions.quoting import let, literal
from keyloom.functions.variants import OPAQUE, Json, KeyPath
from keyloom.operators.frames import union_all
from keyloom.plans.projection import DOCUMENT
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import CLIENTS, EVENTS, STORED_SOURCES, DocumentSource


@dataclass(frozen=True)
class ExpectedField:
    """A nested field that a view expects to be an ``object`` or an ``array`` of objects.

    If ``in_string`` is set, the field and each of its elements may be string-encoded JSON.
    """

    at: KeyPath
    kind: str
    in_string: bool = False
    event_type: str | None = None

    def finding(self) -> str:
        """Return SQL for a document's ``(field_name, problem, bad_count)``, or null if valid."""
        raw = DOCUMENT.child(*self.at)
        decoded = parse_embedded(raw) if self.in_string else raw
        field = Json("_field", decoded.path)

        if self.kind == "object":
            expected_kind_clause = f"WHEN {field.is_object()} THEN NULL"
        else:
            objects = (
                parse_embedded_elements(field, OPAQUE)
                if self.in_string
                else field.elements(OPAQUE)
            )
            bad_count = f"size(filter({objects}, element -> element IS NULL))"
            element_check = f"if(_bad > 0, {self._found('bad_elements', '_bad')}, NULL)"
            expected_kind_clause = (
                f"WHEN {field.is_array()} THEN {let('_bad', bad_count, element_check)}"
            )
        field_check = (
            f"CASE {expected_kind_clause} WHEN {raw.text()} IS NULL OR {field.kind()} = 'null' THEN NULL"
            f" WHEN {field.root} IS NULL THEN {self._found('undecodable')}"
            f" ELSE {self._found('wrong_kind')} END"
        )

        is_applicable = "true"
        if self.event_type:
            is_applicable = (
                f"{DOCUMENT.child(EVENT_TYPE).text()} = {literal(self.event_type)}"
            )
        return (
            f"if({is_applicable}, {let(field.root, decoded.root, field_check)}, NULL)"
        )

    def _found(self, problem: str, bad_count: str = "int(NULL)") -> str:
        name = literal(self.at[-1])
        return f"struct({name} AS field_name, '{problem}' AS problem, {bad_count} AS bad_count)"


_CLIENT_FIELDS = (
    ExpectedField(("identifiers",), "object"),
    ExpectedField(("attributes",), "object"),
)
_EVENT_FIELDS = (
    ExpectedField((OBSERVATIONS,), "array"),
    ExpectedField(("details",), "object", event_type=CONTACT_VISIT),
    ExpectedField(("details", "previous_contacts"), "object", True, CONTACT_VISIT),
    ExpectedField(("details", "attention_flag_facts"), "object", True, CONTACT_VISIT),
    ExpectedField(("details", "open_test_tasks"), "array", True, CONTACT_VISIT),
)


def payload_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and report every row whose payload is neither null nor a JSON object.

    ``problem`` is ``malformed`` or the payload's actual JSON type. Objects that are too large to
    flatten are quarantined as ``too_large``, but are not reported because they are valid.
    """
    quarantine = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/payload_quarantine"
    )
    quarantine.replace(
        union_all(
            source.scan(spark, data_dir).selectExpr(
                f"{literal(source.name)} AS source_table",
                f"{source.row_id} AS row_id",
                f"explode(array_compact(array({diagnose_payload(source.payload)}))) AS problem",
                f"{source.payload} AS payload",
            )
            for source in STORED_SOURCES
        )
    )
    invalid_df = quarantine.read().filter("problem != 'too_large'")
    return invalid_df.selectExpr(
        "* EXCEPT (payload)", "length(payload) AS payload_chars"
    )


def nested_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nested objects, keyed arrays and embedded JSON that the detailed views can't flatten.

    ``problem`` is ``undecodable``, ``wrong_kind``, or ``bad_elements`` (counted in ``bad_count``).
    Fields that are missing or JSON null pass validation.
    """

    def validate_fields(
        source: DocumentSource, fields: tuple[ExpectedField, ...]
    ) -> DataFrame:
        checks = ", ".join(field.finding() for field in fields)
        return (
            source.scan(spark, data_dir)
            .selectExpr(
                "id", f"{parse_structure(source.payload).root} AS {DOCUMENT.root}"
            )
            .selectExpr(
                f"{literal(source.name)} AS source_table",
                "id",
                f"inline(array({checks}))",
            )
            .filter("problem IS NOT NULL")
        )

    return validate_fields(CLIENTS, _CLIENT_FIELDS).union(
        validate_fields(EVENTS, _EVENT_FIELDS)
    )
