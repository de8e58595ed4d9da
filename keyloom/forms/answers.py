"""Helpers for exploding submissions into key-value answer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyloom.functions.parsing import parse, parse_structure
from keyloom.functions.scalars import infer_text_format
from keyloom.functions.variants import Json

VERSION_KEY = "__version__"

SUBMISSION_KEYS = parse_structure("json").keys()


def explode_answers(submissions: DataFrame, value_type: str = "string") -> DataFrame:
    """Return ``(xform_id, json_key, value)`` per top-level field, skipping null form IDs."""
    return submissions.filter("xform_id IS NOT NULL").selectExpr(
        "xform_id", f"explode({parse('json').members(value_type)}) AS (json_key, value)"
    )


def with_value_format(answers: DataFrame) -> DataFrame:
    """Add a ``format`` column inferred from the variant ``value``; null for blank values.

    Objects and arrays have the format ``json``. Other values are classified by their ``trimmed``
    text.
    """
    value = Json("value")
    is_json = f"{value.is_object()} OR {value.is_array()}"
    trimmed = answers.selectExpr(
        "*", f"if({is_json}, NULL, trim({value.text()})) AS trimmed"
    )
    return trimmed.selectExpr(
        "*", f"if({is_json}, 'json', {infer_text_format('trimmed')}) AS format"
    )
