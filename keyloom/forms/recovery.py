"""Reconcile submission JSON against the original XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.parsing import parse
from keyloom.functions.trees import ANY_MEMBERS, MEMBER, TreeTraversal
from keyloom.functions.xml import extract_text_elements
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.staging import stage
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import SUBMISSIONS

# Emits every member at any depth with its text. A null sentinel appended to the members makes
# each object or array also emit itself as a leaf.
_ALL_MEMBERS = TreeTraversal(
    carried={"key": "string", "text": "string"},
    root="struct(NULL, NULL, NULL)",
    members=f"array_append({ANY_MEMBERS}, NULL)",
    child=(
        "struct(if(_member IS NULL, _node.key, _member.key),"
        f" if(_member IS NULL, _node.text, {MEMBER.text()}), _member.value)"
    ),
    usual_depth=1,
)


def recover_answers_from_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every answer in the submissions' XML, and store those missing from their JSON.

    The ``outcome`` is ``confirmed`` if a key matching the answer's path has the same value anywhere
    in the JSON, ``differs`` if all matching keys have other values, and ``recovered`` if no key
    matches. A submission whose XML can't be parsed produces one ``unreadable`` row.
    """
    reconciled = stage(reconcile_answers(SUBMISSIONS.scan(spark, data_dir)))
    recovered = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/recovered_answers"
    )
    recovered.replace(reconciled.filter("outcome = 'recovered'").drop("outcome"))
    return reconciled


def reconcile_answers(submissions: DataFrame) -> DataFrame:
    """Return each XML answer with its outcome, comparing XML and JSON within the same row."""
    members = (
        f"filter({_ALL_MEMBERS.ends(parse('json'))}, each -> each.text IS NOT NULL)"
    )

    def encode_pairs(entries: str, key_field: str, value_field: str) -> str:
        pair = f"concat(length(each.{key_field}), ' ', each.{key_field}, each.{value_field})"
        return f"transform({entries}, each -> {pair})"

    outcome = (
        "CASE WHEN NOT array_contains(unmatched, pair) THEN 'confirmed'"
        " WHEN array_contains(members.key, answer.path) THEN 'differs' ELSE 'recovered' END"
    )
    result = f"struct(answer.path, answer.number AS answer_no, answer.value, {outcome} AS outcome)"
    unreadable = (
        "struct('' AS path, 0 AS answer_no, NULL AS value, 'unreadable' AS outcome)"
    )
    return (
        submissions.select(
            "id", "xform_id", "json", extract_text_elements("xml").alias("answers")
        )
        .selectExpr(
            "*",
            f"coalesce({members}, array()) AS members",
            f"{encode_pairs('answers', 'path', 'value')} AS sent",
        )
        .selectExpr(
            "*",
            f"array_except(sent, {encode_pairs('members', 'key', 'text')}) AS unmatched",
        )
        .selectExpr(
            "id",
            "xform_id",
            f"inline(coalesce(zip_with(answers, sent, (answer, pair) -> {result}),"
            f" array({unreadable})))",
        )
    )
