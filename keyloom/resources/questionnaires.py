"""Flatten the recursively nested items and answers of questionnaire responses into answer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.parsing import parse
from keyloom.functions.trees import ARRAY_MEMBERS, MEMBER, OBJECT_MEMBERS, TreeTraversal
from keyloom.functions.variants import Json
from keyloom.operators.unfold import explode_tree
from keyloom.resources.identity import keep_bodies_for_types, get_active_resources
from keyloom.sources.tables import RESOURCE_VERSIONS

# A node's role determines which children are traversed. Each answer also emits itself as a member
# with a null key. Members that cannot contain an answer get a null role.
_ANSWERS_WALK = TreeTraversal(
    carried={"role": "string", "pointer": "string", "links": "array<string>"},
    root="struct('response', '', array(), NULL)",
    members=f"""CASE
        WHEN _node.role IN ('items', 'answers') THEN {ARRAY_MEMBERS}
        WHEN _node.role = 'item' THEN {OBJECT_MEMBERS}
        WHEN _node.role = 'answer'
            THEN array_append({OBJECT_MEMBERS}, struct(string(NULL) AS key, _node.value)) END""",
    child=f"""struct(
        CASE WHEN _node.role = 'items' THEN 'item'
             WHEN _node.role = 'answers' THEN 'answer'
             WHEN _member.key IS NULL THEN 'found'
             WHEN _member.key = 'item' THEN 'items'
             WHEN _member.key = 'answer' AND _node.role = 'item' THEN 'answers' END,
        concat_ws('/', _node.pointer,
                  if(_node.role IN ('items', 'answers'), string(_at), _member.key)),
        if(_node.role = 'items',
           array_append(_node.links, coalesce({MEMBER.child("linkId").text()}, '')), _node.links),
        _member.value)""",
    usual_depth=7,
)


def questionnaire_answer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per answer in each active questionnaire response, at any nesting depth.

    ``link_path`` concatenates the link IDs of the enclosing items. The value comes from the
    answer's lexicographically first key that starts with ``value``.
    """
    versions = keep_bodies_for_types(
        RESOURCE_VERSIONS.read(spark, data_dir), "QuestionnaireResponse"
    )
    responses = get_active_resources(versions).filter(
        "res_type = 'QuestionnaireResponse'"
    )
    answer = Json("value")
    value_keys = f"filter({answer.keys()}, key -> startswith(key, 'value'))"
    answer_value = Json(f"{answer.members()}[value_key]")
    return (
        explode_tree(responses, ["res_id"], parse("res_text_vc"), _ANSWERS_WALK)
        .filter("role = 'found'")
        .selectExpr("*", f"array_min({value_keys}) AS value_key")
        .selectExpr(
            "res_id",
            "pointer",
            "array_join(links, '>') AS link_path",
            "size(links) AS depth",
            "value_key",
            f"{answer_value.text()} AS value",
        )
    )
