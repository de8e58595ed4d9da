"""Explode repeat groups, which the form views leave as JSON strings, into child rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.parsing import parse
from keyloom.functions.trees import ARRAY_MEMBERS, OBJECT_MEMBERS, TreeTraversal
from keyloom.functions.variants import Json
from keyloom.operators.unfold import explode_tree
from keyloom.sources.tables import SUBMISSIONS

# The traversal alternates between repeat entries (null json_key) and their members. Only objects
# count as entries, and only array members are traversed further.
_REPEATS = TreeTraversal(
    carried={"repeat_key": "string", "entry_path": "string", "json_key": "string"},
    root="struct(NULL, NULL, NULL, NULL)",
    members=f"if(_node.json_key IS NULL, {OBJECT_MEMBERS}, {ARRAY_MEMBERS})",
    child="""struct(
        coalesce(_node.json_key, _node.repeat_key),
        if(_node.json_key IS NULL, _node.entry_path,
           concat_ws('.', _node.entry_path, concat(_node.json_key, '[', _at + 1, ']'))),
        _member.key,
        _member.value)""",
    usual_depth=5,
)


def form_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per answer inside a repeat group, at any nesting depth.

    ``entry_path`` locates the entry within its submission, e.g. ``members[2].members/doses[1]``.
    """
    submissions = SUBMISSIONS.scan(spark, data_dir)
    return (
        explode_tree(submissions, ["id", "xform_id"], parse("json"), _REPEATS)
        .filter("entry_path IS NOT NULL AND json_key IS NOT NULL")
        .selectExpr("* EXCEPT (value)", f"{Json('value').text()} AS value")
    )
