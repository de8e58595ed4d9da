"""Detect questions whose key was renamed between consecutive form versions.

Each dropped or added key has three feature distributions: its name trigrams, its answers, and its
answer patterns. The similarity of two keys is the overlap of their distributions (the
Bhattacharyya coefficient). Candidate pairs come from a join on shared features. Answers are
aggregated before that join, so the pairwise cost scales with the number of questions rather than
the number of submissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    every,
    least,
    row_number,
    sqrt,
    when,
    zeroifnull,
)

from keyloom.forms.answers import with_value_format
from keyloom.forms.versions import compute_key_changes, get_versioned_submissions
from keyloom.plans.projection import DOCUMENT
from keyloom.sources.staging import stage
from keyloom.sources.tables import SUBMISSIONS

MIN_SCORE = 0.5

_FEATURE_TYPES = ("name", "answer", "pattern")

# Similar names or similar answers raise a pair's score, and dissimilar patterns lower it. Evidence
# from answers is weighted by their count and their distinctiveness.
_EVIDENCE_WEIGHT_SQL = "answers / (answers + 10)"
_SCORE_SQL = (
    f"(1 - (1 - name_similarity) * (1 - 0.7 * {_EVIDENCE_WEIGHT_SQL} * distinctiveness * answer_similarity))"
    f" * (1 - {_EVIDENCE_WEIGHT_SQL} * (1 - pattern_similarity))"
)

# These answers, along with numbers and dates, are down-weighted because unrelated questions share
# them. So are all answers to a question with at most two distinct values, regardless of language.
_GENERIC_ANSWER_PATTERN = (
    r"(?i)^(yes|no|y|n|maybe|other|none|unknown|n/?a|refused|(do.?not|don.?t).?know|"
    r"(strongly.)?(dis)?agree|neutral|never|rarely|sometimes|often|always)$"
)
_GENERIC_ANSWER_WEIGHT = 0.2

# Answers are hashed into this many buckets to bound the feature count of free-text questions.
_ANSWER_BUCKETS = 2**16

_VERSION_TRANSITION_KEYS = ["xform_id", "previous_version", "form_version"]


def suggest_renamed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pairs of dropped and added keys that are likely renames of the same question.

    A pair is suggested if the keys are mutual best matches and ``score``, between 0 and 1, is at
    least 0.5. For manual review, the output includes the three similarities behind the score, the
    ``distinctiveness`` of the shared answers, and the number of ``answers`` to the less frequent
    of the two keys.
    """
    submissions = SUBMISSIONS.scan(spark, data_dir)
    changes = stage(compute_key_changes(submissions))
    distribution_window = Window.partitionBy(
        *_VERSION_TRANSITION_KEYS, "json_key", "aspect"
    )
    is_distinctive = col("is_own_word") & (count("*").over(distribution_window) > 2)
    keys_per_feature = count("*").over(
        Window.partitionBy(*_VERSION_TRANSITION_KEYS, "change", "aspect", "feature")
    )
    features = stage(
        _extract_name_features(changes)
        .unionByName(
            _extract_answer_features(submissions, changes), allowMissingColumns=True
        )
        .withColumn("share", col("count") / F.sum("count").over(distribution_window))
        .withColumn(
            "weight",
            when(is_distinctive, 1 / keys_per_feature).otherwise(
                _GENERIC_ANSWER_WEIGHT
            ),
        )
    )

    join_keys = [*_VERSION_TRANSITION_KEYS, "aspect", "feature"]
    dropped, added = (
        features.filter(col("change") == change).selectExpr(
            *join_keys,
            f"json_key AS {side}_key",
            f"struct(share, weight, submission_count) AS {side}",
        )
        for change, side in (("dropped", "old"), ("added", "new"))
    )
    overlap = sqrt(col("old.share") * col("new.share"))
    similarities = [
        F.round(
            F.sum(when(col("aspect") == feature_type, overlap).otherwise(0)), 6
        ).alias(f"{feature_type}_similarity")
        for feature_type in _FEATURE_TYPES
    ]
    answer_count = F.min(least("old.submission_count", "new.submission_count")).alias(
        "answers"
    )
    answer_overlap = when(col("aspect") == "answer", overlap)
    avg_weight = F.sum(answer_overlap * least("old.weight", "new.weight")) / F.sum(
        answer_overlap
    )
    distinctiveness = F.round(zeroifnull(avg_weight), 6).alias("distinctiveness")
    pairs = (
        dropped.join(added, join_keys)
        .groupBy(*_VERSION_TRANSITION_KEYS, "old_key", "new_key")
        .agg(*similarities, distinctiveness, answer_count)
        .selectExpr("*", f"round({_SCORE_SQL}, 6) AS score")
        .filter(col("score") >= MIN_SCORE)
    )
    best_for_old, best_for_new = (
        row_number().over(
            Window.partitionBy(*_VERSION_TRANSITION_KEYS, key_col).orderBy(
                desc("score"), match_col
            )
        )
        == 1
        for key_col, match_col in (("old_key", "new_key"), ("new_key", "old_key"))
    )
    return (
        pairs.withColumn("mutual", best_for_old & best_for_new)
        .filter("mutual")
        .drop("mutual")
    )


def _extract_name_features(changes: DataFrame) -> DataFrame:
    """Count the trigrams of each key's last segment, plus its group prefix as an extra feature."""
    trigrams = "transform(sequence(1, length(padded) - 2), at -> substr(padded, at, 3))"
    features = f"array_append({trigrams}, regexp_extract(json_key, '(?s)^(.*/)', 1))"
    return (
        changes.selectExpr(
            "*", "concat('//', substring_index(json_key, '/', -1), '/') AS padded"
        )
        .selectExpr("*", "'name' AS aspect", f"explode({features}) AS feature")
        .groupBy(*changes.columns, "aspect", "feature")
        .count()
    )


def _extract_answer_features(submissions: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each changed key's answers and answer patterns in the version that contains it."""
    join_keys = ["xform_id", "answered_in", "json_key"]
    changed_keys = changes.selectExpr(
        "*", "if(change = 'added', form_version, previous_version) AS answered_in"
    )
    answers = get_versioned_submissions(submissions).selectExpr(
        "xform_id",
        "form_version AS answered_in",
        f"explode({DOCUMENT.members()}) AS (json_key, value)",
    )
    bucket = (
        f"string(pmod(xxhash64(coalesce(trimmed, to_json(value))), {_ANSWER_BUCKETS}))"
    )
    pattern = "concat_ws(' ', format, int(log2(length(trimmed))))"
    is_non_generic = (col("format") == "string") & ~col("trimmed").rlike(
        _GENERIC_ANSWER_PATTERN
    )
    counts = (
        with_value_format(answers.join(changed_keys, join_keys, "left_semi"))
        .selectExpr(
            "*",
            f"stack(2, 'answer', {bucket}, 'pattern', {pattern}) AS (aspect, feature)",
        )
        .groupBy(*join_keys, "aspect", "feature")
        .agg(count("format").alias("count"), every(is_non_generic).alias("is_own_word"))
        .filter("count > 0")
    )
    return counts.join(changed_keys, join_keys).drop("answered_in")
