"""Predict a type for untyped events, which do not appear in any per-type view."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, count_if, explode, expr

from keyloom.care.fields import EVENT_TYPE, FIELD_NAME, OBSERVATIONS
from keyloom.plans.projection import DOCUMENT, build_parse_expr
from keyloom.sources.staging import stage_with_metrics
from keyloom.sources.tables import EVENTS

# Hold out one in every N labeled events from training so that accuracy can be measured.
HOLDOUT_MODULUS = 5

_SMOOTHING = 0.01


def predict_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of untyped and held-out events from their structure alone.

    The features are top-level keys, ``details`` keys and observation field names. The model is
    Bernoulli naive Bayes, which trains in one pass and also accounts for absent features.
    """
    is_training = expr(f"actual_type IS NOT NULL AND id % {HOLDOUT_MODULUS} != 0")
    events, metrics = stage_with_metrics(
        _extract_structure_features(EVENTS.scan(spark, data_dir)),
        training=count_if(is_training),
    )
    inference_df = events.filter(~is_training)
    if not metrics["training"]:
        return inference_df.selectExpr(
            "id",
            "actual_type",
            "string(NULL) AS predicted_type",
            "double(NULL) AS confidence",
        )

    # With the default vocabSize, CountVectorizer would keep only the most frequent features.
    vocab_size = events.select(explode("structure")).distinct().count()
    stages = [
        StringIndexer(inputCol="actual_type", outputCol="label"),
        CountVectorizer(
            inputCol="structure",
            outputCol="features",
            binary=True,
            vocabSize=vocab_size,
        ),
        NaiveBayes(modelType="bernoulli", smoothing=_SMOOTHING),
    ]
    indexer, vectorizer, classifier = (
        Pipeline(stages=stages).fit(events.filter(is_training)).stages
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return label_decoder.transform(
        classifier.transform(vectorizer.transform(inference_df))
    ).select(
        "id",
        "actual_type",
        "predicted_type",
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _extract_structure_features(events: DataFrame) -> DataFrame:
    """Return ``id``, ``actual_type`` and ``structure`` features for events with a JSON object."""
    observations = DOCUMENT.child(OBSERVATIONS).elements(
        f"struct<{FIELD_NAME}: string>"
    )
    feature_groups = {
        "key": f"array_remove({DOCUMENT.keys()}, '{EVENT_TYPE}')",
        "detail": DOCUMENT.child("details").keys(),
        "field": f"array_compact({observations}.{FIELD_NAME})",
    }
    features_sql = ", ".join(
        f"coalesce(transform({names}, name -> concat('{prefix} ', name)), array())"
        for prefix, names in feature_groups.items()
    )
    # Add a constant feature to every event so that the vocabulary is never empty.
    return events.selectExpr(
        "id", build_parse_expr("json", where=DOCUMENT.is_object())
    ).selectExpr(
        "id",
        f"{DOCUMENT.child(EVENT_TYPE).text()} AS actual_type",
        f"concat(array('event'), {features_sql}) AS structure",
    )
