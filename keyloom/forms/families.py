"""Cluster submissions by their keys to identify forms when the type column is unreliable."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from keyloom.forms.answers import SUBMISSION_KEYS
from keyloom.sources.staging import stage_with_metrics
from keyloom.sources.tables import SUBMISSIONS

MAX_CLUSTERS = 12

_NUM_HASH_FEATURES = 2**13
_SEED = 7


def cluster_submission_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each submission that has keys to one of at most 12 clusters, numbered from 0.

    ``xform_id`` is not used as a feature and is passed through only for comparison.
    """
    submission_keys = SUBMISSIONS.scan(spark, data_dir).selectExpr(
        "id",
        "xform_id",
        f"explode(filter(array({SUBMISSION_KEYS}), k -> size(k) > 0)) AS keys",
    )
    return cluster_by_keys(submission_keys, MAX_CLUSTERS).drop("keys")


def cluster_by_keys(df: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster_no`` column by running k-means on the array column ``keys``.

    Keys are IDF-weighted, so keys common to all forms have zero weight. Vectors are normalized to
    unit length, so k-means compares which questions were answered rather than how many.
    """
    df, metrics = stage_with_metrics(df, documents=count("*"))
    if not metrics["documents"]:
        return df.withColumn("cluster_no", lit(0))
    stages = [
        HashingTF(
            inputCol="keys",
            outputCol="present",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        # The default solver fails when there are fewer distinct key sets than clusters.
        KMeans(
            k=num_clusters,
            predictionCol="cluster_no",
            seed=_SEED,
            tol=1e-2,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(df)
    return model.transform(df).select(*df.columns, "cluster_no")
