"""Cluster calls by their summaries alone and evaluate the clusters against the call labels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    ln,
    try_divide,
    when,
)

from topicloom.functions.text import terms
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.ranking import get_first_row_per_key, collect_top_values
from topicloom.session import get_shuffle_partitions
from topicloom.settings import SAMPLE_SEED
from topicloom.sources.workspace import materialize

NUM_FEATURES = 1 << 14
NUM_TOP_TERMS = 8


def _distinct_texts(df: DataFrame) -> DataFrame:
    """Return distinct texts with ``terms`` and ``calls``, partitioned and sorted so seeded training is reproducible."""
    text_counts_df = df.groupBy("text").agg(count("*").alias("calls"))
    partitioned_df = text_counts_df.repartition(
        get_shuffle_partitions(df.sparkSession), "text"
    ).sortWithinPartitions("text")
    return materialize(partitioned_df.withColumn("terms", terms("text")))


def with_term_vector(df: DataFrame) -> DataFrame:
    """Add ``present``: the row's ``terms`` hashed into a fixed-length binary vector."""
    return HashingTF(
        inputCol="terms", outputCol="present", numFeatures=NUM_FEATURES, binary=True
    ).transform(df)


def k_means(df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Cluster the L2-normalized ``weighted`` vectors, replacing ``present`` and ``weighted`` with ``cluster_id``.

    Every iteration uses all rows, weighted by ``calls``.
    """
    features_df = Normalizer(inputCol="weighted", outputCol="features").transform(df)
    # The block solver fails when there are fewer distinct rows than clusters.
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=10,
        weightCol="calls",
        predictionCol="cluster_id",
        solver="row",
    )
    model = estimator.fit(features_df)
    return materialize(
        model.transform(features_df).drop("present", "weighted", "features")
    )


def describe_clusters(
    clustered_df: DataFrame, importance_df: DataFrame | None = None
) -> DataFrame:
    """Return each cluster's ``calls`` and ``leading_words``: the terms that are frequent in it and rare elsewhere.

    If given, ``importance_df`` scales the score of each ``term`` by its ``importance``. The broadcast table and each
    term's window partition hold at most one row per cluster.
    """
    sizes_df = materialize(
        clustered_df.groupBy("cluster_id").agg(F.sum("calls").alias("calls"))
    )
    in_cluster_count = col("inside")
    overall_share = (
        F.sum(in_cluster_count).over(Window.partitionBy("term"))
        / sizes_df.agg(F.sum("calls")).scalar()
    )
    term_scores_df = (
        clustered_df.select("cluster_id", "calls", explode("terms").alias("term"))
        .groupBy("cluster_id", "term")
        .agg(F.sum("calls").alias("inside"))
        .join(broadcast(sizes_df), "cluster_id")
        .withColumn(
            "weight",
            in_cluster_count * ln(in_cluster_count / col("calls") / overall_share),
        )
    )
    if importance_df is not None:
        joined_df = adaptive_skew_join(
            term_scores_df, importance_df.filter(col("importance") > 0), ["term"]
        )
        term_scores_df = joined_df.withColumn(
            "weight", col("weight") * col("importance")
        )
    top_terms_df = collect_top_values(
        term_scores_df,
        ["cluster_id"],
        [desc("weight"), "term"],
        NUM_TOP_TERMS,
        "term",
        "leading_words",
    )
    return sizes_df.join(top_terms_df, "cluster_id", "left").withColumn(
        "leading_words", coalesce("leading_words", array())
    )


def latest_summaries(calls_df: DataFrame, language: str) -> DataFrame:
    """Return the latest non-empty summary of each call in ``language`` as ``text``."""
    summaries_df = calls_df.filter(
        (col("lang") == language) & (col("short_summary") != "")
    )
    latest_df = get_first_row_per_key(
        summaries_df, ["contact_id"], [desc("saved_at"), desc("short_summary")]
    )
    return latest_df.select("contact_id", col("short_summary").alias("text"))


def cluster_texts(
    calls_df: DataFrame, num_clusters: int, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Assign a ``cluster_id`` to each distinct text using k-means on unit-length TF-IDF vectors of all its terms."""
    texts_df = _distinct_texts(calls_df)
    if texts_df.isEmpty():
        return texts_df.withColumn("cluster_id", lit(0))
    hashed_df = with_term_vector(texts_df)
    return k_means(
        IDF(inputCol="present", outputCol="weighted")
        .fit(hashed_df)
        .transform(hashed_df),
        num_clusters,
        seed,
    )


def with_cluster(calls_df: DataFrame, clustered_df: DataFrame) -> DataFrame:
    """Return each call's ``cluster_id`` and ``cluster_size``, joining on its text."""
    sizes_df = clustered_df.groupBy("cluster_id").agg(
        F.sum("calls").alias("cluster_size")
    )
    assignments_df = adaptive_skew_join(
        calls_df, clustered_df.select("text", "cluster_id"), ["text"]
    )
    # Safe to broadcast: the sizes table has one row per cluster.
    return assignments_df.join(broadcast(sizes_df), "cluster_id").select(
        "contact_id", "cluster_id", "cluster_size"
    )


def purity(assignments_df: DataFrame, labels_df: DataFrame) -> dict:
    """Compute the share of labelled calls with their cluster's most frequent label, and a single-cluster baseline."""
    labelled_df = materialize(labels_df.join(assignments_df, "contact_id"))
    num_calls = labelled_df.select("contact_id").distinct().count()
    label_counts_df = labelled_df.groupingSets(
        [["cluster_id", "label"], ["label"]], "cluster_id", "label"
    ).count()
    max_counts_df = label_counts_df.groupBy("cluster_id").agg(
        F.max("count").alias("best")
    )
    is_cluster = col("cluster_id").isNotNull()
    metrics_df = max_counts_df.agg(
        try_divide(F.sum(when(is_cluster, col("best"))), lit(num_calls)).alias(
            "purity"
        ),
        try_divide(F.sum(when(~is_cluster, col("best"))), lit(num_calls)).alias(
            "single_cluster_purity"
        ),
    )
    return {"labelled_calls": num_calls, **metrics_df.first().asDict()}
