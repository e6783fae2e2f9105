"""Unsupervised theme discovery from call transcripts.

Most of a call is small talk, and its subject shows in the terms that both speakers use. Each term is therefore
weighted by the correlation between customer and agent usage, and calls are clustered on the weighted term vectors.
"""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    ln,
    sqrt,
    try_divide,
    unwrap_udt,
    when,
)

from topicloom.functions.text import terms
from topicloom.learning.clusters import (
    NUM_FEATURES,
    describe_clusters,
    with_term_vector,
    k_means,
)
from topicloom.operators.dialogue import AGENT, CUSTOMER, extract_speaker_text
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.session import get_shuffle_partitions
from topicloom.settings import SAMPLE_SEED
from topicloom.sources.workspace import materialize

# A term used by both speakers in this many calls has half the importance that its correlation alone would give it.
SHRINKAGE_CALLS = 5


def _terms_by_speaker(texts: DataFrame) -> DataFrame:
    """Extract the ``customer`` and ``agent`` terms of each call.

    Rows are partitioned and sorted by call so that seeded training is reproducible. If either speaker marker is
    missing, the full transcript is used for both speakers.
    """
    text = col("transcript_masked")
    is_dialogue = text.contains(CUSTOMER) & text.contains(AGENT)
    speaker_markers = {"customer": CUSTOMER, "agent": AGENT}
    term_cols = (
        terms(when(is_dialogue, extract_speaker_text(marker)).otherwise(text)).alias(
            speaker
        )
        for speaker, marker in speaker_markers.items()
    )
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "contact_id"
    )
    return materialize(
        repartitioned.sortWithinPartitions("contact_id").select(
            "contact_id", "lang", *term_cols
        )
    )


def term_importance(speaker_terms: DataFrame) -> DataFrame:
    """Return each ``term`` with its ``importance`` and the number of calls containing it (``said``).

    Correlation and IDF are computed within each ``lang`` so that a call's language is not mistaken for its subject.
    """
    term_cols = {
        "customer": col("customer"),
        "agent": col("agent"),
        "both": array_intersect("customer", "agent"),
    }
    terms_by_side = create_map(
        *(item for side, column in term_cols.items() for item in (lit(side), column))
    )
    term_counts = (
        speaker_terms.select("lang", explode(terms_by_side).alias("side", "terms"))
        .select("lang", "side", explode("terms").alias("term"))
        .groupBy("lang", "term")
        .agg(*(count_if(col("side") == side).alias(side) for side in term_cols))
    )
    customer, agent, both = map(col, term_cols)

    def covariance(joint_count: Column, x_count: Column, y_count: Column) -> Column:
        return F.sum(joint_count - x_count / col("count") * y_count)

    stddev_product = sqrt(
        covariance(customer, customer, customer) * covariance(agent, agent, agent)
    )
    correlation = greatest(
        try_divide(covariance(both, customer, agent), stddev_product), lit(0.0)
    )
    call_count = customer + agent - both
    shrinkage = F.sum(both) / (F.sum(both) + SHRINKAGE_CALLS)
    idf = F.sum(call_count * ln(col("count") / call_count)) / F.sum(call_count)
    importance = F.round(correlation * correlation * shrinkage * idf, 9).alias(
        "importance"
    )
    with_lang_totals = adaptive_skew_join(
        term_counts, speaker_terms.groupBy("lang").count(), ["lang"]
    )
    return materialize(
        with_lang_totals.groupBy("term").agg(
            importance, F.sum(call_count).alias("said")
        )
    )


def _feature_weights(importance: DataFrame) -> np.ndarray:
    """Return the mean importance of the terms in each hashed feature, weighted by their call counts."""
    hashed = with_term_vector(importance.withColumn("terms", array("term")))
    weighted_mean = F.round(F.sum(col("importance") * col("said")) / F.sum("said"), 9)
    weights = np.zeros(NUM_FEATURES)
    for feature, weight in (
        hashed.groupBy(unwrap_udt("present")["indices"][0]).agg(weighted_mean).collect()
    ):
        weights[feature] = weight
    return weights


def discover_themes(
    texts: DataFrame, n_themes: int, seed: int = SAMPLE_SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster calls and return theme summaries ``(theme_id, calls, leading_words, lang)`` and per-call assignments."""
    speaker_terms = _terms_by_speaker(texts)
    importance = term_importance(speaker_terms)
    call_terms = speaker_terms.selectExpr(
        "contact_id", "lang", "array_union(customer, agent) AS terms", "1 AS calls"
    )
    if not speaker_terms.isEmpty():
        scaler = ElementwiseProduct(
            scalingVec=_feature_weights(importance),
            inputCol="present",
            outputCol="weighted",
        )
        clustered = k_means(
            scaler.transform(with_term_vector(call_terms)), n_themes, seed
        )
    else:
        clustered = call_terms.withColumn("cluster_id", lit(0))
    main_language = get_first_row_per_key(
        clustered.groupBy("cluster_id", "lang").count(),
        ["cluster_id"],
        [desc("count"), "lang"],
    )
    summaries = describe_clusters(clustered, importance).join(
        main_language.drop("count"), "cluster_id"
    )
    return summaries.withColumnRenamed("cluster_id", "theme_id"), clustered.selectExpr(
        "contact_id", "cluster_id theme_id"
    )
