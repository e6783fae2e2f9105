"""Predict call labels from text alone, so new calls need no LLM request.

The model is linear in a text's terms and is stored as a table with one row per term. A term's lift for a label is how
far it raises the label's probability from its prior towards 1. A text's score sums these lifts raised to a high power,
so one predictive term outweighs many uninformative ones. Training is one aggregation, and prediction is one join.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from topicloom.functions.text import terms
from topicloom.operators.joins import broadcast_if_small, adaptive_skew_join
from topicloom.sources.output import Output
from topicloom.sources.workspace import materialize

HOLDOUT_MODULUS = 5
# Pseudocount of calls added to every term, which smooths rare terms towards the label priors.
PRIOR_CALLS = 5
POWER = 4

_LABEL_SCHEMA = pa.schema(
    {"place": pa.int32(), "label": pa.string(), "share": pa.float64()}
)


def is_held_out() -> Column:
    """Check whether a call is held out from training for evaluation."""
    return col("contact_id") % HOLDOUT_MODULUS == 0


def train(examples_df: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Compute each term's label ``weights`` from ``(terms, labels)`` rows and the label ``priors``."""
    targets = {
        f"has_{index}": array_contains("labels", label).cast("int")
        for index, label in enumerate(priors)
    }
    term_counts_df = (
        examples_df.withColumns(targets)
        .select(explode("terms").alias("term"), *targets)
        .groupBy("term")
        .agg(
            F.count("*").alias("calls"),
            array(*map(F.sum, targets)).cast("array<bigint>").alias("labelled"),
        )
    )

    def compute_weight(label_count: Column, prior: Column) -> Column:
        lift = try_divide(
            label_count - col("calls") * prior,
            (col("calls") + PRIOR_CALLS) * (1 - prior),
        )
        return F.pow(greatest(lift, lit(0.0)), POWER)

    priors_array = lit(list(priors.values())).cast("array<double>")
    return term_counts_df.select(
        "term", zip_with("labelled", priors_array, compute_weight).alias("weights")
    )


def rank_labels(
    calls_df: DataFrame, labels_df: DataFrame, weights_df: DataFrame, guesses: int
) -> DataFrame:
    """Replace ``terms`` with ``ranked``: a struct of the top ``labels`` and the ``confidence`` of the first.

    Calls must be distinct. ``labels_df`` and ``weights_df`` are the saved tables ``model_labels`` and ``model``.
    """
    label_rows = sorted(labels_df.collect())
    if not label_rows:
        empty_ranking = struct(
            array().cast("array<string>").alias("labels"), lit(0.0).alias("confidence")
        )
        return calls_df.drop("terms").withColumn("ranked", empty_ranking)

    def build_sort_key(index: int, label: str, prior: float) -> Column:
        score = coalesce(F.sum(col("weights")[index]), lit(0.0)) + prior**POWER
        return struct(
            (-F.round(score, 12)).alias("deficit"),
            lit(index),
            lit(label).alias("label"),
        )

    key_cols = calls_df.drop("terms").columns
    call_terms_df = calls_df.select(*key_cols, explode_outer("terms").alias("term"))
    # For broadcast sizing, a weights row counts as roughly one narrow row per eight labels.
    weights_df = broadcast_if_small(
        weights_df, weights_df.count() * (len(label_rows) // 8 + 1)
    )
    top_labels = F.slice(
        sort_array(array(*(build_sort_key(*row) for row in label_rows))), 1, guesses
    ).alias("best")
    confidence = least(F.pow(-col("best")[0]["deficit"], 1 / POWER), lit(1.0)).alias(
        "confidence"
    )
    ranked = struct(col("best.label").alias("labels"), confidence).alias("ranked")
    return (
        adaptive_skew_join(call_terms_df, weights_df, ["term"], "left")
        .groupBy(*key_cols)
        .agg(top_labels)
        .select(*key_cols, ranked)
    )


def learn_labels(
    texts_df: DataFrame,
    labels_df: DataFrame,
    output: Output,
    max_labels: int,
    guesses: int,
) -> DataFrame:
    """Train on the most frequent labels in the training split and rank them for every call.

    The model is saved as the tables ``model_labels`` and ``model``, which are then used for prediction. The report
    gives the top-k hit rate on labelled holdout calls, and a baseline that always predicts the most frequent labels.
    """
    features = {"held_out": is_held_out(), "terms": terms("transcript_masked")}
    calls_df = materialize(
        texts_df.withColumns(features).select("contact_id", *features)
    )
    labels_df = materialize(labels_df)
    train_df = calls_df.filter(~col("held_out"))
    label_counts_df = (
        labels_df.join(train_df, "contact_id", "semi").groupBy("label").count()
    )
    top_label_counts = dict(
        label_counts_df.orderBy(desc("count"), "label").take(max_labels)
    )
    top_labels_df = labels_df.filter(col("label").isin(list(top_label_counts)))
    call_labels_df = top_labels_df.groupBy("contact_id").agg(
        collect_list("label").alias("labels")
    )

    examples_df = train_df.join(call_labels_df, "contact_id")
    num_examples = examples_df.count()
    priors = {label: count / num_examples for label, count in top_label_counts.items()}
    columns = [list(range(len(priors))), list(priors), list(priors.values())]
    model_labels_df = output.spark.createDataFrame(
        pa.table(columns, schema=_LABEL_SCHEMA)
    ).coalesce(1)
    model = output.save("model_labels", model_labels_df), output.save(
        "model", train(examples_df, priors)
    )
    ranked_df = materialize(rank_labels(calls_df, *model, guesses))

    def hit_rate(predicted_labels: Column) -> Column:
        return avg(arrays_overlap("labels", predicted_labels).cast("int"))

    metrics_df = (
        ranked_df.filter("held_out")
        .join(call_labels_df, "contact_id")
        .agg(
            F.count("*").alias("held_out_calls"),
            hit_rate(col("ranked.labels")).alias("hit_rate"),
            hit_rate(lit(list(top_label_counts)[:guesses])).alias("baseline_hit_rate"),
        )
    )
    output.report("model", labels=len(priors), **metrics_df.first().asDict())
    return ranked_df
