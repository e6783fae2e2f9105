"""Training labels derived from earlier model responses, and the most predictive words for each label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, explode

from topicloom.functions.arrays import distinct_values_with_rollup
from topicloom.functions.text import distinct_words
from topicloom.functions.topics import level
from topicloom.operators.ranking import get_top_rows
from topicloom.operators.vocabulary import explode_mentions


def category_labels(calls: DataFrame, categories: DataFrame) -> DataFrame:
    """Return distinct ``(contact_id, label)`` rows for each call's level-1 topics that appear in ``categories``."""
    level1_mentions = explode_mentions(calls, "contact_id").select(
        "contact_id", level(1).alias("level1")
    )
    allowed = level1_mentions.join(categories, "level1", "semi")
    return allowed.select("contact_id", col("level1").alias("label")).distinct()


def topic_labels(calls: DataFrame) -> DataFrame:
    """Return distinct ``(contact_id, label)`` rows for each call's topics."""
    return (
        explode_mentions(calls, "contact_id")
        .withColumnRenamed("topic", "label")
        .dropna()
        .distinct()
    )


def cue_words(
    texts: DataFrame, labels: DataFrame, top_n: int = 20, min_calls: int = 5
) -> DataFrame:
    """Return the ``top_n`` words per category, ranked by the share of each word's calls that are in the category.

    A word must occur in at least ``min_calls`` of the category's calls. Each word's window partition holds one row
    per category, so frequent words do not cause skew.
    """
    labels_per_call = labels.groupBy("contact_id").agg(
        distinct_values_with_rollup(collect_list("label")).alias("labels")
    )
    word_counts = (
        texts.join(labels_per_call, "contact_id")
        .select(explode(distinct_words("transcript_masked")).alias("word"), "labels")
        .select("word", explode("labels").alias("level1"))
        .groupBy("level1", "word")
        .agg(count("*").alias("category_calls"))
        .filter(col("category_calls") >= min_calls)
        .withColumn(
            "word_calls", F.max("category_calls").over(Window.partitionBy("word"))
        )
        .withColumn("cue_share", col("category_calls") / col("word_calls"))
        .filter(col("level1").isNotNull())
    )
    ranked = get_top_rows(
        word_counts,
        ["level1"],
        [desc("cue_share"), desc("category_calls"), "word"],
        top_n,
    )
    return ranked.select(
        "level1", "place", "word", "category_calls", "word_calls", "cue_share"
    )
