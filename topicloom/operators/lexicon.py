"""Keyword-based topic assignment for calls that have not been processed by a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    isnotnull,
    isnull,
    lower,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from topicloom.functions.text import distinct_words
from topicloom.operators.dialogue import get_latest_transcripts, extract_opening_request
from topicloom.operators.joins import broadcast_if_small
from topicloom.sources.workspace import materialize


def assign_by_cue_words(
    transcripts: DataFrame, lexicon: DataFrame, min_score: int = 3
) -> DataFrame:
    """Assign each call the topics with at least ``min_score`` terms in its transcript, highest score first.

    The summary is the customer's opening request. The result has the same schema as a model answer, but matching
    is lexical rather than semantic.

    Shared terms can match a call to hundreds of topics. These matches are kept in one sorted array of topic numbers,
    and only the numbers that occur at least ``min_score`` times are exploded into rows.
    """
    topics = materialize(
        lexicon.select("topic")
        .distinct()
        .withColumn("topic_no", monotonically_increasing_id())
    )
    by_word = lexicon.join(topics, "topic").groupBy(lower("term").alias("word"))
    lexicon_size = lexicon.count()
    inverted_index = broadcast_if_small(
        by_word.agg(collect_set("topic_no").alias("cued")), lexicon_size
    )

    # A sentinel row with a null word holds each call's summary and preserves calls with no matches.
    is_sentinel = isnull("word")
    exploded_words = explode(
        array_append(distinct_words("transcript_masked"), None)
    ).alias("word")
    matches = (
        get_latest_transcripts(transcripts)
        .select("contact_id", "transcript_masked", exploded_words)
        .select(
            "contact_id",
            "word",
            when(is_sentinel, extract_opening_request()).alias("short_summary"),
        )
        .join(inverted_index, "word", "left")
        .filter(is_sentinel | isnotnull("cued"))
        .groupBy("contact_id")
        .agg(
            F.max("short_summary").alias("short_summary"),
            sort_array(flatten(collect_list("cued"))).alias("hits"),
        )
    )
    qualifying_hits = F.filter(
        "hits", lambda topic_no, i: topic_no == get("hits", i + (min_score - 1))
    )
    ranked_topics = sort_array(collect_list(struct(-col("count"), "topic")))["topic"]
    return (
        matches.select(
            "contact_id",
            "short_summary",
            explode_outer(qualifying_hits).alias("topic_no"),
        )
        .groupBy("contact_id", "short_summary", "topic_no")
        .count()
        .join(broadcast_if_small(topics, lexicon_size), "topic_no", "left")
        .groupBy("contact_id", "short_summary")
        .agg(array_compact(ranked_topics).alias("topics"))
    )
