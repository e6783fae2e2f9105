"""Tag calls by mapping their raw topics to the names on a final list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from topicloom.functions.labels import first_matching_label
from topicloom.functions.numbers import total
from topicloom.operators.final_list import NAME_KEY, get_listed_names
from topicloom.operators.joins import broadcast_if_small, adaptive_skew_join
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.operators.saved_groups import explode_member_topics
from topicloom.operators.vocabulary import count_mentions
from topicloom.settings import ListRule
from topicloom.sources.workspace import materialize


def build_tag_topic_mapping(groups: DataFrame, settings: ListRule) -> DataFrame:
    """Map each final-list name (``tag``) in one run's ``groups`` to every raw ``topic`` it covers."""
    listed_groups = adaptive_skew_join(
        groups, get_listed_names(groups, settings), NAME_KEY, "semi"
    )
    return materialize(
        explode_member_topics(listed_groups, col("topic").alias("tag")).distinct()
    )


def tag_calls(calls: DataFrame, tag_mapping: DataFrame) -> DataFrame:
    """Return one row per call and matching tag, using the mapping from :func:`build_tag_topic_mapping`.

    A call with no matching tag gets one row with a null tag.
    """
    call_topics = calls.select(
        "contact_id", explode_outer("topics").alias("topic")
    ).distinct()
    joined = adaptive_skew_join(
        call_topics,
        broadcast_if_small(tag_mapping, tag_mapping.count()),
        ["topic"],
        "left",
    )
    raw_topic_count = count("tag").alias("raw_topics")
    tagged = (
        joined.filter(isnotnull("tag"))
        .groupBy("contact_id", "tag")
        .agg(raw_topic_count)
    )
    untagged = (
        joined.groupBy("contact_id").agg(raw_topic_count).filter(col("raw_topics") == 0)
    )
    return tagged.unionByName(untagged, allowMissingColumns=True)


def with_tag_mentions(
    tagged: DataFrame, groups: DataFrame, settings: ListRule
) -> DataFrame:
    """Add ``tag_mentions``, the tag's mention count on the final list of one run's ``groups`` (null if untagged)."""
    tag_mentions = get_listed_names(groups, settings).select(
        col("topic").alias("tag"), col("mentions").alias("tag_mentions")
    )
    return adaptive_skew_join(tagged, tag_mentions, ["tag"], "left")


def find_tag_successors(old_mapping: DataFrame, new_mapping: DataFrame) -> DataFrame:
    """Find each tag's successor by comparing the :func:`build_tag_topic_mapping` outputs of two runs.

    A tag is ``kept`` if it is listed again. Otherwise it is ``replaced`` by the tag that now covers the most of its
    raw topics (ties broken by ascending tag), or ``retired`` if none of them is covered.
    """
    overlap_counts = (
        adaptive_skew_join(
            old_mapping, new_mapping.withColumnRenamed("tag", "new_tag"), ["topic"]
        )
        .groupBy("tag", "new_tag")
        .agg(count("*").alias("shared_wordings"))
    )
    identity_pairs = new_mapping.select("tag", "tag", lit(0)).distinct()
    is_kept = col("tag") == col("new_tag")
    successors = get_first_row_per_key(
        overlap_counts.union(identity_pairs),
        ["tag"],
        [is_kept.desc(), desc("shared_wordings"), "new_tag"],
    )
    return (
        old_mapping.groupBy("tag")
        .agg(count("*").alias("wordings"))
        .join(successors, "tag", "left")
        .fillna({"shared_wordings": 0})
        .withColumn(
            "change",
            first_matching_label(
                {"kept": is_kept, "retired": isnull("new_tag")}, "replaced"
            ),
        )
    )


def coverage(calls: DataFrame, groups: DataFrame, settings: ListRule) -> DataFrame:
    """For each run, count the mentions covered by its final list, excluded by its threshold, or unknown to it."""
    mention_counts = materialize(count_mentions(calls))
    total_mentions = lit(mention_counts.agg(total("mentions")).first()[0])
    listed_names = get_listed_names(groups, settings).select(
        *NAME_KEY, lit(True).alias("is_listed")
    )
    known_topics = (
        explode_member_topics(
            adaptive_skew_join(groups, listed_names, NAME_KEY, "left"),
            "run_id",
            "is_listed",
        )
        .groupBy("run_id", "topic")
        .agg((count("is_listed") > 0).alias("is_covered"))
    )
    covered, excluded = (
        total(when(col("is_covered") == flag, col("mentions")))
        for flag in (True, False)
    )
    return (
        adaptive_skew_join(known_topics, mention_counts, ["topic"], "left")
        .groupBy("run_id")
        .agg(
            covered.alias("covered_mentions"),
            excluded.alias("cut_mentions"),
            (total_mentions - covered - excluded).alias("unknown_mentions"),
            try_divide(covered, total_mentions).alias("coverage"),
        )
    )


def get_known_topics(groups: DataFrame) -> DataFrame:
    """Return the distinct topics that appear in a run as group members or group names."""
    return (
        explode_member_topics(groups).union(groups.select("topic").dropna()).distinct()
    )
