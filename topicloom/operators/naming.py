"""Rule-based naming of topic groups, used in place of the naming model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    min_by,
    struct,
)

from topicloom.functions.text import distinct_words
from topicloom.functions.topics import level
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.ranking import collect_top_values

KEYWORDS = 5


def name_by_rule(
    members: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group of vocabulary entries, with ``topic``, any ``aggregates``, keywords and description.

    The name is the most mentioned member, with ties broken by lowest index. The keywords are the level 3 words
    with the most mentions, and the description is a short sentence that lists them.
    """
    top_topic = min_by("topic", struct(-col("mentions"), "topic_index"))
    weighted_words = (
        members.select(
            *group_keys, "mentions", explode(distinct_words(level(3))).alias("word")
        )
        .groupBy(*group_keys, "word")
        .agg(F.sum("mentions").alias("weight"))
    )
    keywords = collect_top_values(
        weighted_words,
        group_keys,
        [desc("weight"), "word"],
        KEYWORDS,
        "word",
        "keywords",
    )
    description = concat(lit("Calls that mention "), array_join("keywords", " / "))
    named_groups = members.groupBy(*group_keys).agg(
        top_topic.alias("topic"), *aggregates
    )
    return adaptive_skew_join(named_groups, keywords, group_keys, "left").withColumns(
        {
            "description": coalesce(
                description, lit("Calls that give no detail on this topic")
            ),
            "keywords": coalesce("keywords", array()),
        }
    )
