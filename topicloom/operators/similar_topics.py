"""Word-overlap topic matching, a rule-based alternative to the grouping model.

Two topics with the same level 1 score 1/4 if their level 2 values are equal, plus 3/4 times the Jaccard similarity of
their level 3 word sets. A score of 3/5 or more marks them as near-duplicates. Matching is lexical, not semantic.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, size, when

from topicloom.functions.text import word_set
from topicloom.functions.topics import level
from topicloom.operators.components import with_component
from topicloom.operators.joins import with_group_totals
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.operators.set_similarity import (
    JaccardJoin,
    SameKeyThreshold,
    get_max_set_size,
    count_shared_words,
)
from topicloom.sources.workspace import materialize

LEVEL2_WEIGHT = Fraction(1, 4)
MIN_SCORE = Fraction(3, 5)


def wording() -> dict[str, Column]:
    """Return the matching features derived from ``topic``, keyed by column name."""
    return {"level1": level(1), "level2": level(2), "words": word_set(level(3))}


def build_overlap_join(
    tokenized: DataFrame, partition_cols: Sequence[str] = ()
) -> JaccardJoin:
    """Build the similarity join for ``tokenized``, with a lower Jaccard threshold when level 2 matches."""
    words_weight = 1 - LEVEL2_WEIGHT
    same_level2 = SameKeyThreshold("level2", (MIN_SCORE - LEVEL2_WEIGHT) / words_weight)
    return JaccardJoin(
        [*partition_cols, "level1"],
        MIN_SCORE / words_weight,
        get_max_set_size(tokenized),
        same_level2,
    )


def _tokenize_topics(topics: DataFrame) -> DataFrame:
    return materialize(
        topics.select("topic").filter(level(3).isNotNull()).withColumns(wording())
    )


def _union_size() -> Column:
    return size("a.words") + size("b.words") - count_shared_words()


def _similarity_score() -> Column:
    """Compute a pair's ``similarity`` with a single division of two integers, so equal scores give equal doubles."""
    numerator, denominator = LEVEL2_WEIGHT.as_integer_ratio()
    union_size = _union_size()
    level2_bonus = when(col("a.level2") == col("b.level2"), numerator).otherwise(0)
    return (
        (union_size * level2_bonus + count_shared_words() * (denominator - numerator))
        / (union_size * denominator)
    ).alias("similarity")


def pair_columns() -> list[Column]:
    """Return the topic columns of a matched pair, aliased as ``topic_a`` and ``topic_b``."""
    return [col(f"{side}.topic").alias(f"topic_{side}") for side in "ab"]


def find_similar_pairs(topics: DataFrame) -> DataFrame:
    """Find all near-duplicate pairs among distinct topics, smaller topic first, with ``level1`` and ``similarity``."""
    tokenized = _tokenize_topics(topics)
    return (
        build_overlap_join(tokenized)
        .pairs(tokenized)
        .select(*pair_columns(), "level1", _similarity_score())
    )


def with_similar_group(topics: DataFrame) -> DataFrame:
    """Add ``component``, the label of each topic's connected component in the near-duplicate graph.

    Uses spanning edges rather than all pairs, so the edge count is linear in the number of variants of a topic.
    """
    with_features = materialize(topics.withColumns(wording()))
    tokenized = with_features.select("topic", *wording())
    pairs = build_overlap_join(tokenized).spanning_pairs(tokenized)
    edges = pairs.select("level1", *pair_columns()).toDF("level1", "src", "dst")
    return with_component(
        with_features.drop("words"), "topic", edges, ["level1"]
    ).select(*topics.columns, "component")


def build_similar_groups(topics: DataFrame) -> DataFrame:
    """Return each topic and its mention count with its group's minimum topic, size and total mentions."""
    return with_group_totals(
        with_similar_group(topics.select("topic", "mentions")),
        ["component"],
        group_topic=F.min("topic"),
        group_size=count("*"),
        group_mentions=F.sum("mentions"),
    ).drop("component")


def find_nearest_tags(topics: DataFrame, tags: DataFrame) -> DataFrame:
    """Match each distinct topic that has a level 3 to its closest near-duplicate ``tag`` in ``tags``, if any."""
    tokenized_topics = _tokenize_topics(topics)
    tokenized_tags = _tokenize_topics(tags)
    candidates = build_overlap_join(
        tokenized_topics.union(tokenized_tags)
    ).nearest_candidates(tokenized_topics, tokenized_tags)
    scored = candidates.select(*pair_columns(), _similarity_score()).toDF(
        "topic", "tag", "similarity"
    )
    with_fallback = scored.unionByName(
        tokenized_topics.select("topic"), allowMissingColumns=True
    )
    return get_first_row_per_key(with_fallback, ["topic"], [desc("similarity"), "tag"])


def find_similar_texts(
    topics: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of distinct topics whose full-text Jaccard similarity meets ``threshold``, ignoring levels."""
    word_sets = materialize(topics.select("topic", word_set("topic").alias("words")))
    pairs = JaccardJoin((), threshold, get_max_set_size(word_sets)).pairs(word_sets)
    return pairs.select(
        *pair_columns(), (count_shared_words() / _union_size()).alias("similarity")
    )
