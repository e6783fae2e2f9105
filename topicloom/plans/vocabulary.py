"""Query plans for model-generated call topics: counts, lists, trends and near-duplicates."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.topics import levels
from topicloom.operators import (
    cooccurrence,
    similar_topics,
    sketches,
    trends,
    vocabulary,
)
from topicloom.settings import Period
from topicloom.sources.tables import read_table, read_tables


def _read_call_topics(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "call_topics")


def _read_call_topics_and_categories(
    spark: SparkSession, source: str
) -> list[DataFrame]:
    return read_tables(spark, source, "call_topics", "topic_categories")


def topic_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count mentions per language and topic, with level columns, before any vocabulary filtering."""
    return vocabulary.count_mentions(
        _read_call_topics(spark, source), "lang"
    ).withColumns(levels())


def topic_lists_by_level1(spark: SparkSession, source: str) -> DataFrame:
    """Return each level-1 category's numbered topic list, one row per line, as formatted for the grouping prompt."""
    return vocabulary.build_topic_list_lines(
        vocabulary.build_vocabulary(*_read_call_topics_and_categories(spark, source))
    )


def topic_list_chunks(
    spark: SparkSession, source: str, chunk_size: int = 2000
) -> DataFrame:
    """Split the numbered lists at line boundaries into chunks that fit the model's context window."""
    entries = vocabulary.build_vocabulary(
        *_read_call_topics_and_categories(spark, source)
    )
    chunks = vocabulary.topic_lists(
        vocabulary.with_chunk_no(entries, chunk_size), ["chunk_no"]
    )
    return chunks.select("level1", "chunk_no", "first_index", "entries", "topics_list")


def vocabulary_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Return the topics excluded from the vocabulary with their rejection reasons."""
    return vocabulary.find_rejected_topics(
        *_read_call_topics_and_categories(spark, source)
    )


def topic_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find topics with multiple spellings and map each variant to the most frequent one."""
    return vocabulary.find_spelling_variants(_read_call_topics(spark, source))


def vocabulary_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily vocabulary growth to help assess whether the date range is long enough."""
    return trends.compute_daily_growth(*_read_call_topics_and_categories(spark, source))


def topic_hierarchy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up mention and call counts to every node of the three-level topic hierarchy."""
    return trends.roll_up_hierarchy(*_read_call_topics_and_categories(spark, source))


def top_topics_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten topics per language and level-1 category, with recent example calls."""
    return trends.get_top_topics(*_read_call_topics_and_categories(spark, source))


def weekly_category_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each level-1 category's weekly share of calls."""
    return trends.compute_weekly_shares(
        *_read_call_topics_and_categories(spark, source)
    )


def emerging_topics(
    spark: SparkSession,
    source: str,
    before: Period = Period(20251001, 20251130),
    after: Period = Period(20251201, 20251231),
) -> DataFrame:
    """Find topics whose share of calls rose or fell sharply between two periods."""
    return trends.detect_share_shifts(_read_call_topics(spark, source), before, after)


def topic_cooccurrence(spark: SparkSession, source: str) -> DataFrame:
    """Find topic pairs that co-occur in the same call and compute their lift."""
    return cooccurrence.find_cooccurring_topics(_read_call_topics(spark, source))


def similar_topic_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find all pairs of near-duplicate vocabulary topics by word overlap, across languages."""
    return similar_topics.find_similar_pairs(
        vocabulary.select_eligible_topics(
            *_read_call_topics_and_categories(spark, source)
        )
    )


def group_similar_topics(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the vocabulary into groups of near-duplicate topics without calling the grouping model."""
    return similar_topics.build_similar_groups(
        vocabulary.select_eligible_topics(
            *_read_call_topics_and_categories(spark, source)
        )
    )


def approx_similar_topics(spark: SparkSession, source: str) -> DataFrame:
    """Find near-duplicates among all raw topics, including rare and malformed ones, with no false negatives."""
    return similar_topics.find_similar_texts(
        vocabulary.count_mentions(_read_call_topics(spark, source))
    )


def approx_vocabulary_size(spark: SparkSession, source: str) -> DataFrame:
    """Estimate topic and call counts per level-1 category to predict which lists will exceed the context window."""
    return sketches.estimate_vocabulary_size(
        *_read_call_topics_and_categories(spark, source)
    )


def approx_frequent_topics(spark: SparkSession, source: str) -> DataFrame:
    """Find the most frequent topics (heavy hitters) without counting the long tail."""
    return sketches.find_heavy_hitter_topics(_read_call_topics(spark, source))
