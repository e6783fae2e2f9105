"""Validate saved model output against the rules that the model was given."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, explode, size

from topicloom.functions.arrays import distinct_values
from topicloom.functions.labels import all_matching_labels
from topicloom.functions.text import lines, whitespace_token_count
from topicloom.functions.topics import LEVELS, has_three_levels, level, levels
from topicloom.operators.dialogue import MAX_SUMMARY_WORDS
from topicloom.operators.vocabulary import flag_category

MAX_DESCRIPTION_WORDS = 30

# Matches an e-mail address, or a phone or policy number (seven digits, optionally separated by hyphens).
_PII_PATTERN = r"[A-Za-z0-9]@[A-Za-z0-9]|[0-9](?:-*+[0-9]){6}"


def find_answer_violations(calls: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per call and rule violated by any of the call's successful answers."""
    answers = calls.filter(col("status_code") == "200").withColumn(
        "topics", distinct_values("topics")
    )
    answer_rules = {
        "no_summary": col("summary_words") == 0,
        "long_summary": col("summary_words") > MAX_SUMMARY_WORDS,
        "personal_details": col("short_summary").rlike(_PII_PATTERN),
        "no_topics": size("topics") == 0,
    }
    topic_rules = {
        "not_three_levels": ~has_three_levels(),
        "unknown_level1": ~col("level1_is_category"),
        "category_reused": col("level2_is_category") | col("level3_is_category"),
    }
    with_word_counts = answers.withColumn(
        "summary_words", whitespace_token_count("short_summary")
    )
    topics = answers.select("contact_id", explode("topics").alias("topic")).withColumns(
        levels()
    )
    for level_name in LEVELS:
        topics = flag_category(
            topics, categories, level_name, f"{level_name}_is_category"
        )
    return (
        with_word_counts.select(
            "contact_id", explode(all_matching_labels(answer_rules)).alias("rule_name")
        )
        .union(topics.select("contact_id", explode(all_matching_labels(topic_rules))))
        .distinct()
    )


def find_name_violations(groups: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per named group and rule violated by its name or description."""
    is_named = col("topic").isNotNull()
    rules = {
        "no_topic": ~is_named,
        "not_three_levels": ~has_three_levels(),
        "unknown_level1": is_named & ~col("is_allowed"),
        "moved_level1": is_named
        & ~exists(
            lines("topics_list"), lambda member: level(1, member) == col("level1")
        ),
        "no_description": col("description_words") == 0,
        "long_description": col("description_words") > MAX_DESCRIPTION_WORDS,
    }
    with_word_counts = groups.withColumns(
        {"level1": level(1), "description_words": whitespace_token_count("description")}
    )
    flagged = flag_category(with_word_counts, categories, "level1", "is_allowed")
    return flagged.select(
        "group_id",
        explode(all_matching_labels(rules)).alias("rule_name"),
        "run_id",
        "mentions",
    )
