"""Query plans for the final topic lists: thresholds, export, call tagging and coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicloom.operators import final_list, tagging
from topicloom.operators.similar_topics import find_nearest_tags
from topicloom.operators.vocabulary import count_mentions
from topicloom.settings import ListRule
from topicloom.sources.exports import read_tag_arrays, write_tag_arrays
from topicloom.sources.output import Output
from topicloom.sources.tables import read_table


def _read_consolidated_topics(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    return read_table(spark, source, "consolidated_topics", *columns)


def topics_deduped(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate each run's groups by name, without applying a mention threshold."""
    names = final_list.deduplicate_names(_read_consolidated_topics(spark, source))
    return names.select("run_id", "lang", "topic", "description", "mentions")


def duplicate_topic_names(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate group names within each run and count the mentions lost to deduplication."""
    return final_list.find_duplicate_names(_read_consolidated_topics(spark, source))


def count_threshold(
    spark: SparkSession, source: str, rule: ListRule = ListRule()
) -> DataFrame:
    """Return each run's mention threshold with the number of topics and mentions retained."""
    return final_list.select_thresholds(_read_consolidated_topics(spark, source), rule)


def threshold_curve(
    spark: SparkSession, source: str, rule: ListRule = ListRule()
) -> DataFrame:
    """Count the topics and mentions each run would retain at every candidate threshold."""
    return final_list.compute_threshold_curve(
        _read_consolidated_topics(spark, source), rule
    )


def export_tag_json(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule: ListRule = ListRule(),
) -> DataFrame:
    """Write each run's list to ``tags`` as a JSON array for a tagging system, then read back the exported rows."""
    groups = _read_consolidated_topics(spark, source)
    path = Output(spark, output, "export-tags").path("tags")
    final_topics = final_list.build_final_list(
        groups, final_list.select_thresholds(groups, rule)
    )
    write_tag_arrays(final_topics, groups.select("run_id").distinct(), path)
    return read_tag_arrays(spark, path)


def tag_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule: ListRule = ListRule(),
    with_mentions: bool = False,
) -> DataFrame:
    """Tag every call with topics from the current list and save the result as ``tagged_calls``.

    ``with_mentions`` adds a ``tag_mentions`` column with the tag's mention count in that list.
    """
    groups = final_list.filter_latest_run(
        _read_consolidated_topics(
            spark, source, "run_id", "topic", "mentions", "topics_list"
        )
    )
    calls = read_table(spark, source, "call_topics", "contact_id", "topics")
    tagged_calls = tagging.tag_calls(
        calls, tagging.build_tag_topic_mapping(groups, rule)
    )
    if with_mentions:
        tagged_calls = tagging.with_tag_mentions(tagged_calls, groups, rule)
    return Output(spark, output, "tag-calls").save("tagged_calls", tagged_calls)


def tag_migration(
    spark: SparkSession, source: str, rule: ListRule = ListRule()
) -> DataFrame:
    """Map each tag in the previous list to its successor in the current list so tagged calls can be migrated."""
    groups = _read_consolidated_topics(spark, source)
    is_current = col("run_id") == lit(final_list.get_latest_run_id(groups))
    previous = final_list.filter_latest_run(groups.filter(~is_current))
    current = groups.filter(is_current)
    return tagging.find_tag_successors(
        tagging.build_tag_topic_mapping(previous, rule),
        tagging.build_tag_topic_mapping(current, rule),
    )


def taxonomy_coverage(
    spark: SparkSession, source: str, rule: ListRule = ListRule()
) -> DataFrame:
    """Measure how many topic mentions each run's list covers and how many its threshold excludes."""
    return tagging.coverage(
        read_table(spark, source, "call_topics"),
        _read_consolidated_topics(spark, source),
        rule,
    )


def map_topics_to_final_list(
    spark: SparkSession, source: str, rule: ListRule = ListRule()
) -> DataFrame:
    """Match each raw topic to the most similar topic in the current list, without calling the model again."""
    tags = final_list.get_listed_names(
        final_list.filter_latest_run(_read_consolidated_topics(spark, source)), rule
    )
    return find_nearest_tags(
        count_mentions(read_table(spark, source, "call_topics")), tags
    )
