"""Plans for inspecting, auditing and comparing the model's topic groups."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import agreement, groups
from topicloom.operators.replies import get_first_successful_replies
from topicloom.settings import GROUP
from topicloom.sources.tables import read_table


def _read_answers_and_vocabulary(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return get_first_successful_replies(
        read_table(spark, source, GROUP.log), GROUP
    ), read_table(spark, source, "run_vocabulary")


def group_members(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every index in the model's groups to its vocabulary entry."""
    answers, vocabulary = _read_answers_and_vocabulary(spark, source)
    return groups.members(groups.explode_groups(answers), vocabulary)


def group_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the topics and total mentions of each model group for the naming phase."""
    return groups.roll_up_groups(*_read_answers_and_vocabulary(spark, source))


def group_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each case where the model failed to use every listed index exactly once."""
    return groups.audit_groups(*_read_answers_and_vocabulary(spark, source))


def repair_groups(spark: SparkSession, source: str) -> DataFrame:
    """Make the model's groups exhaustive and mutually exclusive, so that no mention is dropped or double-counted."""
    answers, vocabulary = _read_answers_and_vocabulary(spark, source)
    return groups.repair(
        answers, vocabulary.select("run_id", "topic_index", "mentions")
    ).drop("mentions")


def name_topic_groups(spark: SparkSession, source: str) -> DataFrame:
    """Generate rule-based names and descriptions for the model's groups, without the naming model."""
    return groups.name_groups(*_read_answers_and_vocabulary(spark, source))


def grouping_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Measure agreement between the word-overlap rule and the grouping model for each run."""
    return agreement.compute_rule_agreement(
        read_table(spark, source, "consolidated_topics")
    )


def consensus_groups(spark: SparkSession, source: str) -> DataFrame:
    """Combine the groupings of all runs into one stable table of synonymous topics."""
    return agreement.build_consensus_groups(
        read_table(spark, source, "consolidated_topics")
    )
