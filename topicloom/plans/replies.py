"""Query plans for model replies: decoding, error metrics, token usage and rule audits."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import audits, reply_metrics
from topicloom.operators.replies import (
    union_phases,
    get_deciding_replies,
    decode_distinct_replies,
)
from topicloom.settings import GROUP, NAME, TOPIC
from topicloom.sources.tables import read_reply_logs, read_table, read_tables


def decode_topic_replies(spark: SparkSession, source: str) -> DataFrame:
    """Parse each distinct topic reply into a typed summary and topic list, or a failure reason."""
    return decode_distinct_replies(read_table(spark, source, TOPIC.log), TOPIC)


def decode_group_replies(spark: SparkSession, source: str) -> DataFrame:
    """Parse each distinct grouping reply into typed index groups, or a failure reason."""
    return decode_distinct_replies(read_table(spark, source, GROUP.log), GROUP)


def decode_name_replies(spark: SparkSession, source: str) -> DataFrame:
    """Parse each distinct naming reply into a typed name and description, or a failure reason."""
    return decode_distinct_replies(read_table(spark, source, NAME.log), NAME)


def resolve_attempts(spark: SparkSession, source: str) -> DataFrame:
    """Select the reply that determines each call's outcome across retries and reruns."""
    return get_deciding_replies(read_table(spark, source, TOPIC.log), TOPIC)


def reply_error_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count replies by phase, attempt, HTTP status and outcome to show where requests fail."""
    return union_phases(read_reply_logs(spark, source), reply_metrics.error_breakdown)


def request_success_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of sent requests that succeeded in each phase."""
    return union_phases(read_reply_logs(spark, source), reply_metrics.success_rate)


def token_usage(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate token usage by phase and day, including the tokens wasted on failed replies."""
    return union_phases(read_reply_logs(spark, source), reply_metrics.daily_tokens)


def answer_stability(spark: SparkSession, source: str) -> DataFrame:
    """Measure the consistency of generated topics for calls with more than one answer."""
    return reply_metrics.compute_topic_stability(read_table(spark, source, TOPIC.log))


def answer_rule_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find saved answers that are too long, expose PII, or contain malformed or disallowed topics."""
    return audits.find_answer_violations(
        *read_tables(spark, source, "call_topics", "topic_categories")
    )


def name_rule_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find rule violations in saved group names and descriptions before they reach a final list."""
    return audits.find_name_violations(
        *read_tables(spark, source, "consolidated_topics", "topic_categories")
    )
