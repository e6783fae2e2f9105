"""Model service metrics: errors, success rates, token usage and answer stability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from topicloom.functions.arrays import distinct_values
from topicloom.functions.strict_json import as_integer, as_string, with_json_object
from topicloom.operators.replies import decode, decode_within_attempt_limit, has_fence
from topicloom.settings import TOPIC, Phase
from topicloom.sources.workspace import materialize

_USAGE_ENVELOPE_SCHEMA = (
    "choices array<struct<message struct<content variant>, finish_reason variant>>, "
    "usage struct<prompt_tokens variant, completion_tokens variant>"
)


def error_breakdown(log: DataFrame, phase: Phase) -> DataFrame:
    """Count distinct replies by attempt, HTTP status and outcome."""
    group_columns = ["attempt", "http_status", "outcome"]
    return (
        decode(log, phase)
        .groupBy(*group_columns)
        .agg(count_distinct("reply_id").alias("replies"))
    )


def success_rate(log: DataFrame, phase: Phase) -> DataFrame:
    """Summarize requests, successes (answered with status 200), first-attempt successes and success rate in one row."""
    first_successful_attempt = F.min(
        when(col("answered") & (col("http_status") == 200), col("attempt"))
    )
    return (
        decode_within_attempt_limit(log, phase)
        .groupBy(*phase.key)
        .agg(first_successful_attempt.alias("succeeded_at"))
        .agg(
            count("*").alias("requests"),
            count("succeeded_at").alias("succeeded"),
            count_if(col("succeeded_at") == 1).alias("first_try"),
        )
        .withColumn("success_rate", try_divide("succeeded", "requests"))
    )


def daily_tokens(log: DataFrame, phase: Phase) -> DataFrame:
    """Aggregate billed tokens, tokens wasted on replies without an answer, and truncated replies by day."""
    # Only bodies that are valid JSON as received are billed, so reparse the raw body if decoding stripped a fence.
    parsed = with_json_object(
        decode(log, phase, _USAGE_ENVELOPE_SCHEMA),
        "unstripped",
        when(has_fence(), col("body")),
        _USAGE_ENVELOPE_SCHEMA,
    )
    billed_envelope = when(has_fence(), col("unstripped")).otherwise(col("envelope"))

    def get_token_count(field: str) -> Column:
        return coalesce(as_integer(billed_envelope["usage"][field]), lit(0)).alias(
            field
        )

    replies = parsed.select(
        "reply_id",
        col("received_at").cast("date").alias("reply_date"),
        get_token_count("prompt_tokens"),
        get_token_count("completion_tokens"),
        "answered",
        (
            as_string(get(billed_envelope["choices"], 0)["finish_reason"]) == "length"
        ).alias("is_cut"),
    ).distinct()
    wasted_tokens = when(col("answered"), 0).otherwise(
        col("prompt_tokens") + col("completion_tokens")
    )
    return replies.groupBy("reply_date").agg(
        count("*").alias("replies"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.sum(wasted_tokens).alias("wasted_tokens"),
        count_if("is_cut").alias("cut_off"),
    )


def compute_topic_stability(log: DataFrame) -> DataFrame:
    """Measure agreement between the topic sets of each call that was answered more than once."""
    topic_sets = materialize(
        decode(log, TOPIC)
        .filter("answered")
        .select(
            "reply_id",
            "contact_id",
            sort_array(distinct_values("topics")).alias("topic_set"),
        )
        .distinct()
        .groupBy("contact_id", "topic_set")
        .agg(count("*").alias("times"))
    )
    call_stats = (
        topic_sets.groupBy("contact_id")
        .agg(
            F.sum("times").alias("answers"),
            count("*").alias("distinct_sets"),
            F.max("times").alias("commonest"),
        )
        .filter(col("answers") >= 2)
    )
    overlap = (
        topic_sets.select("contact_id", "times", explode("topic_set").alias("topic"))
        .groupBy("contact_id", "topic")
        .agg(F.sum("times").alias("times"))
        .groupBy("contact_id", "times")
        .agg(count("*").alias("topics"))
        .groupBy("contact_id")
        .agg(
            F.sum("topics").alias("in_any"),
            F.max(struct("times", "topics")).alias("steadiest"),
        )
    )
    most_frequent = col("steadiest")
    return call_stats.join(overlap, "contact_id", "left").select(
        "contact_id",
        "answers",
        "distinct_sets",
        (col("commonest") / col("answers")).alias("agreement"),
        coalesce("in_any", lit(0)).alias("topics_in_any"),
        when(most_frequent["times"] == col("answers"), most_frequent["topics"])
        .otherwise(0)
        .alias("topics_in_all"),
    )
