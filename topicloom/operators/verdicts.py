"""Validate runs for publication and track which final list is live after each run."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from topicloom.functions.labels import first_matching_label
from topicloom.functions.topics import level
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.numbering import with_ordered_offset
from topicloom.settings import GROUP, NAME, Phase
from topicloom.sources.workspace import materialize

PUBLISHED = "published"


def is_published() -> Column:
    """Return a predicate for runs that passed validation and may replace the live list."""
    return col("verdict") == PUBLISHED


def get_required_requests(
    vocabulary: DataFrame, group_answers: DataFrame, named_groups: DataFrame
) -> DataFrame:
    """List each run's grouping and naming requests, with a JSON key in ``request`` and an ``is_unanswered`` flag."""

    def select_request_status(
        df: DataFrame, phase: Phase, is_unanswered: Column
    ) -> DataFrame:
        request_key = to_json(struct(*phase.key)).alias("request")
        return df.select(
            "run_id",
            lit(phase.name).alias("phase"),
            request_key,
            is_unanswered.alias("is_unanswered"),
        )

    group_requests = vocabulary.select("run_id", level(1).alias("level1")).distinct()
    with_replies = group_requests.join(
        group_answers.select(*GROUP.key, "reply_id"), list(GROUP.key), "left"
    )
    is_unnamed = col("status_code").isin("failed", "missing").eqNullSafe(True)
    return select_request_status(with_replies, GROUP, isnull("reply_id")).union(
        select_request_status(named_groups, NAME, is_unnamed)
    )


def validate_runs(
    requests: DataFrame, final_list: DataFrame, max_failure_rate: Fraction
) -> DataFrame:
    """Return each run's :func:`get_required_requests` counts, ``final_list`` size (``topics``) and ``verdict``.

    A run is rejected as ``grouping_failed`` or ``naming_failed`` if that phase's share of unanswered requests exceeds
    ``max_failure_rate``, and as ``empty`` if its list has no named topic. Rates are compared using integer arithmetic.
    """

    def exceeds_failure_rate(unanswered_col: str, total_col: str) -> Column:
        numerator, denominator = (
            lit(Decimal(part)) for part in max_failure_rate.as_integer_ratio()
        )
        return col(unanswered_col) * denominator > col(total_col) * numerator

    is_grouping = col("phase") == GROUP.name
    is_unanswered = col("is_unanswered")
    request_counts = requests.groupBy("run_id").agg(
        count_if(is_grouping).alias("topic_lists"),
        count_if(is_grouping & is_unanswered).alias("unanswered_lists"),
        count_if(~is_grouping).alias("topic_groups"),
        count_if(~is_grouping & is_unanswered).alias("unanswered_groups"),
    )
    list_sizes = final_list.groupBy("run_id").agg(
        count("*").alias("topics"), count("topic").alias("names")
    )
    rejection_rules = {
        "grouping_failed": exceeds_failure_rate("unanswered_lists", "topic_lists"),
        "naming_failed": exceeds_failure_rate("unanswered_groups", "topic_groups"),
        "empty": coalesce("names", lit(0)) == 0,
    }
    return (
        request_counts.join(list_sizes, "run_id", "left")
        .withColumn("verdict", first_matching_label(rejection_rules, PUBLISHED))
        .drop("names")
    )


def with_live_list(verdicts: DataFrame, previous_list: Row | None = None) -> DataFrame:
    """Add the ``live_run_id`` and ``live_topics`` in effect after each run, in ascending ``run_id`` order.

    ``previous_list`` holds the ``run_id`` and ``topics`` of a previously published list. It is live from that
    ``run_id`` onward, until a run in ``verdicts`` is published.
    """
    # The edition is a running count of published runs, so a rejected run shares the last published run's edition.
    published_flag = is_published().cast("int")
    runs = with_ordered_offset(verdicts, "edition", published_flag, ["run_id"])
    runs = materialize(runs.withColumn("edition", col("edition") + published_flag))
    live_cols = {"run_id": "live_run_id", "topics": "live_topics"}
    editions = (
        runs.filter(is_published())
        .select("edition", *live_cols)
        .withColumnsRenamed(live_cols)
    )
    runs = adaptive_skew_join(runs, editions, ["edition"], "left").drop(
        "edition", "topics"
    )
    if previous_list is None:
        return runs
    previous_applies = col("run_id") >= previous_list.run_id
    return runs.withColumns(
        {
            live_col: coalesce(
                live_col, when(previous_applies, previous_list[source_col])
            )
            for source_col, live_col in live_cols.items()
        }
    )
