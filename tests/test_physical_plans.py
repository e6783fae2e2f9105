"""Tests for the physical plan properties that drive cost on large tables, such as scans, pushdown and shuffles."""

import pytest

from tests.support import physical_plan
from topicloom.operators.replies import get_first_successful_replies
from topicloom.plans import calls, groups, replies, taxonomy, vocabulary
from topicloom.session import session_settings
from topicloom.settings import TOPIC
from topicloom.sources.tables import read_table


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_each_feed_is_scanned_once_with_date_and_language_pushdown(
    spark, small_source, broadcast_limit
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        selected_df = calls.selected_calls(spark, small_source)
        selected_df.collect()
        plan = physical_plan(selected_df)
    final_plan = plan.partition("== Initial Plan ==")[0]
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert final_plan.count("Scan parquet") == 2
    assert all(
        "GreaterThanOrEqual(data_date,20251001)" in line for line in pushed_filters
    )
    assert any("EqualTo(lang,English)" in line for line in pushed_filters)


@pytest.mark.parametrize(
    ("plan", "unread"),
    [
        (calls.reconcile_call_feeds, "transcript_masked"),
        (vocabulary.topic_counts, "short_summary"),
        (taxonomy.count_threshold, "topics_list"),
    ],
)
def test_unused_text_columns_are_pruned(spark, small_source, plan, unread):
    assert unread not in physical_plan(plan(spark, small_source))


def test_body_and_message_are_parsed_once_and_reduced_before_shuffle(
    spark, small_source
):
    plan = physical_plan(
        get_first_successful_replies(read_table(spark, small_source, TOPIC.log), TOPIC)
    )
    assert plan.count("parseJson(") == 2 and "from_json(" not in plan
    assert plan.count("Arguments: hashpartitioning") == 1 and "RoundRobin" not in plan
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "plan",
    [
        calls.assign_topics,
        calls.split_transcript_turns,
        groups.group_rollup,
        groups.grouping_agreement,
        replies.token_usage,
        taxonomy.threshold_curve,
        vocabulary.similar_topic_pairs,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, small_source, plan
):
    plan_text = physical_plan(plan(spark, small_source))
    assert not [
        node
        for node in ("EvalPython", "CartesianProduct", "NestedLoop", "SinglePartition")
        if node in plan_text
    ]
