"""Check each plan against its reference SQL, where one exists, on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from topicloom.plans import (
    calls,
    calls_sql,
    groups,
    groups_sql,
    learning,
    learning_sql,
    maintenance,
    maintenance_sql,
    mining,
    mining_sql,
    phases,
    phases_sql,
    publishing,
    publishing_sql,
    replies,
    replies_sql,
    streams,
    streams_sql,
    taxonomy,
    taxonomy_sql,
    vocabulary,
    vocabulary_sql,
)

SQL_BY_PLAN = {
    calls.selected_calls: calls_sql.SELECTED_CALLS,
    calls.daily_call_counts: calls_sql.DAILY_CALL_COUNTS,
    calls.daily_volume_alerts: calls_sql.DAILY_VOLUME_ALERTS,
    calls.selection_funnel: calls_sql.SELECTION_FUNNEL,
    calls.validate_call_feeds: calls_sql.FEED_QUALITY,
    calls.reconcile_call_feeds: calls_sql.FEED_MISMATCHES,
    calls.assemble_transcripts: calls_sql.ASSEMBLED_TRANSCRIPTS,
    calls.split_transcript_turns: calls_sql.TRANSCRIPT_TURNS,
    calls.assign_topics: calls_sql.LEXICON_TOPICS,
    replies.decode_topic_replies: replies_sql.DECODED_TOPIC_REPLIES,
    replies.decode_group_replies: replies_sql.DECODED_GROUP_REPLIES,
    replies.decode_name_replies: replies_sql.DECODED_NAME_REPLIES,
    replies.resolve_attempts: replies_sql.DECIDING_REPLIES,
    replies.reply_error_breakdown: replies_sql.ERROR_BREAKDOWN,
    replies.request_success_rate: replies_sql.SUCCESS_RATES,
    replies.token_usage: replies_sql.TOKEN_USAGE,
    replies.answer_stability: replies_sql.ANSWER_CONSISTENCY,
    replies.answer_rule_audit: replies_sql.ANSWER_RULE_VIOLATIONS,
    replies.name_rule_audit: replies_sql.NAME_RULE_VIOLATIONS,
    vocabulary.topic_counts: vocabulary_sql.TOPIC_COUNTS,
    vocabulary.topic_lists_by_level1: vocabulary_sql.TOPIC_LIST_LINES,
    vocabulary.topic_list_chunks: vocabulary_sql.TOPIC_LIST_CHUNKS,
    vocabulary.vocabulary_rejects: vocabulary_sql.REJECTED_TOPICS,
    vocabulary.topic_spelling_variants: vocabulary_sql.SPELLING_VARIANTS,
    vocabulary.vocabulary_growth: vocabulary_sql.VOCABULARY_GROWTH,
    vocabulary.topic_hierarchy_rollup: vocabulary_sql.TOPIC_HIERARCHY,
    vocabulary.top_topics_by_category: vocabulary_sql.TOP_TOPICS,
    vocabulary.weekly_category_trend: vocabulary_sql.WEEKLY_SHARES,
    vocabulary.emerging_topics: vocabulary_sql.EMERGING_TOPICS,
    vocabulary.topic_cooccurrence: vocabulary_sql.TOPIC_COOCCURRENCE,
    vocabulary.similar_topic_pairs: vocabulary_sql.SIMILAR_TOPIC_PAIRS,
    vocabulary.group_similar_topics: vocabulary_sql.SIMILAR_TOPIC_GROUPS,
    vocabulary.approx_similar_topics: vocabulary_sql.SIMILAR_RAW_TOPICS,
    groups.group_members: groups_sql.GROUP_MEMBERS,
    groups.group_rollup: groups_sql.GROUP_ROLLUP,
    groups.group_audit: groups_sql.GROUP_SLIPS,
    groups.repair_groups: groups_sql.REPAIRED_GROUPS,
    groups.name_topic_groups: groups_sql.RULE_NAMES,
    groups.grouping_agreement: groups_sql.RULE_AGREEMENT,
    groups.consensus_groups: groups_sql.CONSENSUS_GROUPS,
    taxonomy.topics_deduped: taxonomy_sql.DISTINCT_NAMES,
    taxonomy.duplicate_topic_names: taxonomy_sql.DUPLICATE_NAMES,
    taxonomy.count_threshold: taxonomy_sql.THRESHOLDS,
    taxonomy.threshold_curve: taxonomy_sql.THRESHOLD_CURVE,
    taxonomy.export_tag_json: taxonomy_sql.EXPORTED_TAGS,
    taxonomy.tag_calls: taxonomy_sql.TAGGED_CALLS,
    taxonomy.tag_migration: taxonomy_sql.TAG_SUCCESSORS,
    taxonomy.taxonomy_coverage: taxonomy_sql.COVERAGE,
    taxonomy.map_topics_to_final_list: taxonomy_sql.NEAREST_TAGS,
    phases.generate_topics_job: phases_sql.GENERATED_TOPICS,
    phases.build_vocabulary_job: phases_sql.NUMBERED_VOCABULARY,
    phases.group_topics_job: phases_sql.GROUPED_LISTS,
    phases.consolidate_topics_job: phases_sql.NAMED_GROUPS,
    phases.finalize_topics_job: phases_sql.FINALIZED_TOPICS,
    phases.replies_to_final_list_job: phases_sql.FINISHED_RUNS,
    mining.mine_taxonomy_job: mining_sql.MINED_TAXONOMY,
    publishing.publish_final_list_job: publishing_sql.RUN_VERDICTS,
    maintenance.upsert_calls: maintenance_sql.CURRENT_CALLS,
    maintenance.upsert_call_topics: maintenance_sql.MERGED_CALL_TOPICS,
    maintenance.backfill_period: maintenance_sql.BACKFILLED_CALLS,
    maintenance.extend_vocabulary: maintenance_sql.EXTENDED_VOCABULARY,
    maintenance.taxonomy_history: maintenance_sql.TAXONOMY_HISTORY,
    streams.stream_daily_call_counts: streams_sql.CALLS_PER_DAY_AND_LANGUAGE,
    streams.stream_select_calls: streams_sql.QUEUED_CALLS,
    streams.stream_call_answers: streams_sql.CALL_ANSWERS,
    streams.stream_vocabulary: streams_sql.LIVE_VOCABULARY,
    streams.stream_unknown_topics: streams_sql.UNKNOWN_TOPIC_ALERTS,
    streams.stream_reply_health: streams_sql.REPLY_HEALTH,
    streams.stream_throttle_episodes: streams_sql.THROTTLE_EPISODES,
    learning.learn_cue_words: learning_sql.CUE_WORDS,
}

MAX_CONCURRENT_PLANS = 6


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates the runtime on inputs this small."""

    def compare(plan, source):
        assert_matches_sql(plan(spark.newSession(), source), source, SQL_BY_PLAN[plan])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {
        (case["plan"], case["source"]): pool.submit(
            compare, case["plan"], request.getfixturevalue(case["source"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
@pytest.mark.parametrize("source", ["sample_source", "awkward_source", "empty_source"])
def test_plan_matches_sql(comparisons, plan, source):
    comparisons[plan, source].result()
