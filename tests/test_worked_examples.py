"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.support import DEFAULT_TIMESTAMP, row_multiset, reply_body, write_source
from topicloom.plans import calls, groups, replies, taxonomy, vocabulary

FORM = "Claim | Form | lost"
POST = "Claim | Post | late"
RATE = "Loan | Rate | high"


@pytest.fixture
def result(spark, tmp_path):
    categories = [{"level1": "Claim"}, {"level1": "Loan"}]
    return lambda plan, **tables: row_multiset(
        plan(spark, write_source(tmp_path, topic_categories=categories, **tables))
    )


def test_token_usage_deduplicates_replies_and_counts_wasted_tokens(result):
    usage = {"prompt_tokens": 10, "completion_tokens": 3}
    answered = {"reply_id": 9, "body": reply_body({}, usage=usage)}
    truncated = {
        "body": reply_body('{"short', usage=usage).replace('"stop"', '"length"'),
        "attempt": 7,
    }
    string_tokens = {
        "body": reply_body({}, usage={"prompt_tokens": "10", "completion_tokens": 1})
    }
    malformed = {
        "body": reply_body({}, usage=usage)[:-1],
        "received_at": DEFAULT_TIMESTAMP + timedelta(days=1),
    }
    actual = result(
        replies.token_usage,
        topic_replies=[answered, answered, truncated, string_tokens],
        name_replies=[malformed],
    )
    assert actual == row_multiset(
        [
            ("topic", date(2025, 10, 15), 3, 20, 7, 13, 1),
            ("name", date(2025, 10, 16), 1, 0, 0, 0, 0),
        ]
    )


def test_answer_stability_compares_topics_as_sets(result):
    answers = [[FORM, POST], [POST, FORM, FORM, None], [FORM, RATE]]
    reply_rows = [
        {"contact_id": 1, "body": reply_body({"topics_generated": topics})}
        for topics in answers
    ]
    reply_rows += [
        {"contact_id": 1, "body": "garbled"},
        {"contact_id": 2, "body": reply_body({})},
    ]
    assert result(replies.answer_stability, topic_replies=reply_rows) == row_multiset(
        [(1, 3, 2, 2 / 3, 3, 1)]
    )


def test_group_audit_reports_first_matching_problem_per_index(result):
    entries = [
        {"topic": topic, "mentions": n}
        for n, topic in enumerate([FORM, POST, "Claim | a | b", RATE], 5)
    ]
    reply_rows = [
        {
            "level1": "Claim",
            "body": reply_body({"index_consolidated": [[1, 2, 4], [2, 4, 9, "3"]]}),
        }
    ]
    violations = [
        (2, "doubled", 2, 6),
        (3, "forgotten", 0, 7),
        (4, "foreign", 2, 8),
        (9, "invented", 1, None),
    ]
    actual = result(
        groups.group_audit, run_vocabulary=entries, group_replies=reply_rows
    )
    assert actual == row_multiset(
        [(1, "Claim", *violation) for violation in violations]
    )


def test_feed_validation_counts_violating_rows_per_rule(result):
    headers = [
        {"contact_id": 1, "data_date": 20251013},
        {"contact_id": 1, "data_date": 20251013},
        {"contact_id": 1, "data_date": 20251012, "lang": " english"},
        {"contact_id": 2, "data_date": 20250931, "lang": None},
    ]
    transcripts = [
        {"contact_id": 1, "transcript_masked": "customer: hi"},
        {"contact_id": 3, "data_date": None},
    ]
    actual = result(
        calls.validate_call_feeds, call_headers=headers, call_transcripts=transcripts
    )
    violated_once = (
        "invalid_date",
        "repeated_row",
        "unmatched_id",
        "late_load",
        "null_lang",
        "english_variant",
    )
    assert len(actual) == 16 and {row for row in actual if row[2]} == {
        ("call_headers", "repeated_id", 2, 4),
        *(("call_headers", rule, 1, 4) for rule in violated_once),
        *(
            ("call_transcripts", rule, 1, 2)
            for rule in ("null_date", "unmatched_id", "null_text", "no_turns")
        ),
    }


def test_reconciliation_flags_unmatched_calls_join_fanout_and_date_mismatches(result):
    headers = [{"contact_id": n} for n in (1, 2, 3, 3, 4)] + [
        {"contact_id": 5, "data_date": 20250930}
    ]
    transcripts = [{"contact_id": n} for n in (1, 3, 3, 5)] + [
        {"contact_id": 4, "data_date": 20251016}
    ]
    assert result(
        calls.reconcile_call_feeds, call_headers=headers, call_transcripts=transcripts
    ) == {
        (2, 1, 0, 0, "no_transcript"): 1,
        (3, 2, 2, 4, "multiplied"): 1,
        (4, 1, 1, 1, "date_differs"): 1,
        (5, 0, 1, 0, "no_header"): 1,
    }


def test_trend_is_detected_at_five_calls_and_exactly_threefold_change(result):
    before = [
        {"data_date": 20251130, "topics": topics}
        for topics in [[POST, POST]] * 5 + [[FORM]]
    ]
    after = [
        {"data_date": 20251201, "topics": topics}
        for topics in [[FORM, RATE]] * 4 + [[FORM, POST], None]
    ]
    actual = result(vocabulary.emerging_topics, call_topics=before + after)
    assert actual == row_multiset(
        [(FORM, 1, 5, 3.0, "rising"), (POST, 5, 1, 1 / 3, "fading")]
    )


def test_topic_cooccurrence_spans_all_rows_of_a_call(result):
    rows = [
        {"topics": topics}
        for topics in (
            [FORM, POST, RATE],
            [POST, FORM, FORM, RATE],
            [FORM],
            [RATE],
            [None],
        )
    ]
    rows += [{"contact_id": 3, "topics": [POST]}]
    assert result(vocabulary.topic_cooccurrence, call_topics=rows) == row_multiset(
        [(FORM, POST, 3, 3, 3, 4 / 3)]
    )


def test_topic_enters_vocabulary_on_date_of_second_mention(result):
    topics_by_day = {
        20251001: [FORM, POST, POST],
        20251003: [FORM, RATE, "Claim | shallow"],
        20251032: [RATE],
    }
    rows = [
        {"data_date": day, "topics": topics} for day, topics in topics_by_day.items()
    ]
    actual = result(vocabulary.vocabulary_growth, call_topics=rows)
    assert actual == row_multiset([(20251001, 3, 2, 2, 1), (20251003, 2, 1, 3, 2)])


def test_spelling_variants_normalize_case_and_whitespace_but_not_accents(result):
    variant = " claim|FORM\t| lost"
    rows = [{"topics": [FORM, FORM, variant, "Claim | Form | löst"]}]
    actual = result(vocabulary.topic_spelling_variants, call_topics=rows)
    assert actual == row_multiset([(FORM, 2, FORM, 3), (variant, 1, FORM, 3)])


def test_weeks_start_on_monday_and_list_every_category(result):
    rows = [
        {"data_date": 20251005, "topics": [FORM, POST]},
        {"data_date": 20251006, "topics": ["Loan"]},
    ]
    rows += [{"data_date": 20251012, "topics": None}]
    assert result(vocabulary.weekly_category_trend, call_topics=rows) == {
        (date(2025, 9, 29), "Claim", 1, 1.0, None): 1,
        (date(2025, 9, 29), "Loan", 0, 0.0, None): 1,
        (date(2025, 10, 6), "Claim", 0, 0.0, -1): 1,
        (date(2025, 10, 6), "Loan", 1, 0.5, 1): 1,
    }


def test_duplicate_topic_names_keep_most_mentioned_with_description(result):
    rows = [
        {"mentions": 5},
        {"mentions": 5, "description": "z"},
        {"mentions": 1, "lang": "French"},
        {"topic": FORM},
    ]
    assert result(
        taxonomy.duplicate_topic_names, consolidated_topics=rows
    ) == row_multiset([(1, None, 3, 2, 2, 5, 6)])


def test_coverage_classifies_mentions_as_covered_cut_or_unknown(result):
    consolidated_rows = [
        {"topic": "Named", "topics_list": FORM},
        {"topic": None, "topics_list": f"{FORM}\n{POST}"},
    ]
    call_rows = [{"topics": [FORM, FORM, POST, RATE, None]}]
    assert result(
        taxonomy.taxonomy_coverage,
        consolidated_topics=consolidated_rows,
        call_topics=call_rows,
    ) == row_multiset([(1, 2, 1, 1, 0.5)])


def test_tags_are_kept_replaced_or_retired(result):
    runs = {
        1: {"Stays": "a", "Moves": "b\nc\nd", "Goes": "e"},
        2: {"Stays": "a\nb", "Heir": "c\nd"},
    }
    rows = [
        {"run_id": run_id, "topic": tag, "topics_list": lines}
        for run_id in runs
        for tag, lines in runs[run_id].items()
    ]
    assert result(taxonomy.tag_migration, consolidated_topics=rows) == {
        ("Stays", 1, "Stays", 1, "kept"): 1,
        ("Moves", 3, "Heir", 2, "replaced"): 1,
        ("Goes", 1, None, 0, "retired"): 1,
    }


def test_daily_volume_is_compared_with_weekday_median(result):
    wednesdays = [date(2025, 10, 1) + timedelta(weeks=week) for week in range(14)]
    volumes = zip(wednesdays, [0, 1, 2, 8, 9] + [4] * 9)
    rows = [
        {"data_date": int(f"{day:%Y%m%d}"), "transcript_masked": ""}
        for day, n in volumes
        for _ in range(n)
    ]
    actual = {
        day: rest
        for day, *rest in result(
            calls.daily_volume_alerts, call_headers=rows, call_transcripts=rows
        )
    }
    expected = [
        [0, 4, "missing"],
        [1, 4, "low"],
        [2, 4, "ok"],
        [8, 4, "ok"],
        [9, 4, "high"],
    ]
    assert [actual[day] for day in wednesdays[:5]] == expected
    assert len(actual) == 92 and actual[date(2025, 10, 2)] == [0, 0, "missing"]


def test_duplicate_join_keys_fan_out_in_selection_funnel(result):
    headers = [
        {"contact_id": 1},
        {"contact_id": 1},
        {"contact_id": 1, "lang": "english"},
        {"data_date": 20260101},
        {},
    ]
    transcripts = [
        {"contact_id": 1, "transcript_masked": text} for text in ("", "hi", None)
    ] + [{"contact_id": 4}]
    actual = result(
        calls.selection_funnel, call_headers=headers, call_transcripts=transcripts
    )
    assert actual == row_multiset([(4, 4, 9, 6, 4, 4, 100.0)])


def test_turns_are_split_on_uppercase_speaker_markers(result):
    texts = ["hold CUSTOMER: a\nagent: b\r\nAGENT:\tCUSTOMER:c ", "unmarked", None]
    rows = [{"transcript_masked": text} for text in texts]
    turns = [(1, "CUSTOMER", "a\nagent: b"), (2, "AGENT", ""), (3, "CUSTOMER", "c")]
    assert result(calls.split_transcript_turns, call_transcripts=rows) == row_multiset(
        [(1, DEFAULT_TIMESTAMP, *turn) for turn in turns]
    )


def test_assembled_turns_are_ordered_by_number_role_and_text(result):
    turns = [
        (2, "user", "b"),
        (2, "user", "b"),
        (2, "user", "a"),
        (2, "assistant", ""),
        (10, "user", "z"),
    ]
    turns += [(1, "system", "x"), (None, "user", "x"), (3, "user", None)]
    rows = [
        {"conv_id": 1, "turn": turn, "role": role, "text": text}
        for turn, role, text in turns
    ]
    transcript = "AGENT: \nCUSTOMER: a\nCUSTOMER: b\nCUSTOMER: z"
    assert result(calls.assemble_transcripts, conversations=rows) == row_multiset(
        [(1, transcript, 4, 3)]
    )


def test_topic_assignment_requires_three_distinct_terms_in_latest_transcript(result):
    terms_by_topic = {
        POST: "late,post,Letter,form",
        FORM: "form,letter,lost",
        RATE: "late,LATE,post,my form,cafe",
    }
    lexicon = [
        {"topic": topic, "term": term}
        for topic, terms in terms_by_topic.items()
        for term in terms.split(",")
    ]
    transcripts = [
        {
            "contact_id": 1,
            "transcript_masked": "AGENT: late post? CUSTOMER: my\tform,  LOST AGENT: letter café",
        },
        {
            "contact_id": 1,
            "transcript_masked": "CUSTOMER: older",
            "loaded_at": DEFAULT_TIMESTAMP - timedelta(hours=1),
        },
        {"contact_id": 2, "transcript_masked": "form form form"},
        {"contact_id": 3},
    ]
    actual = result(
        calls.assign_topics, call_transcripts=transcripts, topic_lexicon=lexicon
    )
    assert actual == row_multiset([(1, "my form, LOST", [POST, FORM]), (2, None, [])])


def test_rejected_topic_reports_first_matching_reason(result):
    topics = [None, "Pets | a", "Claim | a", "Claim | a |", "Claim | a |", FORM, FORM]
    actual = result(
        vocabulary.vocabulary_rejects,
        call_topics=[{"topics": topics}, {"lang": None, "topics": [FORM]}],
    )
    reasons = {
        None: "null_topic",
        "Pets | a": "unknown_level1",
        "Claim | a": "too_shallow",
    }
    assert actual == row_multiset(
        [
            (None, FORM, 1, "rare"),
            *(("English", topic, 1, reason) for topic, reason in reasons.items()),
        ]
    )


def test_hierarchy_rollup_sums_mentions_and_counts_distinct_calls(result):
    rows = [
        {"topics": [FORM, "Claim|Form|lost", POST, "Claim | Form"]},
        {"topics": [FORM], "lang": "French"},
    ]
    assert result(vocabulary.topic_hierarchy_rollup, call_topics=rows) == {
        (0, None, None, None, 4, 2, None): 1,
        (1, "Claim", None, None, 4, 2, 1.0): 1,
        (2, "Claim", "Form", None, 3, 2, 0.75): 1,
        (2, "Claim", "Post", None, 1, 1, 0.25): 1,
        (3, "Claim", "Form", "lost", 3, 2, 1.0): 1,
        (3, "Claim", "Post", "late", 1, 1, 1.0): 1,
    }


def test_top_topics_count_calls_and_list_latest_three(result):
    rows = [
        {"topics": [POST, FORM] + [FORM] * 9},
        {"topics": [POST]},
        {"topics": [POST]},
    ]
    rows += [{"topics": [POST], "saved_at": DEFAULT_TIMESTAMP + timedelta(days=1)}]
    actual = result(vocabulary.top_topics_by_category, call_topics=rows)
    assert actual == row_multiset(
        [
            ("English", "Claim", 1, POST, 4, [4, 1, 2]),
            ("English", "Claim", 2, FORM, 1, [1]),
        ]
    )


def test_answer_audit_reports_each_violated_rule(result):
    # The contact details are synthetic.
    rows = [
        {"short_summary": "w " * 297 + "12-34-56 @ x", "topics": [FORM]},
        {"short_summary": " \t", "topics": [None]},
        {"short_summary": "w " * 300 + "555-0100", "topics": ["Claim | Loan | "]},
        {"short_summary": "a@b", "topics": ["claim | a | b"]},
        {"status_code": None},
    ]
    violations = {
        2: "no_summary no_topics",
        3: "long_summary personal_details not_three_levels category_reused",
        4: "personal_details unknown_level1",
    }
    actual = result(replies.answer_rule_audit, call_topics=rows)
    assert actual == row_multiset(
        [
            (contact_id, rule)
            for contact_id, rules in violations.items()
            for rule in rules.split()
        ]
    )


def test_name_audit_reports_each_violated_rule(result):
    rows = [
        {"topic": FORM, "topics_list": f"{RATE}\n{POST}", "description": "w " * 30},
        {"description": "\n"},
        {"topic": "Pets | a | b | c", "topics_list": FORM, "description": "w " * 31},
    ]
    violations = {
        2: "no_topic no_description",
        3: "not_three_levels unknown_level1 moved_level1 long_description",
    }
    actual = result(replies.name_rule_audit, consolidated_topics=rows)
    assert actual == row_multiset(
        [
            (group_id, rule, 1, 2)
            for group_id, rules in violations.items()
            for rule in rules.split()
        ]
    )


def test_threshold_curve_marks_lowest_threshold_that_leaves_300_topics(result):
    rows = [{"topic": str(n), "mentions": 3} for n in range(299)] + [
        {"mentions": 2},
        {"topic": "0", "mentions": 1},
    ]
    actual = sorted(
        result(
            taxonomy.threshold_curve,
            consolidated_topics=[*rows, {"topic": FORM, "mentions": 101}],
        )
    )
    assert actual[:3] == [
        (1, 1, 301, 1000, 1.0, False),
        (1, 2, 301, 1000, 1.0, False),
        (1, 3, 300, 998, 0.998, True),
    ]
    assert actual[3:] == [
        (1, threshold, 1, 101, 0.101, False) for threshold in range(4, 101)
    ]


def test_overlapping_groups_merge_only_on_valid_indices(result):
    entries = [{"topic": f"Claim | a | {n}", "mentions": n} for n in range(1, 6)]
    answers = {2: [[1, 5]], 1: [[3, 2], [2, 1, 9], [9, 4, "5"]]}
    reply_rows = [
        {
            "level1": "Claim",
            "attempt": n,
            "body": reply_body({"index_consolidated": answers[n]}),
        }
        for n in answers
    ]
    actual = result(
        groups.repair_groups, run_vocabulary=entries, group_replies=reply_rows
    )
    assert actual == row_multiset(
        [
            (1, 1, 1, 3, 6),
            (1, 2, 1, 3, 6),
            (1, 3, 1, 3, 6),
            (1, 4, 4, 1, 4),
            (1, 5, 5, 1, 5),
        ]
    )


def test_topics_map_to_most_similar_tag_in_latest_run(result):
    card_topic = "Claim | Form | lost card"
    paper_topic = "Claim | Form | lost paper"
    consolidated_rows = [
        {"topic": FORM},
        {"run_id": 2, "topic": paper_topic},
        {"run_id": 2, "topic": card_topic},
    ]
    expected = {
        FORM: (card_topic, 0.625),
        "Claim | Post | Paper, LOST": (paper_topic, 0.75),
        "Loan|Form|lost card": (None, None),
    }
    call_rows = [{"topics": [*expected, "Claim | Form"]}]
    actual = result(
        taxonomy.map_topics_to_final_list,
        consolidated_topics=consolidated_rows,
        call_topics=call_rows,
    )
    assert actual == row_multiset(
        [(topic, *match) for topic, match in expected.items()]
    )
