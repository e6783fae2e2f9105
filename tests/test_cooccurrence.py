"""Tests for topic co-occurrence within calls. All calls, including edge cases, are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import row_multiset, physical_plan, table
from topicloom.operators import cooccurrence
from topicloom.operators.cooccurrence import meetings, find_cooccurring_topics
from topicloom.session import session_settings


def edge_case_calls() -> list[dict]:
    """Build calls with varied list lengths, null IDs, null and empty lists and topics, and duplicate topics, rows and IDs."""
    rng = random.Random(7)
    topics = [
        None,
        "",
        " ",
        "a",
        "A",
        "b",
        "c",
        "d",
        "e",
        "f",
        "g",
        "\u00e9",
        "\uff5e",
        "\U0001f600",
    ]
    calls = [
        {"contact_id": n, "topics": rng.choices(topics, k=n % 12)} for n in range(30)
    ]
    extra_calls = [
        (None, ["a", "b"]),
        (None, ["c"]),
        (1, ["a", "b", "rare"]),
        (40, None),
        (41, [None]),
        (42, ["rare"] * 3),
    ]
    return [
        *calls,
        *calls[::4],
        *(
            {"contact_id": contact_id, "topics": call_topics}
            for contact_id, call_topics in extra_calls
        ),
    ]


def pairs_by_brute_force(calls: list[dict]) -> list[tuple]:
    """Compute expected pair counts and lift. Rows with a null ID form one basket, excluded from the lift's call total."""
    baskets = defaultdict(set)
    for call in calls:
        baskets[call["contact_id"]] |= set(call["topics"] or ()) - {None}
    total_calls = sum(
        contact_id is not None and bool(topics)
        for contact_id, topics in baskets.items()
    )
    topic_counts = Counter(topic for topics in baskets.values() for topic in topics)
    pair_counts = Counter(
        pair for topics in baskets.values() for pair in combinations(sorted(topics), 2)
    )
    return [
        (
            a,
            b,
            n,
            topic_counts[a],
            topic_counts[b],
            n * total_calls / topic_counts[a] / topic_counts[b],
        )
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]


@pytest.mark.parametrize("max_short", [0, 5, 100])
def test_edge_case_pairs_are_independent_of_basket_size_threshold(
    spark, monkeypatch, max_short
):
    monkeypatch.setattr(cooccurrence, "MAX_SHORT_BASKET", max_short)
    expected = pairs_by_brute_force(edge_case_calls())
    assert len(expected) > 20
    assert row_multiset(
        find_cooccurring_topics(table(spark, "call_topics", edge_case_calls()))
    ) == row_multiset(expected)


def test_short_baskets_are_paired_in_one_shuffle_without_lookup(spark):
    items_df = spark.range(12).selectExpr("id div 3 AS call", "id % 3 AS topic")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = meetings(items_df, ["call"], 3)
        assert row_multiset(pairs_df) == row_multiset(
            [(*pair, call) for pair in combinations(range(3), 2) for call in range(4)]
        )
    final_plan = physical_plan(pairs_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_pairs_are_counted_by_numeric_topic_id(spark, monkeypatch):
    captured_schemas = []

    def meetings_spy(items_df, *args):
        captured_schemas.append(dict(items_df.dtypes))
        return meetings(items_df, *args)

    monkeypatch.setattr(cooccurrence, "meetings", meetings_spy)
    calls_df = table(spark, "call_topics", [{"topics": ["b", "a"]}] * 3)
    assert row_multiset(find_cooccurring_topics(calls_df)) == row_multiset(
        [("a", "b", 3, 3, 3, 1.0)]
    )
    assert captured_schemas == [{"contact_id": "bigint", "topic": "bigint"}]
