"""Tests for agreement between the word-overlap rule and saved groups. All groups, including edge cases, are synthetic."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import row_multiset, physical_plan, table
from topicloom.operators import saved_groups
from topicloom.operators.agreement import compute_rule_agreement


def edge_case_groups() -> list[dict]:
    """Build overlapping groups with null keys, null and empty lists, long phrases, and duplicate lines, rows and IDs."""
    rng = random.Random(7)
    phrases = [
        "",
        "a",
        "a b",
        "b a",
        "a b c",
        "b c d",
        "a b c d e",
        "a b c d e f g h i j",
        "a b c d e f g h i k",
    ]
    lines = [
        f"{level1} | {level2} | {level3}"
        for level1 in ("A", "")
        for level2 in "xy"
        for level3 in phrases
    ]
    list_keys = [(1, "English")] * 25 + [
        (4, None),
        (2, "English"),
        (None, "English"),
    ] * 4
    groups = [
        {
            "group_id": n,
            "run_id": run_id,
            "lang": lang,
            "topics_list": "\n".join(rng.choices(lines, k=5)),
        }
        for n, (run_id, lang) in enumerate(list_keys)
    ]
    invalid_groups = [
        {"group_id": 99, "run_id": 3, "lang": "English", "topics_list": text}
        for text in (None, "", "A | x\n")
    ]
    return [
        *groups,
        *groups[::9],
        groups[-2] | {"topics_list": "A | x | a b z\nA | x | z"},
        *invalid_groups,
    ]


def pairs_by_brute_force(groups: list[dict]) -> dict[int | None, list[int]]:
    """Count the topic pairs matched by the model, by the rule and by both, for each run."""
    group_ids_by_topic = defaultdict(set)
    for group in groups:
        for line in (group["topics_list"] or "").split("\n"):
            if line.count("|") == 2:
                group_ids_by_topic[
                    group["run_id"], group["lang"], *line.split("|")
                ].add(group["group_id"])
    matches_by_run = {group["run_id"]: [(0, 0, 0)] for group in groups}
    for left, right in combinations(group_ids_by_topic, 2):
        if left[:3] == right[:3]:
            a, b = set(left[4].split()), set(right[4].split())
            score = Fraction(left[3] == right[3], 4) + Fraction(
                3 * len(a & b), 4 * len(a | b) or 1
            )
            model_match = bool(group_ids_by_topic[left] & group_ids_by_topic[right])
            rule_match = score >= Fraction(3, 5)
            matches_by_run[left[0]].append(
                (model_match, rule_match, model_match and rule_match)
            )
    return {
        run_id: [*map(sum, zip(*matches))] for run_id, matches in matches_by_run.items()
    }


@pytest.mark.parametrize("max_lines", [0, 30, 10_000])
def test_edge_case_pair_counts_are_independent_of_list_size_threshold(
    spark, monkeypatch, max_lines
):
    monkeypatch.setattr(saved_groups, "MAX_GATHERED_LINES", max_lines)
    agreement_df = compute_rule_agreement(
        table(spark, "consolidated_topics", edge_case_groups())
    )
    expected = pairs_by_brute_force(edge_case_groups())
    # With a null run or language, two topics are not paired through a group that is secondary for both,
    # and long phrases do not match. Each case loses one pair.
    expected[None][0] -= 1
    expected[4][1] -= 1
    assert {row.run_id: [*row[1:4]] for row in agreement_df.collect()} == expected


def test_subsets_of_short_lists_are_not_shuffled(spark):
    groups = [
        {"topics_list": "A | x | a b\nA | x | a b c"},
        {"topics_list": "A | x | b a"},
    ]
    agreement_df = compute_rule_agreement(table(spark, "consolidated_topics", groups))
    assert row_multiset(agreement_df) == row_multiset([(1, 1, 3, 1, 1 / 3, 1.0)])
    final_plan = physical_plan(agreement_df, "simple").partition("== Initial Plan ==")[
        0
    ]
    shuffles = [
        line for line in final_plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not [
        line for line in shuffles if "subset" in line or "cohort" in line
    ]


def test_long_list_is_not_aggregated_in_single_task(spark):
    size = saved_groups.MAX_GATHERED_LINES + 1
    groups = [{"lang": None, "topics_list": f"A | x | w{n}"} for n in range(size)]
    grouping = saved_groups.SavedGrouping(
        table(spark, "consolidated_topics", [*groups, {"run_id": 2}])
    )
    assert (grouping.spread.count(), grouping.gathered.count()) == (size, 1)
