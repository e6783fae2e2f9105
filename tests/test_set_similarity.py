"""Check Jaccard similarity joins against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, concat, lit

from tests.support import row_multiset, expected_components
from topicloom.operators.set_similarity import (
    JaccardJoin,
    SameKeyThreshold,
    get_max_set_size,
)
from topicloom.sources.workspace import materialize


class TopicWordSet(NamedTuple):
    topic: str
    shelf: int
    parent: str
    words: list[str]


def generate_word_sets() -> list[TopicWordSet]:
    """Generate near-duplicates of a few base sets, with sizes from zero to well above the short-set cutoff."""
    rng = Random(3)
    vocabulary = [f"w{n}" for n in range(22)]
    base_sets = [
        set(rng.sample(vocabulary[: size + 4], size)) for size in [*range(17), 2, 3, 4]
    ]
    variants = (
        rng.choice(base_sets) ^ set(rng.sample(vocabulary, rng.randrange(3)))
        for _ in range(300)
    )
    return [
        TopicWordSet(f"t{n:03}", n % 2, rng.choice(["", "x"]), sorted(words))
        for n, words in enumerate(variants)
    ]


WORD_SETS = generate_word_sets()


def jaccard(a: TopicWordSet, b: TopicWordSet) -> Fraction:
    return Fraction(len(set(a.words) & set(b.words)), len({*a.words, *b.words}) or 1)


def is_similar(join: JaccardJoin, a: TopicWordSet, b: TopicWordSet) -> bool:
    threshold = (
        join.kinship.threshold
        if join.kinship and a.parent == b.parent
        else join.threshold
    )
    return a.shelf == b.shelf and jaccard(a, b) >= threshold


def expected_pairs(join: JaccardJoin) -> list[tuple[int, str, str]]:
    return [
        (a.shelf, a.topic, b.topic)
        for a, b in combinations(WORD_SETS, 2)
        if is_similar(join, a, b)
    ]


@pytest.fixture(scope="module")
def sets(spark):
    return materialize(
        spark.createDataFrame(
            WORD_SETS, "topic string, shelf int, parent string, words array<string>"
        )
    )


@pytest.fixture(
    params=[
        (Fraction(1, 2), None),
        (Fraction(4, 5), None),
        (Fraction(4, 5), SameKeyThreshold("parent", Fraction(7, 15))),
    ],
    ids=["half", "most", "kin"],
)
def join(request, sets):
    threshold, same_key_threshold = request.param
    return JaccardJoin(["shelf"], threshold, get_max_set_size(sets), same_key_threshold)


def test_returns_each_similar_pair_exactly_once(join, sets):
    assert row_multiset(
        join.pairs(sets).select("shelf", "a.topic", "b.topic")
    ) == row_multiset(expected_pairs(join))


def test_count_pairs_matches_brute_force(join, sets):
    counts_df = join.count_pairs(sets).groupBy("shelf").sum("pairs")
    assert dict(counts_df.collect()) == Counter(
        blocking_key for blocking_key, _, _ in expected_pairs(join)
    )


def test_spanning_pairs_preserve_connected_components(join, sets):
    spanning_edges = join.spanning_pairs(sets).select("a.topic", "b.topic").collect()
    assert expected_components(spanning_edges) == expected_components(
        pair[1:] for pair in expected_pairs(join)
    )


def test_candidates_include_nearest_neighbor(join, sets):
    targets = [word_set for word_set in WORD_SETS if word_set.topic < "t100"]
    candidates = row_multiset(
        join.nearest_candidates(sets, sets.filter("topic < 't100'")).select(
            "a.topic", "b.topic"
        )
    )
    for word_set in WORD_SETS:
        similar_targets = [
            target for target in targets if is_similar(join, word_set, target)
        ]
        assert {b for a, b in candidates if a == word_set.topic} <= {
            target.topic for target in similar_targets
        }
        if similar_targets:
            nearest = min(
                similar_targets,
                key=lambda target: (-jaccard(word_set, target), target.topic),
            )
            assert (word_set.topic, nearest.topic) in candidates


@pytest.mark.parametrize("length", [2, 14])
def test_counts_and_connects_near_duplicates_without_materializing_all_pairs(
    spark, length
):
    num_variants = 100_000
    words = array_append(lit(list(ascii_lowercase[:length])), concat(lit("x"), "topic"))
    sets = (
        spark.range(num_variants)
        .selectExpr("string(id) AS topic")
        .withColumn("words", words)
    )
    join = JaccardJoin((), Fraction(1, 2), longest=length + 1)
    assert (
        join.count_pairs(sets).agg(F.sum("pairs")).first()[0]
        == num_variants * (num_variants - 1) // 2
    )
    assert join.spanning_pairs(sets).count() == num_variants - 1
