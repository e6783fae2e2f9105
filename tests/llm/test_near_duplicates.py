"""Tests for weighted MinHash deduplication against a brute-force all-pairs comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    edge_case_rows,
    sorted_rows,
    prose,
    brute_force_similarity_classes,
)
from topicloom.llm.arrays import mix64
from topicloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from topicloom.llm.texts import RaggedArray
from topicloom.llm.weighted_minhash import draw_consistent_samples


def generate_edit_chains() -> list[tuple[int, str]]:
    """Generate groups in which each text is an edit of an earlier one, so many are dissimilar to the representative."""
    rng, texts = random.Random(5), []
    for group_id in range(6):
        members = [prose(group_id, 150).split() * (2 if group_id == 0 else 1)]
        for _ in range(25):
            words = list(rng.choice(members))
            for _ in range(rng.choice([0, 1, 2, 2, 3, 4])):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            members.append(words)
        texts += map(" ".join, members)
    return list(enumerate([*texts, "Two words", "two  WORDS", "two other words"]))


@pytest.mark.parametrize("tile_texts", [3, 1000])
def test_duplicate_classes_match_brute_force(spark, tile_texts):
    rows = generate_edit_chains() + edge_case_rows()
    classes = brute_force_similarity_classes({text or "" for _, text in rows})
    ids_by_class = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_class[classes[text or ""]].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in ids_by_class.values()
        for i, doc_id in enumerate(ids)
    ]

    result = near_duplicate_classes(
        spark.createDataFrame(rows, DOCS_SCHEMA), tile_texts=tile_texts
    )
    assert 20 < len(ids_by_class) < 120
    assert sorted_rows(result.collect()) == sorted_rows(expected)


def test_minhash_collision_rate_matches_weighted_jaccard():
    weights = np.random.default_rng(1).uniform(0.2, 12, (2, 40))
    sets = RaggedArray(
        np.tile(mix64(np.arange(1, 41, dtype=np.uint64)), 2), np.array([0, 40, 80])
    )
    samples_a, samples_b = draw_consistent_samples(sets, weights.ravel(), 6000)
    assert (samples_a == samples_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )


def test_mostly_boilerplate_documents_deduplicate_to_one_row(spark):
    rows = [(n, f"{prose(0, 200)} {prose(n, 16)}") for n in range(1, 60)]
    duplicates = [(100 + n, rows[0][1].upper()) for n in range(300)]
    assert sorted_rows(
        drop_near_duplicates(
            spark.createDataFrame(duplicates + rows, DOCS_SCHEMA)
        ).collect()
    ) == sorted_rows(rows[:1])


@pytest.mark.parametrize("copies", [2, 1500])
def test_detects_near_duplicates_regardless_of_class_size(spark, copies):
    # Each synthetic copy has four words replaced, which leaves a Jaccard similarity of at least 0.81 to the original.
    rng, original = random.Random(7), prose(0, 200)
    rows = [(0, original)]
    for n in range(1, copies + 1):
        words = original.split()
        for position in rng.sample(range(len(words)), 4):
            words[position] = f"edit{n}"
        rows.append((n, " ".join(words)))
    non_duplicates = [(-n, f"{original} {prose(n, 60)}") for n in range(1, 4)]

    result = near_duplicate_classes(
        spark.createDataFrame(rows + non_duplicates, DOCS_SCHEMA)
    ).select("doc_id", "class_id")
    assert dict(result.collect()) == {
        doc_id: min(doc_id, 0) for doc_id, _ in rows + non_duplicates
    }


def test_drops_duplicate_article_with_different_boilerplate_footer(spark):
    # Synthetic pages. Without IDF weighting, the first and last have a Jaccard similarity of only 0.71.
    footers = [prose(500, 30), prose(501, 30)]
    rows = [(n, f"{prose(n, 150)} {footers[n % 2]}") for n in range(100)]
    duplicate = (100, f"{prose(0, 150)} {footers[1]}")
    assert sorted_rows(
        drop_near_duplicates(
            spark.createDataFrame([*rows, duplicate], DOCS_SCHEMA)
        ).collect()
    ) == sorted_rows(rows)
