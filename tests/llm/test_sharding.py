"""Tests for the Feistel permutation, shard assignment and shard output."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCS_SCHEMA, edge_case_rows, sorted_rows
from topicloom.llm.sharding import ShardPermutation, assign_shards, write_shards


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_shuffle_is_an_invertible_permutation(rows):
    permutation = ShardPermutation(rows, 7, seed=3)
    indices = np.arange(rows)
    shards, slots = permutation.place_of(indices)
    assert np.array_equal(np.sort(slots * 7 + shards), indices)
    assert np.array_equal(permutation.row_at(shards, slots), indices)


def test_slots_are_uncorrelated_with_input_order_and_across_seeds():
    indices = np.arange(20_000)
    slots = [ShardPermutation(20_000, 1, seed).place_of(indices)[1] for seed in (0, 1)]
    assert np.abs(np.corrcoef([indices, *slots]) - np.eye(3)).max() < 0.03


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(spark):
    rows = (
        [(n, f"text {n}") for n in range(90)] + edge_case_rows() + [(None, "same")] * 50
    )
    actual = assign_shards(spark.createDataFrame(rows, DOCS_SCHEMA)).collect()
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(rows)
    assert sorted(row.slot * 8 + row.shard for row in actual) == list(range(len(rows)))
    assert sorted_rows(actual) == sorted_rows(
        assign_shards(
            spark.createDataFrame(rows[::-1], DOCS_SCHEMA).repartition(3)
        ).collect()
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), shards=3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
