"""Tests for joins, row numbering and co-occurrence on data skewed by a hot key."""

from itertools import accumulate
from math import comb

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import row_multiset, physical_plan, table
from topicloom.operators.agreement import build_consensus_groups, compute_rule_agreement
from topicloom.operators.cooccurrence import find_cooccurring_topics
from topicloom.operators.joins import (
    join_with_duplicates,
    salted_join,
    adaptive_skew_join,
    with_group_totals,
)
from topicloom.operators.numbering import number_rows, with_running_offset
from topicloom.session import session_settings


def create_skewed_df(spark, n_rows: int):
    """Create a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id % 97 + 1 END AS key"
    )
    return spark.range(n_rows).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_adaptive_skew_join_matches_null_safe_join(spark, how):
    left_df = create_skewed_df(spark, 200)
    right_df = create_skewed_df(spark, 30).withColumnRenamed("id", "other")
    expected_df = left_df.join(
        right_df.toDF("other", "twin"), col("key").eqNullSafe(col("twin")), how
    ).drop("twin")
    assert row_multiset(
        adaptive_skew_join(left_df, right_df, ["key"], how)
    ) == row_multiset(expected_df)


def test_aqe_splits_skewed_partition_in_group_totals(spark):
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, cluster_like_conf):
        totals_df = with_group_totals(
            create_skewed_df(spark, 30_000), ["key"], size=count("*")
        )
        assert {row.size for row in totals_df.collect() if row.key == 0} == {10_000}
        assert "skew=true" in physical_plan(totals_df)


def test_join_with_duplicates_distributes_fanout_across_tasks(spark):
    wide_df = spark.range(50).selectExpr("id AS key", "string(id) AS text")
    narrow_df = create_skewed_df(spark, 3001).drop("id")
    joined_rows = (
        join_with_duplicates(wide_df, narrow_df, ["key"], rows_per_slice=50)
        .select("*", spark_partition_id())
        .collect()
    )
    assert row_multiset([row[:-1] for row in joined_rows]) == row_multiset(
        wide_df.join(narrow_df, "key")
    )
    assert max(row_multiset(joined_rows).values()) <= 150


def test_salted_join_distributes_hot_key_and_preserves_all_matches(spark):
    left_df = create_skewed_df(spark, 600)
    right_df = create_skewed_df(spark, 300).withColumnRenamed("id", "other")
    joined_rows = (
        salted_join(left_df, right_df, ["key"], rows_per_slice=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert row_multiset([row[:-1] for row in joined_rows]) == row_multiset(
        left_df.join(right_df, "key")
    )
    assert (
        max(row_multiset([row.task for row in joined_rows]).values())
        < len(joined_rows) / 4
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_numbering_equals_row_number(spark, within):
    df = create_skewed_df(spark, 3000).withColumn(
        "name", when(col("id") % 7 > 0, F.hex(xxhash64("id") % 100))
    )
    expected_df = df.withColumn(
        "no", row_number().over(Window.partitionBy(*within).orderBy("name", "id"))
    )
    assert row_multiset(number_rows(df, "no", ["name", "id"], within)) == row_multiset(
        expected_df
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert row_multiset(
            number_rows(df, "no", ["name", "id"], within)
        ) == row_multiset(expected_df)


def test_running_offset_accumulates_across_blocks(spark):
    offsets_df = with_running_offset(
        spark.range(500), "offset", col("id") % 7, floor(col("id") / 30), ["id"]
    )
    assert dict(offsets_df.collect()) == dict(
        zip(range(500), accumulate((n % 7 for n in range(500)), initial=0))
    )


def test_large_group_repeated_across_runs_avoids_pair_explosion(spark):
    size = 40_000
    members = "\n".join(f"Claim | Form | lost form {n}" for n in range(size))
    groups_df = table(
        spark,
        "consolidated_topics",
        [{"run_id": run_id, "topics_list": members} for run_id in range(3)],
    )
    assert row_multiset(build_consensus_groups(groups_df).drop("topic")) == {
        (3, "Claim | Form | lost form 0", size): size
    }
    n_pairs = size * (size - 1) // 2
    assert row_multiset(compute_rule_agreement(groups_df).drop("run_id")) == {
        (n_pairs, n_pairs, n_pairs, 1.0, 1.0): 3
    }


def test_catch_all_group_overlapping_small_groups_avoids_pair_explosion(spark):
    size = 40_000
    small_groups = [
        f"Claim | Form | w{n}\nClaim | Form | W{n}" for n in range(size // 2)
    ]
    groups_df = table(
        spark,
        "consolidated_topics",
        [
            {"topics_list": members}
            for members in [*small_groups, "\n".join(small_groups)]
        ],
    )
    assert compute_rule_agreement(groups_df).first()[1:4] == (
        size * (size - 1) // 2,
        size // 2,
        size // 2,
    )


def test_call_with_every_topic_avoids_pair_explosion(spark):
    n_topics = 40_000
    small_calls_df = spark.range(n_topics).selectExpr(
        "id AS contact_id", "array(string(id & -2), string(id | 1)) AS topics"
    )
    hot_call_df = spark.range(n_topics).selectExpr(
        "-1 AS contact_id", "array(string(id)) AS topics"
    )
    counts_df = (
        find_cooccurring_topics(small_calls_df.union(hot_call_df))
        .groupBy("calls_both", "calls_a", "calls_b")
        .count()
    )
    assert row_multiset(counts_df) == row_multiset([(3, 3, 3, n_topics // 2)])


def test_multiple_calls_with_long_topic_lists_avoid_pair_explosion(spark):
    n_topics = 90_000
    small_calls_df = spark.range(n_topics).selectExpr(
        "id AS contact_id", "array(string(id & -2), string(id | 1)) AS topics"
    )
    hot_calls_df = spark.range(n_topics).selectExpr(
        "-1 - id div 30000 AS contact_id", "array(string(id)) AS topics"
    )
    counts_df = (
        find_cooccurring_topics(small_calls_df.union(hot_calls_df))
        .groupBy("calls_both", "calls_a", "calls_b")
        .count()
    )
    assert row_multiset(counts_df) == row_multiset([(3, 3, 3, n_topics // 2)])


def test_large_half_overlapping_groups_avoid_pair_explosion(spark):
    size, overlap = 30_000, 15_000
    topic_lists = [
        "\n".join(f"Claim | Form | lost form {n}" for n in range(start, start + size))
        for start in (0, overlap)
    ]
    groups_df = table(
        spark,
        "consolidated_topics",
        [{"topics_list": members} for members in topic_lists],
    )
    n_model_pairs = 2 * comb(size, 2) - comb(overlap, 2)
    assert compute_rule_agreement(groups_df).first()[1:4] == (
        n_model_pairs,
        comb(size + overlap, 2),
        n_model_pairs,
    )
