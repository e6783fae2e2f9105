"""Compare saved groupings against the word-overlap rule and across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    shiftright,
    stack,
    try_divide,
    when,
    xxhash64,
)

from topicloom.functions.topics import top_topic_by, level
from topicloom.operators.components import with_component
from topicloom.operators.cooccurrence import meetings
from topicloom.operators.joins import adaptive_skew_join, with_group_totals
from topicloom.operators.saved_groups import (
    LIST_KEY,
    SavedGrouping,
    explode_member_topics,
)
from topicloom.operators.similar_topics import build_overlap_join, wording
from topicloom.sources.workspace import materialize

_PAIR_COUNT_COLUMNS = ("model_pairs", "rule_pairs", "shared_pairs")
_WHOLE_LIST = ""


def compute_rule_agreement(groups: DataFrame) -> DataFrame:
    """Compute per-run pairwise precision and recall of the word-overlap rule against the model's groups.

    Pairs are counted without being enumerated. Rule pairs are counted once over each whole list and once within each
    cohort, where they are also model pairs. For two co-occurring kinds, the cross-kind count is the pair count of
    their union minus the pair count of each kind (inclusion-exclusion).
    """
    grouping = SavedGrouping(groups, level(3).isNotNull(), **wording())
    kind_pairs = grouping.kinds_that_meet()
    overlap_join = build_overlap_join(
        grouping.entries, ["run_id", "lang", "scope", "sign"]
    )

    def stack_scopes(
        df: DataFrame, positive_scope: Column, other_scope: Column, other_sign: int
    ) -> DataFrame:
        signed_scopes = stack(
            lit(2), positive_scope, lit(1), other_scope, lit(other_sign)
        ).alias("scope", "sign")
        return df.select(*LIST_KEY, "topic", "level2", "words", signed_scopes)

    def scope_by_cohort_and_list(entries: DataFrame) -> DataFrame:
        return stack_scopes(entries, col("cohort").cast("string"), lit(_WHOLE_LIST), 1)

    def select_counts(df: DataFrame, **counts: Column) -> DataFrame:
        return df.select(
            "run_id",
            *(
                counts.get(name, lit(0)).cast("bigint").alias(name)
                for name in _PAIR_COUNT_COLUMNS
            ),
        )

    kind_pair_key = concat_ws(" ", "kind_a", "kind_b").alias("meeting")
    pair_sides = kind_pairs.select(
        *LIST_KEY, kind_pair_key, explode(array("kind_a", "kind_b")).alias("kind")
    )
    cross_kind_entries = adaptive_skew_join(
        pair_sides, grouping.mingling, [*LIST_KEY, "kind"]
    )
    cross_kind_scoped = stack_scopes(
        cross_kind_entries, col("meeting"), concat_ws(" ", "meeting", "kind"), -1
    )
    # Count the gathered lists separately: a union would lose the partitioning that avoids shuffling their subsets.
    pair_counts = overlap_join.count_pairs(
        scope_by_cohort_and_list(grouping.gathered)
    ).union(
        overlap_join.count_pairs(
            scope_by_cohort_and_list(grouping.spread).union(cross_kind_scoped)
        )
    )
    pairs = col("pairs")
    is_whole_list = col("scope") == _WHOLE_LIST
    return (
        select_counts(
            pair_counts,
            rule_pairs=when(is_whole_list, pairs),
            shared_pairs=when(~is_whole_list, pairs * col("sign")),
        )
        .union(select_counts(grouping.pairs_within_cohorts(), model_pairs=pairs))
        .union(select_counts(kind_pairs, model_pairs=pairs))
        .union(select_counts(groups))
        .groupBy("run_id")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_COUNT_COLUMNS))
        .withColumn("pair_precision", try_divide("shared_pairs", "rule_pairs"))
        .withColumn("pair_recall", try_divide("shared_pairs", "model_pairs"))
    )


def _build_run_bitmaps(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each key's runs into the bitmap ``bits``, split into pages of 64 runs to keep row size constant."""
    run_bit = expr("shiftleft(1L, int(pmod(run_id, 64)))")
    return df.groupBy(*keys, shiftright("run_id", 6).alias("page")).agg(
        bit_or(run_bit).alias("bits"), *aggregates
    )


def _build_consensus_edges(
    members: DataFrame, run_bitmaps: DataFrame, min_runs: int
) -> DataFrame:
    """Build edges between topics that share a group in at least ``min_runs`` runs and in most runs that list both."""
    cooccurrences = meetings(members, ["run_id", "group_id"], min_runs)
    frequent_pairs = (
        _build_run_bitmaps(cooccurrences, ["topic_a", "topic_b"])
        .groupBy("topic_a", "topic_b")
        .agg(F.sum(bit_count("bits")).alias("together"))
        .filter(col("together") >= min_runs)
    )
    with_bitmap_a = adaptive_skew_join(
        frequent_pairs, run_bitmaps.toDF("topic_a", "page", "bits_a"), ["topic_a"]
    )
    return (
        adaptive_skew_join(
            with_bitmap_a,
            run_bitmaps.toDF("topic_b", "page", "bits_b"),
            ["topic_b", "page"],
        )
        .groupBy(col("topic_a").alias("src"), col("topic_b").alias("dst"), "together")
        .agg(
            F.sum(bit_count(col("bits_a").bitwiseAND(col("bits_b")))).alias(
                "listing_both"
            )
        )
        .filter(col("together") * 2 > col("listing_both"))
        .select("src", "dst")
    )


def build_consensus_groups(groups: DataFrame, min_runs: int = 2) -> DataFrame:
    """Cluster topics that share a group in at least ``min_runs`` runs and in a majority of the runs that list both.

    Recurring topics with identical group memberships are linked directly, and only one representative is compared
    with other topics. A large group repeated in every run therefore has linear rather than quadratic cost.
    """
    memberships = explode_member_topics(groups, "run_id", "group_id")
    # The two halves of a 128-bit hash of the set of a topic's groups.
    hashes = {
        f"groups_hash_{half}": bit_xor(xxhash64(lit(half), "group_id"))
        for half in range(2)
    }
    run_bitmaps = materialize(
        _build_run_bitmaps(
            memberships,
            ["topic"],
            *(value.alias(name) for name, value in hashes.items()),
        )
    )
    topics = run_bitmaps.groupBy("topic").agg(
        F.sum(bit_count("bits")).alias("runs"),
        *(bit_xor(name).alias(name) for name in hashes),
    )
    recurring = materialize(
        with_group_totals(
            topics.filter(col("runs") >= min_runs), [*hashes], twin=F.min("topic")
        )
    )
    representatives = recurring.filter("topic = twin").select("topic")
    members = materialize(
        adaptive_skew_join(memberships, representatives, ["topic"]).distinct()
    )
    consensus_edges = _build_consensus_edges(
        members, run_bitmaps.drop(*hashes), min_runs
    )
    labelled = with_component(
        topics.drop(*hashes),
        "topic",
        consensus_edges.union(recurring.select("topic", "twin")),
    )
    named = with_group_totals(
        labelled, ["component"], group_topic=top_topic_by("runs"), group_size=count("*")
    )
    return named.drop("component")
