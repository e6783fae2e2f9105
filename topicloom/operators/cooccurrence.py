"""Topic co-occurrence within calls and saved groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from topicloom.operators.joins import salted_join, adaptive_skew_join, with_group_totals
from topicloom.operators.ranking import collect_top_values
from topicloom.operators.vocabulary import explode_mentions
from topicloom.session import get_shuffle_partitions
from topicloom.sources.workspace import materialize

# Maximum number of topics in a short basket. That is fewer than 5,000 pairs, which a single task can enumerate.
MAX_SHORT_BASKET = 100


def meetings(
    members: DataFrame, basket_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return every shared basket of each candidate topic pair that could co-occur in ``min_support`` baskets.

    ``members`` must be materialized and have one row per basket and ``topic``. The result has one row per pair and
    basket: ``topic_a``, ``topic_b`` and ``basket_cols``, with ``topic_a < topic_b``.

    Uses prefix filtering: each topic defers the ``min_support - 1`` largest of its long baskets. Neither topic of a
    frequent pair can defer their smallest shared basket, so pairs are generated only from the remaining baskets and
    looked up in the deferred ones. Long baskets whose overlap is below ``min_support`` thus have linear rather than
    quadratic cost.
    """
    with_sizes = with_group_totals(members, basket_cols, size=count("*"))
    memberships = materialize(
        with_sizes.select("topic", struct("size", *basket_cols).alias("basket"))
    )
    is_long = col("basket.size") > MAX_SHORT_BASKET
    long_memberships = memberships.filter(is_long)
    largest_baskets = collect_top_values(
        long_memberships,
        ["topic"],
        [desc("basket")],
        min_support - 1,
        "basket",
        "aside",
    )
    prefix = adaptive_skew_join(
        memberships, largest_baskets, ["topic"], "left"
    ).withColumn("aside", coalesce("aside", array()))
    prefix = materialize(prefix.filter(~array_contains("aside", col("basket"))))

    pair_cols = ["topic_a", "topic_b"]
    long_pairs = salted_join(
        *(_add_side_suffix(prefix.filter(is_long), side) for side in "ab"), ["basket"]
    )
    candidates = _pair_within_baskets(prefix.filter(~is_long)).unionByName(
        long_pairs.filter("topic_a < topic_b")
    )
    deferred_baskets = array_union("aside_a", "aside_b")
    probe_topic = when(
        array_contains("aside_a", col("basket")), col("topic_b")
    ).otherwise(col("topic_a"))
    probes = (
        candidates.filter(size(deferred_baskets) > 0)
        .drop("basket")
        .distinct()
        .withColumn("basket", explode(deferred_baskets))
    )
    probes = probes.select(*pair_cols, "basket", probe_topic.alias("topic"))
    matches = adaptive_skew_join(probes, long_memberships, ["topic", "basket"], "semi")
    return (
        candidates.select(*pair_cols, "basket")
        .union(matches.drop("topic"))
        .select(*pair_cols, *(f"basket.{name}" for name in basket_cols))
    )


def _add_side_suffix(members: DataFrame, side: str) -> DataFrame:
    return members.withColumnsRenamed(
        {column: f"{column}_{side}" for column in ("topic", "aside")}
    )


def _pair_within_baskets(members: DataFrame) -> DataFrame:
    """Generate all topic pairs of each short basket in one shuffle, which is not coalesced because rows fan out."""
    preceding_rows = (
        Window.partitionBy("basket")
        .orderBy("topic_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    side_a = struct(col("topic_b").alias("topic_a"), col("aside_b").alias("aside_a"))
    partitioned = _add_side_suffix(members, "b").repartition(
        get_shuffle_partitions(members.sparkSession), "basket"
    )
    with_preceding = partitioned.withColumn(
        "partners", collect_list(side_a).over(preceding_rows)
    )
    return with_preceding.select(*partitioned.columns, inline("partners"))


def find_cooccurring_topics(calls: DataFrame, min_calls: int = 3) -> DataFrame:
    """Return the topic pairs that co-occur in at least ``min_calls`` calls, with their lift.

    Topics are paired by numeric ID, and topic text is joined back only for the pairs that meet the threshold.
    """
    mentions = materialize(
        explode_mentions(calls, "contact_id").filter(isnotnull("topic")).distinct()
    )
    total_calls = mentions.agg(count_distinct("contact_id")).scalar()
    frequent = (
        mentions.groupBy("topic")
        .agg(count("*").alias("calls"))
        .filter(col("calls") >= min_calls)
    )
    topics_with_ids = materialize(
        frequent.withColumn("number", monotonically_increasing_id())
    )
    members = adaptive_skew_join(mentions, topics_with_ids, ["topic"]).select(
        "contact_id", col("number").alias("topic")
    )
    topic_lookup = topics_with_ids.select("number", struct("topic", "calls"))

    pairs = meetings(materialize(members), ["contact_id"], min_calls).groupBy(
        "topic_a", "topic_b"
    )
    pairs = pairs.agg(count("*").alias("calls_both")).filter(
        col("calls_both") >= min_calls
    )
    for side in "ab":
        pairs = adaptive_skew_join(
            pairs, topic_lookup.toDF(f"topic_{side}", side), [f"topic_{side}"]
        )
    first = least("a", "b")
    second = greatest("a", "b")
    calls_both, calls_a, calls_b = (
        col(name).cast("double") for name in ("calls_both", "calls_a", "calls_b")
    )
    return pairs.select(
        first["topic"].alias("topic_a"),
        second["topic"].alias("topic_b"),
        "calls_both",
        first["calls"].alias("calls_a"),
        second["calls"].alias("calls_b"),
    ).withColumn("lift", calls_both * total_calls / (calls_a * calls_b))
