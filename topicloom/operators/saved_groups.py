"""Saved groups, whose members are the lines of ``topics_list``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    octet_length,
    struct,
    xxhash64,
)

from topicloom.functions.numbers import unordered_pair_count
from topicloom.functions.text import lines
from topicloom.functions.topics import level
from topicloom.operators.joins import (
    salted_join,
    split_by_group_size,
    adaptive_skew_join,
)
from topicloom.session import get_shuffle_partitions
from topicloom.sources.workspace import materialize, materialize_partitioned

LIST_KEY = ["run_id", "lang", "level1"]
_GROUP_KEY = [*LIST_KEY, "group_id"]
_ENTRY_KEY = ["run_id", "lang", "topic"]

# A list of up to so many lines is gathered in one task.
MAX_GATHERED_LINES = 10_000
# Gathered entries multiply into the subsets of their words where they lie, so they get smaller partitions than usual.
_TASKS_PER_PARTITION = 3


def explode_member_topics(groups: DataFrame, *keep: Column | str) -> DataFrame:
    """One row per distinct line of each group's ``topics_list``, as ``topic``, with the group's columns ``keep``."""
    return groups.select(
        *keep, explode(array_distinct(lines("topics_list"))).alias("topic")
    )


class SavedGrouping:
    """Which entries of a run, language and first level the model put together, without listing the pairs.

    An entry may straddle several groups. It is at home in the largest, its ``cohort``, and a guest in the others.
    All entries of a cohort are together, so a group of a million topics is one number, however often the model
    repeated it and whatever smaller groups it contains. Only guests bring entries of different cohorts together.
    Entries with the same groups are of one ``kind``, and two kinds that meet are one number too.

    The ``entries`` are kept in two parts. Those of short lists are ``gathered``: partitioned by list, so that any
    aggregate within a list needs no shuffle. Those of long lists are ``spread`` over all tasks. ``mingling`` has
    every entry that may meet another cohort; it leaves out the gathered ones whose group overlaps no other.
    """

    def __init__(
        self, groups: DataFrame, counts: Column | None = None, **derived: Column
    ):
        """``counts`` says which lines are entries; by default all are. ``derived`` are further columns for them."""
        sized = groups.withColumn("length", octet_length("topics_list"))
        listed = explode_member_topics(
            sized, "run_id", "lang", "group_id", "length"
        ).withColumn("level1", level(1))
        listed = listed if counts is None else listed.filter(counts)
        short, long = split_by_group_size(listed, LIST_KEY, MAX_GATHERED_LINES)
        overlaps = bool_or("mingles").alias("mingles"), collect_list("group_id").alias(
            "group_ids"
        )
        gathered = materialize_partitioned(
            _aggregate_entries(
                _partition_by_list(short), [*LIST_KEY, "topic"], derived, *overlaps
            )
        )
        self.spread = materialize(_aggregate_entries(long, _ENTRY_KEY, derived))
        self.gathered = gathered.select(self.spread.columns)
        self.entries = self.gathered.union(self.spread)
        self.mingling = (
            gathered.filter("mingles").select(self.spread.columns).union(self.spread)
        )
        straddling = gathered.filter("straddles").select(
            *_ENTRY_KEY, explode("group_ids").alias("group_id")
        )
        self._may_straddle = straddling.union(long.select(straddling.columns))

    def pairs_within_cohorts(self) -> DataFrame:
        """Per cohort, the number of ``pairs`` among its entries."""
        gathered, spread = (
            part.groupBy(*LIST_KEY, "cohort").count()
            for part in (self.gathered, self.spread)
        )
        return gathered.union(spread).withColumn("pairs", unordered_pair_count("count"))

    def kinds_that_meet(self) -> DataFrame:
        """Each ``kind_a`` and greater ``kind_b`` of different cohorts that share a group, with their ``pairs``."""
        kinds = self.mingling.groupBy(*LIST_KEY, "cohort", "kind", "straddles")
        kinds = kinds.agg(F.min("topic").alias("topic"), count("*").alias("size"))
        straddling = adaptive_skew_join(
            self._may_straddle, kinds.filter("straddles"), _ENTRY_KEY
        )
        guests = materialize(straddling.filter("group_id != cohort"))
        members = guests.unionByName(kinds.withColumn("group_id", col("cohort")))
        met = _pair_overlapping_cohorts(guests)
        for side in "ab":
            kind = struct("kind", "size").alias(side)
            packed = members.select(
                *_GROUP_KEY, col("cohort").alias(f"cohort_{side}"), kind
            )
            met = adaptive_skew_join(met, packed, [*_GROUP_KEY, f"cohort_{side}"])
        ordered = least("a.kind", "b.kind").alias("kind_a"), greatest(
            "a.kind", "b.kind"
        ).alias("kind_b")
        return materialize(
            met.select(
                *LIST_KEY, *ordered, expr("a.size * b.size").alias("pairs")
            ).distinct()
        )


def _partition_by_list(listed: DataFrame) -> DataFrame:
    """Partition the lines of short lists by list. A line ``mingles`` if its group shares a topic with another."""
    tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(listed.sparkSession)
    return (
        listed.repartition(tasks, *LIST_KEY)
        .withColumn("listings", count("*").over(Window.partitionBy(*LIST_KEY, "topic")))
        .withColumn(
            "mingles", F.max("listings").over(Window.partitionBy(*_GROUP_KEY)) > 1
        )
    )


def _aggregate_entries(
    listed: DataFrame, key: list[str], derived: dict[str, Column], *aggregates: Column
) -> DataFrame:
    """One row per entry. The columns of ``key`` are not derived again, as that would hide their partitioning."""
    entries = listed.groupBy(*key).agg(
        (count("*") > 1).alias("straddles"),
        F.max(struct("length", "group_id"))["group_id"].alias("cohort"),
        F.max("length").alias("cohort_bytes"),
        F.sum(xxhash64("group_id").cast("decimal(20,0)")).alias("kind"),
        *aggregates,
    )
    added = {"level1": level(1), **derived}
    return entries.withColumns(
        {name: value for name, value in added.items() if name not in key}
    )


def _pair_overlapping_cohorts(guests: DataFrame) -> DataFrame:
    """Per group, each cohort of its guests with the group's own cohort and with those of the other guests."""
    visiting = guests.select(*_GROUP_KEY, "cohort").distinct()
    one, other = (
        visiting.withColumnRenamed("cohort", f"cohort_{side}") for side in "ab"
    )
    with_hosts = one.withColumn("cohort_b", col("group_id"))
    return (
        salted_join(one, other, _GROUP_KEY)
        .filter("cohort_a < cohort_b")
        .unionByName(with_hosts)
    )
