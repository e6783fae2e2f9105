"""Resolve the model's index groups to vocabulary entries, then aggregate, audit and repair them.

``answers`` has one row per answered list: ``run_id``, ``level1`` and the raw ``index_groups`` returned by the model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    lit,
    posexplode,
    to_json,
)

from topicloom.functions.labels import first_matching_label
from topicloom.functions.text import digest, concat_ordered_lines
from topicloom.functions.topics import level
from topicloom.operators.components import with_component
from topicloom.operators.joins import adaptive_skew_join, with_group_totals
from topicloom.operators.naming import name_by_rule
from topicloom.settings import GROUP

_NAMED_KEY = ["run_id", "lang", "list_id"]


def explode_groups(answers: DataFrame, keys: Sequence[str] = GROUP.key) -> DataFrame:
    """Explode each answer into one row per group, with its 1-based position as ``group_no``."""
    groups = answers.select(
        *keys, posexplode("index_groups").alias("group_no", "index_group")
    )
    return groups.withColumn("group_no", col("group_no") + 1)


def members(
    groups: DataFrame, vocabulary: DataFrame, scope_keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Explode ``index_group`` with positions and inner join each index to the vocabulary within ``scope_keys``."""
    passthrough_cols = groups.drop("index_group").columns
    exploded = groups.select(
        *passthrough_cols, posexplode("index_group").alias("member_no", "topic_index")
    )
    return adaptive_skew_join(
        exploded.withColumn("member_no", col("member_no") + 1),
        vocabulary,
        [*scope_keys, "topic_index"],
    )


def _with_list_id(groups: DataFrame) -> DataFrame:
    """Hash each index list into a ``list_id``, to avoid shuffling the full list with every one of its members."""
    return groups.select(
        "run_id", "index_group", digest(to_json("index_group")).alias("list_id")
    )


def _with_index_group(per_group: DataFrame, groups: DataFrame) -> DataFrame:
    value_cols = per_group.drop(*_NAMED_KEY).columns
    return adaptive_skew_join(
        per_group, groups.distinct(), ["run_id", "list_id"]
    ).select("run_id", "lang", "index_group", *value_cols)


def roll_up_groups(answers: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate member topics (one per line) and total mentions per run, language and index list.

    The model's output is not normalized. A duplicate index or list is counted again, and a reordered list is a
    separate group; :func:`repair` is the strict alternative.
    """
    groups = _with_list_id(explode_groups(answers))
    totals = (
        members(groups, vocabulary)
        .groupBy(*_NAMED_KEY)
        .agg(
            concat_ordered_lines(col("topic"), "topic_index").alias("topics_list"),
            F.sum("mentions").alias("mentions"),
        )
    )
    return _with_index_group(totals, groups)


def name_groups(answers: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Generate a rule-based name, keywords and description for each of the model's groups, per language."""
    groups = _with_list_id(explode_groups(answers))
    deduplicated = groups.distinct().withColumn(
        "index_group", array_distinct("index_group")
    )
    return _with_index_group(
        name_by_rule(members(deduplicated, vocabulary), _NAMED_KEY), groups
    )


def audit_groups(answers: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Report each answer's unknown, duplicated and omitted indexes, and those that belong to another ``level1``."""
    entries = vocabulary.select(
        "run_id", "topic_index", "mentions", level(1).alias("own_level1")
    )
    used = answers.select(
        *GROUP.key, explode(flatten(array_compact("index_groups"))).alias("topic_index")
    )
    expected = adaptive_skew_join(
        entries.withColumnRenamed("own_level1", "level1"), answers, GROUP.key, "semi"
    )
    usage = (
        used.filter(col("topic_index").isNotNull())
        .withColumn("is_use", lit(True))
        .union(expected.select(*used.columns, lit(False)))
        .groupBy(*used.columns)
        .agg(count_if("is_use").alias("times_used"))
    )
    problem = first_matching_label(
        {
            "invented": col("own_level1").isNull(),
            "foreign": col("own_level1") != col("level1"),
            "doubled": col("times_used") > 1,
            "forgotten": col("times_used") == 0,
        }
    )
    return (
        usage.join(entries, ["run_id", "topic_index"], "left")
        .select(*used.columns, problem.alias("problem"), "times_used", "mentions")
        .filter(col("problem").isNotNull())
    )


def repair(
    answers: DataFrame, vocabulary: DataFrame, scope_keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Assign each entry to exactly one group: overlapping groups are merged and omitted entries become singletons.

    Adds the group's minimum index, size and total mentions to each entry. Groups never cross ``scope_keys`` values.
    """
    node_id = col("topic_index").cast("string")
    memberships = members(
        explode_groups(answers, sorted({*scope_keys, "level1"})),
        vocabulary.select(*scope_keys, "topic_index"),
        scope_keys,
    )
    # Model each group as a node too, so n members need only n edges.
    edges = memberships.select(
        *scope_keys,
        node_id.alias("src"),
        concat_ws(":", "group_no", "level1").alias("dst")
    )
    return with_group_totals(
        with_component(
            vocabulary.withColumn("entry", node_id), "entry", edges, scope_keys
        ),
        [*scope_keys, "component"],
        group_index=F.min("topic_index"),
        group_size=count("*"),
        group_mentions=F.sum("mentions"),
    ).drop("entry", "component")
