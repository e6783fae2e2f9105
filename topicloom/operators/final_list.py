"""Build each run's final list: deduplicate names, then apply the lowest mention threshold that meets the size limit.

The threshold is derived from a histogram with one row per candidate threshold, so finding it takes one aggregation
regardless of the number of runs and topics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from topicloom.functions.topics import LEVELS, levels
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.settings import ListRule

NAME_KEY = ["run_id", "topic"]


def _dedup_order() -> list[Column]:
    """Return the sort keys for deduplicating groups by name. The first group in ascending order is kept."""
    return [
        -col("mentions"),
        col("lang"),
        col("description").isNull(),
        col("description"),
    ]


def deduplicate_names(groups: DataFrame) -> DataFrame:
    """Keep the most mentioned group per run and name (including null). Duplicates' mentions are not summed."""
    return get_first_row_per_key(groups, NAME_KEY, _dedup_order())


def get_name_mentions(groups: DataFrame) -> DataFrame:
    """Compute just the ``mentions`` of :func:`deduplicate_names`, which only needs a hash aggregate."""
    return groups.groupBy(*NAME_KEY).agg(F.max("mentions").alias("mentions"))


def compute_threshold_curve(groups: DataFrame, settings: ListRule) -> DataFrame:
    """Count the topics and mentions retained per run and threshold, flagging the selected threshold as ``chosen``."""
    bucket = greatest(least("mentions", lit(settings.max_threshold)), lit(0)).cast(
        "int"
    )
    bucket_totals = struct(
        count("*").alias("topics"), F.sum("mentions").alias("mentions")
    )
    histograms = (
        get_name_mentions(groups)
        .groupBy("run_id", bucket.alias("reached"))
        .agg(bucket_totals.alias("bar"))
        .groupBy("run_id")
        .agg(map_from_entries(collect_list(struct("reached", "bar"))).alias("bars"))
    )
    run_window = Window.partitionBy("run_id")
    threshold = col("threshold")

    def sum_at_or_above(metric: str) -> Column:
        at_threshold = coalesce(try_element_at("bars", threshold)[metric], lit(0))
        return (
            F.sum(at_threshold).over(run_window.orderBy(threshold.desc())).alias(metric)
        )

    chosen_threshold = F.min(
        when(col("topics") <= settings.size, threshold).otherwise(
            settings.max_threshold
        )
    ).over(run_window)
    return (
        histograms.withColumn(
            "threshold", explode(sequence(lit(1), lit(settings.max_threshold)))
        )
        .select(
            "run_id",
            "threshold",
            sum_at_or_above("topics"),
            sum_at_or_above("mentions"),
        )
        .withColumn(
            "mention_share", try_divide("mentions", F.max("mentions").over(run_window))
        )
        .withColumn("chosen", threshold == chosen_threshold)
    )


def select_thresholds(groups: DataFrame, settings: ListRule) -> DataFrame:
    """Select each run's lowest threshold that retains at most ``settings.size`` names, or else the maximum allowed."""
    return compute_threshold_curve(groups, settings).filter("chosen").drop("chosen")


def _filter_by_threshold(names: DataFrame, thresholds: DataFrame) -> DataFrame:
    with_threshold = adaptive_skew_join(
        names, thresholds.select("run_id", "threshold"), ["run_id"]
    )
    return with_threshold.filter(col("mentions") >= col("threshold"))


def build_final_list(
    groups: DataFrame, thresholds: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return deduplicated groups that meet the :func:`select_thresholds` cutoffs, with levels and ``extra_cols``."""
    listed = _filter_by_threshold(deduplicate_names(groups), thresholds).withColumns(
        levels()
    )
    return listed.select(
        "run_id",
        "lang",
        *LEVELS,
        "topic",
        "description",
        *extra_cols,
        "mentions",
        "threshold"
    )


def get_listed_names(groups: DataFrame, settings: ListRule) -> DataFrame:
    """Return the non-null names on each run's final list, with their mention counts."""
    listed = _filter_by_threshold(
        get_name_mentions(groups), select_thresholds(groups, settings)
    )
    return listed.filter(col("topic").isNotNull()).drop("threshold")


def get_latest_run_id(groups: DataFrame) -> int | None:
    """Return the maximum ``run_id``, or None if ``groups`` is empty."""
    return groups.agg(F.max("run_id")).first()[0]


def filter_latest_run(groups: DataFrame) -> DataFrame:
    """Filter to the latest run, using a literal predicate that can be pushed down to the scan."""
    return groups.filter(col("run_id") == lit(get_latest_run_id(groups)))


def find_duplicate_names(groups: DataFrame) -> DataFrame:
    """Find names shared by several groups in a run, with the group kept and the mentions lost by deduplication."""
    kept_group = min_by(
        struct("group_id", "mentions"), struct(*_dedup_order(), "group_id")
    )
    return (
        groups.groupBy(*NAME_KEY)
        .agg(
            count("*").alias("group_count"),
            count_distinct("lang").alias("languages"),
            kept_group["group_id"].alias("kept_group_id"),
            kept_group["mentions"].alias("kept_mentions"),
            (F.sum("mentions") - kept_group["mentions"]).alias("lost_mentions"),
        )
        .filter(col("group_count") > 1)
    )
