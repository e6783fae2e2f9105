"""Call topic aggregations by hierarchy level and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    grouping_id,
    inline,
    isnull,
    struct,
    transform,
    unix_date,
    weekday,
    when,
)

from topicloom.functions.arrays import distinct_values_with_rollup
from topicloom.functions.dates import calendar_date
from topicloom.functions.labels import first_matching_label
from topicloom.functions.numbers import total
from topicloom.functions.topics import LEVELS, level
from topicloom.operators.joins import broadcast_if_small, adaptive_skew_join
from topicloom.operators.ranking import get_top_rows, collect_top_values
from topicloom.operators.vocabulary import (
    count_mentions,
    explode_mentions,
    filter_well_formed,
)
from topicloom.settings import MIN_MENTIONS, Period
from topicloom.sources.workspace import materialize


def roll_up_hierarchy(calls: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute mentions, distinct calls and share of parent mentions for every node in the topic hierarchy."""
    nodes = materialize(
        filter_well_formed(explode_mentions(calls, "contact_id"), categories)
        .rollup(*LEVELS)
        .agg(
            (len(LEVELS) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("mentions"),
            count_distinct("contact_id").alias("calls"),
        )
    )

    def path_prefix(depth: Column) -> Column:
        return when(depth >= 0, F.slice(array(*LEVELS), 1, depth)).alias("parent")

    depth = col("depth")
    parents = nodes.filter(depth < len(LEVELS)).select(
        path_prefix(depth), col("mentions").alias("parent_mentions")
    )
    return adaptive_skew_join(
        nodes.select("*", path_prefix(depth - 1)), parents, ["parent"], "left"
    ).select(
        "depth",
        *LEVELS,
        "mentions",
        "calls",
        (col("mentions") / col("parent_mentions")).alias("share_of_parent")
    )


def get_top_topics(
    calls: DataFrame, categories: DataFrame, top_n: int = 10, num_examples: int = 3
) -> DataFrame:
    """Return the top topics by distinct call count per language and level 1, each with its most recent calls."""
    key_cols = ["lang", "topic"]
    mentions = explode_mentions(calls, "lang", "contact_id", "saved_at")
    call_counts = mentions.groupBy(*key_cols).agg(
        count_distinct("contact_id").alias("calls")
    )
    ranked = get_top_rows(
        filter_well_formed(call_counts, categories),
        ["lang", "level1"],
        [desc("calls"), "topic"],
        top_n,
    )
    top_topics = materialize(ranked.select("lang", "level1", "place", "topic", "calls"))
    latest_mentions = (
        adaptive_skew_join(
            mentions,
            broadcast_if_small(top_topics, top_topics.count()),
            key_cols,
            "semi",
        )
        .groupBy(*key_cols, "contact_id")
        .agg(F.max("saved_at").alias("saved_at"))
    )
    recent_calls = collect_top_values(
        latest_mentions,
        key_cols,
        [desc("saved_at"), "contact_id"],
        num_examples,
        "contact_id",
        "example_calls",
    )
    return adaptive_skew_join(top_topics, recent_calls, key_cols)


def compute_weekly_shares(calls: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute weekly call counts, shares and week-over-week changes per allowed level 1, including zero counts."""
    day = col("day")
    counts = materialize(
        calls.withColumn("day", calendar_date())
        .filter(day.isNotNull())
        .select(
            date_sub(day, weekday(day)).alias("week_start"),
            "contact_id",
            explode(
                distinct_values_with_rollup(
                    transform("topics", lambda topic: level(1, topic))
                )
            ).alias("level1"),
        )
        .groupBy("week_start", "level1")
        .agg(count_distinct("contact_id").alias("calls"))
    )
    # The collected list and the window partitions below are bounded by the number of calendar weeks.
    week_total = struct("week_start", col("calls").alias("all_calls"))
    weekly_totals = counts.filter(isnull("level1")).agg(collect_list(week_total))
    grid = categories.withColumn("weeks", weekly_totals.scalar()).select(
        inline("weeks"), "level1"
    )
    previous_week_window = (
        Window.partitionBy("level1")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        grid.join(counts, ["week_start", "level1"], "left")
        .fillna({"calls": 0})
        .withColumn("call_share", col("calls") / col("all_calls"))
        .withColumn(
            "calls_change", col("calls") - F.max("calls").over(previous_week_window)
        )
        .drop("all_calls")
    )


def detect_share_shifts(
    calls: DataFrame, before: Period, after: Period, factor: int = 3, min_calls: int = 5
) -> DataFrame:
    """Find topics whose share of calls rose or fell at least ``factor``-fold between two periods.

    Add-one smoothing keeps the growth ratio finite when a topic is absent from one period.
    """
    counts = materialize(
        calls.filter(before.holds() | after.holds())
        .select(
            "contact_id",
            "data_date",
            explode(distinct_values_with_rollup("topics")).alias("topic"),
        )
        .groupBy("topic", "contact_id")
        .agg(
            bool_or(before.holds()).alias("is_before"),
            bool_or(after.holds()).alias("is_after"),
        )
        .groupBy("topic")
        .agg(
            count_if("is_before").alias("calls_before"),
            count_if("is_after").alias("calls_after"),
        )
    )
    total_before, total_after = (
        counts.filter(isnull("topic"))
        .agg(total("calls_before"), total("calls_after"))
        .first()
    )

    def smooth_and_scale(count_col: str, other_total: int) -> Column:
        return (col(count_col) + 1).cast("decimal(19,0)") * (other_total + 1)

    scaled_after = smooth_and_scale("calls_after", total_before)
    scaled_before = smooth_and_scale("calls_before", total_after)
    return (
        counts.filter(col("calls_before") + col("calls_after") >= min_calls)
        .withColumn(
            "growth", scaled_after.cast("double") / scaled_before.cast("double")
        )
        .withColumn(
            "trend",
            first_matching_label(
                {
                    "rising": scaled_after >= scaled_before * factor,
                    "fading": scaled_after * factor <= scaled_before,
                }
            ),
        )
        .dropna(subset=["topic", "trend"])
    )


def compute_daily_growth(
    calls: DataFrame, categories: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Count daily mentions and new topics, with running totals of topics seen and topics reaching ``min_mentions``.

    Partitions of both windows hold at most one row per calendar day, regardless of call volume.
    """
    daily_counts = filter_well_formed(
        count_mentions(calls.filter(calendar_date().isNotNull()), "data_date"),
        categories,
    )
    running_total = col("so_far")
    previous_total = running_total - col("mentions")
    cumulative_window = Window.orderBy("data_date")
    return (
        daily_counts.withColumn(
            "so_far",
            F.sum("mentions").over(Window.partitionBy("topic").orderBy("data_date")),
        )
        .groupBy("data_date")
        .agg(
            F.sum("mentions").alias("mentions"),
            count_if(previous_total == 0).alias("new_topics"),
            count_if(
                (previous_total < min_mentions) & (running_total >= min_mentions)
            ).alias("newly_kept"),
        )
        .withColumn("total_topics", F.sum("new_topics").over(cumulative_window))
        .withColumn("kept_topics", F.sum("newly_kept").over(cumulative_window))
        .drop("newly_kept")
    )
