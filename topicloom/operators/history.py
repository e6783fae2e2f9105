"""Track when each topic was on the final list, with one row per interval of consecutive runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from topicloom.operators.final_list import get_latest_run_id, get_listed_names
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.numbering import number_rows
from topicloom.settings import ListRule

HISTORY_SCHEMA = "topic string, first_run_id bigint, last_run_id bigint, runs bigint, last_mentions bigint, is_current boolean"


def _build_single_run_intervals(listed: DataFrame, *extra_cols: Column) -> DataFrame:
    return listed.select(
        "topic",
        col("run_id").alias("first_run_id"),
        col("run_id").alias("last_run_id"),
        lit(1).alias("runs"),
        col("mentions").alias("last_mentions"),
        *extra_cols,
    )


def _merge_intervals(
    intervals: DataFrame, keys: list[str], latest_run_id: int | None
) -> DataFrame:
    """Merge intervals that share ``keys``, marking those that end at ``latest_run_id`` as current."""
    merged = intervals.groupBy(*keys).agg(
        F.min("first_run_id").alias("first_run_id"),
        F.max("last_run_id").alias("last_run_id"),
        F.sum("runs").alias("runs"),
        max_by("last_mentions", "last_run_id").alias("last_mentions"),
    )
    return merged.withColumn("is_current", col("last_run_id") == lit(latest_run_id))


def build_history(groups: DataFrame, settings: ListRule) -> DataFrame:
    """Build the topic history from all runs in ``groups``, sequenced by ascending ``run_id``."""
    runs = number_rows(groups.select("run_id").distinct(), "run_no", ["run_id"])
    listed = adaptive_skew_join(get_listed_names(groups, settings), runs, ["run_id"])
    appearances = number_rows(listed, "nth", ["run_no"], ["topic"])
    # Gaps and islands: the number of runs a topic has missed is constant within an interval.
    intervals = _build_single_run_intervals(
        appearances, (col("run_no") - col("nth")).alias("missed")
    )
    return _merge_intervals(
        intervals, ["topic", "missed"], get_latest_run_id(groups)
    ).drop("missed")


def add_run(history: DataFrame, groups: DataFrame, settings: ListRule) -> DataFrame:
    """Merge the next run into the history, extending or opening intervals for listed topics and closing the rest.

    This is a no-op if the history already includes this run or a later one.
    """
    run_id = get_latest_run_id(groups)
    if run_id is None or not history.filter(col("last_run_id") >= run_id).isEmpty():
        return history
    open_intervals = history.filter("is_current").drop("is_current")
    merged = _merge_intervals(
        open_intervals.union(
            _build_single_run_intervals(get_listed_names(groups, settings))
        ),
        ["topic"],
        run_id,
    )
    return history.filter(~col("is_current")).unionByName(merged)
