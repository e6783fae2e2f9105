"""Incremental updates to stored tables, without full rebuilds.

Each ``*_table`` function opens a stored table and each ``merge_*`` function applies one batch to it; these are the
entry points for a scheduler. The jobs load a table from historical data using the same batches.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc

from topicloom.functions.dates import timestamp_ntz_literal
from topicloom.operators import feeds, history
from topicloom.operators.final_list import get_latest_run_id
from topicloom.operators.joins import adaptive_skew_join, with_group_totals
from topicloom.operators.replies import find_changed_answers
from topicloom.operators.selection import (
    SELECTED_COLUMNS,
    SELECTED_SCHEMA,
    select_calls,
)
from topicloom.operators.vocabulary import TALLY_SCHEMA, update_tally
from topicloom.settings import TOPIC, ListRule, Period, Selection
from topicloom.sources.daily import overwrite_daily_partitions, write_daily_table
from topicloom.sources.folders import Folder
from topicloom.sources.output import Output
from topicloom.sources.stored import MergeOnReadTable
from topicloom.sources.tables import read_feeds, read_table, read_tables, get_schema_ddl
from topicloom.sources.workspace import materialize, new_temp_path

INITIAL_LOAD_CUTOFF = datetime(2025, 12, 1)


def calls_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table that holds one current row per call."""
    return MergeOnReadTable(spark, path, feeds.CURRENT_CALL_SCHEMA, feeds.current_calls)


def upsert_calls(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert both feeds into ``calls`` in one batch per load month, keeping one current row per call.

    Handles late-arriving, duplicate and corrected rows. The upsert is idempotent and independent of batch order.
    """
    changes = feeds.build_call_changes(*read_feeds(spark, source))
    month_col = trunc(
        coalesce("header_loaded_at", "transcript_loaded_at").cast("date"), "month"
    )
    staging_path = new_temp_path(spark, "monthly-loads")
    changes.withColumn("month", month_col).write.partitionBy("month").parquet(
        staging_path
    )

    table = calls_table(spark, Output(spark, output, "upsert-calls").path("calls"))
    for month in Folder(spark, staging_path).partitions("month"):
        table.upsert(
            feeds.current_calls(
                spark.read.schema(changes.schema).parquet(
                    f"{staging_path}/month={month}"
                )
            )
        )
    return table.read()


def call_topics_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of saved answers. Each batch replaces all rows for the calls it contains."""

    def get_latest_rows(df: DataFrame) -> DataFrame:
        return with_group_totals(df, ["contact_id"], latest=F.max("_batch")).filter(
            "_batch = latest"
        )

    return MergeOnReadTable(spark, path, get_schema_ddl("call_topics"), get_latest_rows)


def merge_replies(table: MergeOnReadTable, reply_log: DataFrame) -> DataFrame:
    """Merge a topic reply log into the saved answers and return every answer with its ``merge_action``.

    Only changed calls are written. Merging the same log again leaves the answers unchanged.
    """
    existing = table.read()
    changed = materialize(find_changed_answers(existing, reply_log))
    table.upsert(changed.drop("merge_action"))
    unchanged = adaptive_skew_join(
        existing, changed.select("contact_id").distinct(), ["contact_id"], "anti"
    )
    return unchanged.withColumn("merge_action", lit("kept")).unionByName(changed)


def upsert_call_topics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert newly logged answers into ``call_topics``. Failed or older replies never overwrite a successful answer.

    The stored table is initialized from the input table of the same name.
    """
    initial_topics, reply_log = read_tables(spark, source, "call_topics", TOPIC.log)
    table = call_topics_table(
        spark, Output(spark, output, "upsert-topics").path("call_topics")
    )
    if not table.exists():
        table.replace(initial_topics)
    return merge_replies(table, reply_log)


def backfill_period(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    days: Period = Period(20251101, 20251130),
    first_load_ends: datetime = INITIAL_LOAD_CUTOFF,
    selection: Selection = Selection(),
) -> DataFrame:
    """Backfill only the ``selected_calls`` partitions in ``days``, using all rows including late-arriving ones.

    If the table does not exist yet, it is first created from the rows loaded before ``first_load_ends``.
    """
    call_feeds = read_feeds(spark, source)
    path = Output(spark, output, "backfill").path("selected_calls")
    if not Folder(spark, path).is_complete():
        initial_feeds = (
            feed.filter(col("loaded_at") < timestamp_ntz_literal(first_load_ends))
            for feed in call_feeds
        )
        write_daily_table(select_calls(*initial_feeds, selection), path)
    overwrite_daily_partitions(select_calls(*call_feeds, selection), path, days)
    return spark.read.schema(SELECTED_SCHEMA).parquet(path).select(*SELECTED_COLUMNS)


def tally_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of cumulative counts per well-formed topic. Topics in the vocabulary also have an index."""
    return MergeOnReadTable(spark, path, TALLY_SCHEMA)


def merge_period(
    table: MergeOnReadTable, period_no: int, calls: DataFrame, categories: DataFrame
) -> None:
    """Add one period's calls to the topic counts. Rerunning the latest ``period_no`` does not double-count it."""
    table.replace(
        update_tally(table.read(before=period_no), calls, categories), period_no
    )


def extend_vocabulary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_load_ends: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Store the initial vocabulary, then extend it with later calls, preserving the indexes that replies reference."""
    calls, categories = read_tables(spark, source, "call_topics", "topic_categories")
    table = tally_table(
        spark, Output(spark, output, "extend-vocabulary").path("topic_tally")
    )
    is_initial_load = col("saved_at") < timestamp_ntz_literal(first_load_ends)
    merge_period(table, 0, calls.filter(is_initial_load), categories)
    merge_period(table, 1, calls.filter(~is_initial_load), categories)
    return table.read().filter(col("topic_index").isNotNull())


def history_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the history table, with one row per range of consecutive runs in which a topic was on the final list."""
    return MergeOnReadTable(spark, path, history.HISTORY_SCHEMA)


def merge_run(
    table: MergeOnReadTable, groups: DataFrame, rule: ListRule = ListRule()
) -> None:
    """Merge the next run's final list into the history table."""
    table.replace(history.add_run(table.read(), groups, rule))


def taxonomy_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule: ListRule = ListRule(),
) -> DataFrame:
    """Track when each topic entered and left the final list by storing previous runs, then merging the latest."""
    groups = read_table(spark, source, "consolidated_topics")
    is_latest = col("run_id") == lit(get_latest_run_id(groups))
    table = history_table(
        spark, Output(spark, output, "taxonomy-history").path("taxonomy_history")
    )
    table.replace(history.build_history(groups.filter(~is_latest), rule))
    merge_run(table, groups.filter(is_latest), rule)
    return table.read()
