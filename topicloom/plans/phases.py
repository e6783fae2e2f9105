"""Standalone jobs for each pipeline phase, using model answers read from the reply logs.

The ``save_*`` functions write a phase's table, exports and report. They are shared with the end-to-end jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from topicloom.functions.dates import weekday_name
from topicloom.operators.final_list import build_final_list, select_thresholds
from topicloom.operators.groups import roll_up_groups
from topicloom.operators.replies import attach_answers, get_first_successful_replies
from topicloom.operators.retries import unanswered
from topicloom.operators.selection import select_calls_with_answers
from topicloom.operators.vocabulary import build_vocabulary, topic_lists
from topicloom.settings import (
    GROUP,
    MIN_MENTIONS,
    NAME,
    TOPIC,
    ListRule,
    Phase,
    Selection,
)
from topicloom.sources.exports import (
    write_csv_exports,
    write_tag_arrays,
    write_topic_lists,
)
from topicloom.sources.output import Output
from topicloom.sources.saved import (
    CONSOLIDATED,
    FINALIZED,
    GENERATED,
    GROUPED,
    VOCABULARY,
)
from topicloom.sources.stages import StageRefused
from topicloom.sources.tables import FEEDS, read_table, read_tables
from topicloom.sources.workspace import materialize


def _status_counts() -> list[Column]:
    status = col("status_code")
    return [
        count("*").alias("rows"),
        count_if(status == "200").alias("succeeded"),
        count_if(status.isin("failed", "missing")).alias("unanswered"),
    ]


def _build_success_metrics(rows: int, succeeded: int, **extra_metrics) -> dict:
    return {
        "rows": rows,
        "succeeded": succeeded,
        "success_ratio": succeeded / rows if rows else None,
        **extra_metrics,
    }


def check_failure_rate(
    answered: DataFrame, phase: Phase, max_failure_rate: float | None
) -> DataFrame:
    """Return the input rows, or raise :class:`StageRefused` if ``status_code`` shows too many unanswered."""
    if max_failure_rate is None:
        return answered
    answered = materialize(answered)
    row_count, _, failed_count = answered.agg(*_status_counts()).first()
    if failed_count > max_failure_rate * row_count:
        raise StageRefused(
            f"{failed_count} of {row_count} {phase.name} requests have no answer; earlier results are kept"
        )
    return answered


def save_answered(output: Output, name: str, answered: DataFrame) -> DataFrame:
    """Save a DataFrame with a ``status_code`` column and report its success metrics."""
    saved_df = output.save(name, answered)
    output.report(
        name,
        **_build_success_metrics(**saved_df.agg(*_status_counts()).first().asDict()),
    )
    return saved_df


def save_generated(output: Output, answered_calls: DataFrame) -> DataFrame:
    """Save the calls with their answers, and report success metrics and daily call counts."""
    saved_df = output.save(GENERATED, answered_calls)
    daily_stats = sorted(
        saved_df.groupBy("data_date")
        .agg(*_status_counts(), weekday_name().alias("weekday"))
        .collect()
    )
    totals = {
        metric: sum(day[metric] for day in daily_stats)
        for metric in ("rows", "succeeded", "unanswered")
    }
    daily_counts = [
        {"data_date": day.data_date, "weekday": day.weekday, "calls": day.rows}
        for day in daily_stats
    ]
    output.report(GENERATED, **_build_success_metrics(**totals), days=daily_counts)
    return saved_df


def save_vocabulary(output: Output, vocabulary: DataFrame) -> DataFrame:
    """Save the vocabulary so that downstream phases use the same indexes, and report its size."""
    saved_df = output.save(VOCABULARY, vocabulary)
    entry_count, list_count = saved_df.agg(count("*"), count_distinct("level1")).first()
    output.report(VOCABULARY, entries=entry_count, lists=list_count)
    return saved_df


def save_final_lists(
    output: Output, groups: DataFrame, rule: ListRule, *extra_cols: str
) -> DataFrame:
    """Save every run's final list, export it to ``sheets`` and ``tags``, and report its threshold.

    There can be many runs, so per-run thresholds go to the ``thresholds`` table and the report holds only a summary.
    """
    run_thresholds = output.save("thresholds", select_thresholds(groups, rule))
    saved_df = output.save(
        FINALIZED, build_final_list(groups, run_thresholds, *extra_cols)
    )
    write_csv_exports(saved_df, run_thresholds, output.path("sheets"))
    write_tag_arrays(saved_df, run_thresholds, output.path("tags"))
    summary = run_thresholds.agg(
        count("*").alias("runs"),
        coalesce(F.sum("topics"), lit(0)).alias("rows"),
        F.min("threshold").alias("lowest_threshold"),
        F.max("threshold").alias("highest_threshold"),
    )
    output.report(FINALIZED, **summary.first().asDict())
    return saved_df


def generate_topics_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Phase 1: join the model's summary and topics to the selected calls. Unanswered calls are kept as error rows."""
    answered_calls = select_calls_with_answers(
        *read_tables(spark, source, *FEEDS, TOPIC.log), selection
    )
    return save_generated(Output(spark, output, "generate"), answered_calls)


def build_vocabulary_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_mentions: int = MIN_MENTIONS,
    run_id: int | None = None,
) -> DataFrame:
    """Phase 2, before the model call: count, filter and index the saved topics, and write one list per ``level1``.

    If given, ``run_id`` is saved with the entries. Otherwise downstream phases assign them to the default run.
    """
    calls = read_table(spark, source, "call_topics", "lang", "topics")
    vocabulary = build_vocabulary(
        calls, read_table(spark, source, "topic_categories"), min_mentions
    )
    if run_id is not None:
        vocabulary = vocabulary.select(lit(run_id).cast("bigint").alias("run_id"), "*")
    job_output = Output(spark, output, "vocabulary")
    saved_df = save_vocabulary(job_output, vocabulary)
    write_topic_lists(saved_df, job_output.path("topic_lists"))
    return saved_df


def group_topics_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Phase 2, after the model call: join each indexed list to its groups. Unanswered lists are kept as error rows."""
    vocabulary, group_log = read_tables(spark, source, "run_vocabulary", GROUP.log)
    lists = topic_lists(vocabulary, ["run_id"]).select(*GROUP.key, "topics_list")
    return save_answered(
        Output(spark, output, "group"), GROUPED, attach_answers(lists, group_log, GROUP)
    )


def consolidate_topics_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Phase 3: resolve the groups to their topics and attach their names. Unnamed groups are kept as error rows."""
    vocabulary, group_log, name_log = read_tables(
        spark, source, "run_vocabulary", GROUP.log, NAME.log
    )
    named = attach_answers(
        roll_up_groups(get_first_successful_replies(group_log, GROUP), vocabulary),
        name_log,
        NAME,
    )
    return save_answered(Output(spark, output, "consolidate"), CONSOLIDATED, named)


def finalize_topics_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule: ListRule = ListRule(),
) -> DataFrame:
    """Phase 4: filter each run's named groups to its final list, then save and export it."""
    groups = read_table(
        spark,
        source,
        "consolidated_topics",
        "run_id",
        "lang",
        "topic",
        "description",
        "mentions",
    )
    return save_final_lists(Output(spark, output, "finalize"), groups, rule)


def replies_to_final_list_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule: ListRule = ListRule(),
) -> DataFrame:
    """Build and export each unfinished run's final list from its vocabulary and raw grouping and naming replies."""
    job_output = Output(spark, output, "finish-runs")
    groups = consolidate_topics_job(spark, source, job_output.folder)
    vocabulary, group_log = read_tables(spark, source, "run_vocabulary", GROUP.log)
    job_output.report(
        "unanswered_requests",
        group=unanswered(topic_lists(vocabulary, ["run_id"]), group_log, GROUP).count(),
        name=groups.filter(col("status_code").isin("failed", "missing")).count(),
    )
    return save_final_lists(job_output, groups, rule)
