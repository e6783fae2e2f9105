"""Streaming jobs that run until all available input is processed.

With a new ``output``, a job replays the stored history in three batches, stopping after each one. When rerun with the
same ``output``, it resumes from its checkpoint and processes any new files in ``inbox/<table>``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.final_list import filter_latest_run
from topicloom.operators.tagging import get_known_topics
from topicloom.settings import PHASES, QUARTER, TOPIC, Period, Selection
from topicloom.sources.output import Output
from topicloom.sources.tables import FEEDS, read_table
from topicloom.sources.workspace import materialize
from topicloom.streaming import jobs
from topicloom.streaming.replay import run_until_caught_up


def stream_daily_call_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = QUARTER,
) -> DataFrame:
    """Incrementally count calls per day and language, handling late and duplicate headers."""
    job = partial(jobs.daily_call_counts, period=period)
    return run_until_caught_up(
        source, ["call_headers"], Output(spark, output, "daily-counts"), job
    )


def stream_select_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    selection: Selection = Selection(),
    max_lateness: str = jobs.FEED_LATENESS,
) -> DataFrame:
    """Append each call to the model's request queue once both its header and transcript have arrived.

    Rows more than ``max_lateness`` behind the latest load time are dropped and counted in the report.
    """
    job = partial(jobs.select_calls, selection=selection, max_lateness=max_lateness)
    return run_until_caught_up(source, list(FEEDS), Output(spark, output, "queue"), job)


def stream_call_answers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update each call's accepted answer as model replies arrive."""
    return run_until_caught_up(
        source, [TOPIC.log], Output(spark, output, "call-answers"), jobs.call_answers
    )


def stream_vocabulary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the vocabulary and its mention counts as answers are saved."""
    job = partial(
        jobs.vocabulary, categories=read_table(spark, source, "topic_categories")
    )
    return run_until_caught_up(
        source,
        ["call_topics"],
        Output(spark, output, "live-vocabulary"),
        job,
        unread=["short_summary"],
    )


def stream_unknown_topics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per topic missing from the current taxonomy once it appears in three calls."""
    known_topics = materialize(
        get_known_topics(
            filter_latest_run(read_table(spark, source, "consolidated_topics"))
        )
    )
    job = partial(jobs.unknown_topics, known=known_topics)
    return run_until_caught_up(
        source,
        ["call_topics"],
        Output(spark, output, "alerts"),
        job,
        unread=["short_summary"],
    )


def stream_reply_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Compute the model service's answer and throttling rates over a one-hour sliding window."""
    job = partial(jobs.reply_health, max_lateness=max_lateness)
    return run_until_caught_up(
        source, [TOPIC.log], Output(spark, output, "reply-health"), job
    )


def stream_throttle_episodes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Detect bursts of rate limiting in each phase, which indicate too many concurrent requests."""

    def job(*logs: DataFrame, folder: str) -> jobs.StreamJob:
        return jobs.throttle_episodes(
            dict(zip(PHASES, logs)), folder, max_lateness=max_lateness
        )

    return run_until_caught_up(
        source,
        [phase.log for phase in PHASES],
        Output(spark, output, "throttling"),
        job,
        unread=["body"],
    )
