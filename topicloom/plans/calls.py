"""Plans for a run's input: call selection, feed quality checks and transcript processing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import dialogue, feeds, lexicon, sampling, sketches
from topicloom.operators.selection import (
    count_daily_calls,
    compute_selection_funnel,
    select_calls,
    detect_volume_anomalies,
)
from topicloom.settings import QUARTER, SAMPLE_SEED, SAMPLE_SIZE, Period, Selection
from topicloom.sources.output import Output
from topicloom.sources.tables import read_feeds, read_table, read_tables


def selected_calls(
    spark: SparkSession, source: str, selection: Selection = Selection()
) -> DataFrame:
    """Select the period's calls in one language, joining each header to all of its transcripts."""
    return select_calls(*read_feeds(spark, source), selection)


def daily_call_counts(
    spark: SparkSession, source: str, selection: Selection = Selection()
) -> DataFrame:
    """Count selected calls per day, with the weekday, as a quick completeness check."""
    return count_daily_calls(*read_feeds(spark, source), selection)


def daily_volume_alerts(
    spark: SparkSession, source: str, selection: Selection = Selection()
) -> DataFrame:
    """Compare each day's call volume with its weekday baseline to detect missing or duplicate loads."""
    return detect_volume_anomalies(
        daily_call_counts(spark, source, selection), selection.period
    )


def selection_funnel(
    spark: SparkSession, source: str, selection: Selection = Selection()
) -> DataFrame:
    """Report the row count after each selection step and the share of selected rows that a sample covers."""
    return compute_selection_funnel(*read_feeds(spark, source), selection)


def sample_calls(
    spark: SparkSession, source: str, selection: Selection = Selection()
) -> DataFrame:
    """Draw a reproducible uniform sample of the selected calls (10,000 by default) to cap model cost."""
    sample_selection = replace(
        selection, sample_size=selection.sample_size or SAMPLE_SIZE
    )
    return select_calls(*read_feeds(spark, source), sample_selection)


def sample_calls_stratified(
    spark: SparkSession,
    source: str,
    period: Period = QUARTER,
    one_in: int = 10,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample calls stratified by language and day (10% by default), so that low-volume strata are represented."""
    headers = read_table(spark, source, "call_headers").filter(period.holds())
    return sampling.sample_strata(headers, ["lang", "data_date"], one_in, seed)


def validate_call_feeds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run data quality checks on both feeds before incurring model costs, and save the report as ``feed_quality``."""
    report = feeds.validate_feeds(*read_feeds(spark, source))
    return Output(spark, output, "validate-feeds").save("feed_quality", report)


def reconcile_call_feeds(
    spark: SparkSession, source: str, period: Period = QUARTER
) -> DataFrame:
    """Find calls that joining headers to transcripts would silently drop, duplicate or misdate."""
    return feeds.reconcile_feeds(*read_feeds(spark, source), period)


def assemble_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Assemble conversation turns into the speaker-labeled transcripts used as model input."""
    return dialogue.assemble_turns(read_table(spark, source, "conversations"))


def split_transcript_turns(spark: SparkSession, source: str) -> DataFrame:
    """Split transcripts into turns, so that customer and agent utterances can be analyzed separately."""
    return dialogue.split_turns(read_table(spark, source, "call_transcripts"))


def assign_topics(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each call and assign topics from the keyword lexicon, for cases where a model cannot be used."""
    return lexicon.assign_by_cue_words(
        *read_tables(spark, source, "call_transcripts", "topic_lexicon")
    )


def approx_transcript_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly transcript length percentiles to budget model context size and cost."""
    return sketches.estimate_length_percentiles(
        read_table(spark, source, "call_transcripts")
    )
