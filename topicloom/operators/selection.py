"""Select the calls for a run by joining headers to transcripts for one period and language.

Duplicates on either side cause join fan-out. Functions that only need pair counts therefore pre-aggregate each
side and multiply the counts, so a call delivered a million times reduces to one row.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    dayofweek,
    least,
    lit,
    percentile,
    try_divide,
)

from topicloom.functions.dates import calendar_date, weekday_name
from topicloom.functions.labels import first_matching_label
from topicloom.functions.numbers import total
from topicloom.operators.joins import join_with_duplicates, adaptive_skew_join
from topicloom.operators.replies import attach_answers
from topicloom.operators.sampling import sample_pairs
from topicloom.settings import SAMPLE_SIZE, TOPIC, Period, Selection
from topicloom.sources.workspace import materialize

SELECTED_SCHEMA = (
    "data_date int, contact_id bigint, lang string, transcript_masked string"
)
SELECTED_COLUMNS = ("data_date", "contact_id", "lang", "transcript_masked")


def filter_eligible_headers(headers: DataFrame, selection: Selection) -> DataFrame:
    """Return the headers in the selected period whose language matches exactly."""
    return headers.filter(
        selection.period.holds() & (col("lang") == selection.language)
    )


def filter_eligible_transcripts(
    transcripts: DataFrame, selection: Selection
) -> DataFrame:
    """Return the transcripts in the selected period with non-null text, including empty strings."""
    return transcripts.filter(
        selection.period.holds() & col("transcript_masked").isNotNull()
    )


def select_calls(
    headers: DataFrame, transcripts: DataFrame, selection: Selection
) -> DataFrame:
    """Join eligible headers and transcripts on ``contact_id``, sampling uniformly if a sample size is set.

    ``data_date`` comes from the header.
    """
    headers = filter_eligible_headers(headers, selection).select(
        "contact_id", "data_date", "lang"
    )
    transcripts = filter_eligible_transcripts(transcripts, selection).select(
        "contact_id", "transcript_masked"
    )
    if selection.sample_size is None:
        return join_with_duplicates(transcripts, headers, ["contact_id"]).select(
            *SELECTED_COLUMNS
        )
    return sample_pairs(
        headers, transcripts, selection.sample_size, selection.seed
    ).select(*SELECTED_COLUMNS)


def select_calls_with_answers(
    headers: DataFrame, transcripts: DataFrame, log: DataFrame, selection: Selection
) -> DataFrame:
    """Join the selected calls to their answers from a topic log. Replies to other calls are not decoded."""
    calls = select_calls(headers, transcripts, selection)
    if selection.sample_size is None:
        candidates = filter_eligible_headers(headers, selection)
    else:
        candidates = calls = materialize(calls)
    filtered_log = adaptive_skew_join(
        log, candidates.select("contact_id").distinct(), ["contact_id"], "semi"
    )
    return attach_answers(calls, filtered_log, TOPIC)


def select_candidate_calls(
    headers: DataFrame, transcripts: DataFrame, selection: Selection
) -> DataFrame:
    """Return distinct candidate calls with their language. Only those with an eligible transcript count as selected."""
    is_sampled = selection.sample_size is not None
    candidates = (
        select_calls(headers, transcripts, selection)
        if is_sampled
        else filter_eligible_headers(headers, selection)
    )
    return candidates.select("contact_id", "lang").distinct()


def select_call_ids(
    headers: DataFrame, transcripts: DataFrame, selection: Selection
) -> DataFrame:
    """Return the distinct ``contact_id`` values of the selected calls."""
    ids_with_text = (
        filter_eligible_transcripts(transcripts, selection)
        .select("contact_id")
        .distinct()
    )
    return ids_with_text.join(
        select_candidate_calls(headers, transcripts, selection), "contact_id"
    ).drop("lang")


def count_daily_calls(
    headers: DataFrame, transcripts: DataFrame, selection: Selection
) -> DataFrame:
    """Count eligible header-transcript pairs by header date and add the weekday."""
    header_counts = (
        filter_eligible_headers(headers, selection)
        .groupBy("contact_id", "data_date")
        .agg(count("*").alias("headers"))
    )
    transcript_counts = (
        filter_eligible_transcripts(transcripts, selection)
        .groupBy("contact_id")
        .agg(count("*").alias("texts"))
    )
    return (
        header_counts.join(transcript_counts, "contact_id")
        .groupBy("data_date")
        .agg(
            weekday_name().alias("weekday"),
            F.sum(col("headers") * col("texts")).alias("calls"),
        )
    )


def detect_volume_anomalies(
    daily_counts: DataFrame, period: Period, tolerance: float = 2.0
) -> DataFrame:
    """Compare each day's call volume in the period with its weekday median, including days without calls.

    A day is flagged ``low`` or ``high`` when it deviates by more than a factor of ``tolerance``.
    """
    start_date, end_date = (
        date.fromisoformat(str(day)) for day in (period.first_day, period.last_day)
    )
    calendar = daily_counts.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        date_add(lit(start_date), col("id").cast("int")).alias("call_date"),
        lit(0).alias("calls"),
    )
    filled_counts = (
        calendar.union(daily_counts.select(calendar_date(), "calls"))
        .filter(col("call_date").isNotNull())
        .groupBy("call_date")
        .agg(F.sum("calls").alias("calls"))
    )
    calls = col("calls")
    median_calls = col("usual_calls")
    alerts = {
        "missing": calls == 0,
        "low": calls < median_calls / tolerance,
        "high": calls > median_calls * tolerance,
    }
    weekday_window = Window.partitionBy(dayofweek("call_date"))
    with_median = filled_counts.withColumn(
        "usual_calls", percentile(calls, 0.5).over(weekday_window)
    )
    return with_median.withColumn("alert", first_matching_label(alerts, "ok"))


def compute_selection_funnel(
    headers: DataFrame, transcripts: DataFrame, selection: Selection
) -> DataFrame:
    """Return a one-row summary of the row count after each selection filter and the percentage sampled."""
    in_period = selection.period.holds()
    combined = (
        headers.filter(in_period)
        .select(
            "contact_id",
            col("lang").eqNullSafe(selection.language).alias("in_language"),
        )
        .unionByName(
            transcripts.filter(in_period).select(
                "contact_id", col("transcript_masked").isNotNull().alias("has_text")
            ),
            allowMissingColumns=True,
        )
    )
    counts_per_call = combined.groupBy("contact_id").agg(
        count("in_language").alias("headers"),
        count_if("in_language").alias("in_language"),
        count("has_text").alias("transcripts"),
        count_if("has_text").alias("texts"),
    )
    steps = {
        "header_rows": col("headers"),
        "transcript_rows": col("transcripts"),
        "paired_rows": col("headers") * col("transcripts"),
        "with_text": col("headers") * col("texts"),
        "selected_rows": col("in_language") * col("texts"),
    }
    percent = try_divide(
        col("sampled_rows").cast("decimal(20,0)") * 100, "selected_rows"
    )
    return (
        counts_per_call.agg(
            *(total(row_count).alias(name) for name, row_count in steps.items())
        )
        .withColumn(
            "sampled_rows",
            least("selected_rows", lit(selection.sample_size or SAMPLE_SIZE)),
        )
        .withColumn("sampled_percent", F.round(percent, 2).cast("double"))
    )
