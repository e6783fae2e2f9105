"""Data quality checks for the header and transcript feeds, and the current state of each call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from topicloom.functions.dates import calendar_date
from topicloom.functions.labels import first_matching_label
from topicloom.functions.numbers import total
from topicloom.functions.text import digest
from topicloom.operators.dialogue import has_turns
from topicloom.settings import Period

LATE_AFTER_DAYS = 2

CURRENT_CALL_SCHEMA = (
    "contact_id bigint, lang string, data_date int, transcript_masked string, "
    "header_loaded_at timestamp_ntz, transcript_loaded_at timestamp_ntz"
)


def validate_feeds(headers: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Count failing and total rows per feed and validation rule. Each feed is scanned once."""
    lang = col("lang")
    date_rules = {
        "null_date": col("data_date").isNull(),
        "invalid_date": col("data_date").isNotNull() & calendar_date().isNull(),
        "late_load": datediff(col("loaded_at").cast("date"), calendar_date())
        > LATE_AFTER_DAYS,
    }
    rules = {
        "call_headers": {
            **date_rules,
            "null_lang": lang.isNull(),
            "english_variant": (lang != "English") & (lower(trim(lang)) == "english"),
        },
        "call_transcripts": {
            **date_rules,
            "null_text": col("transcript_masked").isNull(),
            "no_turns": ~has_turns(),
        },
    }
    transcript_keys = [
        "contact_id",
        "data_date",
        "loaded_at",
        digest("transcript_masked"),
    ]
    counts = _count_violations_per_row(
        "call_headers", headers, headers.columns, rules
    ).unionByName(
        _count_violations_per_row(
            "call_transcripts", transcripts, transcript_keys, rules
        ),
        allowMissingColumns=True,
    )
    per_call = counts.groupBy("contact_id").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )

    def build_metrics(feed: str, other_feed: str) -> list[Column]:
        row_count = col(f"{feed}_rows")
        violations = {
            **{rule: col(f"{feed}_{rule}") for rule in (*rules[feed], "repeated_row")},
            "repeated_id": row_count - 1,
            "unmatched_id": when(isnull(f"{other_feed}_rows"), row_count),
        }
        return [
            struct(lit(feed), lit(rule), total(count), total(row_count))
            for rule, count in violations.items()
        ]

    metrics = array(
        *build_metrics("call_headers", "call_transcripts"),
        *build_metrics("call_transcripts", "call_headers"),
    )
    summary = per_call.agg(metrics.alias("lines"))
    return summary.select(
        inline("lines").alias("feed", "rule_name", "bad_rows", "total_rows")
    )


def _count_violations_per_row(
    feed: str, df: DataFrame, keys: list[Column | str], rules: dict[str, dict]
) -> DataFrame:
    """Return the ``contact_id`` and the row, duplicate and rule violation counts per distinct value of ``keys``."""
    counts = {"rows": F.count("*"), "repeated_row": F.count("*") - 1}
    counts |= {
        rule: count_if(is_violation) for rule, is_violation in rules[feed].items()
    }
    aggregates = {f"{feed}_{metric}": count for metric, count in counts.items()}
    per_row = df.groupBy(*keys).agg(
        *(count.alias(column) for column, count in aggregates.items())
    )
    return per_row.select("contact_id", *aggregates)


def reconcile_feeds(
    headers: DataFrame, transcripts: DataFrame, period: Period
) -> DataFrame:
    """Find calls in ``period`` that joining the feeds would drop or duplicate, or whose dates differ between feeds."""
    combined = (
        headers.filter(period.holds())
        .select("contact_id", col("data_date").alias("header_date"))
        .unionByName(
            transcripts.filter(period.holds()).select(
                "contact_id", col("data_date").alias("transcript_date")
            ),
            allowMissingColumns=True,
        )
    )
    header_rows = F.count("header_date")
    transcript_rows = F.count("transcript_date")
    problem = first_matching_label(
        {
            "no_header": header_rows == 0,
            "no_transcript": transcript_rows == 0,
            "multiplied": header_rows * transcript_rows > 1,
            "date_differs": F.min("header_date") != F.min("transcript_date"),
        }
    )
    per_call = combined.groupBy("contact_id").agg(
        header_rows.alias("header_rows"),
        transcript_rows.alias("transcript_rows"),
        (header_rows * transcript_rows).alias("paired_rows"),
        problem.alias("problem"),
    )
    return per_call.filter(col("problem").isNotNull())


def classify_transcript() -> Column:
    """Return ``ok`` if a transcript row is valid for topic mining, otherwise the first rule it fails."""
    rules = {
        "bad_date": calendar_date().isNull(),
        "no_text": isnull("transcript_masked"),
        "no_turns": ~has_turns(),
    }
    return first_matching_label(rules, "ok")


def build_call_changes(headers: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Union both feeds into the current-call schema, leaving the other feed's columns null in each row."""
    return headers.select(
        "contact_id", "lang", "data_date", col("loaded_at").alias("header_loaded_at")
    ).unionByName(
        transcripts.select(
            "contact_id",
            "transcript_masked",
            col("loaded_at").alias("transcript_loaded_at"),
        ),
        allowMissingColumns=True,
    )


def current_calls(changes: DataFrame) -> DataFrame:
    """Return one row per call with its latest header and latest transcript, breaking ties by the greatest values.

    The max aggregation is associative and idempotent, so the result can be merged with further changes in any order
    and any number of times.
    """
    latest = changes.groupBy("contact_id").agg(
        F.max(struct("header_loaded_at", "data_date", "lang")).alias("header"),
        F.max(struct("transcript_loaded_at", "transcript_masked")).alias("transcript"),
    )
    return latest.select("contact_id", "header.*", "transcript.*")
