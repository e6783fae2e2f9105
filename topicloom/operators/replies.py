"""Parse raw model replies into one answer per request.

A reply is a chat-completion body whose message contains the answer as a JSON object string. Decoding is strict
but never raises: every body, however malformed, is assigned an ``outcome``.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from topicloom.functions.labels import first_matching_label
from topicloom.functions.strict_json import (
    as_integer,
    as_list,
    as_string,
    as_text,
    is_json,
    normalize_long_numbers,
    with_json_object,
)
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.settings import GROUP, NAME, TOPIC, Phase
from topicloom.sources.workspace import materialize

# Markdown code fences that models wrap around JSON, in the order they are stripped.
FENCES = ("```json", "```")

ENVELOPE_SCHEMA = "choices array<struct<message struct<content variant>>>"


class AnswerField(NamedTuple):
    """Extraction rule for an answer column: use the first of ``keys`` whose value has the expected type."""

    keys: tuple[str, ...]
    read: Callable[[Column], Column]


def _as_texts(value: Column) -> Column:
    return as_list(value, as_text)


def _as_integer_lists(value: Column) -> Column:
    return as_list(value, lambda group: as_list(group, as_integer))


ANSWER_SCHEMAS = {
    TOPIC: {
        "short_summary": AnswerField(("short_summary",), as_text),
        "topics": AnswerField(("topics_generated",), _as_texts),
    },
    GROUP: {"index_groups": AnswerField(("index_consolidated",), _as_integer_lists)},
    NAME: {
        "topic": AnswerField(("topic_consolidated",), as_text),
        "description": AnswerField(
            ("topic_description", "topics_description"), as_text
        ),
    },
}


def has_fence() -> Column:
    """Return whether the reply body contains a Markdown code fence."""
    return col("body").contains(FENCES[-1])


def _strip_fences() -> Column:
    body = col("body")
    return when(has_fence(), reduce(replace, map(lit, FENCES), body)).otherwise(body)


def decode(
    log: DataFrame, phase: Phase, envelope_schema: str = ENVELOPE_SCHEMA
) -> DataFrame:
    """Parse each reply, adding the phase's answer columns, an ``answered`` flag and an ``outcome``.

    The outcome is ``ok`` (regardless of HTTP status), ``no_reply`` (null body), ``not_json`` (invalid body or message),
    ``bad_shape`` (valid JSON without an answer, status 200) or ``http_error`` (the same with any other status).
    The body fields declared in ``envelope_schema`` are retained in the ``envelope`` struct column.
    """
    fields = ANSWER_SCHEMAS[phase]
    answer_schema = ", ".join(
        f"{key} variant" for field in fields.values() for key in field.keys
    )
    body = _strip_fences()
    content = col("content")
    answer = col("answer")

    parsed = with_json_object(log, "envelope", body, envelope_schema)
    parsed = parsed.withColumn(
        "content", as_string(get("envelope.choices", 0)["message"]["content"])
    )
    parsed = with_json_object(
        parsed, "answer", normalize_long_numbers(content), answer_schema
    )
    answered = answer.isNotNull()
    unparsed = when(isnull("envelope"), body).otherwise(content)
    outcomes = {
        "no_reply": isnull("body"),
        "ok": answered,
        "not_json": unparsed.isNotNull() & ~is_json(unparsed),
        "bad_shape": col("http_status") == 200,
    }
    answer_columns = {
        name: coalesce(*(field.read(answer[key]) for key in field.keys))
        for name, field in fields.items()
    }
    decoded = parsed.withColumns(
        {
            "answered": answered,
            "outcome": first_matching_label(outcomes, "http_error"),
            **answer_columns,
        }
    )
    return decoded.drop("content", "answer")


def decode_within_attempt_limit(log: DataFrame, phase: Phase) -> DataFrame:
    """Apply :func:`decode` to the replies within the phase's attempt limit."""
    return decode(log.filter(phase.allows_attempt()), phase)


def decode_distinct_replies(log: DataFrame, phase: Phase) -> DataFrame:
    """Decode and deduplicate replies, dropping the raw body."""
    return (
        decode(log, phase)
        .select("reply_id", *phase.key, "attempt", "outcome", *ANSWER_SCHEMAS[phase])
        .distinct()
    )


def union_phases(
    logs: dict[Phase, DataFrame], transform: Callable[[DataFrame, Phase], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each log and union the results, with ``phase`` as the first column."""
    results = (
        transform(log, phase).select(lit(phase.name).alias("phase"), "*")
        for phase, log in logs.items()
    )
    return reduce(DataFrame.unionByName, results)


def get_first_successful_replies(log: DataFrame, phase: Phase) -> DataFrame:
    """Return the first reply with an answer for each request, ordered by ``attempt`` and then ``reply_id``."""
    earliest = get_first_row_per_key(
        decode_within_attempt_limit(log, phase).filter("answered"),
        phase.key,
        ["attempt", "reply_id"],
    )
    return earliest.select(
        *phase.key, "reply_id", "http_status", "received_at", *ANSWER_SCHEMAS[phase]
    )


def attach_answers(requests: DataFrame, log: DataFrame, phase: Phase) -> DataFrame:
    """Left join ``status_code`` and the first successful answer onto each request, preserving the row count.

    The status is the HTTP status of the first successful reply, ``failed`` if no reply contains an answer, or
    ``missing`` if the log has no reply for the request.
    """
    best_replies = get_first_row_per_key(
        decode_within_attempt_limit(log, phase),
        phase.key,
        [desc("answered"), "attempt", "reply_id"],
    )
    status = when(col("answered"), col("http_status").cast("string")).otherwise(
        "failed"
    )
    results = best_replies.select(
        *phase.key,
        struct(status.alias("status_code"), *ANSWER_SCHEMAS[phase]).alias("verdict"),
    )
    result = col("verdict")
    return adaptive_skew_join(requests, results, phase.key, "left").select(
        *requests.columns,
        when(result.isNull(), "missing")
        .otherwise(result["status_code"])
        .alias("status_code"),
        *(result[name].alias(name) for name in ANSWER_SCHEMAS[phase]),
    )


def get_deciding_replies(log: DataFrame, phase: Phase) -> DataFrame:
    """Return each request's first successful reply, or its last failure if none succeeded, with reply counts."""
    reply_columns = ("reply_id", "attempt", "http_status")
    reply = struct("attempt", "reply_id", "http_status")
    answered = col("answered")
    return (
        decode_within_attempt_limit(log, phase)
        .select(*phase.key, *reply_columns, "answered")
        .distinct()
        .groupBy(*phase.key)
        .agg(
            bool_or(answered).alias("answered"),
            coalesce(F.min(when(answered, reply)), F.max(reply)).alias("reply"),
            count("*").alias("replies"),
            count_if(~answered).alias("failed_replies"),
        )
        .select(
            *phase.key,
            "answered",
            *(f"reply.{name}" for name in reply_columns),
            "replies",
            "failed_replies",
        )
    )


def find_changed_answers(saved: DataFrame, log: DataFrame) -> DataFrame:
    """Return all rows of the calls that an upsert from a topic log would change or add, with their ``merge_action``.

    A call's first successful reply overwrites a saved row only if it is newer or the saved status is not 200.
    Failed replies never overwrite a row.
    """
    status = col("http_status").cast("string").alias("status_code")
    saved_at = col("received_at").alias("saved_at")
    answer = struct(status, "short_summary", "topics", saved_at).alias("new")
    incoming = materialize(
        get_first_successful_replies(log, TOPIC).select("contact_id", answer)
    )
    new_answer = col("new")
    should_update = (new_answer["saved_at"] > col("saved_at")) | ~col(
        "status_code"
    ).eqNullSafe("200")
    merged_columns = {
        name: when(should_update, new_answer[name]).otherwise(col(name))
        for name in incoming.select("new.*").columns
    }

    matched = adaptive_skew_join(saved, incoming, ["contact_id"])
    updated = adaptive_skew_join(
        matched,
        matched.filter(should_update).select("contact_id").distinct(),
        ["contact_id"],
        "semi",
    )
    updated = updated.withColumns(
        {
            **merged_columns,
            "merge_action": when(should_update, "updated").otherwise("kept"),
        }
    )
    unmatched = adaptive_skew_join(
        incoming, saved.select("contact_id").distinct(), ["contact_id"], "anti"
    )
    inserted = unmatched.select(
        "contact_id", "new.*", lit("inserted").alias("merge_action")
    )
    return updated.drop("new").unionByName(inserted, allowMissingColumns=True)
