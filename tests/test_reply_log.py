"""Tests for retrying requests in batches, one batch per attempt. All requests and recorded replies are synthetic."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tests.awkward import static_tables
from tests.support import (
    row_multiset,
    physical_plan,
    reply_body,
    shuffled_columns,
    write_source,
    write_table,
)
from topicloom.operators.requests import Prompt
from topicloom.plans.live import recover_from_outage_job
from topicloom.session import session_settings
from topicloom.settings import TOPIC, RetryDelays, Selection
from topicloom.sources.reply_log import ReplyLog

PROMPT = Prompt(TOPIC, "Answer.", "tiny")
SUCCESS_REPLY = {"body": reply_body({"short_summary": "fine"})}
MALFORMED_REPLY = {"body": reply_body("no JSON")}
THROTTLED_REPLY = {"http_status": 429, "body": "{}"}
MISSING_REPLY = {"http_status": None, "body": None}


class RecordingModel:
    """Fake model that returns each call's canned replies in attempt order and records the requests it receives."""

    delays = RetryDelays()

    def __init__(self, spark, path, *call_replies: tuple[int, list[dict]]):
        rows = [
            {"contact_id": contact_id, "attempt": attempt, **reply}
            for contact_id, replies in call_replies
            for attempt, reply in enumerate(replies, 1)
        ]
        write_table(path, TOPIC.log, rows)
        self._recorded = spark.read.parquet(str(path)).drop("reply_id")
        self.asked, self.plans = [], []

    def reply_to(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        self.asked += [
            (*row[:-1], json.loads(row.body)["seed"]) for row in requests_df.collect()
        ]
        replies_df = requests_df.select("contact_id", "attempt").join(
            self._recorded, ["contact_id", "attempt"], "left"
        )
        self.plans.append(physical_plan(replies_df))
        yield replies_df


def write_two_call_source(source_dir) -> str:
    rows = [{"transcript_masked": "call"}] * 2
    return write_source(
        source_dir, call_headers=rows, call_transcripts=rows, **static_tables()
    )


def test_retries_do_not_shuffle_request_text_or_reply_bodies(
    spark, tmp_path, checkpointed_plans
):
    source = write_two_call_source(tmp_path / "in")
    model = RecordingModel(
        spark, tmp_path / "recorded", (1, [MISSING_REPLY, SUCCESS_REPLY])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for _ in range(2):
            recovered_df = recover_from_outage_job(
                spark, source, model, str(tmp_path / "out")
            )
    assert row_multiset(recovered_df) == row_multiset(
        [(1, 2, 0, 1, "fine", None), (2, 3, 3, None, None, None)]
    )
    shuffled = set().union(*shuffled_columns(*checkpointed_plans))
    assert "contact_id" in shuffled and not shuffled & {"user_text", "body"}
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_pushes_attempt_filter_down_to_recorded_replies(spark, tmp_path):
    model = RecordingModel(spark, tmp_path / "recorded", (1, [MISSING_REPLY]))
    selection = Selection(sample_size=1)
    recover_from_outage_job(
        spark,
        write_two_call_source(tmp_path / "in"),
        model,
        str(tmp_path / "out"),
        selection,
    )
    assert [
        f"EqualTo(attempt,{attempt})" in plan
        for attempt, plan in enumerate(model.plans, 1)
    ] == [True] * 3


def test_tracks_seeds_and_delays_across_retries_with_nulls_and_duplicates(
    spark, tmp_path
):
    request_rows = [
        (1, "call"),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
        (None, "no key"),
    ]
    schema = "contact_id bigint, user_text string, lang string"
    requests_df = spark.createDataFrame([(*row, None) for row in request_rows], schema)
    model = RecordingModel(
        spark,
        tmp_path / "recorded",
        (1, [MALFORMED_REPLY, MALFORMED_REPLY, SUCCESS_REPLY]),
        (2, [MALFORMED_REPLY, THROTTLED_REPLY, MISSING_REPLY]),
        (3, [MISSING_REPLY]),
        (3, [SUCCESS_REPLY]),
        (4, [MALFORMED_REPLY, SUCCESS_REPLY]),
    )
    assert (
        ReplyLog(str(tmp_path / "log"), requests_df, PROMPT).ask_unanswered(model) == 1
    )
    first_attempts = [(contact_id, 1, 0, 42) for contact_id, _ in request_rows]
    second_attempts = [(contact_id, 2, 0, 43) for contact_id in (1, 2, 4, 4)]
    assert row_multiset(model.asked) == row_multiset(
        [*first_attempts, *second_attempts, (1, 3, 0, 44), (2, 3, 180, 43)]
    )
