"""Tests for how streaming jobs handle restarts, replayed micro-batches and late data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from tests.support import (
    DEFAULT_TIMESTAMP,
    row_multiset,
    report,
    write_source,
    write_table,
)
from topicloom.plans import streams
from topicloom.session import session_settings
from topicloom.settings import TOPIC
from topicloom.sources.output import Output
from topicloom.sources.tables import FEEDS
from topicloom.streaming import jobs, replay

STREAMS = [
    function for name, function in vars(streams).items() if name.startswith("stream_")
]


@pytest.mark.parametrize("stream", STREAMS)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_source, tmp_path, stream
):
    expected = row_multiset(stream(spark, awkward_source, str(tmp_path)))
    commits = sorted(tmp_path.glob("checkpoint/commits/[0-9]*"))
    assert expected and len(commits) == 3

    for commit_file in tmp_path.glob("checkpoint/commits/*2*"):
        commit_file.unlink()
    assert row_multiset(stream(spark, awkward_source, str(tmp_path))) == expected
    assert commits[-1].exists()


def test_skewed_load_times_still_produce_three_micro_batches(spark, tmp_path):
    headers = [
        {"loaded_at": DEFAULT_TIMESTAMP + timedelta(hours=min(n, 5))} for n in range(60)
    ]
    counts_df = streams.stream_daily_call_counts(
        spark, write_source(tmp_path / "in", call_headers=headers), str(tmp_path)
    )
    assert (
        counts_df.first().calls == 60
        and len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3
    )


def test_late_reply_merges_two_throttle_episodes(spark, tmp_path):
    def make_throttled_replies(*minutes: int) -> list[dict]:
        return [
            {
                "reply_id": n,
                "http_status": 429,
                "received_at": DEFAULT_TIMESTAMP + timedelta(minutes=n),
            }
            for n in minutes
        ]

    source = write_source(
        tmp_path / "in", topic_replies=make_throttled_replies(0, 1, 11, 9000)
    )
    output = tmp_path / "out"
    assert streams.stream_throttle_episodes(spark, source, str(output)).count() == 3
    write_table(
        output / "inbox" / "topic_replies" / "late.parquet",
        "topic_replies",
        make_throttled_replies(6, 1),
    )
    merged_df = streams.stream_throttle_episodes(spark, source, str(output))
    next_week = DEFAULT_TIMESTAMP + timedelta(minutes=9000)
    assert row_multiset(merged_df) == row_multiset(
        [
            ("topic", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP + timedelta(minutes=11), 4),
            ("topic", next_week, next_week, 1),
        ]
    )
    assert (
        spark.read.parquet(str(max(output.glob("table/*"))))
        .agg(F.max("ended_at"))
        .first()[0]
        < next_week
    )


def test_evicts_expired_rows_from_join_state(spark, tmp_path):
    for feed in FEEDS:
        (tmp_path / feed).mkdir()
    input_streams = (
        replay.read_input_stream(spark, str(tmp_path / feed), feed) for feed in FEEDS
    )
    job = jobs.select_calls(*input_streams, str(tmp_path / "job"))
    for days in (0, 20):
        row = {
            "transcript_masked": "text",
            "loaded_at": DEFAULT_TIMESTAMP + timedelta(days=days),
        }
        for feed in FEEDS:
            write_table(tmp_path / feed / f"{days}.parquet", feed, [row])
        with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            query = job.writer.trigger(availableNow=True).start()
        query.awaitTermination()
    assert job.read().count() == 2
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        >= 2
    )


@pytest.mark.parametrize("make_job", [jobs.reply_health, jobs.throttle_episodes])
def test_watermark_does_not_change_results_for_in_order_replies(
    spark, awkward_source, make_job
):
    def run_stream(max_lateness: str | None):
        def build_job(log_df, job_dir):
            return make_job(
                log_df if make_job is jobs.reply_health else {TOPIC: log_df},
                job_dir,
                max_lateness=max_lateness,
            )

        return row_multiset(
            replay.run_until_caught_up(
                awkward_source,
                [TOPIC.log],
                Output(spark, None, "test"),
                build_job,
                deliveries=2,
            )
        )

    assert run_stream("1 hour") == run_stream(None)


def test_small_initial_input_creates_all_state_partitions_in_rocksdb(spark, tmp_path):
    source = write_source(tmp_path / "in", call_headers=[{}] * 6)
    assert (
        streams.stream_daily_call_counts(spark, source, str(tmp_path)).first().calls
        == 6
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 8
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )


def test_spreads_hot_key_across_partitions_and_reports_late_rows(spark, tmp_path):
    def make_hourly_rows(count: int, **overrides) -> list[dict]:
        return [
            {
                "contact_id": 1,
                "loaded_at": DEFAULT_TIMESTAMP + timedelta(hours=n),
                **overrides,
            }
            for n in range(count)
        ]

    source = write_source(
        tmp_path / "in",
        call_headers=make_hourly_rows(30),
        call_transcripts=make_hourly_rows(30, transcript_masked="hi"),
    )
    joined_df = streams.stream_select_calls(spark, source, str(tmp_path))
    rows_per_partition = row_multiset(
        joined_df.select(regexp_extract("_metadata.file_name", r"part-(\d+)", 1))
    )
    assert rows_per_partition.total() == 900 and max(rows_per_partition.values()) <= 450
    assert report(tmp_path, "stream") == {"rows": 60, "dropped_as_late": 0}

    write_table(
        tmp_path / "inbox/call_transcripts/late.parquet",
        "call_transcripts",
        make_hourly_rows(2, transcript_masked="oh"),
    )
    assert streams.stream_select_calls(spark, source, str(tmp_path)).count() == 900
    assert report(tmp_path, "stream") == {"rows": 2, "dropped_as_late": 2}
