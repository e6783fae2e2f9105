"""End-to-end test of call tagging with a file-based runner. The calls and the runner's replies are synthetic."""

import json
from pathlib import Path

from tests.awkward import static_tables
from tests.support import (
    DEFAULT_TIMESTAMP,
    row_multiset,
    reply_body,
    report,
    write_source,
)
from topicloom import cli
from topicloom.settings import GROUP, Phase

LOST = "Claim | Form | lost"
MISLAID = "Claim | Form | mislaid"
TAG = "Claim | Form | Lost"


def runner(phase: Phase, request_dir: str, reply_dir: str) -> None:
    """Write a reply to the phase's single request, followed by a truncated line."""
    [request] = [
        line
        for file in Path(request_dir).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    answer = (
        {"index_consolidated": [[1, 2]]}
        if phase == GROUP
        else {"topic_consolidated": TAG}
    )
    reply = {
        "reply_id": 1,
        "attempt": 1,
        "http_status": 200,
        "received_at": DEFAULT_TIMESTAMP.isoformat(),
    }
    line = json.dumps(
        json.loads(request)["request"] | reply | {"body": reply_body(answer)}
    )
    Path(reply_dir, "log.jsonl").write_text(f"{line}\n{line[:40]}")


def test_tags_calls_with_given_run_id_and_output_format(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    bodies = [
        *(
            reply_body({"topics_generated": topics})
            for topics in ([LOST], [LOST, MISLAID], [MISLAID], [])
        ),
        None,
    ]
    rows = [{"transcript_masked": "CUSTOMER: hi", "body": body} for body in bodies]
    other_vocabulary_reply = {
        "run_id": 7,
        "index_group": [1, 2],
        "body": reply_body({"topic_consolidated": "Another vocabulary's"}),
    }
    tables = {
        "call_headers": [*rows, {"contact_id": 1}],
        "call_transcripts": rows,
        "topic_replies": rows,
    }
    source = write_source(
        tmp_path / "in",
        name_replies=[other_vocabulary_reply],
        **tables,
        **static_tables(),
    )
    output = tmp_path / "out"

    options = ["--runner", f"{__name__}:runner", "--run-id", "7", "--format", "orc"]
    assert cli.main(["tag", "--source", source, "--output", str(output), *options]) == 0

    tagged_df = spark.read.orc(str(output / "tagged_calls"))
    assert row_multiset(tagged_df) == row_multiset(
        [
            (1, TAG, 1, 5),
            (2, TAG, 2, 5),
            (3, TAG, 1, 5),
            (4, None, 0, None),
            (5, None, 0, None),
        ]
    )
    for name in (
        "topics_generated",
        "vocabulary",
        "topics_consolidated",
        "topics_finalized",
        "tagged_calls",
    ):
        assert list((output / name).glob("*.orc"))
    assert list(output.glob("tags/run_id=7/part-*"))
    assert report(output, GROUP.log) == {
        "exchange": f"{output}/exchanges/1",
        "replies": 1,
        "torn_lines": 1,
    }
