"""Tests for file exports, as read by downstream consumers, and for file ingestion. All data is synthetic."""

import csv
import json
from datetime import datetime

import pytest

from tests.awkward import TEXTS
from tests.support import row_multiset, report, table
from topicloom.plans import phases, taxonomy
from topicloom.settings import GROUP, TOPIC
from topicloom.sources.ingest import load_replies, load_transcripts
from topicloom.sources.tables import TABLE_SCHEMAS, SchemaError, read_table

LOADED_AT = datetime(2025, 11, 2, 1, 30, 0, 123456)


def test_each_run_exports_one_csv_and_one_json_array_sorted_by_topic(
    spark, awkward_source, tmp_path
):
    finalized_rows = (
        phases.finalize_topics_job(spark, awkward_source, str(tmp_path))
        .orderBy("topic")
        .collect()
    )
    thresholds = dict(
        spark.read.parquet(str(tmp_path / "thresholds"))
        .select("run_id", "threshold")
        .collect()
    )
    assert (thresholds[4], thresholds[5], thresholds[6]) == (100, 3, 1)
    assert report(tmp_path, phases.FINALIZED)["rows"] == len(finalized_rows)

    for run_id in thresholds:
        expected = [
            (row.topic, row.description)
            for row in finalized_rows
            if row.run_id == run_id
        ]
        (json_path,) = tmp_path.glob(f"tags/run_id={run_id}/part-*")
        text = json_path.read_text(encoding="utf-8")
        assert json.loads(text) == [
            {"tag": topic, "description": description}
            for topic, description in expected
        ]
        assert text.count("\n") == len(expected) + 2 and "\\u" not in text
        (csv_path,) = tmp_path.glob(f"sheets/run_id={run_id}/part-*.csv")
        with csv_path.open(encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            rows = [(row["topic"], row["description"]) for row in reader]
        assert reader.fieldnames == [
            name for name in finalized_rows[0].asDict() if name != "run_id"
        ]
        assert rows == [
            (topic or "", description or "") for topic, description in expected
        ]


def test_export_overwrites_previous_output(
    spark, awkward_source, small_source, tmp_path
):
    taxonomy.export_tag_json(spark, awkward_source, str(tmp_path))
    second_export_df = taxonomy.export_tag_json(spark, small_source, str(tmp_path))
    assert row_multiset(second_export_df) == row_multiset(
        taxonomy.export_tag_json(spark, small_source)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_transcripts_round_trip_through_csv_and_invalid_rows_are_quarantined(
    spark, tmp_path, line_end
):
    texts = [
        *TEXTS,
        '"',
        "ends in \\",
        "AGENT: a\rb",
        "null",
        "AGENT: " + "long " * 50_000,
    ]
    csv_path = tmp_path / "export.csv"
    with csv_path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end)
        writer.writerow(TABLE_SCHEMAS["call_transcripts"])
        writer.writerows((1, text, 20251001, LOADED_AT.isoformat()) for text in texts)
        writer.writerows(
            [
                (2, "AGENT: hi", 20251131, LOADED_AT.isoformat()),
                ("no id", "AGENT: hi", 20251001, "never"),
            ]
        )

    accepted_df, quarantine_df = load_transcripts(
        spark, str(csv_path), str(tmp_path / "table"), line_end
    )
    loaded_df = accepted_df.unionByName(quarantine_df.drop("raw_record")).filter(
        "contact_id = 1"
    )
    assert row_multiset(
        loaded_df.select("transcript_masked", "loaded_at")
    ) == row_multiset([(text, LOADED_AT) for text in texts])
    assert row_multiset(accepted_df.select("verdict")) == {("ok",): 7}
    rejection_counts = dict(quarantine_df.groupBy("verdict").count().collect())
    assert rejection_counts == {
        "no_turns": 6,
        "no_text": 1,
        "bad_date": 1,
        "malformed": 1,
    }
    assert "no id" in quarantine_df.filter("verdict = 'malformed'").first().raw_record


def test_replies_are_deduplicated_and_malformed_lines_are_quarantined(spark, tmp_path):
    def make_line(reply_id: int, body: str | None) -> str:
        reply = {
            "reply_id": reply_id,
            "contact_id": 1,
            "attempt": 1,
            "body": body,
            "received_at": LOADED_AT.isoformat(),
        }
        return json.dumps(reply)

    malformed_lines = [
        make_line(4, "x")[:40],
        make_line(5, "x") + make_line(6, "x")[:9],
        "{}",
        "[1]",
    ]
    log_dir = tmp_path / "logs"
    (log_dir / "later").mkdir(parents=True)
    (log_dir / "first.jsonl").write_text(
        "\n".join(
            [
                make_line(1, ""),
                make_line(1, ""),
                "",
                make_line(2, None),
                *malformed_lines,
            ]
        )
    )
    load_replies(spark, str(log_dir), str(tmp_path / "table"), TOPIC)
    (log_dir / "later" / "second.jsonl").write_text(
        "\n".join([make_line(2, None), make_line(3, '{"cut')])
    )

    replies_df, quarantine_df = load_replies(
        spark, str(log_dir), str(tmp_path / "table"), TOPIC
    )
    assert row_multiset(replies_df) == row_multiset(
        [
            (n, 1, 1, None, body, LOADED_AT)
            for n, body in ((1, ""), (2, None), (3, '{"cut'))
        ]
    )
    assert sorted(row.raw_line for row in quarantine_df.collect()) == sorted(
        malformed_lines
    )


def test_reads_catalog_tables_and_validates_schema(spark):
    session = spark.newSession()
    log_df = table(session, GROUP.log, [{"level1": "Claim"}])
    log_df.selectExpr("1 AS extra", "*").createTempView(GROUP.log)
    assert row_multiset(read_table(session, "catalog:", GROUP.log)) == row_multiset(
        log_df
    )

    log_df.drop("body").withColumn("attempt", log_df.level1).createOrReplaceTempView(
        GROUP.log
    )
    with pytest.raises(
        SchemaError, match="attempt is string, expected int; body is missing"
    ):
        read_table(session, "catalog:", GROUP.log)
