"""Tests for the files and metrics that single-phase jobs write in addition to the DataFrame they return."""

import json
from collections import Counter

from tests.support import row_multiset, report
from topicloom.plans import phases
from topicloom.session import session_settings
from topicloom.sources.output import TABLE_FORMAT_KEY
from topicloom.sources.tables import read_table


def test_writes_one_numbered_vocabulary_list_per_level1(
    spark, awkward_source, tmp_path
):
    entries = (
        phases.build_vocabulary_job(spark, awkward_source, str(tmp_path))
        .orderBy("topic_index")
        .collect()
    )
    level1_values = {entry.level1 for entry in entries}
    assert report(tmp_path, phases.VOCABULARY) == {
        "entries": len(entries),
        "lists": len(level1_values),
    }
    for level1 in level1_values:
        files = sorted(
            tmp_path.glob(f"topic_lists/level1={level1.replace('/', '%2F')}/part-*")
        )
        expected = "".join(
            f"[{entry.topic_index}] {entry.topic}\n"
            for entry in entries
            if entry.level1 == level1
        )
        assert "".join(file.read_text(encoding="utf-8") for file in files) == expected


def test_final_list_job_overwrites_old_schema_and_counts_unanswered_requests(
    spark, awkward_source, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / phases.CONSOLIDATED))
    phases.replies_to_final_list_job(spark, awkward_source, str(tmp_path))
    dfs_by_phase = {
        "group": phases.group_topics_job(spark, awkward_source),
        "name": spark.read.parquet(
            str(tmp_path / phases.CONSOLIDATED), mergeSchema=True
        ),
    }
    assert "id" not in dfs_by_phase["name"].columns
    status_counts = {
        phase: Counter(row.status_code for row in df.collect())
        for phase, df in dfs_by_phase.items()
    }
    unanswered_counts = {
        phase: counts["failed"] + counts["missing"]
        for phase, counts in status_counts.items()
    }
    assert report(tmp_path, "unanswered_requests") == unanswered_counts
    assert (
        report(tmp_path, phases.CONSOLIDATED)["succeeded"]
        == status_counts["name"]["200"]
    )


def test_tables_round_trip_in_configured_format(spark, awkward_source, tmp_path):
    with session_settings(spark, {TABLE_FORMAT_KEY: "orc"}):
        saved_df = phases.generate_topics_job(spark, awkward_source, str(tmp_path))
        assert row_multiset(
            read_table(spark, str(tmp_path), "call_topics").select("topics")
        ) == row_multiset(saved_df.select("topics"))
    assert {file.suffix for file in tmp_path.glob(f"{phases.GENERATED}/part-*")} == {
        ".orc"
    }
