"""Tests for stored tables under repeated, out-of-order and interrupted updates."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support import row_multiset, parquet_mtimes, write_source
from topicloom.operators.feeds import build_call_changes, current_calls
from topicloom.operators.final_list import filter_latest_run
from topicloom.plans import maintenance
from topicloom.session import session_settings
from topicloom.sources.stored import MergeOnReadTable, latest_by
from topicloom.sources.tables import read_feeds, read_table
from topicloom.sources.workspace import materialize, get_shared_folder


def values(spark, first_id: int, last_id: int, value):
    return spark.range(first_id, last_id + 1).withColumn("value", lit(value))


def test_interrupted_batch_leaves_previous_state_readable(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id bigint, value string", latest_by("id")
    )
    table.upsert(values(spark, 1, 2, "old"))
    table.upsert(values(spark, 2, 3, "half-written"))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {1: "old", 2: "old"}

    table.upsert(values(spark, 2, 2, "new"))
    assert dict(table.read().collect()) == {1: "old", 2: "new"}


def test_compaction_preserves_table_contents(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id bigint, value int", latest_by("id"), max_changes=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(values(spark, batch_id, batch_id + 1, batch_id), batch_id)
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}
    assert dict(table.read(before=1).collect()) == {0: 0, 1: 0}
    assert len(table.superseded()) == 3


def test_call_upserts_are_order_independent_and_idempotent(
    spark, awkward_source, tmp_path
):
    changes_df = build_call_changes(*read_feeds(spark, awkward_source))
    table = maintenance.calls_table(spark, str(tmp_path))
    for bucket in (2, 0, 1, 2):
        table.upsert(
            changes_df.filter(pmod(xxhash64(*changes_df.columns), 3) == bucket)
        )
    assert row_multiset(table.read()) == row_multiset(
        current_calls(changes_df).select(table.read().columns)
    )


def test_upsert_call_topics_is_idempotent(spark, awkward_source, tmp_path):
    expected = row_multiset(
        maintenance.upsert_call_topics(spark, awkward_source, str(tmp_path)).drop(
            "merge_action"
        )
    )
    assert (
        row_multiset(
            maintenance.upsert_call_topics(spark, awkward_source, str(tmp_path)).drop(
                "merge_action"
            )
        )
        == expected
    )


def test_reprocessing_period_or_run_does_not_double_count(
    spark, small_source, tmp_path
):
    vocabulary = row_multiset(
        maintenance.extend_vocabulary(spark, small_source, str(tmp_path))
    )
    assert (
        row_multiset(maintenance.extend_vocabulary(spark, small_source, str(tmp_path)))
        == vocabulary
    )

    history = row_multiset(
        maintenance.taxonomy_history(spark, small_source, str(tmp_path))
    )
    table = maintenance.history_table(spark, str(tmp_path / "taxonomy_history"))
    maintenance.merge_run(
        table, filter_latest_run(read_table(spark, small_source, "consolidated_topics"))
    )
    assert row_multiset(table.read()) == history


def test_backfill_overwrites_only_its_partitions_and_clears_stale_ones(spark, tmp_path):
    def make_source(name: str, days: list[int]) -> str:
        rows = [
            {
                "data_date": day,
                "transcript_masked": name,
                "loaded_at": datetime(2025, 11, 20),
            }
            for day in days
        ]
        return write_source(tmp_path / name, call_headers=rows, call_transcripts=rows)

    output = str(tmp_path / "out")
    october_partition = tmp_path / "out" / "selected_calls" / "data_date=20251031"
    maintenance.backfill_period(
        spark, make_source("old", [20251031, 20251101, 20251102]), output
    )
    mtimes_before = parquet_mtimes(october_partition)
    corrected_source = make_source("new", [20251031, 20251101, 20251130, 20251201])
    for _ in range(2):
        saved_df = maintenance.backfill_period(spark, corrected_source, output).select(
            "data_date", "transcript_masked"
        )
        assert row_multiset(saved_df) == row_multiset(
            [(20251031, "old"), (20251101, "new"), (20251130, "new")]
        )
        assert mtimes_before and parquet_mtimes(october_partition) == mtimes_before


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_uses_session_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(5))
    assert list(tmp_path.rglob("part-*")) and materialized_df.count() == 5
