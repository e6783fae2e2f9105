"""End-to-end CLI tests for the mining job: outputs, validation errors, reruns and resuming."""

import json
import shutil
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import (
    row_multiset,
    parquet_mtimes,
    report,
    write_source,
    write_table,
)
from topicloom import cli
from topicloom.plans import calls, taxonomy
from topicloom.plans.catalog import all_plans
from topicloom.plans.mining import STAGES, build_taxonomy_job
from topicloom.plans.phases import CONSOLIDATED, FINALIZED, GENERATED, VOCABULARY
from topicloom.settings import ListRule, MiningSettings, Period, Selection
from topicloom.sources.stages import StagedJob, UnfinishedStage
from topicloom.sources.tables import read_table

SETTINGS = MiningSettings(list_rule=ListRule(size=10))


@pytest.fixture(scope="module", autouse=True)
def commands_use_the_test_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield


def run_mine_command(source, output, *options: str) -> int:
    return cli.main(
        [
            "mine",
            "--source",
            str(source),
            "--output",
            str(output),
            "--list-size",
            "10",
            *options,
        ]
    )


def read_stage_tables(spark, output) -> dict:
    return {
        stage: row_multiset(spark.read.parquet(str(output / stage))) for stage in STAGES
    }


@pytest.fixture(scope="module")
def unbroken(small_source, tmp_path_factory):
    output = tmp_path_factory.mktemp("unbroken")
    assert run_mine_command(small_source, output) == 0
    return output


@pytest.fixture
def output(unbroken, tmp_path):
    return shutil.copytree(unbroken, tmp_path / "copy")


def test_run_writes_tables_exports_and_reports(spark, unbroken):
    row_counts = {
        stage: table.total()
        for stage, table in read_stage_tables(spark, unbroken).items()
    }
    generated_report = report(unbroken, GENERATED)
    final_report = report(unbroken, FINALIZED)
    assert (
        generated_report["rows"]
        == sum(day["calls"] for day in generated_report["days"])
        == row_counts[GENERATED]
    )
    assert 0.5 < generated_report["success_ratio"] < 1
    assert report(unbroken, VOCABULARY)["entries"] == row_counts[VOCABULARY]
    assert (
        0 < final_report["rows"] == row_counts[FINALIZED] <= 10
        and final_report["lowest_threshold"] > 1
    )
    assert (
        len(
            [
                *unbroken.glob("sheets/run_id=1/part-*"),
                *unbroken.glob("tags/run_id=1/part-*"),
            ]
        )
        == 2
    )


def test_rerun_overwrites_all_tables_with_identical_data(
    spark, small_source, unbroken, output
):
    mtimes_before = parquet_mtimes(output)
    assert run_mine_command(small_source, output) == 0
    assert not mtimes_before.keys() & parquet_mtimes(output).keys()
    assert read_stage_tables(spark, output) == read_stage_tables(spark, unbroken)


def test_resume_reruns_incomplete_stage_and_skips_completed_stages(
    spark, small_source, unbroken, output
):
    job = build_taxonomy_job(spark, small_source, str(output), SETTINGS)

    def write_then_crash(vocabulary):
        job.output.save(CONSOLIDATED, vocabulary)
        raise KeyboardInterrupt

    patched_stages = [
        replace(stage, run=write_then_crash) if stage.name == CONSOLIDATED else stage
        for stage in job.stages
    ]
    with pytest.raises(KeyboardInterrupt):
        StagedJob(small_source, job.output, patched_stages).run(only=[CONSOLIDATED])
    with pytest.raises(UnfinishedStage):
        job.run(only=[FINALIZED])

    completed_mtimes = parquet_mtimes(output / GENERATED) | parquet_mtimes(
        output / VOCABULARY
    )
    assert job.run(resume=True) == [CONSOLIDATED, FINALIZED]
    assert completed_mtimes.items() <= parquet_mtimes(output).items()
    assert read_stage_tables(spark, output) == read_stage_tables(spark, unbroken)


def test_resume_reruns_only_stages_affected_by_changed_settings(
    spark, small_source, output
):
    def resume_job(settings: MiningSettings) -> list[str]:
        return build_taxonomy_job(spark, small_source, str(output), settings).run(
            resume=True
        )

    assert resume_job(SETTINGS) == []
    assert resume_job(MiningSettings()) == [FINALIZED]
    assert resume_job(MiningSettings(min_mentions=3)) == [
        VOCABULARY,
        CONSOLIDATED,
        FINALIZED,
    ]


def test_run_without_answers_fails_and_preserves_previous_output(
    spark, small_source, output, tmp_path, capsys
):
    write_table(
        tmp_path / "outage" / "topic_replies.parquet",
        "topic_replies",
        [{"http_status": 500, "body": "{}"}],
    )
    mtimes_before = parquet_mtimes(output)
    assert run_mine_command(f"{tmp_path}/outage;{small_source}", output) == 2
    assert "topic requests have no answer" in capsys.readouterr().err
    assert parquet_mtimes(output) == mtimes_before and list(
        output.glob("tags/run_id=1/part-*")
    )
    assert (
        build_taxonomy_job(spark, small_source, str(output), SETTINGS).run(resume=True)
        == []
    )


def test_calls_are_tagged_from_run_output(spark, unbroken):
    final_topics = {
        row.topic for row in spark.read.parquet(str(unbroken / FINALIZED)).collect()
    }
    tagged_df = taxonomy.tag_calls(spark, str(unbroken), rule=SETTINGS.list_rule)
    assert {row.tag for row in tagged_df.collect()} == final_topics | {None}


def test_single_stage_runs_from_upstream_table(output, tmp_path):
    assert (
        run_mine_command(
            tmp_path / "no-inputs", output, "--only", FINALIZED, "--list-size", "3"
        )
        == 0
    )
    assert report(output, FINALIZED)["rows"] <= 3


def test_downstream_input_schema_mismatch_fails_before_any_write(tmp_path, capsys):
    source = write_source(tmp_path / "in")
    pq.write_table(pa.table({"level1": [1]}), f"{source}/topic_categories.parquet")
    assert run_mine_command(source, tmp_path / "out") == 2
    assert "level1 is bigint, expected string" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_single_report_accepts_only_supported_options(
    spark, small_source, tmp_path, capsys
):
    command = [
        "run",
        "daily_call_counts",
        "--source",
        small_source,
        "--output",
        str(tmp_path),
    ]
    assert (
        cli.main(
            [*command, "--language", "Spanish", "--period", "20251001", "20251130"]
        )
        == 0
    )
    expected = row_multiset(
        calls.daily_call_counts(
            spark, small_source, Selection(Period(20251001, 20251130), "Spanish")
        )
    )
    assert (
        expected
        and row_multiset(spark.read.parquet(str(tmp_path / "daily_call_counts")))
        == expected
    )

    assert cli.main([*command, "--list-size", "5"]) == 2
    assert "no use for --list-size" in capsys.readouterr().err


def test_sampled_run_output_is_subset_of_full_run(
    spark, small_source, unbroken, tmp_path
):
    assert (
        run_mine_command(small_source, tmp_path, "--sample", "25", "--only", GENERATED)
        == 0
    )
    sampled_rows, all_rows = (
        row_multiset(spark.read.parquet(str(folder / GENERATED)))
        for folder in (tmp_path, unbroken)
    )
    assert sampled_rows.total() == 25 and sampled_rows <= all_rows


def test_load_converts_log_to_input_table_and_drops_truncated_lines(spark, tmp_path):
    # A synthetic reply followed by a truncated copy of it.
    line = '{"reply_id": 1, "contact_id": 2, "attempt": 1, "received_at": "2025-10-01T12:00:00"}'
    (tmp_path / "log.jsonl").write_text(f"{line}\n{line[:30]}\n")
    assert (
        cli.main(
            [
                "load",
                "topic_replies",
                "--source",
                str(tmp_path / "log.jsonl"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert [
        row.reply_id
        for row in read_table(spark, str(tmp_path), "topic_replies").collect()
    ] == [1]


def test_list_command_shows_every_plan_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == all_plans().keys()
        >= {"mine_taxonomy_job", "stream_vocabulary", "tag_calls"}
    )
