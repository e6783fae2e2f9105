"""Tests for publishing the final topic list. All runs and model replies are synthetic."""

import json
import shutil
from pathlib import Path

import pytest

from tests.support import row_multiset, reply_body, write_source
from topicloom import cli
from topicloom.plans.publishing import (
    UNANSWERED,
    VERDICTS,
    publish,
    publish_final_list_job,
)

PUBLISHED_OUTPUTS = ("topics_finalized", "topics_consolidated", "sheets", "tags")

# run_id -> (number of single-topic lists, number grouped, number named, whether names are null)
RUNS = {
    1: (10, 8, 0, False),
    2: (10, 9, 9, False),
    3: (10, 10, 8, False),
    4: (3, 3, 3, True),
    5: (10, 10, 9, False),
    6: (1, 0, 0, False),
}


def write_runs(source_dir: Path, runs: dict) -> str:
    tables = {"run_vocabulary": [], "group_replies": [], "name_replies": []}
    for run_id, (num_lists, num_grouped, num_named, has_null_names) in runs.items():
        for n in range(num_lists):
            row = {
                "run_id": run_id,
                "topic_index": n,
                "level1": f"L{n}",
                "index_group": [n],
                "topic": f"L{n} | b | c",
            }
            name_answer = {
                "topic_consolidated": None if has_null_names else f"Name {n}"
            }
            tables["run_vocabulary"].append(row)
            tables["name_replies"].append(
                row | {"body": reply_body(name_answer) if n < num_named else None}
            )
            if n < num_grouped:
                tables["group_replies"].append(
                    row | {"body": reply_body({"index_consolidated": [[n]]})}
                )
    return write_source(source_dir, **tables)


def published_file_mtimes(output: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for name in PUBLISHED_OUTPUTS
        for path in (output / name).rglob("*")
    }


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("published")
    publish_final_list_job(
        spark, write_runs(base_dir / "in", RUNS), str(base_dir / "out")
    )
    return base_dir / "out"


def test_accepts_runs_at_failure_threshold_and_rejects_runs_above_it(spark, published):
    assert sorted(spark.read.parquet(str(published / VERDICTS)).collect()) == [
        (1, 10, 2, 8, 8, "grouping_failed", None, None),
        (2, 10, 1, 9, 0, "published", 2, 9),
        (3, 10, 0, 10, 2, "naming_failed", 2, 9),
        (4, 3, 0, 3, 0, "empty", 2, 9),
        (5, 10, 0, 10, 1, "published", 5, 10),
        (6, 1, 1, 0, 0, "grouping_failed", 5, 10),
    ]


def test_outputs_contain_only_latest_accepted_run(spark, published):
    assert row_multiset(
        spark.read.parquet(str(published / "topics_finalized")).select("run_id")
    ) == {(5,): 10}
    [sheet_file], [tags_file] = published.glob("sheets/*/part-*"), published.glob(
        "tags/*/part-*"
    )
    assert len(sheet_file.read_text().splitlines()) == 11
    assert [record["tag"] for record in json.loads(tags_file.read_text())] == [
        None,
        *(f"Name {n}" for n in range(9)),
    ]


def test_lists_unanswered_requests_for_rejected_runs(spark, published):
    unanswered_df = spark.read.parquet(str(published / UNANSWERED))
    expected = {(1, "group"): 2, (1, "name"): 8, (3, "name"): 2, (6, "group"): 1}
    assert row_multiset(unanswered_df.select("run_id", "phase")) == expected
    assert json.loads(unanswered_df.filter("run_id = 6").first().request) == {
        "run_id": 6,
        "level1": "L0",
    }


def test_cli_rejects_single_failure_by_default_and_preserves_outputs(
    spark, published, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = write_runs(tmp_path / "in", {7: RUNS[5]})
    output = shutil.copytree(published, tmp_path / "out")
    mtimes_before = published_file_mtimes(output)
    assert cli.main(["publish", "--source", source, "--output", str(output)]) == 2
    assert "run 7 is refused as naming_failed" in capsys.readouterr().err
    assert published_file_mtimes(output) == mtimes_before
    assert spark.read.parquet(str(output / VERDICTS)).collect() == [
        (7, 10, 0, 10, 1, "naming_failed", 5, 10)
    ]


def test_rejects_failure_threshold_above_one(spark, tmp_path):
    with pytest.raises(ValueError, match="between 0 and 1"):
        publish(spark, str(tmp_path), str(tmp_path), 10)
