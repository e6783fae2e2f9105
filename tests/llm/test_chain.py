"""Tests for resuming an interrupted chain of stages."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from topicloom.llm.chain import run_stages


def make_filter_stage(condition: str, calls: list[str]):
    def stage(spark, docs, source):
        calls.append(condition)
        return docs.filter(condition)

    return stage


def failing(spark, docs, source):
    return docs.withColumn("text", raise_error("stopped").cast("string"))


def test_rerun_resumes_from_failed_stage(spark, small_source, tmp_path):
    calls = []
    first = ("first", make_filter_stage("doc_id < 10", calls))
    second = ("second", make_filter_stage("doc_id > 6", calls))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_stages(spark, small_source, [first, ("second", failing)], str(tmp_path))
    output_paths = run_stages(spark, small_source, [first, second], str(tmp_path))
    assert (
        run_stages(spark, small_source, [first, second], str(tmp_path)) == output_paths
    )
    assert calls == ["doc_id < 10", "doc_id > 6"]
    assert sorted(
        row.doc_id for row in spark.read.parquet(output_paths["second"]).collect()
    ) == [7, 8, 9]


def test_output_is_not_reused_when_upstream_stage_or_source_changes(
    spark, small_source, sample_source, tmp_path
):
    stages = [
        ("first", make_filter_stage("doc_id < 10", [])),
        ("second", make_filter_stage("false", [])),
    ]
    runs = [(small_source, stages), (small_source, stages[1:]), (sample_source, stages)]
    output_paths = [
        run_stages(spark, source, selected, str(tmp_path))["second"]
        for source, selected in runs
    ]
    assert len(set(output_paths)) == 3 and all(
        Path(path, "_SUCCESS").exists() for path in output_paths
    )
