"""End-to-end pipeline from raw calls to tagged calls, using a file-based exchange with the model runner."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicloom.plans import phases, requests, taxonomy
from topicloom.session import session_settings
from topicloom.settings import GROUP, NAME, TOPIC, MiningSettings, Phase
from topicloom.sources.folders import Folder
from topicloom.sources.ingest import load_replies, init_reply_log
from topicloom.sources.output import TABLE_FORMAT_KEY, Output
from topicloom.sources.tables import FEEDS, SOURCE_SEPARATOR, read_tables

# Called with a phase, its request folder and its reply folder. Blocks until the replies are written.
Runner = Callable[[Phase, str, str], None]


def _create_exchange_folder(job_output: Output) -> str:
    """Create the next numbered ``exchanges`` folder with empty logs, as old replies use stale vocabulary indexes."""
    existing_ids = [
        int(name)
        for name in Folder(job_output.spark, job_output.path("exchanges")).names()
        if name.isdecimal()
    ]
    exchange_dir = job_output.path(f"exchanges/{max(existing_ids, default=0) + 1}")
    for phase in (GROUP, NAME):
        init_reply_log(job_output.spark, f"{exchange_dir}/{phase.log}.parquet")
    return exchange_dir


def calls_to_tags_job(
    spark: SparkSession,
    source: str,
    runner: Runner,
    output: str | None = None,
    settings: MiningSettings = MiningSettings(),
    table_format: str | None = None,
) -> DataFrame:
    """Mine a final list from the selected calls and their logged topic replies, and tag the calls with it.

    Each phase is a standalone job, and phases share state only through the tables they write to ``output`` in
    ``table_format``. Grouping and naming requests are sent to ``runner`` as JSON Lines, and its replies are read
    as JSON Lines with the schema of the phase's log. Both are stored in ``exchanges/<n>``.

    Returns one row per call and tag. An untagged call gets one row with a null tag, whether or not it has a reply.
    """
    read_tables(
        spark, source, *FEEDS, TOPIC.log, "topic_categories", "prompt_templates"
    )
    job_output = Output(spark, output, "calls-to-tags")
    tables_dir = job_output.folder
    exchange_dir = _create_exchange_folder(job_output)
    search_path = SOURCE_SEPARATOR.join([exchange_dir, tables_dir, source])

    def process_requests(phase: Phase, request_subdir: str) -> None:
        reply_dir = f"{exchange_dir}/{phase.log}"
        Folder(spark, reply_dir).make("")
        runner(phase, f"{exchange_dir}/{request_subdir}", reply_dir)
        replies, corrupt_lines = load_replies(
            spark, reply_dir, f"{reply_dir}.parquet", phase
        )
        job_output.report(
            phase.log,
            exchange=exchange_dir,
            replies=replies.count(),
            torn_lines=corrupt_lines.count(),
        )

    with session_settings(
        spark, {TABLE_FORMAT_KEY: table_format} if table_format else {}
    ):
        phases.generate_topics_job(spark, source, tables_dir, settings.selection)
        phases.build_vocabulary_job(
            spark, search_path, tables_dir, settings.min_mentions, settings.run_id
        )
        requests.group_requests(spark, search_path, exchange_dir)
        process_requests(GROUP, "group_requests")
        requests.unnamed_group_requests(spark, search_path, exchange_dir)
        process_requests(NAME, "unnamed_group_requests")
        phases.consolidate_topics_job(spark, search_path, tables_dir)
        phases.finalize_topics_job(spark, search_path, tables_dir, settings.list_rule)
        return taxonomy.tag_calls(
            spark, search_path, tables_dir, settings.list_rule, with_mentions=True
        )
