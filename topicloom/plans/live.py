"""Jobs that call a live model: end-to-end taxonomy mining, long-list grouping and outage recovery."""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, struct

from topicloom.functions.topics import level
from topicloom.operators.joins import adaptive_skew_join, with_group_totals
from topicloom.operators.long_lists import (
    LIST_CHARACTERS,
    group_in_passes,
    build_naming_lists,
)
from topicloom.operators.naming import name_by_rule
from topicloom.operators.requests import (
    Prompt,
    build_requests,
    build_call_prompt_inputs,
)
from topicloom.operators.retries import attempts_by_run
from topicloom.operators.selection import select_calls
from topicloom.plans import mining, phases
from topicloom.settings import GROUP, NAME, TOPIC, MiningSettings, Phase, Selection
from topicloom.sources.live_model import ModelService, request_id
from topicloom.sources.output import Output
from topicloom.sources.reply_log import Model, ReplyLog
from topicloom.sources.saved import CALL_REPLIES, MEMBERS
from topicloom.sources.stages import Stage, StagedJob
from topicloom.sources.tables import FEEDS, read_tables
from topicloom.sources.workspace import materialize, materialize_partitioned

_GROUP_TOTALS = ("group_index", "group_size", "group_mentions")


def _request_groups(
    vocabulary: DataFrame,
    model: ModelService,
    prompt: Prompt,
    job_output: Output,
    list_characters: int,
    max_failure_rate: float | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary entries with their group totals, and the requests and answers from all passes."""
    pass_results = []

    def run_grouping_pass(topic_lists: DataFrame) -> DataFrame:
        inputs = topic_lists.withColumnRenamed("topics_list", "user_text").withColumn(
            "lang", lit(None).cast("string")
        )
        answers = model.ask(inputs, prompt, job_output.path(GROUP.log)).drop("lang")
        pass_results.append(
            materialize(answers.withColumn("pass_no", lit(len(pass_results) + 1)))
        )
        return phases.check_failure_rate(pass_results[-1], GROUP, max_failure_rate)

    members = group_in_passes(vocabulary, run_grouping_pass, list_characters)
    requests = reduce(DataFrame.union, pass_results).withColumn(
        "request_id", request_id(prompt)
    )
    return members, build_requests(
        requests, prompt, *requests.drop("user_text").columns
    )


def _merge_same_name_groups(
    groups: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge groups with the same name. Otherwise the final list would keep the mentions of only one of them."""
    totals = (F.sum(column).alias(column) for column in ("members", "mentions"))
    with_totals = with_group_totals(
        groups, ["topic"], united=struct(F.min("group_id").alias("group_id"), *totals)
    )
    canonical = with_totals.filter(col("group_id") == col("united.group_id"))
    mapped_members = adaptive_skew_join(
        members, with_totals.select("group_id", "united"), ["group_id"]
    )
    return (
        canonical.withColumns(
            {"members": col("united.members"), "mentions": col("united.mentions")}
        ).drop("united"),
        mapped_members.withColumn("group_id", col("united.group_id")).drop("united"),
    )


def build_live_taxonomy_job(
    spark: SparkSession,
    source: str,
    model: ModelService,
    output: str | None = None,
    settings: MiningSettings = MiningSettings(),
    list_characters: int = LIST_CHARACTERS,
) -> StagedJob:
    """Build the staged job for :func:`mine_taxonomy_live_model` without running it."""
    job_output = Output(spark, output, "mine-live")

    def query_model(
        inputs: DataFrame, text_col: str, templates: DataFrame, phase: Phase
    ) -> DataFrame:
        prompt = Prompt.of(templates, phase)
        log_path = job_output.path(phase.log)
        answers = model.ask(
            inputs.withColumnRenamed(text_col, "user_text"), prompt, log_path
        )
        return phases.check_failure_rate(
            answers.withColumnRenamed("user_text", text_col),
            phase,
            settings.max_failure_rate,
        )

    def generate_topics(
        headers: DataFrame, transcripts: DataFrame, templates: DataFrame
    ) -> DataFrame:
        calls = select_calls(headers, transcripts, settings.selection)
        return phases.save_generated(
            job_output, query_model(calls, "transcript_masked", templates, TOPIC)
        )

    def name_groups(members: DataFrame, templates: DataFrame) -> DataFrame:
        groups = name_by_rule(members, mining.GROUP_KEY, *mining.group_totals())
        fallback_cols = {"topic": "rule_topic", "description": "rule_description"}
        inputs = groups.withColumnsRenamed(fallback_cols).join(
            build_naming_lists(members, list_characters), "group_id"
        )
        named = query_model(inputs, "topics_list", templates, NAME)
        named = named.withColumns(
            {
                column: coalesce(column, fallback)
                for column, fallback in fallback_cols.items()
            }
        )
        return materialize(named.drop("topics_list", *fallback_cols.values()))

    def consolidate_topics(vocabulary: DataFrame, templates: DataFrame) -> DataFrame:
        prompt = Prompt.of(templates, GROUP)
        max_failure_rate = settings.max_failure_rate
        grouped, requests = _request_groups(
            vocabulary, model, prompt, job_output, list_characters, max_failure_rate
        )
        members = materialize(
            grouped.withColumn("group_id", col("group_index")).drop(*_GROUP_TOTALS)
        )
        groups, members = _merge_same_name_groups(
            name_groups(members, templates), members
        )
        phases.save_answered(job_output, phases.GROUPED, requests)
        job_output.save(MEMBERS, members)
        return phases.save_answered(job_output, phases.CONSOLIDATED, groups)

    live_params = {"answered_by": "live model"}
    stages = [
        Stage(
            phases.GENERATED,
            (*FEEDS, "prompt_templates"),
            live_params | asdict(settings.selection),
            generate_topics,
        ),
        mining.vocabulary_stage(job_output, settings),
        Stage(
            phases.CONSOLIDATED,
            ("prompt_templates",),
            live_params | {"list_characters": list_characters},
            consolidate_topics,
        ),
        mining.final_list_stage(job_output, settings),
    ]
    return StagedJob(source, job_output, stages)


def mine_taxonomy_live_model(
    spark: SparkSession,
    source: str,
    model: ModelService,
    output: str | None = None,
    settings: MiningSettings = MiningSettings(),
    resume: bool = False,
) -> DataFrame:
    """Mine the final topic list, using ``model`` to generate topics per call, group them and name the groups.

    Grouping and naming preserve mention counts. Lists are split into chunks that fit the model's context window, and
    the resulting groups are regrouped in later passes. Groups are repaired so that each topic appears exactly once.
    Groups the model fails to name fall back to rule-based names, and groups with the same name are merged.
    """
    return mining.run_to_final_list(
        build_live_taxonomy_job(spark, source, model, output, settings), resume
    )


def group_long_lists_job(
    spark: SparkSession,
    source: str,
    model: ModelService,
    output: str | None = None,
    list_characters: int = LIST_CHARACTERS,
    max_failure_rate: float | None = None,
) -> DataFrame:
    """Group topics per run and ``level1`` with ``model``, in requests of at most ``list_characters`` characters.

    Synonyms are matched across chunk boundaries. Returns each entry with its group's lowest index, size and mention
    count. ``topics_grouped`` stores every request with its answer and the ``request_id`` that joins it to its raw
    replies in ``group_replies``. Rerunning with the same output sends only the unanswered requests.
    """
    vocabulary, templates = read_tables(
        spark, source, "run_vocabulary", "prompt_templates"
    )
    entries = vocabulary.withColumn("level1", level(1))
    prompt = Prompt.of(templates, GROUP)
    job_output = Output(spark, output, "group-long-lists")
    members, requests = _request_groups(
        entries, model, prompt, job_output, list_characters, max_failure_rate
    )
    metrics = phases.save_answered(job_output, phases.GROUPED, requests).agg(
        count("*").alias("requests"),
        F.max(length("user_text")).alias("longest_user_text"),
        F.max("pass_no").alias("passes"),
    )
    job_output.report("group_requests", **metrics.first().asDict())
    return job_output.save("grouped_entries", members).select(
        "run_id", "topic_index", *_GROUP_TOTALS
    )


def recover_from_outage_job(
    spark: SparkSession,
    source: str,
    model: Model,
    output: str,
    selection: Selection = Selection(),
) -> DataFrame:
    """Start a new run that requests topics from ``model`` for selected calls with no answer logged in ``output``.

    The first run on an output folder sends all calls. Later runs incur cost only for unanswered calls, each with a
    fresh retry budget. Returns each call with its attempt counts before this run (``first_attempts``) and during it
    (``second_attempts``), the run that answered it (``answered_in``) and the answer. Downstream jobs can use the
    ``call_replies`` log as their ``topic_replies`` input.
    """
    headers, transcripts, templates = read_tables(
        spark, source, *FEEDS, "prompt_templates"
    )
    prompt = Prompt.of(templates, TOPIC)
    job_output = Output(spark, output, "recover")
    inputs = build_call_prompt_inputs(headers, transcripts, selection)
    # A sample is joined to the raw transcripts, whose skewed call keys need adaptive query execution.
    calls = (
        materialize_partitioned(inputs)
        if selection.sample_size is None
        else materialize(inputs)
    )
    log = ReplyLog(job_output.path(CALL_REPLIES), calls, prompt)
    run = log.ask_unanswered(model)
    attempts = job_output.save(
        "call_attempts", attempts_by_run(calls, log.read(), TOPIC, run)
    )
    was_requested = col("second_attempts") > 0
    was_answered = col("answered_in") == run
    requested_count, answered_count = attempts.agg(
        count_if(was_requested), count_if(was_answered)
    ).first()
    job_output.report(f"run_{run}", asked=requested_count, answered=answered_count)
    return attempts
