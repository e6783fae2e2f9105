"""End-to-end pipeline from raw calls to the final list, in four stages that can be resumed or run individually."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from topicloom.functions.topics import LEVELS
from topicloom.operators.joins import with_group_totals
from topicloom.operators.naming import name_by_rule
from topicloom.operators.selection import select_calls_with_answers
from topicloom.operators.similar_topics import with_similar_group
from topicloom.operators.vocabulary import build_vocabulary
from topicloom.plans import phases
from topicloom.settings import TOPIC, MiningSettings
from topicloom.sources.output import Output
from topicloom.sources.saved import MEMBERS
from topicloom.sources.stages import Stage, StagedJob
from topicloom.sources.tables import FEEDS

STAGES = (phases.GENERATED, phases.VOCABULARY, phases.CONSOLIDATED, phases.FINALIZED)
GROUP_KEY = ["group_id", "run_id", "lang"]


def group_totals() -> list[Column]:
    """Return aggregate expressions for a group's member count and total mentions."""
    return [count("*").alias("members"), F.sum("mentions").alias("mentions")]


def logged_topics_stage(output: Output, settings: MiningSettings) -> Stage:
    """Build the stage that joins the selected calls to their answers in the topic reply log."""

    def run(
        headers: DataFrame, transcripts: DataFrame, reply_log: DataFrame
    ) -> DataFrame:
        calls = select_calls_with_answers(
            headers, transcripts, reply_log, settings.selection
        )
        return phases.save_generated(
            output, phases.check_failure_rate(calls, TOPIC, settings.max_failure_rate)
        )

    return Stage(phases.GENERATED, (*FEEDS, TOPIC.log), asdict(settings.selection), run)


def vocabulary_stage(output: Output, settings: MiningSettings) -> Stage:
    """Build the stage that creates the indexed vocabulary from the answered calls."""

    def run(calls: DataFrame, categories: DataFrame) -> DataFrame:
        vocabulary = build_vocabulary(calls, categories, settings.min_mentions)
        run_id = lit(settings.run_id).cast("bigint").alias("run_id")
        return phases.save_vocabulary(output, vocabulary.select(run_id, "*"))

    parameters = {"min_mentions": settings.min_mentions, "run_id": settings.run_id}
    return Stage(phases.VOCABULARY, ("topic_categories",), parameters, run)


def rule_groups_stage(output: Output) -> Stage:
    """Build the stage that groups the vocabulary by word overlap and assigns rule-based names.

    Group size is unbounded, so members are saved to a separate ``group_members`` table, not nested in the group's row.
    """

    def run(vocabulary: DataFrame) -> DataFrame:
        grouped = with_group_totals(
            with_similar_group(vocabulary), ["component"], group_id=F.min("topic_index")
        )
        members = output.save(MEMBERS, grouped.drop("component"))
        saved_df = output.save(
            phases.CONSOLIDATED, name_by_rule(members, GROUP_KEY, *group_totals())
        )
        output.report(phases.CONSOLIDATED, rows=saved_df.count())
        return saved_df

    return Stage(phases.CONSOLIDATED, (), {"grouped_by": "word overlap"}, run)


def final_list_stage(output: Output, settings: MiningSettings) -> Stage:
    """Build the stage that filters the groups to the final list and exports it."""

    def run(groups: DataFrame) -> DataFrame:
        return phases.save_final_lists(output, groups, settings.list_rule, "members")

    return Stage(phases.FINALIZED, (), asdict(settings.list_rule), run)


def build_taxonomy_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: MiningSettings = MiningSettings(),
) -> StagedJob:
    """Build the staged job for :func:`mine_taxonomy_job` without running it."""
    job_output = Output(spark, output, "mine")
    stages = [
        logged_topics_stage(job_output, settings),
        vocabulary_stage(job_output, settings),
        rule_groups_stage(job_output),
        final_list_stage(job_output, settings),
    ]
    return StagedJob(source, job_output, stages)


def run_to_final_list(job: StagedJob, resume: bool) -> DataFrame:
    """Run all stages of a mining job and return the final topic list."""
    job.run(resume=resume)
    return job.table(phases.FINALIZED).select(
        "topic", *LEVELS, "description", "members", "mentions", "threshold"
    )


def mine_taxonomy_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: MiningSettings = MiningSettings(),
    resume: bool = False,
) -> DataFrame:
    """Mine the final topic list from raw calls and logged topic replies, using rule-based grouping and naming.

    Rerunning overwrites all outputs unless ``resume`` is set, in which case stages that are still valid are reused.
    """
    return run_to_final_list(
        build_taxonomy_job(spark, source, output, settings), resume
    )
