"""Validate and publish final lists, so that a run degraded by model failures never overwrites a valid one."""

from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from topicloom.operators.final_list import build_final_list, select_thresholds
from topicloom.operators.groups import roll_up_groups
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.replies import attach_answers, get_first_successful_replies
from topicloom.operators.verdicts import (
    is_published,
    validate_runs,
    get_required_requests,
    with_live_list,
)
from topicloom.plans.phases import save_answered, save_final_lists
from topicloom.settings import GROUP, NAME, ListRule
from topicloom.sources.folders import Folder
from topicloom.sources.output import Output
from topicloom.sources.saved import CONSOLIDATED, FINALIZED
from topicloom.sources.stages import StageRefused
from topicloom.sources.tables import read_tables
from topicloom.sources.workspace import materialize

VERDICTS = "run_verdicts"
UNANSWERED = "unanswered_requests"


def _read_published_summary(job_output: Output) -> Row | None:
    """Return the run ID and topic count of the previously published list, or ``None`` if there is none."""
    if not Folder(job_output.spark, job_output.folder).is_complete(FINALIZED):
        return None
    return (
        job_output.read(FINALIZED)
        .groupBy("run_id")
        .agg(count("*").alias("topics"))
        .orderBy(desc("run_id"))
        .first()
    )


def publish(
    spark: SparkSession,
    source: str,
    output: str | None,
    max_failure_rate: Fraction | float = 0,
    rule: ListRule = ListRule(),
) -> DataFrame:
    """Evaluate unfinished runs, in ascending ID order, as replacements for the list published in ``output``.

    All runs are validated before anything is overwritten, and only the latest valid run is written: its
    ``topics_finalized``, CSV export, JSON array and the ``topics_consolidated`` table required for tagging. If no run
    is valid, these outputs are left unchanged. Returns ``run_verdicts``, with one row per run. The unanswered requests
    of rejected runs are saved as ``unanswered_requests``.
    """
    failure_threshold = Fraction(str(max_failure_rate))
    if not 0 <= failure_threshold <= 1:
        raise ValueError(
            f"a share of failures lies between 0 and 1, not at {max_failure_rate}"
        )
    vocabulary, group_log, name_log = read_tables(
        spark, source, "run_vocabulary", GROUP.log, NAME.log
    )
    job_output = Output(spark, output, "publish")

    group_answers = materialize(get_first_successful_replies(group_log, GROUP))
    groups = materialize(
        attach_answers(roll_up_groups(group_answers, vocabulary), name_log, NAME)
    )
    requests = get_required_requests(vocabulary, group_answers, groups)
    validation_results = materialize(
        validate_runs(
            requests,
            build_final_list(groups, select_thresholds(groups, rule)),
            failure_threshold,
        )
    )
    verdicts = job_output.save(
        VERDICTS,
        with_live_list(validation_results, _read_published_summary(job_output)),
    )
    rejected_runs = verdicts.filter(~is_published()).select("run_id", "verdict")
    job_output.save(
        UNANSWERED,
        adaptive_skew_join(
            requests.filter("is_unanswered"), rejected_runs, ["run_id"]
        ).drop("is_unanswered"),
    )

    summary = verdicts.agg(
        count("*").alias("runs"),
        count_if(~is_published()).alias("refused"),
        F.max(when(is_published(), col("run_id"))).alias("published_run_id"),
    ).first()
    if summary.published_run_id is not None:
        groups_to_publish = groups.filter(col("run_id") == summary.published_run_id)
        save_final_lists(
            job_output, save_answered(job_output, CONSOLIDATED, groups_to_publish), rule
        )
    job_output.report(VERDICTS, **summary.asDict())
    return verdicts


def require_all_published(verdicts: DataFrame) -> None:
    """Raise :class:`StageRefused` for the latest rejected run if :func:`publish` rejected any."""
    if run := verdicts.filter(~is_published()).orderBy(desc("run_id")).first():
        raise StageRefused(
            f"run {run.run_id} is refused as {run.verdict}: {run.unanswered_lists} of {run.topic_lists} lists and "
            f"{run.unanswered_groups} of {run.topic_groups} groups have no answer; see {VERDICTS} and {UNANSWERED}"
        )


def publish_final_list_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run :func:`publish` for routine use, allowing up to 10% unanswered lists and 10% unanswered groups per run."""
    return publish(spark, source, output, Fraction(1, 10))
