"""Mine a three-level topic taxonomy from contact-centre calls, or run a single step or report."""

import inspect
import logging
import pkgutil
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple, replace
from fractions import Fraction

from pyspark.errors import AnalysisException

from topicloom.operators.long_lists import LIST_CHARACTERS
from topicloom.plans import exchange, live, mining, publishing
from topicloom.plans.catalog import Plan, all_plans
from topicloom.session import build_session
from topicloom.settings import (
    MIN_MENTIONS,
    PHASES,
    QUARTER,
    ListRule,
    MiningSettings,
    Period,
    Selection,
)
from topicloom.sources import ingest
from topicloom.sources.exports import NUM_REQUEST_FILES
from topicloom.sources.live_model import ModelService
from topicloom.sources.output import Output, logger
from topicloom.sources.stages import StageRefused, UnfinishedStage
from topicloom.sources.tables import SOURCE_SEPARATOR

MAX_FAILURE_RATE = 0.5

_DATE_RANGE_KWARGS = {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")}

# Shared run options. Each subcommand registers only the ones it supports.
_OPTIONS = {
    "period": {
        **_DATE_RANGE_KWARGS,
        "default": astuple(QUARTER),
        "help": "first and last day, as yyyymmdd",
    },
    "language": {
        "default": Selection.language,
        "help": "language of the calls, spelt exactly",
    },
    "sample": {
        "type": int,
        "default": None,
        "help": "use a uniform sample of this many calls",
    },
    "seed": {"type": int, "default": Selection.seed, "help": "seed of the sample"},
    "min_mentions": {
        "type": int,
        "default": MIN_MENTIONS,
        "help": "mentions that a vocabulary topic needs",
    },
    "list_size": {
        "type": int,
        "default": ListRule.size,
        "help": "topics wanted on the final list",
    },
    "max_threshold": {
        "type": int,
        "default": ListRule.max_threshold,
        "help": "highest threshold used to get there",
    },
    "run_id": {
        "type": int,
        "default": MiningSettings.run_id,
        "help": "label of the run's tables and exports",
    },
    "files": {
        "type": int,
        "default": NUM_REQUEST_FILES,
        "help": "request files to write",
    },
    "days": {**_DATE_RANGE_KWARGS, "default": None, "help": "the days to backfill"},
    "max_lateness": {
        "default": None,
        "help": "how late a stream's rows may be, such as '2 days'",
    },
}

_SELECTION_OPTIONS = ("period", "language", "sample", "seed")
_PASSTHROUGH_OPTIONS = (
    "language",
    "seed",
    "min_mentions",
    "run_id",
    "files",
    "max_lateness",
)
_RULE_OPTIONS = ("list_size", "max_threshold")
_MINING_OPTIONS = (*_SELECTION_OPTIONS, "min_mentions", *_RULE_OPTIONS, "run_id")


def _build_selection(args: Namespace) -> Selection:
    return Selection(Period(*args.period), args.language, args.sample, args.seed)


def _build_list_rule(args: Namespace) -> ListRule:
    return ListRule(args.list_size, args.max_threshold)


def _build_mining_settings(args: Namespace) -> MiningSettings:
    return MiningSettings(
        _build_selection(args), args.min_mentions, _build_list_rule(args), args.run_id
    )


def _build_model_service(args: Namespace) -> ModelService:
    return ModelService(pkgutil.resolve_name(args.model), args.max_parallel)


def _plan_arguments(plan: Plan, args: Namespace) -> dict:
    """Build the plan's keyword arguments from non-default options. Raise ValueError for unsupported options."""
    settings = _build_mining_settings(args)
    candidate_params = {
        "settings": (settings, _MINING_OPTIONS),
        "selection": (settings.selection, _SELECTION_OPTIONS),
        "rule": (settings.list_rule, _RULE_OPTIONS),
        "period": (settings.selection.period, ["period"]),
        "days": (args.days and Period(*args.days), ["days"]),
        **{name: (getattr(args, name), [name]) for name in _PASSTHROUGH_OPTIONS},
    }
    accepted_params = {
        name: candidate_params[name]
        for name in inspect.signature(plan).parameters
        if name in candidate_params
    }
    overrides = {
        name
        for name, option in _OPTIONS.items()
        if getattr(args, name) != option["default"]
    }
    if unsupported := overrides.difference(
        *(options for _, options in accepted_params.values())
    ):
        raise ValueError(
            f"{plan.__name__} has no use for {', '.join(map(_flag, sorted(unsupported)))}"
        )
    return {
        name: value
        for name, (value, options) in accepted_params.items()
        if overrides.intersection(options)
    }


def mine(args: Namespace) -> None:
    """Run the full pipeline, from raw calls to the exported final list."""
    settings = replace(
        _build_mining_settings(args), max_failure_rate=args.max_failure_rate
    )
    spark = build_session()
    if args.model:
        job = live.build_live_taxonomy_job(
            spark,
            args.source,
            _build_model_service(args),
            args.output,
            settings,
            args.list_characters,
        )
    else:
        job = mining.build_taxonomy_job(spark, args.source, args.output, settings)
    job.run(only=args.only, resume=args.resume)


def tag(args: Namespace) -> None:
    """Tag raw calls using a batch runner that reads request files and writes reply files."""
    runner = pkgutil.resolve_name(args.runner)
    settings = _build_mining_settings(args)
    exchange.calls_to_tags_job(
        build_session(), args.source, runner, args.output, settings, args.format
    )


def recover(args: Namespace) -> None:
    """Request topics from a live model for every call that has no answer in the output log yet."""
    live.recover_from_outage_job(
        build_session(),
        args.source,
        _build_model_service(args),
        args.output,
        _build_selection(args),
    )


def group(args: Namespace) -> None:
    """Group the topics in vocabulary lists of any length using a live model."""
    limits = (args.list_characters, args.max_failure_rate)
    live.group_long_lists_job(
        build_session(), args.source, _build_model_service(args), args.output, *limits
    )


def publish(args: Namespace) -> None:
    """Publish the latest run within the failure rate limit. Fail if any run is rejected."""
    results = publishing.publish(
        build_session(),
        args.source,
        args.output,
        args.max_failure_rate,
        _build_list_rule(args),
    )
    publishing.require_all_published(results)


def run(args: Namespace) -> None:
    """Run one job or report. Without --output, show its first rows."""
    plan = all_plans()[args.plan]
    plan_kwargs = _plan_arguments(plan, args)
    spark = build_session()
    if args.output is None:
        plan(spark, args.source, **plan_kwargs).show(truncate=60)
    elif "output" in inspect.signature(plan).parameters:
        plan(spark, args.source, output=args.output, **plan_kwargs)
    else:
        Output(spark, args.output, args.plan).save(
            args.plan, plan(spark, args.source, **plan_kwargs)
        )


def list_plans(args: Namespace) -> None:
    """List the jobs and reports available to 'run'."""
    for name, plan in all_plans().items():
        print(f"{name:<28}{inspect.getdoc(plan).splitlines()[0]}")


def load(args: Namespace) -> None:
    """Load source files into an input table and quarantine invalid records."""
    spark = build_session()
    path = f"{args.output}/{args.table}.parquet"
    if args.table == "call_transcripts":
        accepted_df, quarantine_df = ingest.load_transcripts(
            spark, args.source, path, "\r\n" if args.crlf else "\n"
        )
    else:
        phase = next(phase for phase in PHASES if phase.log == args.table)
        accepted_df, quarantine_df = ingest.load_replies(
            spark, args.source, path, phase
        )
    logger.info(
        "%s: %d rows accepted, %d in quarantine",
        args.table,
        accepted_df.count(),
        quarantine_df.count(),
    )


def _flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="topicloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], options: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(_flag(option), **_OPTIONS[option])
        return subparser

    source_help = f"folder of input tables, a job's output or catalog:<database>; join several by '{SOURCE_SEPARATOR}'"
    failure_help = "share of unanswered requests above which a run is refused"

    def add_job_command(
        name: str, action: Callable[[Namespace], None], options: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = add_command(name, action, options)
        subparser.add_argument("--source", required=True, help=source_help)
        subparser.add_argument(
            "--output", required=True, help="folder for the tables, exports and reports"
        )
        return subparser

    mine_parser = add_job_command("mine", mine, _MINING_OPTIONS)
    mine_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the saved stages that are still good",
    )
    mine_parser.add_argument(
        "--only", nargs="+", choices=mining.STAGES, help="run just these stages"
    )

    recover_parser = add_job_command("recover", recover, _SELECTION_OPTIONS)
    group_parser = add_job_command("group", group)
    for job_parser in (mine_parser, recover_parser, group_parser):
        requires_model = job_parser is not mine_parser
        job_parser.add_argument(
            "--model",
            required=requires_model,
            metavar="MODULE:FUNCTION",
            help="connects to a live model",
        )
        job_parser.add_argument(
            "--max-parallel",
            type=int,
            default=ModelService.max_parallel,
            help="requests in flight",
        )
    for job_parser in (mine_parser, group_parser):
        job_parser.add_argument(
            "--list-characters",
            type=int,
            default=LIST_CHARACTERS,
            help="longest list in a request",
        )
        job_parser.add_argument(
            "--max-failure-rate",
            type=float,
            default=MAX_FAILURE_RATE,
            help=failure_help,
        )

    tag_parser = add_job_command("tag", tag, _MINING_OPTIONS)
    tag_parser.add_argument(
        "--runner",
        required=True,
        metavar="MODULE:FUNCTION",
        help="answers a folder of requests",
    )
    tag_parser.add_argument(
        "--format", help="file format of the saved tables, such as parquet or orc"
    )

    publish_parser = add_job_command("publish", publish, _RULE_OPTIONS)
    publish_parser.add_argument(
        "--max-failure-rate", type=Fraction, default=Fraction(0), help=failure_help
    )

    run_parser = add_command("run", run, list(_OPTIONS))
    run_parser.add_argument(
        "plan", choices=all_plans(), metavar="PLAN", help="a name that 'list' shows"
    )
    run_parser.add_argument("--source", required=True, help=source_help)
    run_parser.add_argument("--output", help="folder to save to")

    load_parser = add_command("load", load)
    load_parser.add_argument(
        "table", choices=["call_transcripts", *(phase.log for phase in PHASES)]
    )
    load_parser.add_argument(
        "--source",
        required=True,
        help="folder of CSV transcripts or JSON-lines replies",
    )
    load_parser.add_argument(
        "--output", required=True, help="folder of the input tables"
    )
    load_parser.add_argument(
        "--crlf", action="store_true", help="CSV records end in CRLF rather than LF"
    )

    add_command("list", list_plans)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 2 if the options, inputs or model answers fail validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.action(args)
    except (ValueError, StageRefused, UnfinishedStage, AnalysisException) as error:
        print(f"topicloom: {error}", file=sys.stderr)
        return 2
    return 0
