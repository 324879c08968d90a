"""Command-line interface to list jobs, run a job, or continuously score a landing directory."""

import argparse
import ast
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from threading import Event

from pyspark.errors import AnalysisException

from oddbeat import plans
from oddbeat.errors import OddbeatError
from oddbeat.models.registry import PRODUCTION, open_registry
from oddbeat.plans.inputs import READING_FOREST
from oddbeat.session import build_session
from oddbeat.streaming.landing import LandingMonitor
from oddbeat.streaming.lifecycle import StreamGroup

JOBS = {name: getattr(plans, name) for name in plans.__all__}

_REPORT_INTERVAL_SECONDS = 2


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser(jobs).parse_args(argv)
    try:
        args.command(args)
    except OddbeatError as error:
        raise SystemExit(f"oddbeat: {error}") from error
    except AnalysisException as error:
        raise SystemExit(f"oddbeat: {error.getMessage()}") from error


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in args.jobs.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job, options = args.jobs[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data, **options)
    except TypeError as error:
        raise OddbeatError(f"{args.job} {error}") from error
    result_df = job(build_session(args.local), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _watch(args: argparse.Namespace) -> None:
    spark = build_session(args.local)
    detector = open_registry(spark, args.registry).load(args.model, args.stage)
    options = {
        name: vars(args)[name] for name in ("every", "files_per_batch", "skip_damaged")
    }
    with StreamGroup(spark) as streams:
        monitor = LandingMonitor(streams, args.landing, args.table, detector, **options)
        last_counts = None
        while not (args.once and last_counts):
            if args.once:
                streams.catch_up()
            else:
                streams.run_until(Event(), _REPORT_INTERVAL_SECONDS)
            counts = json.dumps(monitor.totals().first().asDict())
            if counts != last_counts:
                print(counts, flush=True)
            last_counts = counts


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oddbeat", description=__doc__)
    parser.set_defaults(jobs=jobs)
    commands = parser.add_subparsers(required=True)
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[session], help="run one job on a data folder"
    )
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=jobs, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder with the input tables")
    run.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword of the job, such as work_dir=/shared/run or more_than=0",
    )

    watch = commands.add_parser(
        "watch", parents=[session], help="score and count landing files"
    )
    watch.set_defaults(command=_watch)
    watch.add_argument(
        "--landing", required=True, help="the folder that files arrive in"
    )
    watch.add_argument(
        "--registry", required=True, help="a registry folder or a data folder"
    )
    watch.add_argument("--table", required=True, help="the folder of the result table")
    watch.add_argument("--model", default=READING_FOREST)
    watch.add_argument("--stage", default=PRODUCTION)
    watch.add_argument(
        "--every", default="1 second", help="how often to look for new files"
    )
    watch.add_argument("--files-per-batch", type=int, default=1000)
    watch.add_argument(
        "--once", action="store_true", help="stop when all files are scored"
    )
    watch.add_argument(
        "--skip-damaged",
        action="store_true",
        help="read a cut-off gzip file as far as it goes and list it in damaged_files",
    )
    return parser
