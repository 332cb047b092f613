"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import discover_jobs
from reeltally.operators.delivery import MalformedInputError
from reeltally.plans import ingest, reports
from reeltally.session import build_session
from reeltally.sources.folders import UnsafeOutputError
from reeltally.sources.tables import InvalidInputError, output_folder, replace_table
from reeltally.streaming.report import watch_folder

log = logging.getLogger("reeltally")

_PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = {
        key: v for key, v in vars(parser.parse_args(argv)).items() if v is not None
    }
    action = options.pop("action")
    if action is _list_jobs:
        _list_jobs(options.get("job"))
        return 0
    if action is _run_job:
        job_params = inspect.signature(discover_jobs()[options["job"]]).parameters
        for option in {"seed", "every", "strict"} & (
            options.keys() - job_params.keys()
        ):
            parser.error(f"{options['job']} takes no --{option}")
        if options["tables_only"] and "output_dir" not in job_params:
            parser.error(f"{options['job']} keeps no tables of its own")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(options.pop("master", None), dict(options.pop("conf", [])))
    try:
        result = action(spark, **options)
        # Skip the preview for reports: they are written to a file and rows may be too long to show.
        if result is not None and result.columns != ["n_users", "titles"]:
            result.show(_PREVIEW_ROWS, truncate=80)
    except (
        MalformedInputError,
        UnsafeOutputError,
        InvalidInputError,
        OSError,
        PySparkException,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _list_jobs(job: str | None) -> None:
    """List the jobs available to `run`, or describe one of them."""
    if job:
        print(inspect.getdoc(discover_jobs()[job]))
        return
    for name, job_func in sorted(discover_jobs().items()):
        print(f"{name:31} {_get_doc_summary(job_func)}")


def _run_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str,
    tables_only: bool,
    **options,
) -> DataFrame | None:
    """Run a job on stored tables, writing to OUTPUT_DIR/result and OUTPUT_DIR/tables."""
    job_func = discover_jobs()[job]
    output_dir = output_folder(spark, data_dir, output_dir, job)
    if "output_dir" in inspect.signature(job_func).parameters:
        options["output_dir"] = f"{output_dir}/tables"
    result = job_func(spark, data_dir, **options)
    return None if tables_only else replace_table(result, f"{output_dir}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reeltally", description="Favourite-movie analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        help="Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        for dir_arg in dir_args:
            nargs = "+" if dir_arg.endswith("_dirs") else None
            subparser.add_argument(dir_arg, nargs=nargs, metavar=dir_arg.upper())
        return subparser

    report_parser = add_command(
        "report", reports.report_from_folder, "input_dir", "output_dir"
    )
    report_parser.add_argument(
        "--stage-dir", help="also save every intermediate result here"
    )
    report_parser.add_argument(
        "--any-rating",
        dest="positive_only",
        action="store_false",
        help="let zero and negative ratings make a favourite",
    )
    add_command("report-from-stage", reports.report_from_stage, "stage", "output_dir")
    add_command(
        "report-from-lists", reports.report_from_list_folder, "lists_dir", "output_dir"
    )
    add_command(
        "report-from-picks",
        reports.report_from_pick_folders,
        "input_dirs",
        "output_dir",
    )
    watch_parser = add_command("watch", watch_folder, "input_dir", "output_dir")
    add_command("audit", ingest.audit_folder, "input_dir")
    add_command(
        "load-catalogue", ingest.load_catalogue_folder, "input_dir", "output_dir"
    )
    add_command("load-ratings", ingest.load_ratings_folder, "input_dir", "output_dir")

    job_names = sorted(discover_jobs())
    add_command("jobs", _list_jobs).add_argument(
        "job", nargs="?", choices=job_names, metavar="JOB"
    )
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument("output_dir", metavar="OUTPUT_DIR")
    run_parser.add_argument(
        "--seed", type=int, help="seed for a job that draws at random"
    )
    run_parser.add_argument(
        "--tables-only", action="store_true", help="do not copy out the result"
    )
    for reporting_parser in (report_parser, run_parser):
        reporting_parser.add_argument(
            "--strict",
            action="store_true",
            default=None,
            help="fail on a line with too few fields",
        )
    for streaming_parser in (watch_parser, run_parser):
        streaming_parser.add_argument(
            "--every", help="keep a stream running, such as every '5 minutes'"
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
