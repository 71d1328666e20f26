"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.catalog import discover_jobs
from holdfast.session import build_session
from holdfast.sources.store import Store

Jobs = Mapping[str, Callable[..., DataFrame]]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser(jobs: Jobs, prog: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        summary = job_doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job_doc)
        subparser.add_argument("source", help="the folder that holds the input tables")
        subparser.add_argument(
            "--output",
            help="the folder for stored tables, exports, findings and the result",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        subparser.add_argument(
            "--master",
            help="the Spark master, such as local[*]; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        if "interval" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--interval",
                help='keep running, with a batch at this interval, such as "1 minute"',
            )
    return parser


def run_job_cli(
    jobs: Jobs, prog: str, description: str, argv: Sequence[str] | None = None
) -> None:
    """Run a job and show its first rows. With ``--output``, also write the result to ``results/<job>``."""
    args = _build_parser(jobs, prog, description).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    job = jobs[args.job]
    result_df = job(
        spark,
        **{
            name: getattr(args, name)
            for name in list(inspect.signature(job).parameters)[1:]
        },
    )
    if args.output:
        result_df = Store(spark, args.output).replace(f"results/{args.job}", result_df)
    result_df.show(args.rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the churn job specified on the command line."""
    run_job_cli(
        discover_jobs(), "holdfast", "Subscription churn analytics on Spark.", argv
    )
