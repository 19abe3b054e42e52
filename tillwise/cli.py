"""Command-line interface to list jobs, run a job or start the inbox service."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from tillwise.plans import (
    clusters,
    customers,
    ledger,
    lines,
    models,
    panels,
    reports,
    service,
    streams,
)
from tillwise.session import build_session
from tillwise.sources.exports import write_parquet
from tillwise.streaming.drop_folders import run_inbox_service


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in ``tillwise.plans``, keyed by name."""
    return {
        name: function
        for module in (
            lines,
            ledger,
            customers,
            panels,
            reports,
            streams,
            service,
            models,
            clusters,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Customer analytics for retail order data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output", help="the folder for the exports and state of a job that has any"
    )
    run_parser.add_argument(
        "--result",
        help="a new folder for the returned rows as Parquet; without it the first are shown",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    serve_parser = subparsers.add_parser(
        "serve", help="handle the files dropped into invoice/ and customer/"
    )
    serve_parser.add_argument(
        "--inbox", required=True, help="the folder that holds those two"
    )
    serve_parser.add_argument(
        "--home",
        required=True,
        help="the folder for the ledger, models, results and log",
    )
    serve_parser.add_argument(
        "--poll",
        type=float,
        metavar="SECONDS",
        help="keep watching until a stop command",
    )
    serve_parser.add_argument(
        "--tune",
        action="store_true",
        help="tune the classifiers on every train command",
    )
    return parser


def _parse_parameter(job: Callable, setting: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` by the job's type annotation: strings as is, datetimes as ISO 8601, the rest as JSON."""
    name, _, raw_value = setting.partition("=")
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in job_params:
        raise ValueError(
            f"{job.__name__} has no parameter {name}; it takes {', '.join(job_params) or 'none'}"
        )
    annotation = job_params[name].annotation
    allowed_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    )
    return name, (
        raw_value
        if str in allowed_types
        else (
            datetime.fromisoformat(raw_value)
            if datetime in allowed_types
            else json.loads(raw_value)
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{job.__doc__.splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
    elif args.command == "serve":
        log_df = run_inbox_service(
            build_session(), args.inbox, args.home, args.poll, args.tune
        ).log()
        log_df.orderBy("file_no", ascending=False).show()
    else:
        job = discover_jobs()[args.job]
        if args.output and "output_dir" not in inspect.signature(job).parameters:
            parser.error(
                f"{args.job} writes no files of its own; use --result to keep its rows"
            )
        try:
            parameters = dict(_parse_parameter(job, setting) for setting in args.set)
        except ValueError as error:
            parser.error(str(error))
        parameters |= {"output_dir": args.output} if args.output else {}
        result_df = job(build_session(), args.data, **parameters)
        if args.result:
            write_parquet(result_df, args.result)
        else:
            result_df.show()
