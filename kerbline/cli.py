"""Command-line interface: ``python -m kerbline JOB SOURCE [options]``.

A job's options are its function's keyword parameters. Values other than strings and dates are
parsed as JSON, where ``{"from": 2020, "to": 2024}`` denotes a range.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from kerbline.catalog import JOBS, Job
from kerbline.dashboard.selection import Between
from kerbline.session import build_session

_ARG_PARSERS = {
    "str": str,
    "LandingSource": str,
    "SheetSource": str,
    "date": date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show or save its result. Return 1 if a load was blocked from publishing."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    num_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    result = job(build_session(f"kerbline {job.__name__}"), **options)
    if output_path is None:
        result.show(num_rows, truncate=False)
    else:
        result.write.parquet(output_path)
    return int(
        "published" in result.columns and not result.filter("NOT published").isEmpty()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Road crash analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet instead"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        type_name = parameter.annotation.removesuffix(" | None")
        required = parameter.default is inspect.Parameter.empty
        if type_name == "bool":
            parse_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            parse_kwargs = {"type": _ARG_PARSERS.get(type_name, _read_json)}
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=(
                type_name
                if required
                else f"{type_name}, by default {parameter.default}"
            ),
            **parse_kwargs,
        )


def _read_json(text: str) -> object:
    def decode_range(fields: dict) -> object:
        return (
            Between(fields["from"], fields["to"])
            if fields.keys() == {"from", "to"}
            else fields
        )

    return json.loads(text, object_hook=decode_range)
