"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException

from laborfisc.errors import JobError
from laborfisc.labour.collect import Scope
from laborfisc.registry import JOBS, Job
from laborfisc.session import start_session
from laborfisc.sources.formats import JSON_LINES, PARQUET, REPORT_CSV

log = logging.getLogger("laborfisc")

OUTPUT_FORMATS = {"parquet": PARQUET, "csv": REPORT_CSV, "json": JSON_LINES}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job, write its result or show its first rows, and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = jobs[options["job"]]
    try:
        result = job(
            start_session(options["master"]), **_build_job_arguments(job, options)
        )
        if options["output"]:
            OUTPUT_FORMATS[options["format"]].write(result, options["output"])
        else:
            result.show(options["show"], truncate=False)
    except (JobError, AnalysisException) as error:
        log.error("%s", str(error).strip().splitlines()[0])
        return 1
    return 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand from its job's signature."""
    parser = argparse.ArgumentParser(
        "laborfisc", description="Labour-market and revenue jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("source_dir", help="folder of the source tables")
        for parameter in _get_job_parameters(job)[1:]:
            if parameter.annotation is Scope:
                for field in dataclasses.fields(Scope):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument("--output", help="write the result to this new folder")
        subparser.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
        subparser.add_argument(
            "--show", type=int, default=30, help="rows to print without --output"
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _build_job_arguments(job: Job, options: Mapping[str, Any]) -> dict[str, Any]:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is Scope:
            return Scope(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(Scope)
                }
            )
        return options[parameter.name]

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(job)
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if get_origin(annotation) is UnionType:
        annotation = get_args(annotation)[0]
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(annotation) is Sequence:
        kwargs = {"type": get_args(annotation)[0], "nargs": "+"}
    elif get_origin(annotation) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {
            "type": datetime.fromisoformat if annotation is datetime else annotation
        }
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)
