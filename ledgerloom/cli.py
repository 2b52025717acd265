"""Run a job: `python -m ledgerloom JOB INPUT_DIR [--output-dir DIR] [--parameter VALUE ...]`."""

import argparse
import inspect
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from ledgerloom.registry import Job, jobs
from ledgerloom.session import build_session
from ledgerloom.sources.reports import write_report

# Required because a scheduled run that used the defaults would always report the same month.
REQUIRED_PARAMETERS = ("run_date", "run_dates")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    input_dir = options.pop("input_dir")
    report_dir = (
        None
        if "output_dir" in _get_keyword_parameters(job)
        else options.pop("output_dir")
    )
    if options.get("job_parameters"):
        options["job_parameters"] = parse_job_parameters(options["job_parameters"])
    result = job(build_session(job.__name__), input_dir, **options)
    if report_dir:
        result = write_report(result, report_dir)
    result.show(truncate=False)


def build_parser(
    required: Sequence[str] = REQUIRED_PARAMETERS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="folder that holds the input")
        subparser.add_argument("--output-dir", help="folder for the result")
        for parameter in _get_keyword_parameters(job).values():
            if parameter.name != "output_dir":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    required=parameter.name in required,
                    help=(
                        "required"
                        if parameter.name in required
                        else "default: %(default)s"
                    ),
                    **_get_argparse_options(parameter.annotation),
                )
    return parser


def parse_job_parameters(settings: Sequence[str]) -> dict[str, dict[str, object]]:
    """Turn texts like 'revenue_by_period.month=11' into typed keyword arguments per job."""
    parsed: dict[str, dict[str, object]] = {}
    for setting in settings:
        key, _, value = setting.partition("=")
        job, _, name = key.partition(".")
        option = f"--{name.replace('_', '-')}"
        options = build_parser(required=()).parse_args([job, "", option, value])
        parsed.setdefault(job, {})[name] = getattr(options, name)
    return parsed


def _get_keyword_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _get_argparse_options(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    if origin in (types.UnionType, typing.Union):
        return _get_argparse_options(typing.get_args(annotation)[0])
    if origin is Mapping:
        return {"nargs": "+", "metavar": "JOB.PARAMETER=VALUE"}
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_options(typing.get_args(annotation)[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}
