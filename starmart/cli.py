"""Command-line interface: `python -m starmart <job> <data folder> [options]`.

Each job's positional arguments and options are derived from its signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from typing import get_args

from starmart.jobs import JOBS, PATH_JOBS
from starmart.session import get_session
from starmart.settings import Settings
from starmart.sources.scratch import temporary_scratch


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS | PATH_JOBS
) -> None:
    """Run one job, then write its result to `--output` or show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = Settings(
            **{f.name: options.pop(f.name) for f in fields(Settings)}
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    with temporary_scratch():
        result = job(get_session(f"starmart {job.__name__}"), **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Run one of the warehouse's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job).partition("\n")[0]
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.annotation is Settings:
            for setting in fields(Settings):
                default = getattr(parameter.default, setting.name)
                _add_option(parser, setting.name, setting.type, default)
        elif parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
        else:
            parser.add_argument(parameter.name)
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default
) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = _get_type_parser(annotation)
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default!r}"
        )


def _get_type_parser(annotation: type) -> Callable[[str], object]:
    """Return the type itself or, for an optional type, a parser that also accepts `none`."""
    if not get_args(annotation):
        return annotation
    return lambda text: None if text == "none" else get_args(annotation)[0](text)
