"""Run a job from the command line: ``python -m chalkline JOB --data-dir DIR``."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from chalkline.catalog import JOBS
from chalkline.session import build_session

DESCRIPTION = "Occupancy analytics for climbing gyms."


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """What a job takes besides the session and its input."""
    return list(inspect.signature(job).parameters.values())[2:]


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    kind = (
        next(iter(typing.get_args(annotation)))
        if type(None) in typing.get_args(annotation)
        else annotation
    )
    flag = _to_cli_flag(name)
    if kind is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif default is inspect.Parameter.empty:
        command.add_argument(flag, type=kind, required=True)
    elif kind in (int, float, str):
        command.add_argument(
            flag,
            type=kind,
            default=default,
            help=None if default is None else f"default: {default}",
        )


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """One command per job. Its options are the job's plain parameters and the fields of its settings objects."""
    parser = argparse.ArgumentParser(prog="chalkline", description=description)
    commands = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        text = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=text.splitlines()[0].replace("%", "%%"), description=text
        )
        command.set_defaults(job=job)
        source = list(inspect.signature(job).parameters)[1]
        command.add_argument(
            _to_cli_flag(source),
            dest="source",
            metavar="PATH",
            required=True,
            help="where the input lies",
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print if it is not saved",
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        command,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def get_job_kwargs(options: argparse.Namespace) -> dict:
    """The keyword arguments for the job that was asked for."""

    def value(parameter: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: getattr(options, field.name)
                for field in dataclasses.fields(parameter.default)
            }
            return dataclasses.replace(parameter.default, **fields)
        return getattr(options, parameter.name, parameter.default)

    return {
        parameter.name: value(parameter)
        for parameter in _get_job_parameters(options.job)
    }


def main(
    arguments: Sequence[str] | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Run one job, then save or print its result."""
    options = (parser or build_parser()).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    result = options.job(build_session(), options.source, **get_job_kwargs(options))
    if options.save:
        result.write.parquet(options.save)
    elif options.show:
        result.show(options.show, truncate=60)
