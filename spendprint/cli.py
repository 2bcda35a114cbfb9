"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import chain
from types import ModuleType

from pyspark.sql import DataFrame

from spendprint.plans import (
    blocks,
    card_features,
    estimates,
    factorization,
    feature_store,
    ingestion,
    matrix,
    preparation,
    previews,
    purchases,
    quality,
    search,
    streams,
    training,
    validation,
)
from spendprint.session import build_session
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store

_MODULES = (
    ingestion,
    preparation,
    quality,
    estimates,
    blocks,
    feature_store,
    card_features,
    purchases,
    matrix,
    validation,
    training,
    search,
    previews,
    factorization,
    streams,
)

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "*", "type": int},
    Sequence[float]: {"nargs": "*", "type": float},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take ``spark`` and ``input_dir`` first, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="spendprint",
        description="Run a job and store its result as OUTPUT/results/JOB.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.add_argument(
            "input_dir", metavar="INPUT", help="folder of input tables"
        )
        subparser.add_argument(
            "output_dir", metavar="OUTPUT", help="folder to write to"
        )
        for option, option_type, default in _iter_job_options(job):
            help_text = None if default is argparse.SUPPRESS else "default: %(default)s"
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=default,
                help=help_text,
                **_ARGPARSE_KWARGS_BY_TYPE[option_type],
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Validate the input tables, run one job, then write and display its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options["output_dir"]
    job = discover_jobs(modules)[job_name]
    spark = build_session()

    inputs = Inputs(spark, options["input_dir"])
    inputs.check(*inputs.present())
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    result = job(spark, **options)

    with Store(spark, output_dir).section("results").replacing(job_name) as version:
        version.write(result).show(10)
    print(version.path())


def _iter_job_options(
    job: Callable[..., DataFrame],
) -> Iterator[tuple[str, object, object]]:
    """Yield (name, type, default) for a job's keyword-only parameters and ``**settings`` fields."""
    for param in inspect.signature(job).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            yield param.name, param.annotation, param.default
        elif param.kind is param.VAR_KEYWORD:
            fields = chain.from_iterable(
                map(dataclasses.fields, param.annotation.__metadata__)
            )
            yield from ((field.name, field.type, argparse.SUPPRESS) for field in fields)
