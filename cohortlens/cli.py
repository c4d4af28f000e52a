"""CLI that exposes each query, job and stream as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession

import cohortlens
from cohortlens.jobs import analysis, benchmarking, extract, loading, lookups, store
from cohortlens.plans import (
    benchmarks,
    explanation,
    exploration,
    matching,
    preparation,
    quality,
)
from cohortlens.session import build_session
from cohortlens.sources.published import PublishedTable
from cohortlens.streaming import feeds

QUERY_MODULES = (quality, benchmarks, matching, preparation, exploration, explanation)
JOB_MODULES = (store, lookups, extract, loading, benchmarking, analysis, feeds)

_COMMAND_SIGNATURE = re.compile(r"spark,\w+_(dir|path)")
_OPTION_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    Sequence: {"nargs": "+"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
}


def discover_commands(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` whose first parameters are ``spark`` and a path."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _COMMAND_SIGNATURE.match(",".join(inspect.signature(function).parameters))
    }


def build_parser(
    query_modules: Sequence[ModuleType] = QUERY_MODULES,
    job_modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlens", description=cohortlens.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    queries = discover_commands(*query_modules)
    for name, function in {**discover_commands(*job_modules), **queries}.items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=docstring.split("\n")[0], description=docstring
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(command, parameter)
        if name in queries:
            command.add_argument(
                "--output-dir", dest="publish_to", help="publish the result here"
            )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        command.set_defaults(function=function, publish_to=None)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    name = options.pop("command")
    function = options.pop("function")
    output_dir = options.pop("publish_to")
    num_rows = options.pop("show")
    result_df = function(spark or build_session(f"cohortlens {name}"), **options)
    if output_dir:
        table = PublishedTable(result_df.sparkSession, output_dir, name)
        table.write(result_df)
        result_df = table.read(ordered=True)
    if num_rows:
        result_df.show(num_rows, truncate=60)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    option_kwargs = _OPTION_KWARGS_BY_TYPE.get(
        typing.get_origin(param_type) or param_type
    )
    if option_kwargs is None:
        return
    required = parameter.default is inspect.Parameter.empty
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=(
            f"default: {parameter.default}"
            if not required and parameter.default
            else None
        ),
        **option_kwargs,
    )
