"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripcast.config import config_from_json
from tripcast.plans import (
    baselines,
    behaviour,
    categories,
    commerce,
    deliveries,
    experiments,
    feature_tables,
    late_actions,
    reports,
    scoring,
    signals,
    training,
    updates,
    users,
)
from tripcast.session import build_session
from tripcast.sources import files
from tripcast.streaming import actions, csv_stream, signups

_JOB_MODULES = (
    reports,
    users,
    categories,
    behaviour,
    signals,
    feature_tables,
    training,
    experiments,
    scoring,
    baselines,
    deliveries,
    late_actions,
    updates,
    signups,
    actions,
    csv_stream,
    commerce,
)

# Converters for JSON-valued parameters. Each takes the parsed JSON and the parameter's default.
_JSON_CONVERTERS: dict[str, Callable[[Any, Any], Any]] = {
    "settings": lambda document, default: replace(default, **document),
    "pace": lambda document, default: replace(default, **document),
    "config": lambda document, _: config_from_json(document),
    "starts": lambda document, _: [dt.date.fromisoformat(day) for day in document],
    "grid": lambda document, _: document,
    "resolutions": lambda document, _: document,
    "entity_tables": lambda document, _: document,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    jobs = {}
    for module in modules:
        for name, member in vars(module).items():
            if not name.startswith("_") and inspect.getmodule(member) is module:
                signature = inspect.signature(member)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if has_job_params and signature.return_annotation == "DataFrame":
                    jobs[name] = member
    return jobs


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job from ``modules`` and show or save its result."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    spark = build_session(args.master)
    job_kwargs = {}
    for parameter in _get_optional_parameters(job):
        value = getattr(args, parameter.name)
        if value is None:
            continue
        try:
            job_kwargs[parameter.name] = _convert_argument(spark, parameter, value)
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"{_to_cli_flag(parameter)}: {error}")
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.result:
        files.publish_table(result_df, args.result)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripcast", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--result", help="write the result there as Parquet, not the screen"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for parameter in _get_optional_parameters(job):
            if parameter.name in _JSON_CONVERTERS:
                command.add_argument(
                    _to_cli_flag(parameter), help="JSON, or the path of a JSON file"
                )
            else:
                arg_type = int if isinstance(parameter.default, int) else str
                help_text = (
                    None
                    if parameter.default is None
                    else f"default: {parameter.default}"
                )
                command.add_argument(
                    _to_cli_flag(parameter), type=arg_type, help=help_text
                )
    return parser


def _get_optional_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _to_cli_flag(parameter: inspect.Parameter) -> str:
    return "--" + parameter.name.replace("_", "-")


def _convert_argument(
    spark: SparkSession, parameter: inspect.Parameter, value: Any
) -> Any:
    if parameter.name not in _JSON_CONVERTERS:
        return value
    is_inline = value.lstrip().startswith(("{", "["))
    document = json.loads(value) if is_inline else files.read_json(spark, value)
    return _JSON_CONVERTERS[parameter.name](document, parameter.default)
