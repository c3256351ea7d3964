"""The ``jobs`` and ``run`` commands. A job's keyword-only parameters become its CLI options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.options import add_command, get_docstring_summary
from tillhouse.plans.model import DATABASE
from tillhouse.plans.raw_layer import read_raw_tables
from tillhouse.registry import Job, get_all_jobs
from tillhouse.warehouse.core import Warehouse


def add_parsers(subparsers) -> None:
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(action=None)
    run_parser = subparsers.add_parser(
        "run", help="Run a job over a data folder or a warehouse."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="job")
    for name, job in get_all_jobs().items():
        parser = add_command(job_subparsers, name, job)
        parser.set_defaults(action=_run, job=job, warehouse=None, database=DATABASE)
        parameters = inspect.signature(job).parameters
        requires_data_dir = "data_dir" in parameters
        parser.add_argument(
            "--data", required=requires_data_dir, help="folder of Parquet tables"
        )
        if not requires_data_dir:
            help_text = (
                "where tables are kept; without --data, its raw tables are the input"
            )
            parser.add_argument("--warehouse", help=help_text)
        if not requires_data_dir and "warehouse" not in parameters:
            parser.add_argument(
                "--database", default=DATABASE, help="whose raw tables to read"
            )
        for parameter in _get_job_parameters(job):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(parameter.annotation),
            )


def format_job_list() -> str:
    return "\n".join(
        f"{name:31}{get_docstring_summary(job)}" for name, job in get_all_jobs().items()
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.data and not options.warehouse:
        raise ValueError("a job needs --data, --warehouse or both")
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_job_parameters(options.job)
    }
    if not options.warehouse:
        return options.job(spark, options.data, **kwargs)
    with Warehouse(spark, options.warehouse) as warehouse:
        if "warehouse" in inspect.signature(options.job).parameters:
            kwargs["warehouse"] = warehouse
        source = options.data or read_raw_tables(warehouse, options.database)
        return options.job(spark, source, **kwargs)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY and parameter.name != "warehouse"
    ]


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs that parse an option as the annotated type."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is UnionType:
        (inner_type,) = set(get_args(annotation)) - {NoneType}
        convert = _get_argparse_kwargs(inner_type)["type"]
        return {"type": lambda text: None if text == "none" else convert(text)}
    if get_origin(annotation) is Sequence:
        return {**_get_argparse_kwargs(*get_args(annotation)), "nargs": "+"}
    converters = {
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        Decimal: _parse_decimal,
    }
    return {"type": converters.get(annotation, annotation)}


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None
