"""Run jobs and manage a warehouse from the command line."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import commands, jobs
from tillhouse.errors import WarehouseError
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 if the command fails and 2 for usage errors."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    jobs.add_parsers(subparsers)
    commands.add_parsers(subparsers)
    args = parser.parse_args(argv)
    if args.action is None:
        print(jobs.format_job_list())
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    try:
        result = args.action(spark, args)
    except (WarehouseError, AnalysisException, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1

    if not isinstance(result, DataFrame):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)
    return 0
