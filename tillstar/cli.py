"""Refresh a retail warehouse, run any of its jobs, or query it with SQL."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillstar.incremental.delivery import (
    RefreshRequiredError,
    apply_batch,
    merge_pending_rows,
    read_batch,
)
from tillstar.jobs import Job, discover_jobs, get_job_settings
from tillstar.operators.constraints import ConstraintError
from tillstar.operators.staging import scratch_scope
from tillstar.plans.bronze import read_exports
from tillstar.plans.refresh import register_warehouse, inventory, refresh_warehouse
from tillstar.plans.rejects import RejectedRowsError
from tillstar.session import build_session
from tillstar.sources.csv_exports import MalformedExportError
from tillstar.sources.filesystem import Location
from tillstar.sources.published import TableNotPublishedError
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import MissingCheckpointError, TriggerConfig

logger = logging.getLogger("tillstar")

# These errors have actionable messages, which a traceback would only obscure.
_USER_FACING_ERRORS = (
    ConstraintError,
    FileNotFoundError,
    MissingCheckpointError,
    MalformedExportError,
    RefreshRequiredError,
    TableNotPublishedError,
    PySparkException,
    RejectedRowsError,
)


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid for the requested job."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 on failure and 2 for invalid arguments."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        with scratch_scope():
            arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
    except _USER_FACING_ERRORS as error:
        logger.error("%s", error)
        return 1
    except KeyboardInterrupt:
        logger.warning(
            "Stopped. What was published stays, and the command can be run again."
        )
        return 130
    return 0


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new folder"
    )
    output_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    output_parser.add_argument(
        "--show", type=int, default=60, metavar="N", help="rows to print otherwise"
    )
    catalog_parser = argparse.ArgumentParser(add_help=False)
    catalog_parser.add_argument(
        "--prefix", default="", help="goes before the names stg, slv and gold"
    )

    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[catalog_parser, output_parser], help="rebuild all layers"
    )
    refresh_parser.add_argument("warehouse", help="the warehouse folder")
    refresh_parser.add_argument(
        "--exports", help="folder of the five exports; else stg is kept as it is"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail if any row is rejected"
    )
    refresh_parser.add_argument(
        "--analyses", action="store_true", help="keep the four analyses as views"
    )
    refresh_parser.set_defaults(command=_run_refresh)

    update_parser = subparsers.add_parser(
        "update", parents=[catalog_parser, output_parser], help="merge in new rows"
    )
    update_parser.add_argument("warehouse", help="the warehouse folder")
    update_parser.add_argument(
        "--delivery", help="folder of new rows; else what a stream has staged"
    )
    update_parser.set_defaults(command=_run_update)

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", help="a name from 'tillstar jobs'")
    run_parser.add_argument(
        "source", help="a warehouse, or a folder of raw tables or CSV exports"
    )
    run_parser.add_argument(
        "--target", help="where a job that keeps tables publishes them"
    )
    run_parser.add_argument(
        "--every", help="keep a stream running at an interval such as '5 minutes'"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", dest="settings"
    )
    run_parser.set_defaults(command=_run)

    sql_parser = subparsers.add_parser(
        "sql", parents=[catalog_parser, output_parser], help="query stg, slv and gold"
    )
    sql_parser.add_argument("warehouse", help="the warehouse folder")
    query_group = sql_parser.add_mutually_exclusive_group(required=True)
    query_group.add_argument("--query", help="a Spark SQL query")
    query_group.add_argument(
        "--file", type=Path, help="a file with one Spark SQL query"
    )
    sql_parser.set_defaults(command=_run_sql)

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders of replaced versions"
    )
    unused_parser.add_argument("warehouse", help="the warehouse folder")
    unused_parser.set_defaults(command=_list_unused)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_refresh(arguments: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse, arguments.prefix)
    exports = read_exports(spark, arguments.exports) if arguments.exports else None
    refresh_warehouse(
        warehouse, exports, strict=arguments.strict, analyses=arguments.analyses
    )
    _output_result(inventory(warehouse, with_view=True), arguments)


def _run_update(arguments: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse, arguments.prefix)
    if batch_dir := arguments.delivery:
        apply_batch(
            warehouse,
            Location(spark, batch_dir).qualified(),
            read_batch(spark, batch_dir),
        )
    else:
        merge_pending_rows(warehouse)
    _output_result(inventory(warehouse), arguments)


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs().get(arguments.job)
    if job is None:
        raise UsageError(f"there is no job {arguments.job}; see 'tillstar jobs'")
    options = _parse_job_options(job, arguments)
    _output_result(job(build_session(), arguments.source, **options), arguments)


def _parse_job_options(job: Job, arguments: argparse.Namespace) -> dict[str, Any]:
    options: dict[str, Any] = {}
    for flag, parameter, convert in (
        ("target", "target", str),
        ("every", "pace", TriggerConfig),
    ):
        if raw_value := getattr(arguments, flag):
            if parameter not in inspect.signature(job).parameters:
                raise UsageError(f"{arguments.job} takes no --{flag}")
            options[parameter] = convert(raw_value)
    defaults = get_job_settings(job)
    for name, _, raw_value in (
        setting.partition("=") for setting in arguments.settings
    ):
        if name not in defaults:
            raise UsageError(
                f"{arguments.job} has no setting {name}, only {list(defaults)}"
            )
        value_type = type(defaults[name])
        try:
            options[name] = value_type(
                raw_value.split(",") if value_type is tuple else raw_value
            )
        except (ValueError, ZeroDivisionError):
            raise UsageError(
                f"{name} takes a value like {defaults[name]}, not {raw_value!r}"
            ) from None
    return options


def _run_sql(arguments: argparse.Namespace) -> None:
    query = (
        arguments.file.read_text(encoding="utf-8")
        if arguments.file
        else arguments.query
    )
    spark = build_session()
    register_warehouse(Warehouse(spark, arguments.warehouse, arguments.prefix))
    _output_result(spark.sql(query), arguments)


def _list_unused(arguments: argparse.Namespace) -> None:
    for layer in Warehouse(build_session(), arguments.warehouse).layers:
        for folder in layer.unused_folders():
            print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        settings = "".join(
            f" [{setting}={value}]" for setting, value in get_job_settings(job).items()
        )
        print(f"{name}{settings}\n    {inspect.getdoc(job).splitlines()[0]}")


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if not arguments.output:
        df.show(arguments.show, truncate=False)
    elif arguments.format == "csv":
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.csv(arguments.output, header=True, escape='"', **whitespace_options)
    else:
        df.write.save(arguments.output, arguments.format)
