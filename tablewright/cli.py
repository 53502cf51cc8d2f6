"""Command-line interface for running jobs and for loading, querying and compacting warehouse tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tablewright import jobs
from tablewright.jobs.flights.loads import load_flights
from tablewright.plans.summary import PlanSummary
from tablewright.session import build_session
from tablewright.tables.csv_import import import_report, register_csv
from tablewright.tables.maintenance import compact, storage_report
from tablewright.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

Job = Callable[..., DataFrame]


def main(
    argv: Sequence[str] | None = None, offered_jobs: Mapping[str, Job] | None = None
) -> None:
    arguments = _parser(offered_jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    arguments.command(arguments)


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in ``tablewright.jobs``, keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        jobs_by_name |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs_by_name.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's functions that match the job signature ``(spark, data_dir, ...) -> DataFrame``."""
    signatures = {
        name: inspect.signature(member)
        for name, member in inspect.getmembers(module, inspect.isfunction)
    }
    return {
        name: getattr(module, name)
        for name, signature in signatures.items()
        if list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    }


def _parser(offered_jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master; by default the one that Spark is set up with"
    )
    session.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="new folder for the result, as Parquet; by default its start is shown",
    )
    output.add_argument(
        "--explain", action="store_true", help="print the result's plan as well"
    )
    warehouse = argparse.ArgumentParser(add_help=False, parents=[session])
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="namespace of plain table names"
    )

    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    job_commands = commands.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in offered_jobs.items():
        doc = inspect.getdoc(job)
        run = job_commands.add_parser(
            name, help=doc.splitlines()[0], description=doc, parents=[session, output]
        )
        run.add_argument(
            "--data", required=True, help="folder that holds the input datasets"
        )
        for option, default in _get_job_options(job).items():
            flag = f"--{option}".replace("_", "-")
            run.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        run.set_defaults(command=_run_job, job=job)

    sql = commands.add_parser(
        "sql", help="run SQL over stored tables", parents=[warehouse, output]
    )
    sql.add_argument("text")
    sql.add_argument("parameters", nargs="*", help="values for the ? marks")
    sql.set_defaults(command=_run_sql)

    load = commands.add_parser(
        "load-flights",
        help="append Parquet or text flights to a table",
        parents=[warehouse],
    )
    load.add_argument("path")
    load.add_argument("table")
    load.set_defaults(
        command=lambda args: load_flights(_open_warehouse(args), args.path, args.table)
    )

    csv = commands.add_parser(
        "import-csv",
        help="make a typed table of a CSV folder",
        parents=[warehouse, output],
    )
    csv.add_argument("folder")
    csv.add_argument("table")
    csv.add_argument(
        "--null-token", default="", help="text that means null, besides the empty one"
    )
    csv.set_defaults(command=_import_csv)

    storage = commands.add_parser(
        "storage", help="report used and leftover storage", parents=[warehouse, output]
    )
    storage.set_defaults(command=_report_storage)

    describe = commands.add_parser(
        "describe", help="list a table's declared columns", parents=[warehouse, output]
    )
    describe.add_argument("table")
    describe.set_defaults(
        command=lambda args: _write_or_show(
            _open_warehouse(args).describe(args.table), args
        )
    )

    compaction = commands.add_parser(
        "compact", help="merge the small files of a table", parents=[warehouse]
    )
    compaction.add_argument("table")
    compaction.set_defaults(
        command=lambda args: print(compact(_open_warehouse(args).table(args.table)))
    )
    return parser


def _get_job_options(job: Job) -> dict[str, object]:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, str | int | float)
    }


def _run_job(arguments: argparse.Namespace) -> None:
    options = {
        name: getattr(arguments, name) for name in _get_job_options(arguments.job)
    }
    _write_or_show(
        arguments.job(_create_session(arguments), arguments.data, **options), arguments
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    _write_or_show(
        _open_warehouse(arguments).sql(arguments.text, arguments.parameters), arguments
    )


def _import_csv(arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(arguments)
    register_csv(
        warehouse, arguments.folder, arguments.table, null_token=arguments.null_token
    )
    _write_or_show(import_report(warehouse, arguments.table), arguments)


def _report_storage(arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(arguments)
    _write_or_show(storage_report(warehouse), arguments)
    for name, folders in warehouse.leftovers().items():
        for folder in folders:
            print(f"left over from {name}: {folder}")


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        master=arguments.master,
        settings=dict(pair.split("=", 1) for pair in arguments.conf),
    )


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _create_session(arguments), arguments.warehouse, arguments.namespace
    )


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.explain:
        print(PlanSummary.of(df))
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(200)
