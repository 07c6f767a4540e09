"""Run fault injection stages, jobs on a namespace's tables, and plans over a directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from tableproof.errors import MissingTableError, VerificationError
from tableproof.jobs.drill import FaultInjectionPipeline
from tableproof.jobs.settings import Settings
from tableproof.jobs.upkeep import MaintenanceJobs
from tableproof.plans.catalogue import discover_plans
from tableproof.session import start_session
from tableproof.sources.namespace import WRITE_MODES, Namespace
from tableproof.streaming.monitors import MONITORS

_STAGES = {
    "generate": FaultInjectionPipeline.generate,
    "inspect": FaultInjectionPipeline.inspect,
    "inject": FaultInjectionPipeline.inject,
    "resume": FaultInjectionPipeline.resume,
    "profile": FaultInjectionPipeline.profile,
    "verify": FaultInjectionPipeline.verify,
    "drill": FaultInjectionPipeline.run,
}

# Each method's parameters become positional CLI arguments, after the namespace.
_MAINTENANCE_JOBS = {
    "load": MaintenanceJobs.load,
    "profile-tables": MaintenanceJobs.profile,
    "ingest": MaintenanceJobs.ingest,
    "publish": MaintenanceJobs.publish,
    "refresh": MaintenanceJobs.refresh,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a configuration or data error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tableproof").setLevel(logging.INFO)
    try:
        arguments.handler(arguments)
    except (ValueError, OSError, MissingTableError, VerificationError) as error:
        print(f"tableproof: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableproof", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    common_parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )

    for name, stage in _STAGES.items():
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=_get_doc_summary(stage)
        )
        subparser.add_argument("settings", type=Path, help="a YAML settings file")
        subparser.add_argument(
            "--manifest-mode", choices=WRITE_MODES, help="overrides the setting"
        )
        subparser.set_defaults(handler=_run_stage, stage=stage)

    namespace_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    namespace_parser.add_argument("namespace", help="schema or catalog.schema")
    namespace_parser.add_argument(
        "--location", metavar="FOLDER", help="where a missing schema is kept"
    )
    namespace_parser.add_argument(
        "--table-format", default="parquet", help="of the tables that are written"
    )

    for name, job in _MAINTENANCE_JOBS.items():
        subparser = subparsers.add_parser(
            name, parents=[namespace_parser], help=_get_doc_summary(job)
        )
        _, *parameters = inspect.signature(job).parameters
        for parameter in parameters:
            subparser.add_argument(
                parameter, nargs="+" if parameter == "tables" else None
            )
        subparser.set_defaults(handler=_run_maintenance, job=job, parameters=parameters)

    stream_parser = subparsers.add_parser(
        "stream", parents=[namespace_parser], help="Let a streaming job catch up."
    )
    stream_parser.add_argument("monitor", choices=MONITORS)
    stream_parser.add_argument(
        "tables", nargs="+", help="its inputs; streamed ones must only grow"
    )
    stream_parser.set_defaults(handler=_run_monitor)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="Run a plan over a folder of tables."
    )
    run_parser.add_argument("plan", help="a name from the plans command")
    run_parser.add_argument("folder", help="the folder that holds the Parquet tables")
    run_parser.set_defaults(handler=_run_plan)

    subparsers.add_parser("plans", help="List the plans.").set_defaults(
        handler=_list_plans
    )
    return parser


def _run_stage(arguments: argparse.Namespace) -> None:
    settings = Settings.from_yaml(arguments.settings.read_text(encoding="utf-8"))
    settings = replace(
        settings, manifest_mode=arguments.manifest_mode or settings.manifest_mode
    )
    _write_or_show(
        arguments.stage(
            FaultInjectionPipeline(start_session(arguments.local), settings)
        ),
        arguments,
    )


def _run_maintenance(arguments: argparse.Namespace) -> None:
    job_args = [getattr(arguments, name) for name in arguments.parameters]
    _write_or_show(
        arguments.job(MaintenanceJobs(_open_namespace(arguments)), *job_args), arguments
    )


def _run_monitor(arguments: argparse.Namespace) -> None:
    monitor = MONITORS[arguments.monitor]
    _write_or_show(
        monitor.catch_up(_open_namespace(arguments), arguments.tables), arguments
    )


def _open_namespace(arguments: argparse.Namespace) -> Namespace:
    spark = start_session(arguments.local)
    return Namespace.open(
        spark, arguments.namespace, arguments.location, arguments.table_format
    )


def _run_plan(arguments: argparse.Namespace) -> None:
    plan = discover_plans().get(arguments.plan)
    if plan is None:
        raise ValueError(
            f"there is no plan {arguments.plan}; the plans command lists them"
        )
    _write_or_show(plan(start_session(arguments.local), arguments.folder), arguments)


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in sorted(discover_plans().items()):
        print(f"{name:32}{_get_doc_summary(plan)}")


def _write_or_show(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=60)


def _get_doc_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]
