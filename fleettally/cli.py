"""Command-line interface. Each command runs a job function and exposes its parameters as options.

A dataclass parameter expands to one option per field: ``windows`` becomes
``--windows-length-ms`` and ``--windows-closed``.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from typing import Any, Literal, NamedTuple, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleettally.jobs import (
    backfill,
    dumps,
    fleet,
    inspection,
    repair,
    report,
    scenario,
    senders,
    upkeep,
)
from fleettally.plans import catalog
from fleettally.schemas import ARRIVAL, DOCUMENT, SEND_LOG
from fleettally.session import build_session
from fleettally.sources.collection import Collection
from fleettally.streaming import checks, messages, ordering, rollup
from fleettally.streaming.feed import Feed
from fleettally.streaming.inbox import Inbox
from fleettally.streaming.job import StreamJob

# Schema and ordering time column for each type of streaming inbox.
HUB = (ARRIVAL, "enqueued_at")
LOG = (SEND_LOG, "st")
DOCUMENTS = (DOCUMENT, "stored_at")


class Command(NamedTuple):
    """A job function and, for streaming jobs, each inbox parameter's schema and time column."""

    job: Callable[..., Any]
    inboxes: dict[str, tuple[StructType, str]] | None = None


COMMANDS = {
    "scenario": Command(scenario.run_scenario),
    "fleet": Command(fleet.run_fleet),
    "reset": Command(scenario.reset),
    "generate": Command(senders.generate_log),
    "inject": Command(senders.inject),
    "compare": Command(report.write_report),
    "backfill": Command(backfill.backfill),
    "decode": Command(backfill.decode_archive),
    "merge-days": Command(backfill.merge_days),
    "correct-late": Command(repair.correct_late_arrivals),
    "reprocess": Command(repair.reprocess_exceptions),
    "replay-quarantine": Command(repair.replay_quarantine),
    "late-policy": Command(backfill.apply_late_policy),
    "resolutions": Command(report.write_resolutions),
    "traffic-sketches": Command(report.write_traffic_sketches),
    "load": Command(upkeep.load_documents),
    "truncate": Command(upkeep.truncate),
    "compact": Command(upkeep.compact),
    "consolidate": Command(upkeep.consolidate),
    "expire": Command(upkeep.expire),
    "normalize": Command(upkeep.normalize),
    "export": Command(dumps.export),
    "restore": Command(dumps.restore),
    "scan-dump": Command(dumps.scan_dump),
    "append-dump": Command(dumps.append_dump),
    "create-merge-target": Command(dumps.create_merge_target),
    "merge-dump": Command(dumps.merge_dump),
    "sql": Command(inspection.run_sql),
    "device": Command(inspection.fetch_device),
    "first": Command(inspection.fetch_first),
    "show": Command(inspection.fetch_table),
    "retired": Command(inspection.list_retired),
    "query": Command(catalog.run_query),
    "stream-rollup": Command(rollup.rollup_job, {"inbox": HUB}),
    "stream-quick-rollup": Command(rollup.quick_rollup_job, {"inbox": LOG}),
    "stream-serving": Command(rollup.serving_job, {"inbox": HUB}),
    "stream-site-totals": Command(rollup.site_totals_job, {"inbox": HUB}),
    "stream-hosted-rollup": Command(ordering.hosted_rollup_job, {"inbox": HUB}),
    "stream-adjust": Command(ordering.adjust_job, {"inbox": LOG}),
    "stream-ingest": Command(messages.ingest_job, {"inbox": HUB}),
    "stream-dedup": Command(messages.dedup_job, {"inbox": HUB}),
    "stream-latest": Command(messages.latest_reading_job, {"inbox": HUB}),
    "stream-sessions": Command(messages.sessions_job, {"inbox": HUB}),
    "stream-reconcile": Command(checks.reconcile_job, {"inbox": DOCUMENTS}),
    "stream-timeouts": Command(checks.timeouts_job, {"log": LOG, "hub": HUB}),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a preview of its result."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"fleettally {args.command}"
    )
    command = COMMANDS[args.command]
    job_kwargs = {
        p.name: _resolve_argument(p, command, args, spark)
        for p in _get_job_parameters(command)
    }
    result = command.job(**job_kwargs)
    if isinstance(result, StreamJob):
        _run_stream(result, [job_kwargs[name] for name in command.inboxes], args)
    else:
        _print_result(result, args.rows)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="fleettally")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        summary = description.split("\n\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(command):
            _add_parameter_options(subparser, parameter)
        if command.inboxes:
            _add_stream_options(subparser)
    return parser


def _get_job_parameters(command: Command) -> list[inspect.Parameter]:
    """Return a job's CLI parameters; keyword-only parameters are reserved for Python callers."""
    parameters = inspect.signature(command.job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def _add_parameter_options(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(
                parser, f"{name}_{field.name}", field.type, getattr(default, field.name)
            )
    elif parameter.annotation is not SparkSession:
        _add_option(parser, name, parameter.annotation, default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    choices = get_args(annotation) if get_origin(annotation) is Literal else None
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        arg_type = str if default is None else type(default)
        help_text = f"default: {default}"
        parser.add_argument(
            flag, type=arg_type, choices=choices, default=default, help=help_text
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--file-format", choices=["parquet", "json"], default="parquet")
    ordering_group = parser.add_mutually_exclusive_group()
    ordering_group.add_argument(
        "--disorder-ms", type=int, default=0, help="how far files may overlap"
    )
    ordering_group.add_argument(
        "--any-order",
        dest="disorder_ms",
        action="store_const",
        const=None,
        help="let only heartbeats and --close end windows",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running, with a batch at this interval: '10 seconds'"
    )
    mode_group.add_argument(
        "--close", action="store_true", help="end the stream and close all windows"
    )


def _resolve_argument(
    parameter: inspect.Parameter,
    command: Command,
    args: argparse.Namespace,
    spark: SparkSession,
) -> Any:
    name, default = parameter.name, parameter.default
    if parameter.annotation is SparkSession:
        return spark
    if dataclasses.is_dataclass(default):
        fields = dataclasses.fields(default)
        return type(default)(
            *(getattr(args, f"{name}_{field.name}") for field in fields)
        )
    value = getattr(args, name)
    if parameter.annotation is Feed:
        return Inbox(
            spark, value, *command.inboxes[name], args.file_format, args.disorder_ms
        )
    return Collection(spark, value) if parameter.annotation is Collection else value


def _run_stream(job: StreamJob, inboxes: list[Inbox], args: argparse.Namespace) -> None:
    if args.every:
        job.run_every(args.every)
        return
    for inbox in inboxes if args.close else []:
        inbox.close()
    job.run()


def _print_result(result: Any, max_rows: int) -> None:
    if isinstance(result, report.Report):
        exception_count, total_count = result.summary.first()
        print(f"{exception_count} of {total_count} report rows are exceptions")
        result.exceptions.show(max_rows, truncate=False)
    elif isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    elif isinstance(result, (list, tuple)):
        for item in result:
            _print_result(item, max_rows)
    elif result is not None:
        print(result)
