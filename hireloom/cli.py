"""Command-line interface: ``python -m hireloom <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

from hireloom.entities import ENTITIES_BY_MODE
from hireloom.functions.times import utc_now
from hireloom.jobs import JOBS
from hireloom.plans.compaction import compact_targets
from hireloom.plans.extract import Extract
from hireloom.plans.refresh import format_counts_message, refresh_from_staging
from hireloom.plans.staging import start_staging
from hireloom.plans.sync import StageResult, Sync, SyncResult
from hireloom.session import build_session
from hireloom.sources.client import ApiClient
from hireloom.sources.folder import DataFolder
from hireloom.storage.files import Location
from hireloom.storage.warehouse import Warehouse, open_folders

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hireloom").setLevel(logging.INFO)
    return arguments.command(arguments)


def _extract(arguments: argparse.Namespace) -> int:
    """Fetch API responses into the data folder. Exits with 1 if the extract is incomplete."""
    data, warehouse = open_folders(build_session(), arguments.data, arguments.warehouse)
    client = ApiClient(
        arguments.base_url,
        _make_header_loader(arguments.headers),
        connections=arguments.connections,
    )
    extract = Extract(
        data.active_sources(), data, warehouse, client, arguments.look_back
    )
    delivery = extract.run(arguments.mode)
    print(delivery.message)
    return 0 if delivery.is_whole else 1


def _sync(arguments: argparse.Namespace) -> int:
    """Stage and merge the landed data. Exits with 1 if anything failed or was held back."""
    sync = replace(_load(arguments), skip_merged=arguments.skip_merged)
    return _report_result(sync.run(arguments.mode))


def _stage(arguments: argparse.Namespace) -> int:
    """Stage changed records for a later refresh. Exits with 1 if anything is skipped."""
    sync = replace(_load(arguments), delivery=arguments.delivery)
    return _report_result(sync.stage(*ENTITIES_BY_MODE[arguments.mode]))


def _report_result(result: SyncResult | StageResult) -> int:
    print(result.message)
    return 0 if result.log_type == "SUCCESS" else 1


def _load(arguments: argparse.Namespace) -> Sync:
    data = DataFolder(build_session(), arguments.data, arguments.from_run)
    return Sync(
        data,
        Warehouse(data.spark, arguments.warehouse, exported=data),
        look_back=arguments.look_back,
        hold_back_incomplete=arguments.hold_back_incomplete,
        wait_for_stages=arguments.hold_back_incomplete,
        add_columns=arguments.add_columns,
        all_fields=arguments.all_fields,
        raise_failures=False,
    )


def _refresh(arguments: argparse.Namespace) -> int:
    """Merge the staging table, initialized from the data folder's staged_rows, into the targets."""
    data, warehouse = open_folders(build_session(), arguments.data, arguments.warehouse)
    start_staging(data, warehouse)
    print(format_counts_message(refresh_from_staging(warehouse, arguments.mode)))
    return 0


def _compact(arguments: argparse.Namespace) -> int:
    """Rewrite the target tables bucketed by id so that reports can avoid shuffling them."""
    _, warehouse = open_folders(build_session(), arguments.data, arguments.warehouse)
    print(compact_targets(warehouse, arguments.mode, arguments.buckets))
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    """Run a built-in job and either preview its first rows or write the full result."""
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    date_options = {"as_of": arguments.as_of, "cutoff": arguments.cutoff}
    for name, value in date_options.items():
        if value and name not in job_params:
            raise SystemExit(f"{arguments.job} takes no --{name.replace('_', '-')}")
    spark = build_session()
    if arguments.warehouse and not Location(spark, arguments.warehouse).exists():
        logger.warning("Nothing is stored in %s yet", arguments.warehouse)
    available_options = {
        "warehouse_dir": arguments.warehouse,
        "run_time": utc_now(),
        **date_options,
    }
    job_kwargs = {
        name: value
        for name, value in available_options.items()
        if value and name in job_params
    }
    result_df = job(spark, arguments.data, **job_kwargs)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(_PREVIEW_ROWS)
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    """List the built-in jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {_get_doc_summary(job)}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hireloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    extract = add_command("extract", _extract)
    sync = add_command("sync", _sync)
    refresh = add_command("refresh", _refresh)
    stage = add_command("stage", _stage)
    compact = add_command("compact", _compact)
    run = add_command("run", _run_job)
    add_command("jobs", _list_jobs)

    for subparser in (extract, sync, stage, refresh, compact, run):
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--warehouse", required=subparser is not run, help="folder of stored tables"
        )
    for subparser in (extract, sync, stage, refresh, compact):
        subparser.add_argument("--mode", choices=list(ENTITIES_BY_MODE), default="FULL")
    for subparser in (extract, sync, stage):
        subparser.add_argument(
            "--look-back",
            type=hours,
            default=timedelta(),
            metavar="HOURS",
            help="start this long before each mark",
        )
    extract.add_argument("--base-url", required=True, help="root of the API")
    extract.add_argument(
        "--headers",
        required=True,
        help="folder, on every executor, of <source>.json header files",
    )
    extract.add_argument("--connections", type=int, default=ApiClient.connections)
    enabled_by_default = {"action": argparse.BooleanOptionalAction, "default": True}
    for subparser in (sync, stage):
        subparser.add_argument(
            "--from-run", type=int, help="skip the deliveries before this one"
        )
        subparser.add_argument(
            "--all-fields", action="store_true", help="list all fields in a column"
        )
        subparser.add_argument(
            "--add-columns",
            **enabled_by_default,
            help="give each new field a column of its own",
        )
        subparser.add_argument(
            "--hold-back-incomplete",
            **enabled_by_default,
            help="skip listings that lack pages or stages",
        )
    sync.add_argument(
        "--skip-merged",
        **enabled_by_default,
        help="parse only deliveries that are not merged yet",
    )
    stage.add_argument(
        "--delivery", type=int, metavar="RUN_NO", help="stage only this delivery"
    )
    compact.add_argument(
        "--buckets", type=int, help="by default, as each target's size calls for"
    )
    run.add_argument("job", choices=list(JOBS), metavar="job")
    run.add_argument("--output", help="new folder to write the result to, as Parquet")
    run.add_argument(
        "--as-of", type=day, metavar="YYYY-MM-DD", help="for jobs that take a date"
    )
    run.add_argument(
        "--cutoff", type=day, metavar="YYYY-MM-DD", help="for candidate_retention"
    )
    return parser


def hours(text: str) -> timedelta:
    if float(text) < 0:
        raise ValueError(text)
    return timedelta(hours=float(text))


def day(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=timezone.utc)


def _get_doc_summary(function: Callable) -> str:
    return (
        inspect.getdoc(function).splitlines()[0].replace(":func:", "").replace("`", "")
    )


def _make_header_loader(headers_dir: str) -> Callable[[str], Mapping[str, str]]:
    return lambda source: json.loads(Path(headers_dir, f"{source}.json").read_text())
