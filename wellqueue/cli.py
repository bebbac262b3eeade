"""Prioritise field work on gas wells."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from wellqueue.alerts.inputs import RawTables
from wellqueue.alerts.runs import RunRange
from wellqueue.catalog import QUERIES, STORES, STREAM_JOBS
from wellqueue.plans.backfill import backfill, priority_history
from wellqueue.plans.daily import as_utc, run_daily
from wellqueue.plans.settings import JobSettings, SettingsError, load_settings
from wellqueue.session import STREAM_SETTINGS, build_session
from wellqueue.sources.imports import import_exports
from wellqueue.sources.locations import Files
from wellqueue.sources.schemas import SourceError
from wellqueue.sources.validation import validate_sources
from wellqueue.streaming.job import read_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with a message and status 1 on invalid settings or unreadable sources."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (SettingsError, SourceError) as error:
        raise SystemExit(f"wellqueue: {error}") from error


def _daily(options: argparse.Namespace) -> None:
    """Overwrite the detail table and the dispatch feed with the day's alerts."""
    settings = load_settings(options.settings)
    report = run_daily(
        build_session(),
        settings.inputs,
        settings.targets,
        options.run_time,
        rules=settings.rules,
        site_manager=options.site_manager,
        journal_dir=settings.journal_dir,
    )
    _print_summary(
        report.skipped, run_time=str(report.run_time), resumed=report.resumed
    )


def _backfill(options: argparse.Namespace) -> None:
    """Backfill the alert history table for a range of daily runs."""
    settings = load_settings(options.settings)
    try:
        runs = RunRange(options.first, options.last)
    except ValueError as error:
        raise SettingsError(error) from error
    skipped_families = backfill(
        priority_history(build_session(), options.history),
        _get_raw_tables(settings),
        runs,
        settings.rules,
    )
    _print_summary(skipped_families, first=str(runs.first), last=str(runs.last))


def _validate(options: argparse.Namespace) -> None:
    """Split the raw tables into accepted and quarantined rows."""
    locations = _get_raw_tables(load_settings(options.settings)).locations
    counts = validate_sources(build_session(), locations, options.output)
    for row in counts.orderBy("table_name", "verdict").collect():
        print(json.dumps(row.asDict()))


def _import(options: argparse.Namespace) -> None:
    """Import raw table exports into an extract, quarantining rows without a parseable date."""
    exports = _get_raw_tables(load_settings(options.settings)).locations
    for name, table in import_exports(build_session(), exports, options.output).items():
        print(
            json.dumps(
                {
                    "table": name,
                    "accepted": table.accepted.count(),
                    "quarantined": table.quarantined.count(),
                }
            )
        )


def _merge(options: argparse.Namespace) -> None:
    """Incrementally merge new log rows into the stored table of volumes, orders or status periods."""
    tables = _get_raw_tables(load_settings(options.settings))
    spark = build_session()
    store = STORES[options.log](spark, options.output)
    print(
        json.dumps(
            {
                "batches_merged": store.catch_up(
                    tables.table(spark, options.log), options.batches
                )
            }
        )
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the landing directories of the raw tables."""
    settings = load_settings(options.settings)
    locations = _get_raw_tables(settings).locations
    job_class = STREAM_JOBS[options.job]
    sources = {name: locations.get(name) for name in job_class.streams}
    if not all(
        isinstance(source, Files) and source.format == "parquet"
        for source in sources.values()
    ):
        raise SettingsError(
            f"{options.job} needs {list(sources)} as folders of Parquet files"
        )
    spark = build_session(settings=STREAM_SETTINGS)
    read_options = {"maxFilesPerTrigger": options.files_per_batch}
    streams = [
        read_stream(spark, name, source.path, **read_options)
        for name, source in sources.items()
    ]
    job_class(spark, options.output, locations, settings.rules).start(
        *streams, every=options.every
    ).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a report, model or single step on an extract."""
    query, query_kwargs = QUERIES[options.name], {}
    if options.run_time is not None:
        if "run_time" not in inspect.signature(query).parameters:
            raise SettingsError(
                f"{options.name} covers the whole history and takes no run time"
            )
        query_kwargs["run_time"] = options.run_time
    result = query(build_session(), options.extract, **query_kwargs)
    if options.output:
        Files(options.output).replace(result)
    else:
        result.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _get_raw_tables(settings: JobSettings) -> RawTables:
    if not isinstance(settings.inputs, RawTables):
        raise SettingsError("this command needs the raw tables, not snapshots")
    return settings.inputs


def _print_summary(skipped_families: Mapping[str, str], **fields: object) -> None:
    print(json.dumps({**fields, "skipped_families": dict(skipped_families)}))


def timestamp(text: str) -> datetime:
    """Parse an ISO timestamp argument, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wellqueue", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    command_parsers = {}
    for command in (
        _daily,
        _backfill,
        _validate,
        _import,
        _merge,
        _stream,
        _query,
        _list,
    ):
        summary = command.__doc__
        command_parsers[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), help=summary, description=summary
        )
        command_parsers[command].set_defaults(command=command)
    for command in (_daily, _backfill, _validate, _import, _merge, _stream):
        command_parsers[command].add_argument(
            "settings", help="TOML file with sources, targets and rules"
        )

    command_parsers[_daily].add_argument(
        "--run-time",
        type=timestamp,
        help="default: now; repeat to finish a stopped run",
    )
    command_parsers[_daily].add_argument(
        "--site-manager", help="who gets the flood alerts"
    )

    command_parsers[_backfill].add_argument(
        "first", type=timestamp, help="the first run time"
    )
    command_parsers[_backfill].add_argument(
        "last", type=timestamp, help="the last run time, at the same time of day"
    )
    command_parsers[_backfill].add_argument(
        "history", help="folder of the history table"
    )

    command_parsers[_validate].add_argument(
        "output", help="folder for the accepted and quarantined tables"
    )
    command_parsers[_import].add_argument("output", help="folder of the extract")

    command_parsers[_merge].add_argument("log", choices=STORES)
    command_parsers[_merge].add_argument(
        "output", help="folder for the stored tables and the saved progress"
    )
    command_parsers[_merge].add_argument("--batches", type=int, default=1)

    command_parsers[_stream].add_argument("job", choices=STREAM_JOBS)
    command_parsers[_stream].add_argument(
        "output", help="folder for the job's tables and checkpoint"
    )
    command_parsers[_stream].add_argument(
        "--every", help="keep running with a batch this often, such as '5 minutes'"
    )
    command_parsers[_stream].add_argument("--files-per-batch", type=int, default=1000)

    command_parsers[_query].add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    command_parsers[_query].add_argument(
        "extract", help="folder that holds each raw table as <name>.parquet"
    )
    command_parsers[_query].add_argument("--run-time", type=timestamp)
    command_parsers[_query].add_argument(
        "--output",
        help="replace this Parquet folder instead of printing the first rows",
    )
    return parser
