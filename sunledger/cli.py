"""Command-line interface with one subcommand per job, each operating on a single site's directories."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from sunledger.errors import InputError, require_empty
from sunledger.layout import FEED_FOLDERS
from sunledger.operators import templates
from sunledger.operators.feeds import Dialect
from sunledger.plans import backfill, build, chain, intake, stores, submission
from sunledger.plans.site import Site
from sunledger.queries.archives import get_stored_jobs
from sunledger.queries.listing import discover_queries
from sunledger.session import get_session
from sunledger.sources.datasets import write_parquet
from sunledger.sources.named_files import list_files
from sunledger.sources.restore import restore_feed_tree, restore_templates
from sunledger.sources.tables import Warehouse
from sunledger.sources.trees import list_logger_files, read_archives, read_templates
from sunledger.streaming.archive_refresh import ArchiveRefresh
from sunledger.streaming.feed_ingest import FeedIngest
from sunledger.streaming.readings import (
    build_deduplicated_weather_table,
    build_hourly_quality_table,
    build_joined_feeds_table,
)
from sunledger.streaming.runner import Inbox
from sunledger.streaming.sessions import build_reporting_sessions_table
from sunledger.streaming.status import StatusBoard

MAX_DISPLAY_ROWS = 50

# Streaming job factories. Each takes the command context, the inbox and the job's own directory.
STREAMING_JOBS = {
    "feeds": lambda call, inbox, job_dir: FeedIngest(
        call.spark, call.site.feeds, job_dir, dialect=call.dialect
    ),
    "weather": lambda call, inbox, job_dir: build_deduplicated_weather_table(
        inbox.weather, job_dir
    ),
    "minutes": lambda call, inbox, job_dir: build_joined_feeds_table(
        inbox.both, job_dir
    ),
    "quality": lambda call, inbox, job_dir: build_hourly_quality_table(
        inbox.solar, call.tables.limits, job_dir
    ),
    "sessions": lambda call, inbox, job_dir: build_reporting_sessions_table(
        inbox.solar, job_dir
    ),
    "status": lambda call, inbox, job_dir: StatusBoard(inbox.both, job_dir),
    "archives": lambda call, inbox, job_dir: ArchiveRefresh(
        inbox.both, call.tables.requests, call.tables.templates, call.site, job_dir
    ),
}


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def site(self) -> Site:
        dir_overrides = {
            field.name: getattr(self.args, f"{field.name}_dir")
            for field in fields(Site)
        }
        return Site.under(
            self.args.site,
            **{name: path for name, path in dir_overrides.items() if path},
        )

    @property
    def tables(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.warehouse or f"{self.args.site}/warehouse"
        )

    @property
    def dialect(self) -> Dialect:
        return Dialect(
            self.args.separator, self.args.time_format, self.args.loose_times
        )

    @property
    def listing(self) -> DataFrame:
        return list_logger_files(self.spark, self.site.raw)


def _build(call: CommandContext) -> DataFrame:
    """Build the archive for one station and month from the CSV tree."""
    station_month = call.args.station, call.args.year, call.args.month
    return build.build_archive(
        call.spark, call.site, *station_month, call.dialect
    ).written


def _build_requests(call: CommandContext) -> DataFrame:
    """Build archives for all logged requests, and report those that cannot be built."""
    return build.build_archives(
        call.tables.requests, call.site, call.dialect, call.args.strict
    ).written


def _validate(call: CommandContext) -> DataFrame:
    """Report which logged requests can be built, without writing anything."""
    return build.validate_requests(call.tables.requests, call.site, call.dialect)


def _align(call: CommandContext) -> DataFrame:
    """Join one month's solar and weather files on the minute grid, keeping all columns."""
    station_month = call.args.station, call.args.year, call.args.month
    return build.build_merged_table(
        call.spark, call.site, *station_month, call.dialect
    ).orderBy(1)


def _catalog(call: CommandContext) -> DataFrame:
    """Scan the raw directory and write a JSON index of its logger files."""
    return intake.write_catalog(call.listing, call.site)


def _format(call: CommandContext) -> DataFrame:
    """Convert raw logger files to monthly CSV feeds."""
    tables, args = call.tables, call.args
    return intake.format_logger_files(
        _catalog(call),
        tables.aliases,
        tables.limits,
        call.site,
        args.station,
        args.require_headers,
    )


def _format_wind(call: CommandContext) -> DataFrame:
    """Convert raw logger files with wind columns to monthly WD feeds."""
    return intake.format_wind_files(
        _catalog(call), call.tables.aliases, call.site, call.args.station
    )


def _standardize(call: CommandContext) -> DataFrame:
    """Copy the CSV tree in the default input format: comma-separated, with plain UTC timestamps."""
    dialect = replace(call.dialect, loose_times=True)
    return stores.standardize_feeds(call.spark, call.site, call.args.target, dialect)


def _consolidate(call: CommandContext) -> DataFrame:
    """Consolidate the CSV tree into one Parquet dataset per feed type."""
    consolidated_df = stores.consolidate_feeds(
        call.spark, call.site, call.args.feed or tuple(FEED_FOLDERS), call.dialect
    )
    return consolidated_df.groupBy("feed").count()


def _check(call: CommandContext) -> DataFrame:
    """Check the archives for line length, characters and format; fail if any does not pass."""
    results_df = submission.check_archives(
        read_archives(call.spark, call.site.archives), call.site
    )
    require_empty(
        results_df.where("NOT passed").select("file_name"),
        f"Failed, see {call.site.reports}",
    )
    empty_files_df = list_files(call.spark, call.site.archives).where(
        "stored_bytes = 0 AND location LIKE '%.dat'"
    )
    require_empty(empty_files_df.select("location"), "Empty archives")
    return results_df


def _check_templates(call: CommandContext) -> DataFrame:
    """List the header templates that would break a build or fail the checks."""
    return templates.check_templates(
        read_templates(call.spark, call.site.templates)
    ).where("NOT passed")


def _package(call: CommandContext) -> DataFrame:
    """Write a gzip copy of each archive that passes the checks."""
    archives_df = read_archives(call.spark, call.site.archives)
    return submission.package_archives(
        submission.check_archives(archives_df, call.site), call.site
    )


def _parse(call: CommandContext) -> DataFrame:
    """Parse the archives into a typed table of per-minute readings."""
    return submission.parse_archives(
        read_archives(call.spark, call.site.archives), call.site
    )


def _chain(call: CommandContext) -> DataFrame:
    """Run catalog, format, build-requests, check and package in sequence."""
    tables = call.tables
    return chain.logger_files_to_archives(
        call.listing, tables.aliases, tables.limits, tables.requests, call.site
    )


def _export(call: CommandContext) -> DataFrame:
    """Export the stored readings to the CSV tree."""
    return stores.export_monthly_feeds(call.tables.readings, call.site)


def _backfill(call: CommandContext) -> DataFrame:
    """Build the requested archives from the stored readings, skipping those already finished."""
    tables = call.tables
    backfill.backfill_archives(
        get_stored_jobs(tables), tables.readings, call.site, call.args.stop_after
    )
    return backfill.read_ledger(call.spark, call.site)


def _refresh_late(call: CommandContext) -> DataFrame:
    """Rebuild the archives whose stored readings changed after their last request."""
    return backfill.refresh_late_months(
        get_stored_jobs(call.tables), call.tables.readings, call.site
    )


def _restore(call: CommandContext) -> DataFrame:
    """Restore the site's CSV tree and templates from the warehouse tables."""
    restore_templates(call.tables.templates, call.site.templates)
    return restore_feed_tree(call.tables.feed_lines, call.site.feeds)


def _prequalify(call: CommandContext) -> DataFrame:
    """Apply the quality rules to split the stored readings into valid and quarantined datasets."""
    _, invalid_df = stores.validate_and_quarantine_readings(
        call.tables.readings, call.tables.rules, call.site
    )
    return invalid_df.groupBy("feed", "reason").count()


def _load_stores(call: CommandContext) -> None:
    """Load the stored readings into the solar store and the weather table."""
    stores.load_solar_store(call.tables.solar, call.site)
    stores.load_weather_minutes(call.tables.weather, call.site)


def _merge_solar(call: CommandContext) -> None:
    """Overwrite months in the solar store with the matching months from the CSV tree."""
    stores.merge_redelivered_months(call.spark, call.site, call.dialect)


def _upsert_weather(call: CommandContext) -> None:
    """Upsert per-minute weather readings from the CSV tree into the weather table."""
    stores.upsert_weather_minutes(call.spark, call.site, call.dialect)


def _follow(call: CommandContext) -> None:
    """Run a streaming job from its checkpoint, either until it catches up or continuously."""
    name, site = call.args.name, call.site
    job = STREAMING_JOBS[name](
        call, Inbox(call.spark, site.inbox), f"{site.datasets}/live/{name}"
    )
    job.start(call.args.every).awaitTermination()


def _query(call: CommandContext) -> DataFrame:
    """Run a named query against the warehouse."""
    result_df = discover_queries()[call.args.name](call.spark, call.tables.folder)
    return write_parquet(result_df, call.args.output) if call.args.output else result_df


def _parser() -> argparse.ArgumentParser:
    dir_options = argparse.ArgumentParser(add_help=False)
    dir_options.add_argument(
        "--site", default=".", help="folder that holds the others (default: .)"
    )
    dir_options.add_argument(
        "--warehouse", help="folder of Parquet tables (default: SITE/warehouse)"
    )
    for field in fields(Site):
        dir_options.add_argument(
            f"--{field.name}-dir", metavar="DIR", help=f"default: SITE/{field.name}"
        )

    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--separator", help="default: a semicolon if the header has one, else a comma"
    )
    csv_options.add_argument(
        "--time-format", help="a Spark datetime pattern, such as 'dd/MM/yyyy HH:mm'"
    )
    csv_options.add_argument(
        "--loose-times",
        action="store_true",
        help="also read slashes, no seconds and zones",
    )
    month_options = argparse.ArgumentParser(add_help=False)
    month_options.add_argument("station", help="three capital letters")
    month_options.add_argument("year", type=int)
    month_options.add_argument("month", type=int)

    parser = argparse.ArgumentParser(prog="sunledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[CommandContext], DataFrame | None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[dir_options, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("build", _build, month_options, csv_options)
    build_requests_parser = add_command("build-requests", _build_requests, csv_options)
    build_requests_parser.add_argument(
        "--strict", action="store_true", help="build nothing if any request is refused"
    )
    add_command("validate", _validate, csv_options)
    add_command("align", _align, month_options, csv_options)
    add_command("catalog", _catalog)
    format_parser = add_command("format", _format)
    format_parser.add_argument(
        "--require-headers", action="store_true", help="fail on a file without header"
    )
    for raw_input_parser in (format_parser, add_command("format-wind", _format_wind)):
        raw_input_parser.add_argument("--station", help="only this station's files")
    add_command("standardize", _standardize, csv_options).add_argument(
        "target", help="folder of the new tree"
    )
    consolidate_parser = add_command("consolidate", _consolidate, csv_options)
    consolidate_parser.add_argument(
        "--feed", action="append", choices=list(FEED_FOLDERS)
    )
    add_command("check", _check)
    add_command("check-templates", _check_templates)
    add_command("package", _package)
    add_command("parse", _parse)
    add_command("chain", _chain)
    add_command("export", _export)
    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--stop-after", type=int, metavar="N", help="write at most this many archives"
    )
    add_command("refresh-late", _refresh_late)
    add_command("restore", _restore)
    add_command("prequalify", _prequalify)
    add_command("load-stores", _load_stores)
    add_command("merge-solar", _merge_solar, csv_options)
    add_command("upsert-weather", _upsert_weather, csv_options)
    follow_parser = add_command("follow", _follow, csv_options)
    follow_parser.add_argument("name", choices=list(STREAMING_JOBS))
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit status 1 on invalid input."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sunledger").setLevel(logging.INFO)
    try:
        result_df = args.run(CommandContext(get_session(), args))
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
