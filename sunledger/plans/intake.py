"""Ingest raw logger files: catalog them and convert the cataloged files to monthly CSV feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.errors import require_empty
from sunledger.layout import FEED_MEASURES, WIND_MEASURES
from sunledger.operators import loggers
from sunledger.operators.catalog import UNKNOWN_FEED, catalog, filter_identified_files
from sunledger.operators.rules import Limits
from sunledger.plans.site import Site
from sunledger.sources.datasets import write_json
from sunledger.sources.trees import read_logger_lines, write_feed_tree
from sunledger.workspace import checkpoint, stage_table

# Wind speed is non-negative, and wind direction is in degrees.
WIND_LIMITS = Limits({"ws_avg": (0.0, None), "wd_avg": (0.0, 360.0)})

_SKIP_REASON_SQL = f"""CASE WHEN station IS NULL THEN 'no_station'
                        WHEN feed = '{UNKNOWN_FEED}' THEN 'no_feed' ELSE 'no_header' END"""


def write_catalog(listing: DataFrame, site: Site) -> DataFrame:
    """Write a JSON index of the listed raw files, overwriting any previous index, and read it back.

    Paths without a valid station do not fail the scan. They remain in the index and are reported.
    """
    index = write_json(
        catalog(listing), f"{site.catalog}/logger_index", mode="overwrite"
    )
    site.report(
        "bad_logger_paths",
        index.where("status != 'ok'").select("file_id", "file_path", "status"),
    )
    return index


def _filter_by_station(files: DataFrame, station: str | None) -> DataFrame:
    return files.where(F.col("station") == station.lower()) if station else files


def _write_feeds(
    records: DataFrame,
    limits: Limits,
    feed_measures: Mapping[str, Sequence[str]],
    site: Site,
) -> DataFrame:
    """Quarantine invalid records and write each valid record to the CSV file for its month."""
    metadata_cols = ("file_id", "line_no", "station", "feed", "ts", "reason")
    measures = [measure for names in feed_measures.values() for measure in names]
    validated = loggers.with_rejection_reason(records, limits, feed_measures)
    validated = checkpoint(
        validated.selectExpr(
            *metadata_cols, "IF(reason IS NULL, NULL, line) AS line", *measures
        )
    )
    site.set_aside(
        "logger_records",
        validated.where("reason IS NOT NULL").select(*metadata_cols, "line"),
    )
    valid_records = validated.where("reason IS NULL").withColumns(
        {
            "station": F.upper("station"),
            "file_year": F.year("ts"),
            "file_month": F.month("ts"),
        }
    )
    return write_feed_tree(
        valid_records, site.feeds, ("ts", "file_id", "line_no"), feed_measures
    )


def format_logger_files(
    files: DataFrame,
    aliases: DataFrame,
    limits: Limits,
    site: Site,
    station: str | None = None,
    require_headers: bool = False,
) -> DataFrame:
    """Convert the cataloged ``files`` of one station, or of all stations, to monthly CSV feeds.

    Files without a station, feed or header are reported and skipped; with ``require_headers``, a
    missing header raises :class:`InputError`. Invalid records are quarantined with their source line
    and rejection reason. Returns (file_name, n_bytes) for the CSV files written.
    """
    files = _filter_by_station(files, station)
    identified_files = filter_identified_files(files)
    lines = checkpoint(read_logger_lines(identified_files, site.raw))
    layouts = stage_table(loggers.detect_header_layouts(lines, aliases)).rows

    files_without_layout = files.join(layouts, "file_id", "anti")
    skipped = site.report(
        "skipped_logger_files",
        files_without_layout.selectExpr(
            "file_id", "file_path", f"{_SKIP_REASON_SQL} AS reason"
        ),
    )
    if require_headers:
        require_empty(
            skipped.where("reason = 'no_header'"), "Logger files without a header"
        )

    return _write_feeds(
        loggers.parse_logger_records(identified_files, lines, layouts),
        limits,
        FEED_MEASURES,
        site,
    )


def format_wind_files(
    files: DataFrame, aliases: DataFrame, site: Site, station: str | None = None
) -> DataFrame:
    """Convert the cataloged wind ``files`` of one station, or of all stations, to monthly WD feeds.

    A wind file is any file with a station and a header that includes ws_avg or wd_avg, regardless of
    its file name. Records that have the wrong field count, are malformed or fall outside
    ``WIND_LIMITS`` are quarantined with their source line and rejection reason. Other feeds' files are
    left unchanged. Returns (file_name, n_bytes) for the files written.
    """
    candidate_files = (
        _filter_by_station(files, station)
        .where("station IS NOT NULL")
        .withColumn("feed", F.lit("WD"))
    )
    layouts = loggers.detect_header_layouts(
        read_logger_lines(candidate_files, site.raw), aliases, WIND_MEASURES
    )
    layouts = stage_table(
        layouts.where("exists(places, place -> place IS NOT NULL)")
    ).rows
    wind_files = candidate_files.join(layouts, "file_id", "semi")
    records = loggers.parse_logger_records(
        wind_files, read_logger_lines(wind_files, site.raw), layouts, WIND_MEASURES
    )
    return _write_feeds(records, WIND_LIMITS, {"WD": WIND_MEASURES}, site)
