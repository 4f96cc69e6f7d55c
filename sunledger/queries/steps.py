"""Individual pipeline steps run against a whole warehouse, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions import clock
from sunledger.functions.names import ARCHIVE_NAME
from sunledger.functions.sql import exprs, string_array
from sunledger.layout import (
    DECIMAL_MEASURES,
    MEASURES,
    MISSING_INTEGER,
    MONTH_KEY,
    SOLAR_MEASURES,
)
from sunledger.operators import (
    archive_text,
    feeds,
    grid,
    jobs,
    loggers,
    records,
    templates,
)
from sunledger.operators.catalog import (
    catalog,
    compare_station_rules,
    filter_identified_files,
)
from sunledger.operators.feeds import FILE_KEY, ParsedFeeds, with_headers
from sunledger.operators.merged_months import MergedMonths
from sunledger.operators.readings import (
    MINUTE_KEY,
    deduplicate_readings,
    get_archivable_rows,
    merge_feeds,
)
from sunledger.plans import intake, stores
from sunledger.plans.site import Site
from sunledger.queries.archives import build_in_scratch, get_stored_jobs
from sunledger.queries.loggers import load_logger_inputs
from sunledger.queries.submissions import archive_line_violations
from sunledger.sources import restore
from sunledger.sources.named_files import digest_files
from sunledger.sources.tables import Warehouse
from sunledger.sources.trees import read_feed_tree, read_templates
from sunledger.workspace import stage_table


def _load_requested_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.get_requested_jobs(Warehouse(spark, data_dir).requests)


def _get_stored_months(warehouse: Warehouse) -> DataFrame:
    return warehouse.readings.select(*MONTH_KEY).distinct()


def _load_measured_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_feeds(Warehouse(spark, data_dir).readings).drop(
        "file_year", "file_month"
    )


def _load_jobs_and_minutes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    ready_jobs = get_stored_jobs(warehouse)
    return ready_jobs, merge_feeds(
        jobs.join_rows_to_jobs(warehouse.readings, ready_jobs)
    )


def _load_tree_months_and_minutes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    parsed_feeds = ParsedFeeds.from_lines(
        with_headers(Warehouse(spark, data_dir).feed_lines)
    )
    months = stage_table(grid.months_with_both_files(parsed_feeds)).rows
    return months, grid.merge_feed_files(months, parsed_feeds.rows)


def _load_merged_months(spark: SparkSession, data_dir: str) -> MergedMonths:
    return MergedMonths.from_lines(with_headers(Warehouse(spark, data_dir).feed_lines))


def _serialize_extra_fields(fields: str) -> str:
    """Return SQL that serializes a map as ``further_fields``: one key=value per line, sorted by key."""
    pairs_sql = f"transform(sort_array(map_entries({fields})), field -> field.key || '=' || field.value)"
    return rf"coalesce(array_join({pairs_sql}, '\n'), '') AS further_fields"


def _create_site_with_feed_tree(feed_lines: DataFrame) -> Site:
    site = Site.in_scratch(feed_lines.sparkSession)
    restore.restore_feed_tree(feed_lines, site.feeds)
    return site


def _write_and_digest_archives(
    spark: SparkSession, data_dir: str, compressed: bool
) -> DataFrame:
    archive_dir = Site.in_scratch(spark).archives
    written_files = archive_text.write_archives(
        *_load_jobs_and_minutes(spark, data_dir), archive_dir, compressed
    )
    return digest_files(written_files, archive_dir, compressed).drop("stored_bytes")


def _get_check_failures(
    spark: SparkSession, data_dir: str, check: str, detail: str
) -> DataFrame:
    violations = archive_line_violations(spark, data_dir).where(
        f"check_name = '{check}'"
    )
    return violations.selectExpr("file_name", "line_no", f"detail AS {detail}")


def _load_classified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    files, lines, layouts = load_logger_inputs(spark, data_dir)
    return loggers.parse_logger_records(filter_identified_files(files), lines, layouts)


# Ingest raw logger files into the CSV tree.


def catalog_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full JSON catalog of the raw files and read it back."""
    return intake.write_catalog(
        Warehouse(spark, data_dir).logger_files, Site.in_scratch(spark)
    )


def station_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw file's station using the strict rule, with a status explaining any failure."""
    return catalog(Warehouse(spark, data_dir).logger_files).select(
        "file_id", "station", "status"
    )


def station_from_path_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listed file's station using the legacy rule, which does no validation."""
    comparison = compare_station_rules(Warehouse(spark, data_dir).logger_files)
    return comparison.selectExpr("file_id", "lenient_station AS station")


def classify_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each raw file's feed from the token in its file name."""
    return catalog(Warehouse(spark, data_dir).logger_files).select("file_id", "feed")


def flag_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's header line number and flag files without a header."""
    files, _, layouts = load_logger_inputs(spark, data_dir)
    return files.join(layouts, "file_id", "left").selectExpr(
        "file_id", "header_no", "header_no IS NULL AS is_headerless"
    )


def normalize_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of raw files with a known station and feed, using standard column names."""
    return _load_classified_records(spark, data_dir).select(
        "file_id", "line_no", "station", "feed", "ts", *MEASURES
    )


def split_valid_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validity flag and rejection reason for each logger record with a known station and feed."""
    limits = Warehouse(spark, data_dir).limits
    validated_records = loggers.with_rejection_reason(
        _load_classified_records(spark, data_dir), limits
    )
    return validated_records.selectExpr(
        "file_id", "line_no", "reason IS NULL AS is_valid", "reason"
    )


def write_monthly_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored readings as a CSV tree and return each file's path and line count."""
    site = Site.in_scratch(spark)
    written_files = stores.export_monthly_feeds(
        Warehouse(spark, data_dir).readings, site
    )
    return digest_files(written_files, site.feeds).selectExpr(
        "file_name AS file_path", "n_lines"
    )


def consolidate_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the CSV tree into Parquet datasets and return per-partition statistics."""
    rows = stores.consolidate_feeds(
        spark, _create_site_with_feed_tree(Warehouse(spark, data_dir).feed_lines)
    )
    return rows.groupBy("feed", "station", "file_year").agg(
        *exprs(
            "count(*) AS n_rows",
            "count_if(is_bad) AS n_bad",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
        )
    )


# Read the build inputs.


def source_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected solar and weather input paths in the CSV tree for each requested job."""
    return jobs.with_input_paths(_load_requested_jobs(spark, data_dir)).select(
        *MONTH_KEY, "sd_path", "md_path"
    )


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed files from disk as numbered lines and flag the header lines."""
    source_lines = Warehouse(spark, data_dir).feed_lines
    lines = read_feed_tree(spark, _create_site_with_feed_tree(source_lines).feeds)
    flagged_lines = lines.selectExpr(
        "file_path", "line_no", "line", "line_no = first_line_no AS is_header"
    )
    return restore.with_source_line_numbers(flagged_lines, source_lines, "file_path")


def filter_station_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the CSV lines to data lines, which start with their file's station code."""
    lines = feeds.data_lines(with_headers(Warehouse(spark, data_dir).feed_lines))
    return lines.select("file_path", "line_no", "line")


def scan_station_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse data lines into typed rows, including extra fields, using each file's own header."""
    rows = feeds.parse_data_lines(with_headers(Warehouse(spark, data_dir).feed_lines))
    return rows.selectExpr(
        "file_path",
        "line_no",
        "ts",
        *feeds.NUMBER_COLUMNS,
        _serialize_extra_fields(feeds.EXTRA_FIELDS_SQL),
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line's timestamp and flag whether it is a whole minute in the file's month."""
    rows = feeds.parse_data_lines(with_headers(Warehouse(spark, data_dir).feed_lines))
    return rows.selectExpr(
        "file_path",
        "line_no",
        "ts",
        f"coalesce({clock.IS_ON_MINUTE_GRID}, false) AS on_grid",
    )


def scan_header_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every header template from disk as numbered lines."""
    source_templates = Warehouse(spark, data_dir).templates
    template_dir = Site.in_scratch(spark).templates
    restore.restore_templates(source_templates, template_dir)
    lines = templates.template_lines(read_templates(spark, template_dir))
    return restore.with_source_names(lines, source_templates, "txt")


# Align the feeds to the minute grid.


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last minute of each stored station-month."""
    return _get_stored_months(Warehouse(spark, data_dir)).selectExpr(
        "*", f"{clock.MONTH_START} AS first_minute", f"{clock.MONTH_END} AS last_minute"
    )


def month_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per minute for each requested station-month."""
    return grid.build_minute_grid(_load_requested_jobs(spark, data_dir))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, day-of-year and minute-of-day columns to the grid of the requested months."""
    return grid.with_calendar_fields(month_minute_grid(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored readings of both feeds, keeping the first row per file and timestamp."""
    return deduplicate_readings(
        Warehouse(spark, data_dir).readings, MEASURES, (*FILE_KEY, "ts")
    )


def project_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather rows for months with two readable files, excluding columns already in the solar file or grid."""
    weather_rows = (
        _load_merged_months(spark, data_dir).projected_rows().where("feed = 'MD'")
    )
    return weather_rows.selectExpr(
        *MONTH_KEY, "line_no", "ts", *MEASURES, _serialize_extra_fields("further")
    )


def join_grid_solar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the stored solar measures onto the grid of the requested months."""
    months = _load_requested_jobs(spark, data_dir)
    solar_rows = get_archivable_rows(
        jobs.join_rows_to_jobs(Warehouse(spark, data_dir).solar, months), SOLAR_MEASURES
    )
    return grid.on_grid(months, solar_rows.select(*MINUTE_KEY, *SOLAR_MEASURES))


def join_meteo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the stored solar and weather measures onto the grid of the requested months."""
    months = _load_requested_jobs(spark, data_dir)
    return grid.on_grid(
        months,
        merge_feeds(
            jobs.join_rows_to_jobs(Warehouse(spark, data_dir).readings, months)
        ),
    )


def align_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every month with two readable CSV files, requested or not, to its full grid with all columns."""
    merged_fields_sql = "map_concat(coalesce(solar_fields, map()), coalesce(weather_fields, map())) AS fields"
    conflicting_columns = [f"{name}_sd" for name in feeds.GRID_COLUMNS]
    extra_fields_sql = f"map_filter(fields, (name, field) -> NOT array_contains({string_array(conflicting_columns)}, name))"
    return (
        _load_merged_months(spark, data_dir)
        .minutes()
        .selectExpr("*", merged_fields_sql)
        .selectExpr(
            *(*MINUTE_KEY, "grid_year", "day_of_year", "minute_of_day"),
            *(f"fields['{name}'] AS {name}" for name in conflicting_columns),
            *MEASURES,
            _serialize_extra_fields(extra_fields_sql),
        )
    )


# Format values as record lines.


def fill_float_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored minute's one-decimal measures, filling missing values with -99.9."""
    minutes = _load_measured_minutes(spark, data_dir).select(
        *MINUTE_KEY, *DECIMAL_MEASURES
    )
    return records.fill_decimal_measures(minutes)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each stored minute's integer measures using half-even rounding."""
    return records.round_whole_measures(
        _load_measured_minutes(spark, data_dir).drop(*DECIMAL_MEASURES)
    )


def fill_int_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each stored minute's integer measures, filling missing values with -999."""
    minutes = _load_measured_minutes(spark, data_dir).drop(*DECIMAL_MEASURES)
    return records.round_whole_measures(minutes, MISSING_INTEGER)


def record_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored minute's archive time key: day of month and minute of day."""
    return records.with_time_key(
        _load_measured_minutes(spark, data_dir).select(*MINUTE_KEY)
    )


def format_line1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored minute's first record line: time key, global and direct radiation."""
    return records.with_record_lines(_load_measured_minutes(spark, data_dir)).select(
        *MINUTE_KEY, "first_line"
    )


def format_line2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored minute's second record line: diffuse and long-wave radiation, and weather."""
    return records.with_record_lines(_load_measured_minutes(spark, data_dir)).select(
        *MINUTE_KEY, "second_line"
    )


def explode_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each measured minute from a pair of readable CSV files into its two record lines."""
    _, minutes = _load_tree_months_and_minutes(spark, data_dir)
    return records.record_lines(minutes)


# Assemble lines into archive files.


def archive_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive file name for each stored station-month."""
    return _get_stored_months(Warehouse(spark, data_dir)).selectExpr(
        "*", f"{ARCHIVE_NAME} AS file_name"
    )


def join_station_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested job to its header template and report any template problem."""
    jobs_with_templates = templates.with_template(
        _load_requested_jobs(spark, data_dir), Warehouse(spark, data_dir).templates
    )
    return jobs_with_templates.select(*MONTH_KEY, "template_name", "template_problem")


def stamp_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render header line 2 for each stored station-month with a usable template."""
    warehouse = Warehouse(spark, data_dir)
    months_with_headers = templates.with_template(
        _get_stored_months(warehouse), warehouse.templates
    )
    return months_with_headers.where("template_problem IS NULL").selectExpr(
        *MONTH_KEY, "header[1] AS line"
    )


def order_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body lines, with their file positions, of archives buildable from stored readings."""
    return archive_text.render_body_lines(*_load_jobs_and_minutes(spark, data_dir))


def concat_header_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header lines followed by the body lines of archives buildable from stored readings."""
    return archive_text.archive_lines(*_load_jobs_and_minutes(spark, data_dir))


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archives from the stored readings and return each file's line count, size and digest."""
    return _write_and_digest_archives(spark, data_dir, compressed=False)


def write_archive_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archives from the stored readings directly to gzip and return statistics of the uncompressed text."""
    return _write_and_digest_archives(spark, data_dir, compressed=True)


def build_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requested archives from the CSV tree and return each file's line count, size and digest."""
    site, build = build_in_scratch(Warehouse(spark, data_dir))
    return digest_files(build.written, site.archives).drop("stored_bytes")


# Validate finished archives.


def check_line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted lines with an invalid length."""
    return _get_check_failures(spark, data_dir, "length", detail="n_characters")


def check_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted lines with characters outside printable ASCII, and the position of the first one."""
    return _get_check_failures(spark, data_dir, "character", detail="character_no")


def check_line_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted lines that violate the record layout, and the start of the first invalid field."""
    return _get_check_failures(spark, data_dir, "format", detail="field_start")
