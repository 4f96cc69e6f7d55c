"""Deriving buildable jobs from the request log. Each job is one station-month and produces one archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.names import ARCHIVE_NAME, IS_VALID_STATION, feed_path
from sunledger.functions.sql import exprs, over
from sunledger.layout import MEASURES, MONTH_KEY
from sunledger.operators.feeds import has_all_columns_sql
from sunledger.operators.skew import skew_aware_join, prefilter_by_keys
from sunledger.operators.templates import with_template
from sunledger.workspace import stage_table

READY = "ready"

_SD_PATH = feed_path("'SD'")
_MD_PATH = feed_path("'MD'")
_IS_VALID_JOB = (
    f"coalesce({IS_VALID_STATION} AND file_year BETWEEN 1000 AND 9999"
    " AND file_month BETWEEN 1 AND 12, false)"
)


def create_single_request(
    spark: SparkSession, station: str, year: int, month: int
) -> DataFrame:
    """Create a request log with a single request for one station-month, timestamped with the current time."""
    return spark.sql(
        "SELECT 1L AS request_id, :station AS station, int(:year) AS file_year,"
        " int(:month) AS file_month, convert_timezone('UTC', localtimestamp()) AS requested_at",
        args={"station": station, "year": year, "month": month},
    )


def deduplicate_requests(requests: DataFrame, counted: bool = False) -> DataFrame:
    """Return one row per station-month as entered, with n_requests if ``counted``. file_name is null if invalid."""
    count_exprs = ["count(DISTINCT request_id) AS n_requests"] if counted else []
    distinct_requests = requests.groupBy(*MONTH_KEY).agg(
        *exprs(
            "max(request_id) AS last_request_id",
            "max(requested_at) AS last_requested_at",
            *count_exprs,
        )
    )
    return distinct_requests.selectExpr(
        "*", f"IF({_IS_VALID_JOB}, {ARCHIVE_NAME}, NULL) AS file_name"
    )


def get_requested_jobs(requests: DataFrame) -> DataFrame:
    """Return the distinct valid requests: a three-letter uppercase station, a four-digit year and a valid month."""
    return deduplicate_requests(requests.where(_IS_VALID_JOB))


def with_input_paths(jobs: DataFrame) -> DataFrame:
    """Add sd_path and md_path, the expected paths of a job's two input files in the CSV tree."""
    return jobs.selectExpr(
        "*",
        f"IF({_IS_VALID_JOB}, {_SD_PATH}, NULL) AS sd_path",
        f"IF({_IS_VALID_JOB}, {_MD_PATH}, NULL) AS md_path",
    )


def get_feed_paths(jobs: DataFrame) -> DataFrame:
    """Return the file_path of every CSV file that the jobs read."""
    return jobs.selectExpr(f"explode(array({_SD_PATH}, {_MD_PATH})) AS file_path")


def filter_lines_for_jobs(feed_lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Filter (file_path, line_no, line) rows to those in the jobs' CSV files."""
    return skew_aware_join(feed_lines, get_feed_paths(jobs), ["file_path"], "semi")


def _with_status(
    candidates: DataFrame, input_problem: str, partition_column: str = "file_name"
) -> DataFrame:
    """Add status to rows with a template_problem column.

    Years a century apart share an archive name; the latest buildable request supersedes the others.
    """
    validated = candidates.selectExpr(
        "*", f"coalesce({input_problem}, template_problem) AS problem"
    )
    latest_valid_id = (
        f"max(IF(problem IS NULL, last_request_id, NULL)) {over([partition_column])}"
    )
    status = f"coalesce(problem, IF(last_request_id = {latest_valid_id}, '{READY}', 'superseded'))"
    return validated.selectExpr(
        "* EXCEPT (problem, template_name, template_problem)", f"{status} AS status"
    )


def with_request_status(
    distinct_requests: DataFrame, file_summaries: DataFrame
) -> DataFrame:
    """Add status to distinct requests with their headers: the first reason each cannot be built, or ``ready``.

    ``file_summaries`` describes the available CSV files. The result also includes sd_named, the solar file's
    header bitmask. A single shuffle co-locates all requests and files with the same archive name.
    """
    requests = distinct_requests.selectExpr(
        "*", "coalesce(file_name, string(last_request_id)) AS rivals"
    )
    files = file_summaries.where("feed IN ('SD', 'MD')").selectExpr(
        f"{ARCHIVE_NAME} AS rivals", *MONTH_KEY, "feed", "named", "bad_lines"
    )
    month_window = over(["rivals", *MONTH_KEY])
    combined = (
        requests.unionByName(files, allowMissingColumns=True)
        .repartition("rivals")
        .selectExpr(
            *requests.columns,
            "feed",
            f"max(IF(feed = 'SD', named, NULL)) {month_window} AS sd_named",
            f"max(IF(feed = 'MD', named, NULL)) {month_window} AS md_named",
            f"sum(bad_lines) {month_window} AS bad_lines",
        )
    )
    problem = f"""
        CASE WHEN file_name IS NULL THEN 'bad_arguments'
             WHEN sd_named IS NULL THEN 'missing_sd'
             WHEN md_named IS NULL THEN 'missing_md'
             WHEN NOT {has_all_columns_sql('(sd_named & md_named)', ['timestamp'])} THEN 'no_timestamp'
             WHEN bad_lines > 0 THEN 'bad_line'
             WHEN NOT {has_all_columns_sql('(sd_named | md_named)', MEASURES)} THEN 'missing_measure' END"""
    return _with_status(combined.where("feed IS NULL"), problem, "rivals").drop(
        "feed", "rivals"
    )


def build_request_report(validated_requests: DataFrame) -> DataFrame:
    """Report the status, request count and paths of each requested station-month. Requires n_requests."""
    return with_input_paths(validated_requests).select(
        "last_request_id",
        *MONTH_KEY,
        "n_requests",
        "status",
        "sd_path",
        "md_path",
        "file_name",
    )


def get_jobs_with_both_feeds(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the requested jobs that have both SD and MD data in ``rows``."""
    jobs = get_requested_jobs(requests)
    feed_coverage = (
        prefilter_by_keys(rows, jobs, MONTH_KEY)
        .groupBy(*MONTH_KEY)
        .agg(*exprs("bool_or(feed = 'SD') AND bool_or(feed = 'MD') AS has_both"))
    )
    return jobs.join(feed_coverage.where("has_both"), list(MONTH_KEY), "semi")


def jobs_from_stored_files(
    requests: DataFrame, rows: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return the jobs that can be built from stored readings, one per archive name, with their rendered header."""
    validated = _with_status(
        with_template(get_jobs_with_both_feeds(requests, rows), templates),
        input_problem="NULL",
    )
    return validated.where(f"status = '{READY}'").drop("status")


def join_rows_to_jobs(rows: DataFrame, jobs: DataFrame, *columns: str) -> DataFrame:
    """Inner-join readings to their jobs by station-month, adding the jobs' ``columns``."""
    staged_jobs = stage_table(jobs.select(*MONTH_KEY, *columns))
    return skew_aware_join(
        prefilter_by_keys(rows, staged_jobs.rows, MONTH_KEY), staged_jobs, MONTH_KEY
    )
