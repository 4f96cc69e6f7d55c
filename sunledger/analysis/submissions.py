"""Audit submitted archives, reconcile them with stored readings and report the submission backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions.clock import FIRST_DAY, MINUTES_PER_DAY
from sunledger.functions.names import ARCHIVE_NAME
from sunledger.functions.sql import any_of, exprs, is_finite, comma_join, string_array
from sunledger.layout import MEASURE_FIELDS, MEASURES, MONTH_KEY, SOLAR_MEASURES
from sunledger.operators.archive_reading import (
    Archives,
    pair_body_lines,
    parse_valid_records,
)
from sunledger.operators.columns import with_columns_no_pushdown, unpivot_measures
from sunledger.operators.ordering import LINE_BLOCK, with_previous
from sunledger.operators.readings import (
    MINUTE_KEY,
    deduplicate_readings,
    get_archivable_rows,
    merge_feeds,
)
from sunledger.operators.records import format_values_sql
from sunledger.operators.skew import skew_aware_join
from sunledger.operators.templates import with_template
from sunledger.workspace import stage_table

# Values strictly between these bounds fit every field and cannot be formatted as a missing-value code.
_SAFE_LOW, _SAFE_HIGH = -99, 9999


def audit_minutes(archives: Archives) -> DataFrame:
    """Count missing, duplicate, out-of-order and invalid minutes in each archive with a header month."""
    records = parse_valid_records(pair_body_lines(archives)).where(
        "header_month IS NOT NULL"
    )
    records = stage_table(records.select("file_name", "line_no", "ts")).rows
    valid_minutes = with_previous(
        records.where("ts IS NOT NULL"), ["file_name"], "ts", "line_no", LINE_BLOCK
    )
    invalid_minutes = records.where("ts IS NULL").selectExpr(
        "file_name", "ts", "ts AS previous"
    )
    counts = (
        valid_minutes.union(invalid_minutes)
        .groupBy("file_name")
        .agg(
            *exprs(
                "count(DISTINCT ts) AS present_minutes",
                "count(ts) - count(DISTINCT ts) AS repeated",
                "count_if(ts < previous) AS backward",
                "count_if(ts IS NULL) AS impossible",
            )
        )
    )
    month_code = (
        "lpad(string(month(header_month) * 100 + year(header_month) % 100), 4, '0')"
    )
    files = archives.files.where("header_month IS NOT NULL").selectExpr(
        "file_name",
        f"substr(file_name, 4, 4) = {month_code} AS name_matches",
        f"day(last_day(header_month)) * {MINUTES_PER_DAY}L AS expected_minutes",
    )
    return (
        files.join(counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            *files.columns,
            "present_minutes",
            "expected_minutes - present_minutes AS absent_minutes",
            "repeated",
            "backward",
            "impossible",
        )
    )


def reconcile(archives: Archives, solar: DataFrame) -> DataFrame:
    """Compare submitted values with the stored readings, per submitted month and solar measure."""
    stored_files = (
        solar.select(*MONTH_KEY)
        .distinct()
        .selectExpr("*", f"{ARCHIVE_NAME} AS file_name", f"{FIRST_DAY} AS header_month")
    )
    matched_files = stored_files.join(
        archives.files, ["file_name", "header_month"], "semi"
    )
    staged_matches = stage_table(matched_files.drop("header_month"))

    records = skew_aware_join(
        parse_valid_records(pair_body_lines(archives)), staged_matches, ["file_name"]
    )
    submitted = deduplicate_readings(
        records.where("ts IS NOT NULL"), SOLAR_MEASURES, MINUTE_KEY
    ).selectExpr(
        *MINUTE_KEY,
        f"CAST(array({comma_join(SOLAR_MEASURES)}) AS ARRAY<DOUBLE>) AS submitted",
    )
    formatted_values = format_values_sql(MEASURE_FIELDS[: len(SOLAR_MEASURES)])
    parse_formatted = f"(value, text) -> IF({is_finite('value')}, double(text), NULL)"
    stored = get_archivable_rows(
        skew_aware_join(solar, staged_matches, MONTH_KEY), SOLAR_MEASURES
    ).selectExpr(
        *MINUTE_KEY,
        f"zip_with(array({comma_join(SOLAR_MEASURES)}), {formatted_values}, {parse_formatted}) AS stored",
    )

    count_conditions = {
        "n_equal": "submitted = stored",
        "n_different": "submitted != stored",
        "n_only_archive": "submitted IS NOT NULL AND stored IS NULL",
        "n_only_stored": "submitted IS NULL AND stored IS NOT NULL",
    }
    minutes = submitted.join(stored, list(MINUTE_KEY), "full").selectExpr(
        "station",
        "year(ts) AS file_year",
        "month(ts) AS file_month",
        "submitted",
        "stored",
    )
    # Add a placeholder row per matched month so months with nothing to compare still appear in the result.
    minutes = minutes.unionByName(
        staged_matches.rows.select(*MONTH_KEY), allowMissingColumns=True
    )
    values = minutes.selectExpr(
        "*", f"explode(sequence(0, {len(SOLAR_MEASURES) - 1})) AS at"
    ).selectExpr(*MONTH_KEY, "at", "submitted[at] AS submitted", "stored[at] AS stored")
    counts = values.groupBy(*MONTH_KEY, "at").agg(
        *exprs(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in count_conditions.items()
            )
        )
    )
    measure_expr = f"{string_array(SOLAR_MEASURES)}[at] AS measure"
    return counts.selectExpr(
        f"{ARCHIVE_NAME} AS file_name", measure_expr, *count_conditions
    )


def find_unsafe_values(readings: DataFrame) -> DataFrame:
    """Find archivable values in either feed that would overflow their field or match its missing-value code."""
    outside_safe_range = any_of(
        f"{name} <= {_SAFE_LOW} OR {name} >= {_SAFE_HIGH}" for name in MEASURES
    )
    minutes = with_columns_no_pushdown(
        merge_feeds(readings).where(outside_safe_range),
        texts=format_values_sql(MEASURE_FIELDS),
    )
    fields_by_name = {field.name: field for field in MEASURE_FIELDS}
    values = unpivot_measures(
        minutes,
        MINUTE_KEY,
        MEASURES,
        reading=lambda measure: measure,
        printed=lambda measure: f"texts[{MEASURES.index(measure)}]",
        width=lambda measure: str(fields_by_name[measure].width),
        code=lambda measure: f"'{fields_by_name[measure].missing_code}'",
    )
    unsafe_values = values.where(
        f"{is_finite('reading')} AND (length(printed) > width OR printed = code)"
    )
    problem_expr = "IF(printed = code, 'looks_missing', 'too_wide') AS problem"
    return unsafe_values.selectExpr(
        *MINUTE_KEY, "measure", "reading", "printed", problem_expr
    )


def build_submission_backlog(
    readings: DataFrame, submitted: DataFrame, requests: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return each stored station-month's status: submitted, missing a feed or template, requested or not requested."""
    station_months = readings.groupBy(*MONTH_KEY).agg(
        *exprs(
            f"{ARCHIVE_NAME} AS file_name",
            "count_if(feed = 'SD') AS solar_rows",
            "count_if(feed = 'MD') AS weather_rows",
        )
    )
    latest_requests = requests.groupBy(*MONTH_KEY).agg(
        *exprs("max(requested_at) AS last_requested_at")
    )
    submitted_files = (
        submitted.select("file_name").distinct().selectExpr("*", "true AS is_sent")
    )
    joined = station_months.join(latest_requests, list(MONTH_KEY), "left").join(
        submitted_files, "file_name", "left"
    )
    return with_template(joined, templates).selectExpr(
        *station_months.columns,
        "last_requested_at",
        """CASE WHEN is_sent THEN 'submitted'
                WHEN solar_rows = 0 OR weather_rows = 0 THEN 'missing_feed'
                WHEN template_problem IS NOT NULL THEN 'no_template'
                WHEN last_requested_at IS NOT NULL THEN 'requested'
                ELSE 'not_requested' END AS status""",
    )
