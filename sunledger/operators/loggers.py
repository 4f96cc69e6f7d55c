"""Raw logger files: detecting the header, standardising its column names and parsing the records.

``files`` is a catalog or a subset of one, ``lines`` has (file_id, line_no, line), and ``aliases`` maps
each lower-case raw_name to a standard_name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sunledger.errors import require_empty
from sunledger.functions import text
from sunledger.functions.sql import (
    any_of,
    exprs,
    comma_join,
    string_literal,
    nan_as_null,
)
from sunledger.layout import FEED_MEASURES, MEASURES, WIND_MEASURES
from sunledger.operators.columns import with_columns_no_pushdown
from sunledger.operators.rules import Limits
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import stage_table

_MISSING_PATTERN = "(?i:nan)?"


def _strip_field_sql(field: str) -> str:
    """Return SQL that strips surrounding whitespace and double quotes from a field."""
    return text.strip_whitespace(field, also='"')


def _parse_timestamp_sql(field: str) -> str:
    return text.timestamp(_strip_field_sql(field))


def _whole_field_regex(pattern: str) -> str:
    return string_literal(rf'(?:^|,)[\s"]*+({pattern})[\s"]*+(?=,|\z)')


def matching_fields_sql(pattern: str) -> str:
    """Return SQL that extracts the stripped fields of ``line`` matching ``pattern``, without needing the header."""
    return f"regexp_extract_all(line, {_whole_field_regex(pattern)}, 1)"


# True if any field of ``line`` is a valid timestamp.
HAS_TIMESTAMP = (
    f"exists({matching_fields_sql(f'{text.DATE} {text.TIME_OF_DAY}')},"
    " field -> try_cast(field AS TIMESTAMP_NTZ) IS NOT NULL)"
)


def _cells(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per field, with its 0-based index as ``place`` and normalized text as raw_name."""
    fields = lines.selectExpr(
        "*", "posexplode(split(lower(line), ',')) AS (place, field)"
    )
    return fields.selectExpr(
        *lines.columns, "place", f"{_strip_field_sql('field')} AS raw_name"
    )


def _has_timestamp_alias_sql(aliases: DataFrame) -> str:
    """Return a SQL predicate that checks ``line`` for one of the few timestamp aliases, without splitting it."""
    timestamp_aliases = aliases.where(
        f"standard_name = 'timestamp' AND raw_name = {_strip_field_sql('raw_name')}"
    )
    names = sorted(
        {
            row.raw_name
            for row in timestamp_aliases.where("NOT contains(raw_name, ',')").collect()
        }
    )
    pattern = "|".join(
        "".join(rf"\x{{{ord(character):x}}}" for character in name) for name in names
    )
    contains_alias = any_of(
        f"contains(lower(line), {string_literal(name)})" for name in names
    )
    return f"{contains_alias} AND lower(line) RLIKE {_whole_field_regex(pattern)}"


def header_cells(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the fields of each file's header, which is the first line with a name that maps to ``timestamp``.

    Columns are file_id, header_no, place, raw_name and standard_name, which is null if unmapped.
    """
    headers = (
        lines.where(_has_timestamp_alias_sql(aliases))
        .groupBy("file_id")
        .agg(*exprs("min(line_no) AS header_no", "min_by(line, line_no) AS line"))
    )
    return skew_aware_join(
        _cells(headers).drop("line"), aliases, ["raw_name"], "left", salt_by=["file_id"]
    )


def _aggregate_layouts(
    header_fields: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    def first_index_sql(name: str) -> str:
        column = "raw_name" if name in WIND_MEASURES else "standard_name"
        return f"min(IF({column} = '{name}', place, NULL))"

    return header_fields.groupBy("file_id", "header_no").agg(
        *exprs(
            "int(count(*)) AS n_fields",
            f"{first_index_sql('timestamp')} AS time_place",
            f"array({comma_join(map(first_index_sql, measures))}) AS places",
        )
    )


def detect_header_layouts(
    lines: DataFrame, aliases: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one row per file with a header: header_no, n_fields, time_place and places (``measures`` indices).

    The wind columns have no aliases and are matched by their raw names.
    """
    return _aggregate_layouts(header_cells(lines, aliases), measures)


def _parse_timestamped_lines(lines_with_layout: DataFrame) -> DataFrame:
    """Add ``fields`` and ts, keeping only the lines with a valid timestamp at index ``time_place``."""
    split_lines = with_columns_no_pushdown(lines_with_layout, fields="split(line, ',')")
    return with_columns_no_pushdown(
        split_lines, ts=_parse_timestamp_sql("get(fields, time_place)")
    ).where("ts IS NOT NULL")


def _with_measures(
    timestamped_lines: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse the measures at the indices in ``places``. In the ``numbers`` array, NaN marks an unparseable field."""
    fields = f"transform(places, place -> {_strip_field_sql('get(fields, place)')})"
    parsed = with_columns_no_pushdown(
        timestamped_lines,
        numbers=f"transform({fields}, field -> {text.reading('field', _MISSING_PATTERN)})",
    )
    return parsed.selectExpr(
        "*",
        *(
            f"{nan_as_null(f'numbers[{index}]')} AS {name}"
            for index, name in enumerate(measures)
        ),
    )


def parse_logger_records(
    files: DataFrame,
    lines: DataFrame,
    layouts: DataFrame,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Parse the timestamped lines after each file's header, using that header's layout.

    Rows have the source line, the file's station and feed, ts, the layouts' ``measures``, n_garbled and
    ``ragged``, which is true if the line's field count differs from the header's.
    """
    file_layouts = files.select("file_id", "station", "feed").join(layouts, "file_id")
    after_header = skew_aware_join(lines, file_layouts, ["file_id"]).where(
        "line_no > header_no"
    )
    return _with_measures(_parse_timestamped_lines(after_header), measures).selectExpr(
        "*",
        "size(filter(numbers, number -> isnan(number))) AS n_garbled",
        "size(fields) != n_fields AS ragged",
    )


def with_rejection_reason(
    records: DataFrame,
    limits: Limits,
    feed_measures: Mapping[str, Sequence[str]] = FEED_MEASURES,
) -> DataFrame:
    """Add ``reason``: null for a valid record, otherwise a comma-separated list of all failed checks.

    ``records`` is the output of :func:`parse_logger_records` for the measures in ``feed_measures``.
    Only the measures of the file's own feed are validated, and missing values are valid.
    """
    error_conditions = {"ragged": "ragged"}
    for index, (feed, measure) in enumerate(
        (feed, name) for feed in feed_measures for name in feed_measures[feed]
    ):
        error_conditions[f"garbled:{measure}"] = (
            f"feed = '{feed}' AND isnan(numbers[{index}])"
        )
        error_conditions[f"out_of_range:{measure}"] = (
            f"feed = '{feed}' AND {limits.broken(measure)}"
        )
    labels = comma_join(
        f"IF({condition}, '{label}', NULL)"
        for label, condition in error_conditions.items()
    )
    reason = f"IF({any_of(error_conditions.values())}, array_join(array_compact(array({labels})), ','), NULL)"
    return records.selectExpr("*", f"{reason} AS reason")


def find_headerless_files(
    files: DataFrame, lines: DataFrame, layouts: DataFrame, fail: bool = False
) -> DataFrame:
    """Return the files without a header, with the number of timestamped lines lost by skipping each one.

    If ``fail`` is true, raise :class:`InputError` for such files instead of reporting them.
    """
    headerless = files.join(layouts, "file_id", "anti")
    if fail:
        require_empty(headerless.select("file_path"), "Logger files without a header")
    headerless = stage_table(
        headerless.select("file_id", "file_path", "station", "feed")
    )
    line_counts = (
        skew_aware_join(lines, headerless, ["file_id"], "semi")
        .groupBy("file_id")
        .agg(
            *exprs("count(*) AS n_lines", f"count_if({HAS_TIMESTAMP}) AS n_timed_lines")
        )
    )
    report = headerless.rows.join(line_counts, "file_id", "left").fillna(
        0, ["n_lines", "n_timed_lines"]
    )
    return report.selectExpr("*", "IF(n_lines = 0, 'empty', 'no_header') AS reason")


def recover_records(
    files: DataFrame, lines: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Parse the lines of headerless files using the header of another file (the donor) from the same station.

    A donor's header must match the line's field count and the index of a timestamp in the line.
    Donors are first deduplicated to the lowest file_id per join key, so a line matches at most one
    donor per timestamp field, however many files the station has.
    """
    join_keys = ["station", "n_fields", "time_place"]
    station_files = files.where("station IS NOT NULL").select("file_id", "station")
    file_layouts = stage_table(station_files.join(layouts, "file_id", "left"))
    donors = (
        file_layouts.rows.where("header_no IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            *exprs("min(file_id) AS donor_file_id", "min_by(places, file_id) AS places")
        )
    )
    headerless_lines = skew_aware_join(
        lines, file_layouts.where("header_no IS NULL"), ["file_id"]
    )
    fields = headerless_lines.selectExpr(
        "file_id", "line_no", "station", "split(line, ',') AS fields"
    ).selectExpr(
        "*", "size(fields) AS n_fields", "posexplode(fields) AS (time_place, field)"
    )
    timestamps = fields.selectExpr("*", f"{_parse_timestamp_sql('field')} AS ts").where(
        "ts IS NOT NULL"
    )
    best_matches = (
        skew_aware_join(timestamps, donors, join_keys, salt_by=["file_id", "line_no"])
        .groupBy("file_id", "line_no")
        .agg(
            *exprs(
                "min_by(struct(donor_file_id, station, ts, fields, places), donor_file_id) AS best"
            )
        )
    )
    return _with_measures(best_matches.select("file_id", "line_no", "best.*")).select(
        "file_id", "line_no", "donor_file_id", "station", "ts", *MEASURES
    )


def find_unmapped_columns(
    files: DataFrame, lines: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return header names without an alias, with counts of the files, stations and numeric values for each."""
    header_fields = stage_table(
        header_cells(lines, aliases).join(files.select("file_id", "station"), "file_id")
    ).rows
    unmapped_fields = header_fields.where("standard_name IS NULL AND raw_name != ''")
    unmapped_columns = unmapped_fields.groupBy("file_id", "station", "raw_name").agg(
        *exprs("min(place) AS place")
    )
    layouts = _aggregate_layouts(header_fields).select(
        "file_id", "header_no", "time_place"
    )

    timestamped_lines = _parse_timestamped_lines(
        skew_aware_join(lines, layouts, ["file_id"]).where("line_no > header_no")
    )
    lines_by_column = skew_aware_join(
        timestamped_lines, unmapped_columns.drop("station"), ["file_id"]
    )
    value_counts = lines_by_column.groupBy("raw_name").agg(
        *exprs(
            f"count({text.number(_strip_field_sql('get(fields, place)'))}) AS n_values"
        )
    )
    usage_counts = unmapped_columns.groupBy("raw_name").agg(
        *exprs("count(*) AS n_files", "count(DISTINCT station) AS n_stations")
    )
    return usage_counts.join(value_counts, "raw_name", "left").fillna(0, ["n_values"])
