"""Catalog raw logger files by the station, feed and year parsed from their paths."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions.sql import exprs
from sunledger.functions.text import matches
from sunledger.operators.columns import with_columns_no_pushdown

# Collection folders, each containing one subfolder per station.
COLLECTION_FOLDERS = ("coleta", "historico", "coleta_manual", "garimpo")
# File name tokens that identify the feed, in order of precedence, and the default when none matches.
FEED_TOKENS = {"_AMB": "MD", "_RAD": "SD"}
UNKNOWN_FEED = "INDEFINIDO"
# The only folder the legacy station rule recognizes, and its default when no station is found.
LENIENT_FOLDER = "coleta"
LENIENT_UNKNOWN = "desconhecido"

_PATH_SEGMENTS_SQL = """aggregate(split(file_path, '/'), CAST(array() AS ARRAY<STRING>), (kept, segment) ->
    CASE WHEN segment IN ('', '.') THEN kept
         WHEN segment = '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
         ELSE concat(kept, array(segment)) END)"""


def _segment_after_sql(folder_pattern: str) -> str:
    match_flags = (
        f"transform(segments, segment -> {matches('segment', folder_pattern)})"
    )
    return f"get(segments, nullif(int(array_position({match_flags}, true)), 0))"


_STATION_CANDIDATE_SQL = _segment_after_sql(f"(?i:{'|'.join(COLLECTION_FOLDERS)})")
_STATION_SQL = f"IF({matches('candidate', '[A-Za-z]{3}')}, lower(candidate), NULL)"


def _with_path_segments(listing: DataFrame) -> DataFrame:
    """Add the normalized path ``segments`` and ``candidate``, the segment after the first collection folder."""
    return with_columns_no_pushdown(listing, segments=_PATH_SEGMENTS_SQL).selectExpr(
        "*", f"{_STATION_CANDIDATE_SQL} AS candidate"
    )


def catalog(listing: DataFrame) -> DataFrame:
    """Return the listing's ``.dat`` files with station, feed, file_year and the station parsing status.

    Paths without a valid station are kept, with status invalid_station or not_found.
    """
    feed_clauses = (
        f"WHEN contains(name, '{token}') THEN '{feed}'"
        for token, feed in FEED_TOKENS.items()
    )
    is_year_folder = f"index < size(segments) - 1 AND {matches('segment', '[0-9]{4}')}"
    dat_files = _with_path_segments(listing.where("endswith(file_path, '.dat')"))
    return dat_files.selectExpr("*", "try_element_at(segments, -1) AS name").selectExpr(
        *listing.columns,
        f"{_STATION_SQL} AS station",
        f"CASE {' '.join(feed_clauses)} ELSE '{UNKNOWN_FEED}' END AS feed",
        f"int(try_element_at(filter(segments, (segment, index) -> {is_year_folder}), -1)) AS file_year",
        f"""CASE WHEN candidate IS NULL THEN 'not_found'
                 WHEN {_STATION_SQL} IS NULL THEN 'invalid_station' ELSE 'ok' END AS status""",
    )


def filter_identified_files(files: DataFrame) -> DataFrame:
    """Return the cataloged files whose station and feed are both known."""
    return files.where(f"station IS NOT NULL AND feed != '{UNKNOWN_FEED}'")


def compare_station_rules(listing: DataFrame) -> DataFrame:
    """Compare each file's station under the legacy, unvalidated rule and the strict rule."""
    stations = _with_path_segments(listing).selectExpr(
        "file_id",
        f"coalesce({_segment_after_sql(LENIENT_FOLDER)}, '{LENIENT_UNKNOWN}') AS lenient_station",
        f"{_STATION_SQL} AS strict_station",
    )
    return stations.selectExpr(
        "*", "strict_station <=> lower(lenient_station) AS agree"
    )


def summarize_catalog(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up file and line counts by station, feed and year, with ``*`` marking subtotals."""
    rollup_columns = ("station", "feed", "file_year")
    with_line_counts = files.join(
        lines.groupBy("file_id").agg(*exprs("count(*) AS n")), "file_id", "left"
    )
    with_defaults = with_line_counts.selectExpr(
        "coalesce(station, 'unknown') AS station",
        "feed",
        "coalesce(lpad(string(file_year), 4, '0'), 'unknown') AS file_year",
        "coalesce(n, 0) AS n",
        "modified_at",
    )
    totals = with_defaults.rollup(*rollup_columns).agg(
        *exprs(
            "count(*) AS n_files",
            "count_if(n = 0) AS n_empty",
            "sum(n) AS n_lines",
            "max(modified_at) AS last_modified",
        )
    )
    return totals.fillna("*", subset=list(rollup_columns))
