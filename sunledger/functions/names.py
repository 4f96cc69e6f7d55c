"""Station-month file names and paths, built from the station, file_year and file_month columns."""

from __future__ import annotations

from sunledger.functions.text import matches
from sunledger.layout import FEED_FOLDERS

IS_VALID_STATION = matches("station", "[A-Z]{3}")

_MM = "lpad(string(file_month), 2, '0')"
_YY = "lpad(string(file_year % 100), 2, '0')"
_YYYY = "lpad(string(file_year), 4, '0')"

ARCHIVE_NAME = f"concat(lower(station), {_MM}, {_YY}, '.dat')"
ARCHIVE_NAME_PATTERN = r"[a-z]{3}\d{4}\.dat"
TEMPLATE_NAME = "concat('header_', lower(station), '.txt')"

_FEED_NAME_PATTERN = r"([A-Z]{3})_(\d{4})_(0[1-9]|1[0-2])_([A-Z]{2})_formatado\.csv\z"


def feed_path(feed: str) -> str:
    """Return the path of a feed's monthly CSV, relative to the root of the CSV tree."""
    folder_cases = " ".join(
        f"WHEN '{code}' THEN '{folder}'" for code, folder in FEED_FOLDERS.items()
    )
    file_name = f"concat_ws('_', station, {_YYYY}, {_MM}, {feed}, 'formatado.csv')"
    return f"concat(station, '/', CASE {feed} {folder_cases} END, '/', {_YYYY}, '/', {file_name})"


def feed_suffixes(*feeds: str) -> list[str]:
    """Return the monthly CSV file name suffix for each of the given feeds."""
    return [f"_{feed}_formatado.csv" for feed in feeds]


def feed_glob(*feeds: str) -> str:
    """Return a file name glob that matches the monthly CSVs of the given feeds."""
    return f"*{{{','.join(feed_suffixes(*feeds))}}}"


def parse_feed_name(path: str) -> dict[str, str]:
    """Return expressions that extract feed, station, file_year and file_month from a monthly CSV path."""
    station, year, month, feed = (
        f"regexp_extract({path}, r'{_FEED_NAME_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    return {
        "feed": feed,
        "station": station,
        "file_year": f"try_cast({year} AS INT)",
        "file_month": f"try_cast({month} AS INT)",
    }
