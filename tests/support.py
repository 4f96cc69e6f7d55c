"""Test data builders and a plain-Python reference archive writer for checking Spark job output.

All stations, people and instruments here are fictional.
"""

from __future__ import annotations

import calendar
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sunledger.layout import (
    DECIMAL_MEASURES,
    FEED_FOLDERS,
    MEASURES,
    SOLAR_MEASURES,
    WEATHER_MEASURES,
)
from sunledger.sources.tables import SCHEMAS

MINUTE = timedelta(minutes=1)
SD_HEADER = ",".join(("acronym", "timestamp", *SOLAR_MEASURES))
MD_HEADER = ",".join(("acronym", "timestamp", *WEATHER_MEASURES))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with a warehouse table's schema from tuples or dicts. Missing dict keys become nulls."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_warehouse(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reading(station: str, ts: datetime, line_no: int, **columns) -> dict:
    """Build a reading row that defaults to the monthly file for ``ts`` and is received five minutes after it."""
    defaults = {
        "file_year": ts.year,
        "file_month": ts.month,
        "received_at": ts + 5 * MINUTE,
    }
    return {"station": station, "ts": ts, "line_no": line_no, **defaults, **columns}


def request_row(
    request_id: int, station: str | None, year: int | None, month: int | None
) -> tuple:
    return request_id, station, year, month, datetime(2021, 1, 1) + request_id * MINUTE


def feed_path(station: str, year: int, month: int, feed: str) -> str:
    return f"{station}/{FEED_FOLDERS[feed]}/{year}/{station}_{year}_{month:02d}_{feed}_formatado.csv"


def write_text(
    directory: str, relative_path: str, lines: Iterable[str], end: str = "\n"
) -> Path:
    path = Path(directory, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return path


def read_visible_files(directory: str) -> dict[str, bytes]:
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def _build_instrument_lines(number: int, serial: str, sensitivity: float) -> list[str]:
    unused_band = "XXX      XXX      -1      -1.0000      -1.0000"
    return [
        " -1 -1 -1 Y",
        f"{'Example Optics':30} {'P1':15} {serial:18} 03/15/10 {number:5}",
        "Levelled weekly",
        " -1 -1" + "  -1.000" * 6 + " -1 -1",
        f"{'Example Lab':30} A. Tester",
        f"01/02/10 01/09/10 12{sensitivity:13.4f}       0.0500",
        unused_band,
        unused_band,
        "Microvolts per W/m2",
        "XXX",
    ]


def template_lines(
    number: int = 99,
    position: tuple[float, float] | None = (-9.0, -40.0),
    serial: str = "A100",
    sensitivity: float = 8.5,
) -> list[str]:
    """Build a valid 60-line header template whose first instrument has the given serial and sensitivity."""
    contact_lines = [
        " -1 -1 -1",
        f"{'A. Tester':38} {'+00 5550-0000':20} XXX",
        "XXX",
        "1 Example Road   ",
    ]
    position_line = (
        f"{position[0] + 90:8.3f}{position[1] + 180:8.3f}  250 XXXXX"
        if position
        else "not measured"
    )
    horizon = [(0, 1), (90, 7), (180, 7), (270, 2), *[(-1, -1)] * 7]
    return [
        *(
            "*U0001",
            f"{number:3}  1 2019  1",
            "".join(f"{code:10}" for code in (2, 3, 21, *[-1] * 5)),
        ),
        *("*U0002", *contact_lines, *contact_lines),
        *("*U0003", "Made-up station", "Made-up station", "  "),
        *(
            "*U0004",
            " -1 -1 -1",
            " 16  2",
            "1 Example Road",
            "XXX",
            "XXX",
            position_line,
            " -1 -1 -1",
        ),
        *["".join(f"{azimuth:4}{elevation:3}" for azimuth, elevation in horizon)] * 3,
        *("*U0007", " -1 -1 -1", *["XXX"] * 5, "N N Y N N N"),
        *(
            "*U0008",
            *_build_instrument_lines(901, serial, sensitivity),
            *_build_instrument_lines(902, "B200", 7.25),
        ),
        *("*U0009", " -1 -1 -1         2   901 -1", " -1 -1 -1         3   902 -1"),
        "*U0100",
    ]


def template_row(station: str, **options) -> tuple[str, str]:
    return f"header_{station.lower()}.txt", "\n".join(template_lines(**options))


def printed(value: float | None, is_decimal: bool) -> str:
    if is_decimal:
        return "-99.9" if value is None or math.isnan(value) else format(value, ".1f")
    return str(round(value)) if value is not None and math.isfinite(value) else "-999"


def format_record_lines(ts: datetime, values: Mapping[str, float | None]) -> list[str]:
    """Format one minute of readings as a two-line fixed-width record."""
    fields = tuple(
        printed(values.get(measure), measure in DECIMAL_MEASURES)
        for measure in MEASURES
    )
    return [
        "%3d%5d%7s%6s%5s%5s%7s%6s%5s%5s"
        % (ts.day, ts.hour * 60 + ts.minute, *fields[:8]),
        "         %6s%6s%5s%5s%7s%6s%5s%5s%9s%6s%5s" % fields[8:],
    ]


def build_stamped_header(year: int, month: int, **options) -> list[str]:
    first_line, _, *remaining_lines = template_lines(**options)
    return [first_line, f" 99{month:3}{year:5}  1", *remaining_lines]


def build_archive_bytes(
    year: int, month: int, values_by_ts: Mapping[datetime, Mapping]
) -> bytes:
    """Build the full contents of a monthly archive using the default header template."""
    _, days_in_month = calendar.monthrange(year, month)
    timestamps = (
        datetime(year, month, 1) + offset * MINUTE
        for offset in range(days_in_month * 1440)
    )
    body = [
        line
        for ts in timestamps
        for line in format_record_lines(ts, values_by_ts.get(ts, {}))
    ]
    return "".join(
        line + "\n" for line in build_stamped_header(year, month) + body
    ).encode()
