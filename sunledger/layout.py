"""Measure columns and the fixed-width layout of archive records."""

from __future__ import annotations

from typing import NamedTuple

# Global, direct, diffuse and downward long-wave radiation, each aggregated per minute.
QUANTITIES = ("glo", "dir", "dif", "lw_calc")
STATISTICS = ("avg", "std", "min", "max")

SOLAR_MEASURES = tuple(
    f"{quantity}_{statistic}" for quantity in QUANTITIES for statistic in STATISTICS
)
SOLAR_MEANS = tuple(f"{quantity}_avg" for quantity in QUANTITIES)
WEATHER_MEASURES = ("tp_sfc", "humid_sfc", "press")
WIND_MEASURES = ("ws_avg", "wd_avg")
MEASURES = SOLAR_MEASURES + WEATHER_MEASURES

# Each feed's directory in the monthly CSV tree, and the measures it contributes to an archive.
FEED_FOLDERS = {"SD": "Solarimetricos", "MD": "Meteorologicos", "WD": "Anemometricos"}
FEED_MEASURES = {"SD": SOLAR_MEASURES, "MD": WEATHER_MEASURES}

# Key columns that identify the station-month of a stored file, CSV feed file or archive.
MONTH_KEY = ("station", "file_year", "file_month")

# Archive format: the end-of-header marker, the header width and the missing-value codes.
BODY_MARKER = "*U0100"
HEADER_WIDTH = 80
MISSING_INTEGER = -999
MISSING_DECIMAL = -99.9

DECIMAL_MEASURES = (
    "glo_std",
    "dir_std",
    "dif_std",
    "lw_calc_std",
    "tp_sfc",
    "humid_sfc",
)


class Field(NamedTuple):
    """A right-aligned field of a record line; ``start`` is a 1-based character position."""

    name: str
    start: int
    width: int

    @property
    def decimal(self) -> bool:
        """Whether the value is formatted with one decimal place rather than as an integer."""
        return self.name in DECIMAL_MEASURES

    @property
    def missing_code(self) -> str:
        return str(MISSING_DECIMAL if self.decimal else MISSING_INTEGER)


class RecordLine(NamedTuple):
    """One line of a two-line minute record: ``indent`` spaces followed by undelimited fields."""

    indent: int
    fields: tuple[Field, ...]

    @property
    def length(self) -> int:
        return self.indent + sum(field.width for field in self.fields)


def _build_record_line(indent: int, **widths: int) -> RecordLine:
    fields, start = [], indent + 1
    for name, width in widths.items():
        fields.append(Field(name, start, width))
        start += width
    return RecordLine(indent, tuple(fields))


# Field widths for the two lines of each per-minute archive record.
FIRST_LINE = _build_record_line(
    indent=0,
    day_of_month=3,
    minute_of_day=5,
    glo_avg=7,
    glo_std=6,
    glo_min=5,
    glo_max=5,
    dir_avg=7,
    dir_std=6,
    dir_min=5,
    dir_max=5,
)
SECOND_LINE = _build_record_line(
    indent=9,
    dif_avg=6,
    dif_std=6,
    dif_min=5,
    dif_max=5,
    lw_calc_avg=7,
    lw_calc_std=6,
    lw_calc_min=5,
    lw_calc_max=5,
    tp_sfc=9,
    humid_sfc=6,
    press=5,
)

MEASURE_FIELDS = tuple(
    field for field in FIRST_LINE.fields + SECOND_LINE.fields if field.name in MEASURES
)
