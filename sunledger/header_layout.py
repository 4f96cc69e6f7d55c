"""Fixed-width field specifications for each section of an archive header."""

from __future__ import annotations

from typing import NamedTuple

# MM/DD/YY, which must be a valid calendar date, or a placeholder for an unknown date.
DATE_PATTERN = r"\d\d/\d\d/\d\d|(?:XXX|none) *"
# Required text. XXX is the placeholder for an unknown value.
NON_BLANK_PATTERN = r"(?s) *[^ ].*"


class FieldSpec(NamedTuple):
    """A header field's name and width, with an optional regex and numeric range for validation."""

    name: str
    width: int
    pattern: str | None = None
    low: float | None = None
    high: float | None = None


LineSpec = tuple[FieldSpec, ...]


class SectionSpec(NamedTuple):
    """A header section's fixed lines, followed by a group of lines that occurs one or more times."""

    fixed: tuple[LineSpec, ...]
    repeated: tuple[LineSpec, ...] = ()
    required: bool = True


def _integer_field(
    name: str, width: int, low: int = -1, high: int | None = None
) -> FieldSpec:
    return FieldSpec(name, width, r" *-?\d+", low, high)


def _decimal_field(
    name: str, width: int, scale: int, low: int = -1, high: int | None = None
) -> FieldSpec:
    return FieldSpec(name, width, rf" +-?\d+\.\d{{{scale}}}", low, high)


def _flag_field(name: str) -> FieldSpec:
    return FieldSpec(name, 1, "[YN]")


def _date_field(name: str) -> FieldSpec:
    return FieldSpec(name, 8, DATE_PATTERN)


def _text(name: str, width: int) -> FieldSpec:
    return FieldSpec(name, width, NON_BLANK_PATTERN)


def _join_with_spaces(*fields: FieldSpec) -> LineSpec:
    """Insert a single-space separator between adjacent fields."""
    separators = [FieldSpec(f"blank_before_{field.name}", 1, " ") for field in fields]
    return tuple(spec for pair in zip(separators, fields) for spec in pair)[1:]


def _free_text_line(name: str) -> LineSpec:
    return (_text(name, 80),)


_CHANGE_TIME_FIELDS = (
    _integer_field("change_day", 3, high=31),
    _integer_field("change_hour", 3, high=23),
    _integer_field("change_minute", 3, high=59),
)
_CHANGE_STATUS_LINE = (*_CHANGE_TIME_FIELDS, FieldSpec("in_use", 2, " [YN]"))
_NETWORK_LINE = _join_with_spaces(_text("network_address", 15), FieldSpec("email", 50))
_CONTACT_LINES = (
    _CHANGE_TIME_FIELDS,
    _join_with_spaces(_text("name", 38), _text("telephone", 20), FieldSpec("fax", 20)),
    _NETWORK_LINE,
    _free_text_line("address"),
)
_STATION_MONTH_LINE = (
    _integer_field("station_number", 3, low=1),
    _integer_field("month", 3, low=1, high=12),
    _integer_field("year", 5, low=1000, high=9999),
    _integer_field("version", 3, low=1, high=99),
)
_POSITION_LINE = (
    _decimal_field("latitude", 8, 3, low=0, high=180),
    _decimal_field("longitude", 8, 3, low=0, high=360),
    *_join_with_spaces(
        _integer_field("altitude", 5, low=-999, high=9999), _text("synoptic_id", 5)
    ),
)
_HORIZON_LINE = tuple(
    field
    for point in range(1, 12)
    for field in (
        _integer_field(f"azimuth_{point}", 4, high=360),
        _integer_field(f"elevation_{point}", 3, high=90),
    )
)
_BANDS_LINE = (
    _integer_field("body_compensation", 3),
    _integer_field("dome_compensation", 3),
    *(
        _decimal_field(f"{name}_{band}", 8, 3)
        for band in (1, 2, 3)
        for name in ("wavelength", "bandwidth")
    ),
    _integer_field("max_zenith", 3, high=90),
    _integer_field("min_zenith", 3, high=90),
)
_CALIBRATION_LINE = (
    *_join_with_spaces(
        _date_field("calibration_start"), _date_field("calibration_end")
    ),
    _integer_field("comparisons", 3),
    _decimal_field("sensitivity", 13, 4),
    _decimal_field("sensitivity_error", 13, 4),
)
_INSTRUMENT_LINES = (
    _CHANGE_STATUS_LINE,
    _join_with_spaces(
        _text("maker", 30),
        _text("model", 15),
        _text("serial", 18),
        _date_field("purchase_date"),
        _integer_field("instrument_number", 5, low=1),
    ),
    _free_text_line("remarks"),
    _BANDS_LINE,
    _join_with_spaces(_text("calibration_place", 30), _text("calibrated_by", 40)),
    *[_CALIBRATION_LINE] * 3,
    *[_free_text_line("calibration_remarks")] * 2,
)

# Header sections, in the order they must appear.
SECTIONS = {
    "*U0001": SectionSpec(
        (_STATION_MONTH_LINE,),
        (tuple(_integer_field(f"quantity_{i}", 10) for i in range(1, 9)),),
    ),
    "*U0002": SectionSpec(_CONTACT_LINES * 2),
    "*U0003": SectionSpec((), ((FieldSpec("message", 80),),), required=False),
    "*U0004": SectionSpec(
        (
            _CHANGE_TIME_FIELDS,
            (
                _integer_field("surface_type", 3, low=1),
                _integer_field("topography_type", 3, low=1),
            ),
            _free_text_line("address"),
            _join_with_spaces(_text("telephone", 20), FieldSpec("fax", 20)),
            _NETWORK_LINE,
            _POSITION_LINE,
            _CHANGE_TIME_FIELDS,
        ),
        (_HORIZON_LINE,),
    ),
    "*U0007": SectionSpec(
        (
            _CHANGE_TIME_FIELDS,
            *[_free_text_line("method")] * 5,
            _join_with_spaces(*(_flag_field(f"observed_{i}") for i in range(1, 7))),
        )
    ),
    "*U0008": SectionSpec((), _INSTRUMENT_LINES),
    "*U0009": SectionSpec(
        (),
        (
            (
                *_CHANGE_TIME_FIELDS,
                _integer_field("quantity", 10, low=1),
                _integer_field("instrument_number", 6, low=1),
                _integer_field("band", 3, high=3),
            ),
        ),
    ),
    "*U0100": SectionSpec(()),
}
