"""Parse numbers, timestamps and CSV fields from unvalidated text.

Parsers return null for invalid input. Casts are guarded by regexes because Spark would otherwise
also accept ``1d``, ``0x1p3``, ``NaN``, a date without a time or a timestamp with a time zone.
"""

from __future__ import annotations

from sunledger.functions.sql import INFINITY, NAN, string_literal, nan_as_null

WHITE_SPACE = " \t\n\r\f\v"
NOT_PRINTABLE_ASCII = "[^ -~]"

INTEGER = r"[+-]?\d++"
NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_OF_DAY = r"\d\d:\d\d:\d\d"

# Contents of a quoted CSV field. Possessive quantifiers prevent a stack overflow on long values.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def matches(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire text. Avoids ``$``, which allows a trailing newline."""
    anchored_pattern = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {string_literal(anchored_pattern)})"


def strip_whitespace(text: str, also: str = "") -> str:
    return f"btrim({text}, {string_literal(WHITE_SPACE + also)})"


def lstrip_whitespace(text: str) -> str:
    return f"trim(LEADING {string_literal(WHITE_SPACE)} FROM {text})"


def remove_trailing_char(text: str, character: str) -> str:
    """Remove one trailing ASCII ``character``, if present. Slices bytes to avoid counting characters."""
    truncated = f"string(left(binary({text}), octet_length({text}) - 1))"
    return f"IF(endswith({text}, {string_literal(character)}), {truncated}, {text})"


def tokens(text: str) -> str:
    return rf"regexp_extract_all({text}, r'\S+', 0)"


def right_align(text: str, width: int) -> str:
    """Left-pad to at least ``width`` characters; ``lpad`` alone would truncate longer text."""
    return f"lpad({text}, greatest({width}, length({text})), ' ')"


def integer(text: str, sql_type: str = "INT") -> str:
    return f"IF({matches(text, INTEGER)}, try_cast({text} AS {sql_type}), NULL)"


def normalize_integer(text: str) -> str:
    """Normalize an integer string of any length, removing a plus sign, leading zeros and the sign of -0."""
    normalized = rf"regexp_replace({text}, r'^(?:\+|-(?=0+\z)|(-))?0*(?=\d)', '$1')"
    return f"IF({matches(text, INTEGER)}, {normalized}, NULL)"


def _finite_or_nan(text: str) -> str:
    """Cast to double. Taking the result modulo infinity keeps finite values and maps overflow to NaN."""
    return f"double({text}) % {INFINITY}"


def number(text: str) -> str:
    """Parse a finite decimal with an optional sign and exponent, ignoring surrounding whitespace."""
    return f"IF({matches(text, allow_whitespace(NUMBER))}, {nan_as_null(_finite_or_nan(text))}, NULL)"


def reading(text: str, missing_pattern: str, otherwise: str = NAN) -> str:
    """Parse a numeric reading.

    Non-numeric text yields null if it is null or matches ``missing_pattern``, else ``otherwise``.
    Valid numbers never parse to NaN, so by default NaN marks an unparseable field.
    """
    return f"""CASE WHEN {matches(text, allow_whitespace(NUMBER))} THEN {_finite_or_nan(text)}
                    WHEN NOT {matches(text, missing_pattern)} THEN {otherwise} END"""


def timestamp(text: str, separators: str = " ") -> str:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` as ``TIMESTAMP_NTZ``, with one of ``separators`` after the date."""
    pattern = allow_whitespace(f"{DATE}[{separators}]{TIME_OF_DAY}")
    return f"IF({matches(text, pattern)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_short_date(text: str) -> str:
    """Parse MM/DD/YY as a date in the year 20YY, or return null if the date is invalid."""
    return f"try_cast('20' || right({text}, 2) || '-' || replace(left({text}, 5), '/', '-') AS DATE)"


def parse_lenient_timestamp(text: str) -> str:
    """Parse a timestamp to UTC, allowing slashes in the date, omitted seconds and a trailing Z or offset."""
    offset_pattern = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
    pattern = allow_whitespace(
        rf"(?:{DATE}|{DATE.replace('-', '/')})[ T]\d\d:\d\d(?::\d\d)?(?:Z|{offset_pattern})?"
    )
    local_ts_text = (
        rf"replace(regexp_extract({text}, r'\d.{{15}}(?::\d\d)?', 0), '/', '-')"
    )
    utc_offset = f"coalesce(CAST(regexp_substr({text}, {string_literal(offset_pattern)}) AS INTERVAL HOUR TO MINUTE), INTERVAL 0 HOURS)"
    utc_ts = f"(try_cast({local_ts_text} AS TIMESTAMP_NTZ) - {utc_offset})"
    in_range_ts = (
        f"get(filter(array({utc_ts}), utc -> year(utc) BETWEEN 1 AND 9999), 0)"
    )
    return f"IF({matches(text, pattern)}, {in_range_ts}, NULL)"


def parse_formatted_timestamp(text: str, time_format: str) -> str:
    """Parse a ``TIMESTAMP_NTZ`` using a Spark datetime pattern.

    Uses the CSV parser because it is the only ``TIMESTAMP_NTZ`` parser that returns null on invalid input.
    """
    options = f"map('timestampNTZFormat', {string_literal(time_format)}, 'sep', chr(1))"
    return f"from_csv({strip_whitespace(text)}, 'ts TIMESTAMP_NTZ', {options}).ts"


def allow_whitespace(pattern: str) -> str:
    """Extend a pattern to allow leading and trailing whitespace."""
    return rf"\s*+(?:{pattern})\s*+"


def split_csv_line(line: str, separator: str) -> str:
    """Split a CSV line into a variable-length array of unquoted fields.

    ``from_csv`` needs a fixed schema and separator, but here both vary by file.
    The separator must be a single non-alphanumeric character. An unterminated quoted field extends
    to the end of the line.
    """
    pattern_template = string_literal(f',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)')
    escaped_separator = rf"'\\' || {separator}"
    raw_fields = f"regexp_extract_all({separator} || {line}, replace({pattern_template}, ',', {escaped_separator}), 1)"
    quoted_field_pattern = string_literal(f'(?s)^"({_QUOTED_CONTENT})"?(.*)')
    unquoted_field = (
        f"""replace(regexp_extract(field, {quoted_field_pattern}, 1), '""', '"')"""
        f" || regexp_extract(field, {quoted_field_pattern}, 2)"
    )
    return f"""IF(contains({line}, '"'),
                  transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted_field}, field)),
                  split({line}, {escaped_separator}))"""


def format_csv_line(fields: str) -> str:
    """Join an array of fields with commas, quoting only those that contain a comma or a double quote."""
    quoted_field = """'"' || replace(field, '"', '""') || '"'"""
    return f"""array_join(transform({fields}, field -> IF(field RLIKE '[,"]', {quoted_field}, field)), ',', '')"""
