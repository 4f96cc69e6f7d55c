"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``timestampdiff`` and the ``unix_*`` functions convert through the session time zone,
so a daylight-saving gap can shift a reading by an hour. These expressions avoid that conversion.
"""

from __future__ import annotations

MINUTES_PER_DAY = 1440

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Bounds and length of the month given by the file_year and file_month columns.
FIRST_DAY = "make_date(file_year, file_month, 1)"
MONTH_START = f"CAST({FIRST_DAY} AS TIMESTAMP_NTZ)"
MONTH_MINUTES = f"(day(last_day({FIRST_DAY})) * {MINUTES_PER_DAY}L)"
MONTH_END = f"({MONTH_START} + ({MONTH_MINUTES} - 1) * INTERVAL 1 MINUTE)"

# Predicates on the ts column. Only readings on the minute grid of their file's month are archived.
IS_WHOLE_MINUTE = "(extract(SECOND FROM ts) = 0)"
IN_FILE_MONTH = "(year(ts) = file_year AND month(ts) = file_month)"
IS_ON_MINUTE_GRID = f"({IN_FILE_MONTH} AND {IS_WHOLE_MINUTE})"

# Date and time components of the ts column.
OBS_DATE = "CAST(ts AS DATE)"
HOUR_START = f"(CAST({OBS_DATE} AS TIMESTAMP_NTZ) + hour(ts) * INTERVAL 1 HOUR)"
MINUTE_OF_DAY = "(hour(ts) * 60 + minute(ts))"
MINUTE_OF_MONTH = f"((day(ts) - 1) * {MINUTES_PER_DAY} + {MINUTE_OF_DAY})"

# Bitmap index and bit mask for ts, with a month's minutes encoded as 64-bit bitmaps. Bitmaps are
# merged with bitwise OR before the shuffle, giving exact distinct minutes from 1/64 of the rows.
MINUTE_BITMAP_INDEX = f"({MINUTE_OF_MONTH} >> 6)"
MINUTE_BIT_MASK = f"(1L << ({MINUTE_OF_MONTH} & 63))"


def add_minutes(ts: str, minutes: str | int) -> str:
    return f"({ts} + ({minutes}) * INTERVAL 1 MINUTE)"


def minutes_between(start_ts: str, end_ts: str) -> str:
    return f"(({end_ts} - {start_ts}) DIV INTERVAL 1 MINUTE)"


def to_epoch_minutes(ts: str) -> str:
    """Return the number of whole minutes since 0001-01-01 00:00:00."""
    return minutes_between(_EPOCH, ts)


def seconds_between(start_ts: str, end_ts: str) -> str:
    """Return the difference in whole seconds, rounded toward negative infinity."""
    micros = f"(({end_ts} - {start_ts}) DIV INTERVAL 1 MICROSECOND)"
    return f"(({micros} - pmod({micros}, 1000000)) DIV 1000000)"
