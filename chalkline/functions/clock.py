"""Wall-clock times, 20-minute slots and daily windows.

Times are ``TIMESTAMP_NTZ``. ``date_format``, ``date_trunc`` and ``timestampdiff``
convert such values through the session time zone and shift them around DST
transitions, so they are avoided: results here do not depend on the session time zone.
"""

import datetime
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    convert_timezone,
    date_sub,
    floor,
    get,
    hour,
    least,
    lit,
    lpad,
    replace,
    rint,
    substring,
    timestamp_add,
    timestamp_seconds,
    to_date,
    weekday,
    when,
)

from chalkline.functions.columns import ColumnOrName, as_column

LOCAL_TIMEZONE = "Europe/Berlin"
SLOT_MINUTES = 20
MINUTES_PER_DAY = 1440
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Log timestamps use yyyy/MM/dd HH:mm; legacy writers did not zero-pad the hour or minute.
_LOG_TIME_PATTERN = r"^(?!0000)\d{4}/\d\d/\d\d \d\d?:\d\d?\z"
_CLOCK_TIME_PATTERN = re.compile(r"([01][0-9]|2[0-3]):([0-5][0-9])")


def parse_log_time(text: ColumnOrName) -> Column:
    """Parse a log timestamp; null if it is malformed or not a valid date and time."""
    text = as_column(text)
    return when(
        text.rlike(_LOG_TIME_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz"),
    )


def parse_local_datetime(text: str) -> datetime.datetime:
    """Parse a naive local datetime such as ``2024-10-18 18:20``. A date without a time defaults to 23:59."""
    dt = datetime.datetime.fromisoformat(text)
    if dt.tzinfo:
        raise ValueError(f"expected a local time without a zone, not {text!r}")
    return dt if ":" in text else dt.replace(hour=23, minute=59)


def timestamp_ntz_literal(dt: datetime.datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal without any time zone conversion."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def format_log_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as zero-padded ``yyyy/MM/dd HH:mm``."""
    return replace(substring(as_column(ts).cast("string"), 1, 16), lit("-"), lit("/"))


def minute_of_day(ts: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(ts) * 60 + F.minute(ts)


def format_minute_of_day(minute: ColumnOrName) -> Column:
    """Format minutes since midnight as ``HH:mm``."""
    minute = as_column(minute)
    parts = (floor(minute / 60), minute % 60)
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def timestamp_at_minute(day: ColumnOrName, minute: ColumnOrName) -> Column:
    """Return the timestamp ``minute`` minutes after the start of ``day``, which may be a date or a timestamp."""
    return to_date(day).cast("timestamp_ntz") + as_column(minute).cast("bigint").cast(
        "interval minute"
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole wall-clock minutes from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("bigint")


def weekday_name(ts: ColumnOrName) -> Column:
    """Return the English weekday name."""
    return get(lit(list(WEEKDAY_NAMES)), weekday(ts))


def weekday_number(name: ColumnOrName) -> Column:
    """Map a weekday name to 0 (``Monday``) through 6 (``Sunday``); null for any other string."""
    position = array_position(lit(list(WEEKDAY_NAMES)), as_column(name))
    return when(position > 0, position - 1).cast("int")


def decimal_hour(ts: ColumnOrName) -> Column:
    """Return the time of day in hours, rounded to two decimals: 16:45 is 16.75."""
    return rint(minute_of_day(ts) * 100 / 60) / 100


def to_local(utc_ts: ColumnOrName, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)


def to_utc(local_ts: ColumnOrName, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert local time to UTC. A DST overlap resolves to the earlier instant; a DST gap shifts forward an hour."""
    return convert_timezone(lit(zone), lit("UTC"), local_ts)


def to_event_time(ts: ColumnOrName) -> Column:
    """Convert a wall-clock time to a ``TIMESTAMP`` for watermarking, preserving the intervals between times.

    A stream's initial watermark is the Unix epoch, so times are offset to put 0001-01-01 one day after it.
    """
    since_origin = as_column(ts) - lit("0000-12-31").cast("timestamp_ntz")
    return timestamp_seconds(since_origin.cast("decimal(18,6)"))


def round_to_slot(ts: ColumnOrName, stay_in_hour: bool = True) -> Column:
    """Round to the nearest slot, ignoring seconds and rounding ties down.

    By default, minutes 51 to 59 map to :40 of the same hour, matching the log's convention;
    ``stay_in_hour=False`` rounds them up to the next hour instead.
    """
    slot_minute = (
        floor((F.minute(ts) + (SLOT_MINUTES // 2 - 1)) / SLOT_MINUTES) * SLOT_MINUTES
    )
    if stay_in_hour:
        slot_minute = least(slot_minute, lit(60 - SLOT_MINUTES))
    return timestamp_at_minute(ts, hour(ts) * 60 + slot_minute)


def floor_to_slot(ts: ColumnOrName) -> Column:
    """Return the latest slot boundary at or before ``ts``."""
    return timestamp_at_minute(
        ts, floor(minute_of_day(ts) / SLOT_MINUTES) * SLOT_MINUTES
    )


def ceil_to_slot(ts: ColumnOrName) -> Column:
    """Return the earliest slot boundary at or after ``ts``."""
    return next_slot(floor_to_slot(timestamp_add("MICROSECOND", lit(-1), ts)))


def next_slot(slot: ColumnOrName) -> Column:
    """Return the slot that follows ``slot``."""
    return timestamp_add("MINUTE", lit(SLOT_MINUTES), slot)


def _parse_minute_of_day(clock_time: str) -> int:
    match = _CLOCK_TIME_PATTERN.fullmatch(str(clock_time))
    if not match:
        raise ValueError(
            f"a time of day must be HH:MM between 00:00 and 23:59, not {clock_time!r}"
        )
    return int(match[1]) * 60 + int(match[2])


@dataclass(frozen=True)
class DailyWindow:
    """An inclusive range of minutes of the day, which wraps past midnight if ``first`` is after ``last``."""

    first: int
    last: int

    @classmethod
    def between(cls, start: str, end: str) -> "DailyWindow":
        """Create a window from two ``HH:MM`` times, raising ``ValueError`` if either is invalid."""
        return cls(_parse_minute_of_day(start), _parse_minute_of_day(end))

    def contains(self, minute: Column | int) -> Column | bool:
        """Check whether a minute of the day falls within the window."""
        if self.first <= self.last:
            return (minute >= self.first) & (minute <= self.last)
        return (minute >= self.first) | (minute <= self.last)

    def opened_on(self, ts: ColumnOrName) -> Column:
        """Return the start date of the window that contains ``ts``."""
        return date_sub(to_date(ts), (minute_of_day(ts) < self.first).cast("int"))


OPENING_HOURS = DailyWindow.between("07:00", "23:00")
