"""Timezone-naive date and time helpers. Nothing here depends on the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    hour,
    isnotnull,
    lit,
    minute,
    second,
    substring,
    substring_index,
    when,
)

# Date and time formats in point-of-sale exports. Zero padding is required for ISO and optional for the slash format.
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
LOOSE_TIME = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"

# An ISO date with an optional time and UTC offset.
ISO_DATE_TIME = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-]([01][0-9]|2[0-3])(:?[0-5][0-9])?)?)?\z"
)

UNKNOWN_MONTH = "unknown"

DateLike = datetime | date | str


def parse_export_date(text: Column, month_first: bool = False) -> Column:
    """Parse an exported date, returning null if it is malformed or not a valid calendar date.

    Slash-separated dates are parsed day first unless only month first is valid, so 1/2/2024 is in
    February and 1/13/2024 in January. ``month_first`` reverses that preference.
    """
    first_part = substring_index(text, "/", 1)
    year = substring(text, -4, 4)
    second_part = substring_index(substring_index(text, "/", 2), "/", -1)
    month, day = (first_part, second_part) if month_first else (second_part, first_part)
    reordered = when(month.try_cast("int") <= 12, concat_ws("-", year, month, day))
    reordered = reordered.otherwise(concat_ws("-", year, day, month))
    return (
        when(text.rlike(ISO_DATE), text)
        .when(text.rlike(SLASH_DATE), reordered)
        .try_cast("date")
    )


def normalize_export_time(date_text: Column, time_text: Column) -> Column:
    """Return the exported time string, or midnight if it is not valid for the format of its date."""
    is_valid = when(date_text.contains("/"), time_text.rlike(LOOSE_TIME)).otherwise(
        time_text.rlike(ISO_TIME)
    )
    return when(is_valid, time_text).otherwise("00:00:00")


def combine_date_time(date_col: Column, time_text: Column) -> Column:
    """Combine a date and an H:m:s string into a ``timestamp_ntz``."""
    return concat(date_col.cast("string"), lit(" "), time_text).try_cast(
        "timestamp_ntz"
    )


def extract_hour(date_col: Column, time_text: Column) -> Column:
    """Return the hour of :func:`combine_date_time` without the cost of building the timestamp."""
    return when(isnotnull(date_col), substring_index(time_text, ":", 1).cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Parse the date part of an ISO date or datetime, ignoring any offset. Return null if it is invalid."""
    return when(text.rlike(ISO_DATE_TIME), substring(text, 1, 10).try_cast("date"))


def format_month(column: str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return substring(col(column).cast("date").cast("string"), 1, 7)


def format_month_or_unknown(column: str) -> Column:
    """Like :func:`format_month`, but return ``UNKNOWN_MONTH`` for nulls."""
    return coalesce(format_month(column), lit(UNKNOWN_MONTH))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as HH:mm:ss."""
    return format_string(
        "%02d:%02d:%02d", hour(timestamp), minute(timestamp), second(timestamp)
    )


def to_epoch_millis(timestamp: Column) -> Column:
    """Convert a UTC timestamp to milliseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_literal("1970-01-01")).cast("decimal(20,6)")
    return floor(seconds * 1000).cast("bigint")


def to_datetime(value: DateLike) -> datetime:
    """Convert a date-like value to a naive UTC datetime. A date without a time becomes midnight."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: DateLike) -> Column:
    """Convert a date-like value to a ``timestamp_ntz`` literal."""
    return lit(to_datetime(value).isoformat()).cast("timestamp_ntz")


def date_literal(value: DateLike) -> Column:
    """Convert a date-like value to a date literal."""
    return lit(to_datetime(value).date().isoformat()).cast("date")
