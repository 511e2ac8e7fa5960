"""Date parsing and calendar arithmetic for the catalogue's date strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    sequence,
)

SECONDS_PER_DAY = 86_400

_DATE_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}\z"


def parse_date_prefix(column: Column | str) -> Column:
    """Parse the leading yyyy-MM-dd of a string, returning null if it is missing or invalid."""
    return regexp_extract(column, _DATE_PREFIX_PATTERN, 0).try_cast("date")


def parse_timestamp(column: Column | str) -> Column:
    """The moment in a text like 2021-03-04T05:06:07-0500, else null."""
    return regexp_extract(column, _TIMESTAMP_PATTERN, 0).try_cast("timestamp")


def years_spanned(start: Column | str, end: Column | str) -> Column:
    """Return the calendar years from `start` to `end` inclusive, in either direction, or null if either is null."""
    return sequence(F.year(start), F.year(end))


def floor_year(year: Column, width: int = 10) -> Column:
    """Round `year` down to the start of its `width`-year bucket (a decade by default)."""
    return year - pmod(year, lit(width))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))
