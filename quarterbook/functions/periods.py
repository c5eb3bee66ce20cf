"""Helpers for statement dates and calendar quarters."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    format_string,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trunc,
    when,
)

# Quarter end dates (MM-DD), keyed by folder name.
QUARTER_ENDS = {"Q1": "03-31", "Q2": "06-30", "Q3": "09-30", "Q4": "12-31"}

_YEAR = "(?!0000)[0-9]{4}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE = rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9](?: {_TIME})?\z"
_YEAR_FIRST = rf"\A{_YEAR}/[0-9][0-9]/[0-9][0-9]\z"
_DAY_FIRST = rf"\A([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR})\z"

_YEAR_AND_NEXT_FOLDER = r"(?:\A|/)([0-9]{4})/([^/]*)/"
_QUARTER_ARCHIVE_PATH = r"/([0-9]{4})/Q([1-4])/[^/]*\.zip\z"


def parse_period(text: Column) -> Column:
    """Parse `2025-03-31`, `2025-03-31 00:00:00`, `2025/03/31` or `31/3/2025`; null for an invalid format or date."""
    iso_date = (
        when(text.rlike(_ISO_DATE), substring(text, 1, 10))
        .when(text.rlike(_YEAR_FIRST), replace(text, lit("/"), lit("-")))
        .when(text.rlike(_DAY_FIRST), regexp_replace(text, _DAY_FIRST, "$3-$2-$1"))
    )
    return iso_date.try_cast("date")


def period_from_path(path: Column) -> Column:
    """Derive a date string for undated statements from the path's first four-digit folder and its subfolder.

    `2025/Q2/` maps to the quarter's last day and `2025/other/` to January 1. Return null if either folder is missing.
    """
    year, subdir = (
        regexp_extract(path, _YEAR_AND_NEXT_FOLDER, group) for group in (1, 2)
    )
    month_day = coalesce(
        *(when(subdir == name, end) for name, end in QUARTER_ENDS.items()), lit("01-01")
    )
    return when(year != "", concat_ws("-", year, month_day))


def parse_archive_quarter(path: Column) -> tuple[Column, Column]:
    """Extract the year and quarter from an archive path like `.../2025/Q1/name.zip`; both are null for other paths."""
    year, quarter = (
        regexp_extract(path, _QUARTER_ARCHIVE_PATH, group).try_cast("int")
        for group in (1, 2)
    )
    return year, quarter


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a quarter as its published label, e.g. `1T2025`."""
    return format_string("%dT%04d", quarter, year)


def quarter_start(date: Column) -> Column:
    return trunc(date, "quarter")


def quarter_index(date: Column) -> Column:
    """Return a sequential index for the date's calendar quarter, so the previous quarter is the index minus one."""
    return F.year(date) * 4 + F.quarter(date) - 1


def start_of_quarter_index(index: Column) -> Column:
    """Convert a `quarter_index` value to the first day of that quarter."""
    return make_date(floor(index / 4).cast("int"), index % 4 * 3 + 1, lit(1))


def last_completed_quarter(as_of: datetime.date) -> int:
    """Return the `quarter_index` of the quarter before the one containing `as_of`."""
    return as_of.year * 4 + (as_of.month - 1) // 3 - 1
