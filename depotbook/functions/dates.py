"""Expressions for parsing and filtering dates, and formatting them for folder and file names."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotbook.functions.text import column, quoted

# Date formats used on the shared drive for month folders, day folders and file names.
MONTH_FOLDER_FORMAT = "yyyy/MM.MMMM"
DAY_FOLDER_FORMAT = "yyyy/MM.MMMM/M.d.yy"
DAY_LABEL_FORMAT = "MMMM d, yyyy"

_SLASH_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_DOT_DATE_PATTERN = r"\A(\d{1,2})\.(\d{1,2})\.(\d{2})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def _parse_date_via_iso(text: Column | str, pattern: str, replacement: str) -> Column:
    """Parse a date by rewriting it to year-month-day, so the session's parser policy is ignored."""
    iso_text = F.regexp_replace(text, pattern, replacement)
    return F.when(column(text).rlike(pattern), iso_text.try_cast("date"))


def slashed_date(text: Column | str) -> Column:
    """Parse ``M/d/yyyy``, optionally zero-padded. Other formats and invalid dates return null."""
    return _parse_date_via_iso(text, _SLASH_DATE_PATTERN, "$3-$1-$2")


def dotted_date(text: Column | str) -> Column:
    """Parse the day folder format ``M.d.yy``, optionally zero-padded, assuming years 2000-2099."""
    return _parse_date_via_iso(text, _DOT_DATE_PATTERN, "20$3-$1-$2")


def cell_date(text: Column) -> Column:
    """Parse a date cell's ISO value or a manually entered ``M/d/yyyy`` date."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")).otherwise(
        slashed_date(text)
    )


def in_date_range(day: Column | str, first: date | None, last: date | None) -> Column:
    """Check that ``day`` is non-null and within the inclusive range; a None bound is open-ended."""
    day = column(day)
    condition = day.isNotNull() if first is None else day >= first
    return condition if last is None else condition & (day <= last)


def is_in_dates(col_name: str, days: Iterable[date]) -> Column:
    """Build an ``IN`` predicate on the given dates that allows file and partition pruning."""
    literals = _to_sql_date_literals(days)
    return F.expr(f"{quoted(col_name)} IN ({literals})") if literals else F.lit(False)


def date_array(days: Iterable[date]) -> Column:
    """Build an array column of date literals."""
    return F.expr(f"CAST(array({_to_sql_date_literals(days)}) AS ARRAY<DATE>)")


def _to_sql_date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in days)


def trunc_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def trunc_to_week(day: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return F.trunc(day, "week")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index for counting the months between dates."""
    return F.year(day) * 12 + F.month(day)


def day_folder(day: Column | str) -> Column:
    """The day's folder on the shared drive, such as ``2026/03.March/3.8.26``."""
    return F.date_format(day, DAY_FOLDER_FORMAT)


def day_label(day: Column | str) -> Column:
    """Format a date for use in file names, such as ``March 8, 2026``."""
    return F.date_format(day, DAY_LABEL_FORMAT)
