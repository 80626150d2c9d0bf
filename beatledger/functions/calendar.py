"""Reporting months and date labels.

Exports identify a month by its English name, without a year. Reports spanning more than twelve
months use ``yyyy-MM`` instead and derive the year from dates.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    concat,
    concat_ws,
    date_format,
    get,
    lit,
    nullif,
    pmod,
    regexp_extract,
    to_date,
    when,
)

from beatledger.functions.ordering import strip_folder_prefix

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Default months covered by a report.
REPORTING_MONTHS = ("April", "May", "June", "July", "August")


def months_include_year(months: Sequence[str]) -> bool:
    return all(re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month) for month in months)


def name_of(month: str) -> str:
    """Return the English name of a reporting month given as a name or as ``yyyy-MM``."""
    return MONTHS[int(month[-2:]) - 1] if months_include_year([month]) else month


def validate_reporting_months(values: Iterable[str]) -> tuple[str, ...]:
    """Validate reporting months. Input order is report order, so it may cross a year boundary."""
    months = tuple(values)
    well_formed = set(months) <= set(MONTHS) or months_include_year(months)
    if not months or len(set(months)) < len(months) or not well_formed:
        raise ValueError(
            f"expected distinct English month names, or months as yyyy-MM, got {list(months)}"
        )
    return months


def format_month_range(months: Sequence[str]) -> str:
    """Format the first and last month, like ``Apr–Aug`` or ``2024-04–2025-08``."""
    return "–".join(
        month if months_include_year(months) else month[:3]
        for month in (months[0], months[-1])
    )


def month_name(month_number: Column) -> Column:
    """Return the name of month 1 to 12, or null for any other number."""
    return get(lit(list(MONTHS)), month_number - 1)


def extract_month_from_file_name(file_name_col: str, with_year: bool = False) -> Column:
    """Extract the month from the first ``dd-MM-yy_to_`` match in a file name, or null if none."""
    pattern = r"\d\d-(\d\d)-(\d\d)_to_"
    month = nullif(
        regexp_extract(strip_folder_prefix(file_name_col), pattern, 1), lit("")
    )
    if with_year:
        year = concat(
            lit("20"), regexp_extract(strip_folder_prefix(file_name_col), pattern, 2)
        )
        return when(month.cast("int").between(1, 12), concat_ws("-", year, month))
    return month_name(month.cast("int"))


def months_until(month_col: str, date_col: Column | str) -> Column:
    """Count months (0 to 11) from a date to the named month; null unless an exact English name."""
    month_number = nullif(array_position(lit(list(MONTHS)), col(month_col)), lit(0))
    return pmod(month_number - F.month(date_col), 12).cast("int")


def booked_month(month_col: str, date_col: Column | str) -> Column:
    """Return the first occurrence of the named month on or after a date as ``yyyy-MM``, or null."""
    return year_month(add_months(to_date(date_col), months_until(month_col, date_col)))


def format_date(date_col: Column | str, pattern: str = "dd MMM yyyy") -> Column:
    """Format a date or timestamp, like ``07 May 2025``, regardless of the session time zone."""
    return date_format(to_date(date_col), pattern)


def year_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return format_date(date_col, "yyyy-MM")
