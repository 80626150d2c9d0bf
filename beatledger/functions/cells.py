"""Clean and parse the text of export cells. Malformed values never raise an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substr,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

AMOUNT_TYPE = "DECIMAL(18,4)"

# Placeholder labels for blank cells.
UNMAPPED = "Unmapped"
UNTAGGED = "Untagged"
UNASSIGNED = "Unassigned"
UNCATEGORISED = "Uncategorised"
NOT_RECORDED = "Not recorded"

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Accepted cell formats. Spark's casts are more lenient, so values must match these first.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\s*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_DAY_FIRST_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_WRAPPED_CELL_PATTERN = r'(?U)\A\s*+="([^\n]*)"\s*+\z'


def clean_text(cell: Column | str, blank: str = "") -> Column:
    """Trim surrounding whitespace and replace null or empty text with ``blank``.

    Trimming by a character set is several times slower than reading the cell, so it is skipped
    when the first and last bytes are visible ASCII, which is true of nearly all cells.
    """
    cell = col(cell) if isinstance(cell, str) else cell
    last_byte = substr(cell.cast("binary"), lit(-1))
    is_trimmed = cell.between("!", "~") & last_byte.between(b"!", b"~")
    trimmed = btrim(cell, lit(WHITESPACE))
    if blank:
        trimmed = nullif(trimmed, lit(""))
    return coalesce(when(is_trimmed, cell), trimmed, lit(blank))


def fill_blank(text: Column, label: str) -> Column:
    """Replace null or empty values with ``label``. The text must already be trimmed."""
    return coalesce(nullif(text, lit("")), lit(label))


def unwrap_cell(cell: Column | str) -> Column:
    """Strip the ``="..."`` wrapper that exports add to stop spreadsheets from converting a value.

    Cells without the wrapper are unchanged, including any padding, as are cells with a line feed
    inside it. A lone carriage return is not treated as a line break, consistent with CSV parsing.
    """
    return regexp_replace(cell, _WRAPPED_CELL_PATTERN, "$1")


def parse_number(cell: str) -> Column:
    """Parse an exact decimal, so sums do not depend on partitioning. Invalid text yields null."""
    return when(col(cell).rlike(_NUMBER_PATTERN), col(cell).try_cast(AMOUNT_TYPE))


def number_or_zero(cell: str) -> Column:
    """Parse a decimal amount, defaulting to 0 for non-numeric values."""
    return coalesce(parse_number(cell), lit(0).cast(AMOUNT_TYPE))


def parse_flag(cell: str) -> Column:
    """Return true only if the untrimmed cell equals ``true``, ignoring case."""
    return coalesce(col(cell).rlike(r"(?i)\Atrue\z"), lit(False))


def _parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    """Parse a timestamp as UTC to avoid daylight saving gaps, then drop the time zone."""
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(utc_timestamp), epoch)


def parse_time(cell: str, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` as ``timestamp_ntz``, or null if invalid.

    ``formats`` lists fallback Spark datetime patterns to try in order, such as ``dd-MMM-yyyy``.
    """
    text = clean_text(cell)
    iso_timestamp = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return coalesce(
        iso_timestamp, *(_parse_timestamp_ntz(text, pattern) for pattern in formats)
    )


def parse_day_first(cell: str) -> Column:
    """Parse day/month/year with a four-digit year as a date, or null if invalid."""
    day = substring_index(cell, "/", 1)
    month = substring_index(substring_index(cell, "/", 2), "/", -1)
    year = substring_index(cell, "/", -1)
    date = concat_ws("-", year, month, day).try_cast("date")
    return when(col(cell).rlike(_DAY_FIRST_PATTERN), date)
