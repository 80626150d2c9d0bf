"""Supported export date formats and per-file format inference.

A value such as ``3/4/2025`` is ambiguous on its own. Each file uses a single format, so the format
that parses the most cells in a file is applied to the whole file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    lower,
    overlay,
    regexp_replace,
    sort_array,
    split_part,
    struct,
    when,
)

from beatledger.functions.calendar import MONTHS
from beatledger.functions.cells import clean_text
from beatledger.functions.measures import total

# One regex with named groups per format. Ties are resolved in favour of the first format listed.
_YEAR_PATTERN = r"(?<year>(?!0000)\d{4})"
_DATE_PATTERNS = {
    "iso": rf"{_YEAR_PATTERN}-(?<month>\d\d)-(?<day>\d\d)",
    "month_first": rf"(?<month>\d\d?)/(?<day>\d\d?)/{_YEAR_PATTERN}",
    "day_first": rf"(?<day>\d\d?)/(?<month>\d\d?)/{_YEAR_PATTERN}",
    "named": rf"(?<day>\d\d?)-(?<month>[A-Za-z]{{3}})-{_YEAR_PATTERN}",
}
_TIME_SUFFIX_PATTERN = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

FORMATS = tuple(_DATE_PATTERNS)
# Precedence for exports that default to day-first dates unless another format matches more cells.
DAY_FIRST_FORMATS = ("day_first", "iso", "month_first", "named")


def _strip_time(text: Column) -> Column:
    return regexp_replace(text, _TIME_SUFFIX_PATTERN, "")


def _normalise_to_iso(
    text: Column, format_name: str, suffix_pattern: str = r"\z"
) -> Column:
    """Rewrite the date as year-month-day if it matches the format and suffix, otherwise null."""
    pattern = rf"\A{_DATE_PATTERNS[format_name]}(?={suffix_pattern})"
    iso_text = text
    if format_name != "iso":
        iso_text = regexp_replace(text, pattern, "${year}-${month}-${day}")
    if format_name == "named":
        month_abbr = split_part(text, lit("-"), lit(2))
        month_number = array_position(
            lit([name[:3].lower() for name in MONTHS]), lower(month_abbr)
        )
        iso_text = overlay(
            iso_text, month_number.cast("string"), pos=len("yyyy-") + 1, len=len("MMM")
        )
    return when(text.rlike(pattern), iso_text)


def _parse_date(text: Column, format_name: str) -> Column:
    """Parse date-only text in the given format, or null if it does not match or is invalid."""
    return _normalise_to_iso(text, format_name).try_cast("date")


def parse_in_format(
    cell: str, format_col: str = "format_name", is_clean: bool = False
) -> Column:
    """Parse a timestamp using the format named in ``format_col``, or null if it does not match.

    Spark inlines the cleaning expression wherever a format reads the text, and the JVM does not
    JIT-compile generated methods over 8000 bytes. For large tables, clean the column first and
    set ``is_clean``.
    """
    text = col(cell) if is_clean else clean_text(cell)
    suffix_pattern = rf"{_TIME_SUFFIX_PATTERN}|\z"
    candidates = (
        when(col(format_col) == n, _normalise_to_iso(text, n, suffix_pattern))
        for n in FORMATS
    )
    return coalesce(*candidates).try_cast("timestamp_ntz")


def infer_format_by_vote(
    df: DataFrame,
    cell: str,
    formats: Sequence[str] = FORMATS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``format_name`` that parses the most cells in each ``src_file``, or null if none.

    ``filled`` counts non-empty cells and ``parsed`` counts those that match the format, whose dates
    range from ``first_date`` to ``last_date``. A file is ``ambiguous`` if another format parses as
    many cells. Cells are pre-aggregated by day, so each format is tried once per file and day
    rather than once per row.
    """
    text = clean_text(cell)
    daily_counts_df = df.groupBy(
        *group_cols, "src_file", _strip_time(text).alias("day")
    ).agg(count_if(text != "").alias("cells"))
    parsed_df = daily_counts_df.withColumns(
        {name: _parse_date(col("day"), name) for name in formats}
    )
    format_stats = [
        struct(
            total("cells", where=col(name).isNotNull()).alias("parsed"),
            lit(-index).alias("precedence"),
            lit(name).alias("name"),
            F.min(name).alias("first_date"),
            F.max(name).alias("last_date"),
        )
        for index, name in enumerate(formats)
    ]
    ranked_df = parsed_df.groupBy(*group_cols, "src_file").agg(
        F.sum("cells").alias("filled"),
        sort_array(array(*format_stats), asc=False).alias("ranking"),
    )
    best = col("ranking")[0]
    second_best = get("ranking", 1)
    has_match = best["parsed"] > 0
    return ranked_df.select(
        *group_cols,
        "src_file",
        when(has_match, best["name"]).alias("format_name"),
        "filled",
        best["parsed"].alias("parsed"),
        (has_match & best["parsed"].eqNullSafe(second_best["parsed"])).alias(
            "ambiguous"
        ),
        best["first_date"].alias("first_date"),
        best["last_date"].alias("last_date"),
    )
