"""Load landed export rows into clean, typed tables.

Each loader ignores extra columns, fills missing optional columns with nulls and raises an error
naming any missing required columns. ``by`` lists grouping columns, such as the drop folder, that
separate independent sets of exports; they are passed through to the output. ``date_formats`` are
additional ``parse_time`` patterns for order and joining dates. If ``file_formats`` from
``infer_formats`` is given, dates that match no pattern fall back to their file's inferred format.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline, lit

from beatledger.functions.calendar import (
    REPORTING_MONTHS,
    booked_month,
    months_include_year,
    extract_month_from_file_name,
    validate_reporting_months,
)
from beatledger.functions.cells import (
    UNASSIGNED,
    UNMAPPED,
    UNTAGGED,
    clean_text,
    number_or_zero,
    parse_day_first,
    parse_flag,
    parse_time,
    unwrap_cell,
)
from beatledger.functions.ordering import ROW_ORDER
from beatledger.functions.time_formats import (
    DAY_FIRST_FORMATS,
    FORMATS,
    parse_in_format,
    infer_format_by_vote,
)
from beatledger.operators.relational import (
    distinct_rows,
    forward_fill,
    keep_first,
    lookup,
)
from beatledger.operators.small_groups import reduce_groups
from beatledger.sinks.store import Store, save_table
from beatledger.sources import layouts
from beatledger.sources.landed import LandedExports, read_raw, require_columns
from beatledger.workspace import new_scratch_path, staged

log = logging.getLogger(__name__)

PRODUCTIVITY_COUNT_COLUMNS = (
    "tc",
    "pc",
    "present_days",
    "absent_days",
    "retailing_days",
    "total_days",
)

# Maps each table that contains dates to its date column.
DATE_COLUMN_BY_TABLE = {
    layouts.ORDER_LINES.table: "order_date",
    layouts.ROSTER.table: "joined_on",
    layouts.VISIT_LINES.table: "visit_date",
}

MAX_LOGGED_FILES = 10


def conform(
    raw: DataFrame, layout: layouts.Layout, by: Sequence[str] = ()
) -> DataFrame:
    """Select the layout and row order columns without cleaning, casting non-id cells to string."""
    require_columns(raw, layout.table, (*layout.required, *ROW_ORDER))
    layout_cols = [
        (
            column
            if column in layouts.ID_COLUMNS
            else (col(column) if column in raw.columns else lit(None))
            .cast("string")
            .alias(column)
        )
        for column in layout.headers
    ]
    return raw.select(*by, *ROW_ORDER, *layout_cols)


def select_date_cells(raw: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """Select the row order and the date string (``cell``) of a ``DATE_COLUMN_BY_TABLE`` table."""
    require_columns(raw, table, (DATE_COLUMN_BY_TABLE[table], *ROW_ORDER))
    date_str = col(DATE_COLUMN_BY_TABLE[table]).cast("string")
    if table == layouts.ROSTER.table:
        date_str = unwrap_cell(date_str)
    return raw.select(*by, *ROW_ORDER, date_str.alias("cell"))


def infer_formats(raw: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """Infer the date format of each file in a landed table by voting over all its date values."""
    candidate_formats = (
        DAY_FIRST_FORMATS if table == layouts.VISIT_LINES.table else FORMATS
    )
    return infer_format_by_vote(
        select_date_cells(raw, table, by), "cell", candidate_formats, by
    )


def warn_of_ambiguous_dates(file_formats: DataFrame) -> None:
    """Log a warning for files whose dates match two formats equally well."""
    ambiguous_df = file_formats.filter(col("ambiguous")).select(
        "src_file", "format_name"
    )
    if format_by_file := dict(ambiguous_df.orderBy("src_file").take(MAX_LOGGED_FILES)):
        message = (
            "the dates of %d files can be read in two ways, and are taken like this: %s"
        )
        log.warning(message, ambiguous_df.count(), format_by_file)


def resolve_file_formats(raw: DataFrame, table: str) -> DataFrame:
    """Infer and stage a table's ``file_formats`` for reuse, warning about ambiguous files."""
    file_formats = staged(infer_formats(raw, table), "date_formats")
    warn_of_ambiguous_dates(file_formats)
    return file_formats


def _prepare_timestamp_parsing(
    rows: DataFrame,
    date_col: str,
    by: Sequence[str],
    date_formats: Sequence[str],
    file_formats: DataFrame | None,
) -> tuple[DataFrame, Column]:
    """Return the rows, joined to ``file_formats`` if given, and their timestamp expression."""
    parsed_ts = parse_time(date_col, date_formats)
    if file_formats is None:
        return rows, parsed_ts
    formats_df = file_formats.select(*by, "src_file", "format_name")
    return lookup(rows, formats_df, *by, "src_file"), coalesce(
        parsed_ts, parse_in_format(date_col)
    )


def load_order_lines(
    raw: DataFrame,
    by: Sequence[str] = (),
    date_formats: Sequence[str] = (),
    file_formats: DataFrame | None = None,
) -> DataFrame:
    """Load the fact table: one row per product line, or per visit with no sale.

    An order number repeats on each of its lines, so rows are not deduplicated.
    """
    rows = conform(raw, layouts.ORDER_LINES, by)
    rows, order_ts = _prepare_timestamp_parsing(
        rows, "order_date", by, date_formats, file_formats
    )
    return rows.select(
        *by,
        *ROW_ORDER,
        "visit_id",
        "outlet_id",
        "period_name",
        order_ts.alias("order_ts"),
        clean_text("rep").alias("rep"),
        clean_text("rep_level").alias("rep_level"),
        clean_text("zone_name", UNMAPPED).alias("zone_name"),
        clean_text("region_name").alias("region_name"),
        clean_text("outlet_type", UNTAGGED).alias("outlet_type"),
        clean_text("product").alias("product"),
        clean_text("category").alias("category"),
        clean_text("division").alias("division"),
        number_or_zero("qty").alias("qty"),
        number_or_zero("net").alias("net"),
        clean_text("reason_cat").alias("reason_cat"),
        clean_text("reason").alias("reason"),
    )


def normalise_periods(order_lines: DataFrame, months: Sequence[str]) -> DataFrame:
    """Convert the ``period_name`` of cleaned order lines to the format used by ``months``.

    If ``months`` include a year, so do the periods; a line without a valid date then has none.
    """
    if months_include_year(months):
        return order_lines.withColumn(
            "period_name", booked_month("period_name", "order_ts")
        )
    return order_lines


def read_lines(spark: SparkSession, source: str, months: Sequence[str]) -> DataFrame:
    """Read cleaned order lines for ``months``, pruning partitions if they are landed by month."""
    months = validate_reporting_months(months)
    raw = LandedExports(spark, source).of_months(layouts.ORDER_LINES.table, months)
    return normalise_periods(load_order_lines(raw), months).filter(
        col("period_name").isin(*months)
    )


def run_load_order_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    infer_dates: bool = False,
) -> DataFrame:
    """Load and save the report's fact table: all order lines, trimmed and typed."""
    raw = read_raw(spark, source, "order_lines")
    file_formats = resolve_file_formats(raw, "order_lines") if infer_dates else None
    return save_table(
        load_order_lines(raw, file_formats=file_formats), "order_lines", output
    )


def load_outlets(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Load the outlet master, keeping the first row per outlet id. Null ids count as one key."""
    return keep_first(conform(raw, layouts.OUTLETS, by), *by, "outlet_id").select(
        *by,
        *ROW_ORDER,
        "outlet_id",
        clean_text("zone_name", UNMAPPED).alias("zone_name"),
        clean_text("region_name").alias("region_name"),
        clean_text("territory").alias("territory"),
        clean_text("outlet_type", UNTAGGED).alias("outlet_type"),
        clean_text("channel").alias("channel"),
    )


def run_load_outlets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load and save the outlet master, keeping the first row per outlet id."""
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    return save_table(outlets, "outlets", output)


def unwrapped(
    raw: DataFrame, layout: layouts.Layout, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``conform`` to a CSV export and strip the ``="..."`` wrapper from each cell."""
    unwrapped_cols = [unwrap_cell(column).alias(column) for column in layout.headers]
    return conform(raw, layout, by).select(*by, *ROW_ORDER, *unwrapped_cols)


def load_roster(
    raw: DataFrame,
    by: Sequence[str] = (),
    date_formats: Sequence[str] = (),
    file_formats: DataFrame | None = None,
) -> DataFrame:
    """Load the staff roster, one row per employment.

    Names are not unique: employees can be rehired or share a name.
    """
    rows = unwrapped(raw, layouts.ROSTER, by)
    rows, joined_ts = _prepare_timestamp_parsing(
        rows, "joined_on", by, date_formats, file_formats
    )
    return rows.select(
        *by,
        *ROW_ORDER,
        clean_text("rep").alias("rep"),
        clean_text("designation", UNASSIGNED).alias("designation"),
        clean_text("rep_level", UNASSIGNED).alias("rep_level"),
        clean_text("region_name", UNMAPPED).alias("region_name"),
        parse_flag("is_active").alias("is_active"),
        parse_flag("is_field").alias("is_field"),
        joined_ts.alias("joined_ts"),
    )


def run_load_roster(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    infer_dates: bool = False,
) -> DataFrame:
    """Load and save the staff roster, unwrapped and typed."""
    raw = read_raw(spark, source, "roster")
    file_formats = resolve_file_formats(raw, "roster") if infer_dates else None
    return save_table(load_roster(raw, file_formats=file_formats), "roster", output)


def load_beats(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Load the route master."""
    return unwrapped(raw, layouts.BEATS, by).select(
        *by,
        *ROW_ORDER,
        clean_text("beat").alias("beat"),
        parse_flag("is_active").alias("is_active"),
        number_or_zero("mapped_outlets").alias("mapped_outlets"),
    )


def run_load_beats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load and save the route master, unwrapped and typed."""
    beats = load_beats(read_raw(spark, source, "beats"))
    return save_table(beats, "beats", output)


def files_without_month(productivity: DataFrame) -> DataFrame:
    """Return productivity files with no month in their name. Their field days are not counted."""
    return (
        productivity.filter(col("period_name").isNull()).select("src_file").distinct()
    )


def warn_of_files_without_month(productivity: DataFrame) -> DataFrame:
    """Log and return the productivity files with no month in their name."""
    undated_files = files_without_month(productivity)
    sample_names = [
        row.src_file for row in undated_files.orderBy("src_file").take(MAX_LOGGED_FILES)
    ]
    if not sample_names:
        return undated_files.limit(0)
    log.warning(
        "%d productivity files name no month, such as %s",
        undated_files.count(),
        sample_names,
    )
    return undated_files


def load_productivity(
    raw: DataFrame, by: Sequence[str] = (), with_year: bool = False
) -> DataFrame:
    """Load calls and field days per employee and month, parsing the month from the file name."""
    return conform(raw, layouts.PRODUCTIVITY, by).select(
        *by,
        *ROW_ORDER,
        extract_month_from_file_name("src_file", with_year).alias("period_name"),
        clean_text("rep").alias("rep"),
        clean_text("zone_name").alias("zone_name"),
        clean_text("region_name").alias("region_name"),
        clean_text("position_name", UNASSIGNED).alias("position_name"),
        "user_status",
        *[
            number_or_zero(column).alias(column)
            for column in PRODUCTIVITY_COUNT_COLUMNS
        ],
    )


def read_productivity(
    spark: SparkSession, source: str, months: Sequence[str]
) -> DataFrame:
    """Read cleaned productivity rows for ``months`` from the exports landed in ``source``."""
    raw = read_raw(spark, source, layouts.PRODUCTIVITY.table)
    productivity = load_productivity(raw, with_year=months_include_year(months))
    return productivity.filter(
        col("period_name").isin(*validate_reporting_months(months))
    )


def run_load_productivity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load and save calls and field days, tagged with the month from the file name.

    Files with no month in their name are logged and listed in the ``files_without_month`` table.
    """
    productivity = load_productivity(read_raw(spark, source, "productivity"))
    store = Store(spark, output or new_scratch_path(spark, "productivity"))
    with store.change() as txn:
        txn.replace("productivity", productivity)
        undated_files = warn_of_files_without_month(txn.read("productivity"))
        txn.replace("files_without_month", undated_files)
    return store.read("productivity")


def load_beat_coverage(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Load sales on planned calls, with multiple rows per route. Route names are not cleaned."""
    return conform(raw, layouts.BEAT_COVERAGE, by).select(
        *by,
        *ROW_ORDER,
        "beat",
        clean_text("zone_name").alias("zone_name"),
        number_or_zero("net").alias("net"),
    )


def run_load_beat_coverage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load and save typed sales per route and planned call."""
    beat_coverage = load_beat_coverage(read_raw(spark, source, "beat_coverage"))
    return save_table(beat_coverage, "beat_coverage", output)


def pivot_months(
    raw: DataFrame, months: Sequence[str] = REPORTING_MONTHS
) -> tuple[str, ...]:
    """Return the reporting months that have a pivot column, or all of them if none does.

    Pivot columns have no year, so when months share a name only the last one listed is kept.
    """
    month_by_column = {
        layouts.pivot_column(month): month
        for month in validate_reporting_months(months)
    }
    months = tuple(month for month in months if month in month_by_column.values())
    return (
        tuple(month for month in months if layouts.pivot_column(month) in raw.columns)
        or months
    )


def load_pivot(
    raw: DataFrame, months: Sequence[str] = REPORTING_MONTHS, by: Sequence[str] = ()
) -> DataFrame:
    """Load the rep and product pivot, forward-filling blank keys and keeping one row per input row.

    ``by_month`` holds the unique productive calls of ``months`` in order, and ``total`` their sum.
    """
    key_cols = layouts.PIVOT_KEYS
    month_cols = [layouts.pivot_column(month) for month in months]
    require_columns(raw, layouts.UPC_PIVOT, (*key_cols, *month_cols, *ROW_ORDER))
    string_df = raw.select(
        *by,
        *ROW_ORDER,
        *(col(c).cast("string").alias(c) for c in (*key_cols, *month_cols)),
    )
    cleaned_df = forward_fill(string_df, key_cols).select(
        *by,
        *ROW_ORDER,
        clean_text("manager", UNASSIGNED).alias("manager"),
        clean_text("rep_code").alias("rep_code"),
        clean_text("rep").alias("rep"),
        clean_text("product").alias("product"),
        *[number_or_zero(column).alias(column) for column in month_cols],
    )
    return cleaned_df.select(
        *by,
        *ROW_ORDER,
        *key_cols,
        array(*month_cols).alias("by_month"),
        reduce(add, map(col, month_cols)).alias("total"),
    )


def load_upc(
    raw: DataFrame, months: Sequence[str] = REPORTING_MONTHS, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: one row per pivot row and month, including zeros."""
    month_upc_pairs = arrays_zip(lit(list(months)), "by_month")
    return (
        load_pivot(raw, months, by)
        .select("*", inline(month_upc_pairs).alias("period_name", "upc"))
        .select(*by, *ROW_ORDER, "period_name", *layouts.PIVOT_KEYS, "upc")
    )


def run_load_upc(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Sequence[str] = REPORTING_MONTHS,
) -> DataFrame:
    """Load and save the rep and product pivot, with keys forward-filled and months unpivoted."""
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    upc = load_upc(raw_pivot, months)
    return save_table(upc, "upc", output)


def clean_visit_lines(raw: DataFrame) -> DataFrame:
    """Clean and cast visit lines without deduplicating them."""
    return raw.select(
        *ROW_ORDER,
        "visit_id",
        parse_day_first("visit_date").alias("visit_date"),
        clean_text("rep").alias("rep"),
        clean_text("distributor", UNMAPPED).alias("distributor"),
        clean_text("beat").alias("beat"),
        clean_text("shop").alias("shop"),
        clean_text("product").alias("product"),
        number_or_zero("units").alias("units"),
        number_or_zero("net").alias("net"),
    )


def load_visit_lines(raw: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Load product lines by shop and distributor, dropping duplicates from overlapping exports.

    Deduplication runs before cleaning, so rows that differ only in whitespace are both kept. With
    ``whole_rows``, so are rows that differ only in a column outside the layout; this requires the
    ``row_digest`` column added when visit lines are landed from files.

    The output is clustered by rep, so later aggregations by visit, shop or route shuffle little
    data.
    """
    digest_cols = [layouts.ROW_DIGEST] if whole_rows else []
    require_columns(raw, layouts.VISIT_LINES.table, digest_cols)
    rows = conform(raw, layouts.VISIT_LINES, digest_cols)
    return clean_visit_lines(reduce_groups(rows, ["rep"], distinct_rows))


def run_load_visit_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load and save typed visit lines, dropping duplicates from overlapping exports."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    return save_table(visit_lines, "visit_lines", output)
