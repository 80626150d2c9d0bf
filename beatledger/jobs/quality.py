"""Data quality checks and reconciliation between exports.

The report treats unparseable values as zero, double-counts visits that were exported twice, and
joins people on name alone. These jobs measure the impact of those rules. Failed checks are returned
as result rows and never raise an error.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from beatledger.functions.calendar import (
    MONTHS,
    REPORTING_MONTHS,
    months_include_year,
    month_name,
    year_month,
)
from beatledger.functions.cells import (
    NOT_RECORDED,
    UNASSIGNED,
    UNCATEGORISED,
    UNTAGGED,
    clean_text,
    parse_day_first,
    parse_number,
    parse_time,
)
from beatledger.functions.measures import pct, rates_within_tolerance, total
from beatledger.jobs.activity import count_visits, filter_no_sale_visits, visit_rollup
from beatledger.jobs.loading import (
    PRODUCTIVITY_COUNT_COLUMNS,
    clean_visit_lines,
    conform,
    load_beat_coverage,
    load_order_lines,
    load_outlets,
    load_pivot,
    load_roster,
    load_upc,
    pivot_months,
    read_lines,
    read_productivity,
    unwrapped,
    normalise_periods,
)
from beatledger.jobs.outlets import zero_sale_beats
from beatledger.jobs.products import filter_product_lines
from beatledger.operators.relational import (
    outer_join_aggregates,
    cast_decimals_to_double,
    attach_scalars,
    lookup,
)
from beatledger.sources import layouts
from beatledger.sources.landed import LandedExports, read_raw
from beatledger.workspace import materialize

# Reconciliation tolerances, in currency units and percentage points respectively.
NET_TOLERANCE = 1
CONVERSION_TOLERANCE = 1

log = logging.getLogger(__name__)

# (layout, preparation step, parsers) for every column the loaders parse, except the pivot's months.
_COLUMN_PARSERS = (
    (
        layouts.ORDER_LINES,
        conform,
        dict(order_date=parse_time, qty=parse_number, net=parse_number),
    ),
    (layouts.ROSTER, unwrapped, dict(joined_on=parse_time)),
    (layouts.BEATS, unwrapped, dict(mapped_outlets=parse_number)),
    (
        layouts.PRODUCTIVITY,
        conform,
        dict.fromkeys(PRODUCTIVITY_COUNT_COLUMNS, parse_number),
    ),
    (layouts.BEAT_COVERAGE, conform, dict(net=parse_number)),
    (
        layouts.VISIT_LINES,
        conform,
        dict(visit_date=parse_day_first, units=parse_number, net=parse_number),
    ),
)


def _conversions_within_tolerance(tolerance: float) -> Column:
    return rates_within_tolerance(
        ("pc", "tc"), ("reported_pc", "reported_tc"), tolerance
    )


def data_quality(
    outlets: DataFrame,
    product_lines: DataFrame,
    roster: DataFrame,
    beat_coverage: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Count missing values that affect the report, in one row. ``visits`` requires ``reason``."""
    untagged_count = count_if(col("outlet_type") == UNTAGGED)
    outlet_metrics = [
        untagged_count.alias("outlets_untagged"),
        pct(untagged_count, F.count("*")).alias("outlets_untagged_pct"),
        count_if(col("channel") == "MT").alias("mt_outlets"),
    ]
    return outer_join_aggregates(
        [],
        outlets.agg(*outlet_metrics),
        product_lines.agg(
            total("line_count", col("category") == UNCATEGORISED).alias(
                "lines_uncategorised"
            )
        ),
        roster.agg(
            count_if(col("designation") == UNASSIGNED).alias("users_no_designation")
        ),
        zero_sale_beats(beat_coverage),
        filter_no_sale_visits(visits).agg(
            count_visits(visits, col("reason") == NOT_RECORDED).alias("reason_blank")
        ),
    )


def run_data_quality(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Count untagged outlets, uncategorised lines, blank reasons and zero-sale beats in one row."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["reason"])
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    product_lines = filter_product_lines(lines)
    roster = load_roster(read_raw(spark, source, "roster"))
    beat_coverage = load_beat_coverage(read_raw(spark, source, "beat_coverage"))
    return cast_decimals_to_double(
        data_quality(outlets, product_lines, roster, beat_coverage, visits)
    )


def find_export_overlap(order_lines: DataFrame) -> DataFrame:
    """Order numbers found in more than one export file, which a refresh counts twice."""
    overlapping_orders = (
        order_lines.filter(col("visit_id").isNotNull())
        .select("visit_id", "src_file")
        .distinct()
        .groupBy("visit_id")
        .agg(
            F.count("*").alias("n_files"),
            F.min("src_file").alias("first_file"),
            F.max("src_file").alias("last_file"),
        )
        .filter(col("n_files") > 1)
    )
    file_count = order_lines.agg(count_distinct("src_file").alias("files"))
    return (
        attach_scalars(overlapping_orders, file_count)
        .withColumn("in_all_files", col("n_files") == col("files"))
        .drop("files")
    )


def reconcile_totals(
    lines: DataFrame,
    visits: DataFrame,
    productivity: DataFrame,
    net_tolerance: float = NET_TOLERANCE,
    conversion_tolerance: float = CONVERSION_TOLERANCE,
) -> DataFrame:
    """Reconcile visit sales with order lines, and conversion with the application's call counts."""
    totals = outer_join_aggregates(
        [],
        visits.agg(
            F.count("*").alias("tc"),
            count_if("productive").alias("pc"),
            total("net").alias("net"),
        ),
        lines.agg(total("net").alias("line_net")),
        productivity.agg(
            total("tc").alias("reported_tc"), total("pc").alias("reported_pc")
        ),
    )
    computed_rate = coalesce(try_divide((100 * col("pc")).cast("double"), "tc"), lit(0))
    reported_rate = coalesce(
        try_divide((100 * col("reported_pc")).cast("double"), "reported_tc"), lit(0)
    )
    net_diff = col("net") - col("line_net")
    net_check = struct(
        lit("net").alias("check_name"),
        col("net").cast("double").alias("lhs"),
        col("line_net").cast("double").alias("rhs"),
        net_diff.cast("double").alias("diff"),
        (F.abs(net_diff) < Decimal(str(net_tolerance))).alias("ok"),
    )
    conversion_check = struct(
        lit("conversion").alias("check_name"),
        computed_rate.alias("lhs"),
        reported_rate.alias("rhs"),
        (computed_rate - reported_rate).alias("diff"),
        _conversions_within_tolerance(conversion_tolerance).alias("ok"),
    )
    return totals.select(inline(array(net_check, conversion_check)))


def run_reconcile_totals(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Reconcile visit sales with order lines, and conversion with the application's call counts."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, [])
    productivity = read_productivity(spark, source, months)
    return reconcile_totals(lines, visits, productivity)


def reconcile_rep_months(
    visits: DataFrame,
    productivity: DataFrame,
    conversion_tolerance: float = CONVERSION_TOLERANCE,
) -> DataFrame:
    """Reconcile visits with the application's call counts per ``rep`` and ``period_name``."""
    keys = ["rep", "period_name"]
    joined = outer_join_aggregates(
        keys,
        visits.groupBy(*keys).agg(
            F.count("*").alias("tc"), count_if("productive").alias("pc")
        ),
        productivity.groupBy(*keys).agg(
            total("tc").alias("reported_tc"), total("pc").alias("reported_pc")
        ),
    )
    verdict = (
        when(col("tc").isNull(), "no_visits")
        .when(col("reported_tc").isNull(), "not_reported")
        .when(_conversions_within_tolerance(conversion_tolerance), "ok")
        .otherwise("differs")
    )
    return joined.withColumn("verdict", verdict)


def run_reconcile_rep_months(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Reconcile visits with the application's call counts for each rep and month."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["rep", "period_name"])
    productivity = read_productivity(spark, source, months)
    return cast_decimals_to_double(reconcile_rep_months(visits, productivity))


def reconcile_upc(
    visit_lines: DataFrame, upc: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Find mismatches in unique productive calls between visit lines and the long-format pivot."""
    keys = ["rep", "product", "period_name"]
    month = (
        year_month("visit_date")
        if months_include_year(months)
        else month_name(F.month("visit_date"))
    )
    purchases = visit_lines.filter(col("net") > 0).select(
        "rep", "product", "shop", month.alias("period_name")
    )
    joined = outer_join_aggregates(
        keys,
        purchases.filter(col("period_name").isin(*months))
        .groupBy(*keys)
        .agg(count_distinct("shop").alias("counted_upc")),
        upc.filter(col("upc") != 0).groupBy(*keys).agg(F.sum("upc").alias("pivot_upc")),
    ).fillna(0)
    return joined.withColumn("diff", col("pivot_upc") - col("counted_upc")).filter(
        col("diff") != 0
    )


def run_reconcile_upc(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Find mismatches between the pivot and unique productive calls recomputed from visit lines."""
    # Duplicate visit lines do not affect the result, so skip deduplication to avoid a shuffle.
    raw_lines = conform(read_raw(spark, source, "visit_lines"), layouts.VISIT_LINES)
    visit_lines = clean_visit_lines(raw_lines)
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    upc = load_upc(raw_pivot, months)
    return cast_decimals_to_double(reconcile_upc(visit_lines, upc, months))


def compute_export_coverage(
    visits: DataFrame, pivot: DataFrame, visit_lines: DataFrame
) -> DataFrame:
    """Compute the reps and booked value covered by the optional exports in each zone.

    These exports are often filtered by position, so report sections built on them can be incomplete
    without showing it. ``visits`` requires ``rep`` and ``zone_name``.
    """
    return (
        visits.join(
            visit_lines.select("visit_id").distinct().withColumn("covered", lit(True)),
            "visit_id",
            "left",
        )
        .groupBy("zone_name", "rep")
        .agg(
            F.sum("net").alias("net"),
            total("net", where=col("covered")).alias("net_covered"),
        )
        .join(
            pivot.select("rep").distinct().withColumn("in_pivot", lit(True)),
            "rep",
            "left",
        )
        .join(
            visit_lines.select("rep").distinct().withColumn("in_lines", lit(True)),
            "rep",
            "left",
        )
        .groupBy("zone_name")
        .agg(
            F.count("*").alias("reps"),
            F.count("in_pivot").alias("reps_in_pivot"),
            F.count("in_lines").alias("reps_in_lines"),
            F.sum("net").alias("net"),
            F.sum("net_covered").alias("net_covered"),
            pct(F.sum("net_covered"), F.sum("net")).alias("covered_pct"),
        )
    )


def run_export_scope(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return the rep count and booked value covered by the optional exports in each zone."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["rep", "zone_name"])
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    # Duplicate visit lines do not affect the result, so skip deduplication to avoid a shuffle.
    raw_lines = conform(read_raw(spark, source, "visit_lines"), layouts.VISIT_LINES)
    visit_lines = clean_visit_lines(raw_lines)
    return cast_decimals_to_double(compute_export_coverage(visits, pivot, visit_lines))


def warn_of_overlap(order_lines: DataFrame, keep: bool = False) -> DataFrame:
    """Log how many order numbers are in more than one export file, and return them.

    Counting them takes one pass. With ``keep``, they are first computed in full for later reading.
    """
    overlap = (
        materialize(find_export_overlap(order_lines))
        if keep
        else find_export_overlap(order_lines)
    )
    if count := overlap.count():
        log.warning(
            "%d order numbers are in more than one export file and count twice", count
        )
    return overlap


def run_export_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Order numbers that are in more than one export file; their count is logged as a warning."""
    order_lines = load_order_lines(read_raw(spark, source, "order_lines"))
    return warn_of_overlap(order_lines, keep=True)


def junk_cells(
    raw_df: DataFrame, table_name: str, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count total, blank and unparseable values for each typed column of a raw table.

    The loaders silently convert blank and unparseable values to 0 or null, so a change in export
    format is only visible here. ``example`` is the lexicographically smallest unparseable value.
    """
    column_stats = []
    for column, parse in parsers.items():
        is_blank = clean_text(column) == ""
        invalid_value = when(parse(column).isNull() & ~is_blank, col(column))
        column_stats.append(
            struct(
                lit(column).alias("column_name"),
                F.count("*").alias("cells"),
                count_if(is_blank).alias("blank"),
                F.count(invalid_value).alias("junk"),
                F.min(invalid_value).alias("example"),
            )
        )
    stats_df = raw_df.agg(array(*column_stats).alias("counts"))
    return stats_df.select(lit(table_name).alias("table_name"), inline("counts"))


def run_junk_cells(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Count blank and unparseable values in every numeric and date column of the exports."""
    raw_tables = LandedExports(spark, source)
    table_stats = [
        junk_cells(prepare(raw_tables[layout.table], layout), layout.table, parsers)
        for layout, prepare, parsers in _COLUMN_PARSERS
        if layout.table in raw_tables
    ]
    if layouts.UPC_PIVOT in raw_tables:
        pivot = raw_tables[layouts.UPC_PIVOT]
        if months := [
            name for name in map(layouts.pivot_column, MONTHS) if name in pivot.columns
        ]:
            parsers = dict.fromkeys(months, parse_number)
            table_stats.append(junk_cells(pivot, layouts.UPC_PIVOT, parsers))
    return reduce(DataFrame.unionByName, table_stats)


def overlap_inflation(
    order_lines: DataFrame, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Compute how much of each month's visit value comes from copies superseded by a later export.

    A later export makes a copy stale regardless of its period. As in the report, a visit's value is
    the sum of its lines in the reporting months, attributed to the month of the first such line.
    """
    in_reporting_months = col("period_name").isin(*months)
    first_line = when(in_reporting_months, struct("src_file", "src_row", "period_name"))
    visit_copies = (
        order_lines.filter(col("visit_id").isNotNull())
        .groupBy("visit_id", "src_file")
        .agg(
            total("net", where=in_reporting_months).alias("net"),
            F.min(first_line).alias("first_line"),
        )
    )
    visits = visit_copies.groupBy("visit_id").agg(
        F.min("first_line")["period_name"].alias("period_name"),
        F.sum("net").alias("net"),
        (
            F.count("first_line")
            - max_by(col("first_line").isNotNull().cast("int"), "src_file")
        ).alias("stale_copies"),
        (F.sum("net") - max_by("net", "src_file")).alias("stale_net"),
    )
    sum_exprs = [
        F.sum(column).alias(column) for column in ("net", "stale_copies", "stale_net")
    ]
    monthly = (
        visits.filter(col("period_name").isNotNull())
        .groupBy("period_name")
        .agg(*sum_exprs)
    )
    return monthly.withColumn("stale_pct", pct("stale_net", "net"))


def run_overlap_inflation(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return the monthly sales that the report double-counts because visits were re-exported."""
    order_lines = load_order_lines(read_raw(spark, source, "order_lines"))
    return cast_decimals_to_double(
        overlap_inflation(normalise_periods(order_lines, months), months)
    )


def find_unmatched_rep_names(visits: DataFrame, productivity: DataFrame) -> DataFrame:
    """Find reps who have visits but no match in the productivity export, and so no field days.

    ``visits`` requires ``rep``. ``likely_name`` is the lexicographically smallest name in that
    export that matches when case and whitespace are ignored, if there is one.
    """
    match_keys = [regexp_replace(lower("rep"), r"(?U)\s+", "").alias("spelling")]
    known_reps = productivity.select("rep").distinct().withColumn("known", lit(True))
    suggested_names = known_reps.groupBy(*match_keys).agg(
        F.min("rep").alias("likely_name")
    )
    # Avoid an anti join: Spark would push it below the aggregate, where a busy rep is a hot key.
    unmatched_reps = (
        visits.groupBy("rep")
        .agg(
            F.count("*").alias("tc"),
            count_if("productive").alias("pc"),
            total("net").alias("net"),
        )
        .join(known_reps, "rep", "left")
        .filter(col("known").isNull())
        .select("rep", "tc", "pc", "net", *match_keys)
    )
    return lookup(unmatched_reps, suggested_names, "spelling").drop("spelling")


def run_unmatched_rep_names(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return reps with visits who are missing from the productivity export, with likely matches."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["rep"])
    productivity = read_productivity(spark, source, months)
    return cast_decimals_to_double(find_unmatched_rep_names(visits, productivity))
