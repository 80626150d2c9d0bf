"""Visit, sales rep and no-sale metrics.

Order lines are aggregated to visit grain, which most of the report uses. The visits feed the
headline KPIs and their trends, the staff metrics, and the no-sale reason breakdowns.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from beatledger.functions.calendar import (
    REPORTING_MONTHS,
    booked_month,
    months_until,
    year_month,
)
from beatledger.functions.cells import NOT_RECORDED, UNASSIGNED, fill_blank
from beatledger.functions.measures import pct, safe_divide, ratio, total
from beatledger.functions.ordering import (
    top_label_by,
    first_non_null,
    first_row_aggs,
    visit_id_sort_key,
)
from beatledger.jobs.loading import (
    load_beats,
    load_order_lines,
    load_outlets,
    load_roster,
    read_lines,
    read_productivity,
)
from beatledger.operators.relational import (
    outer_join_aggregates,
    cast_decimals_to_double,
    attach_scalars,
    count_breakdowns,
    lookup,
    build_spine,
    top_n,
)
from beatledger.operators.small_groups import reduce_groups
from beatledger.sources.landed import read_raw

VISIT_ATTRIBUTES = (
    "outlet_id",
    "period_name",
    "order_ts",
    "rep",
    "rep_level",
    "zone_name",
    "region_name",
    "outlet_type",
    "reason_cat",
    "reason",
)
_NULLABLE_ATTRIBUTES = ("outlet_id", "order_ts")

TRENDED_METRICS = ("tc", "pc", "conv", "net", "vpd", "spd")

# A month is partial if its field days per rep fall below this fraction of the monthly maximum.
COMPLETE_MONTH_SHARE = 0.7


def visit_rollup(
    lines: DataFrame,
    attributes: Sequence[str] = VISIT_ATTRIBUTES,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate order lines to one row per visit, flagged ``productive`` if net sales are positive.

    Each attribute takes the visit's first non-null value in row order. Cleaned text is never null,
    so all text attributes are taken together from the first line. Request only the attributes you
    need, since Spark cannot prune them individually. Lines without an order number (``visit_id``)
    are dropped. ``measures`` are additional aggregates over each visit's lines.
    """
    text_cols = [name for name in attributes if name not in _NULLABLE_ATTRIBUTES]
    text_aggs = dict(zip(text_cols, first_row_aggs(*text_cols)))
    attribute_aggs = [
        text_aggs[name] if name in text_cols else first_non_null(name)
        for name in attributes
    ]
    keys = ["visit_id", *by]

    def aggregate_lines(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *attribute_aggs,
            F.sum("net").alias("net"),
            count_if("_has_product").alias("line_count"),
            (F.sum("net") > 0).alias("productive"),
            *measures,
        )

    # Shuffle a boolean flag instead of the product name.
    flagged_lines = lines.withColumn("_has_product", col("product") != "")
    return reduce_groups(
        flagged_lines.filter(col("visit_id").isNotNull()), keys, aggregate_lines
    )


def run_visit_rollup(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return one row per visit in the reporting months, with net sales and a productive flag."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines)
    return cast_decimals_to_double(visits)


def preaggregate_visits(visits: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Pre-aggregate visits by the given attributes and the ``productive`` flag.

    The result can replace visit-level rows in any analysis that uses ``count_visits``.
    """
    return visits.groupBy(*attributes, "productive").agg(
        count("*").alias("visit_count"),
        F.sum("net").alias("net"),
        F.sum("line_count").alias("line_count"),
    )


def _is_preaggregated(visits: DataFrame) -> bool:
    return "visit_count" in visits.columns


def count_visits(visits: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate expression that counts visits in visit-level or pre-aggregated data."""
    if _is_preaggregated(visits):
        return total("visit_count", where)
    return count("*") if where is None else count_if(where)


def _call_and_sales_aggs(visits: DataFrame) -> list[Column]:
    return [
        count_visits(visits).alias("tc"),
        count_visits(visits, col("productive")).alias("pc"),
        total("net").alias("net"),
    ]


def conversion(visits: DataFrame, *keys: str) -> DataFrame:
    """Compute visits ``tc``, productive visits ``pc``, conversion ``conv`` and ``net`` per key."""
    totals = visits.groupBy(*keys).agg(*_call_and_sales_aggs(visits))
    return totals.select(*keys, "tc", "pc", pct("pc", "tc").alias("conv"), "net")


def booking_months(order_lines: DataFrame) -> DataFrame:
    """Aggregate visits and sales across all periods by booking month and visit month.

    Period names have no year, so each resolves to the first matching month in or after the month
    of the visit. Months that cannot be determined are labelled ``Unknown``.
    """
    visits = visit_rollup(
        order_lines, ["order_ts"], measures=[first_non_null("period_name")]
    )
    month_keys = [
        coalesce(booked_month("period_name", "order_ts"), lit("Unknown")).alias(
            "booked_month"
        ),
        coalesce(year_month("order_ts"), lit("Unknown")).alias("order_month"),
        months_until("period_name", "order_ts").alias("months_late"),
    ]
    return visits.groupBy(*month_keys).agg(
        count("*").alias("tc"),
        count_if("productive").alias("pc"),
        total("net").alias("net"),
    )


def run_booking_months(spark: SparkSession, source: str) -> DataFrame:
    """Report sales by booking year-month and visit year-month to identify late bookings."""
    order_lines = load_order_lines(read_raw(spark, source, "order_lines"))
    return cast_decimals_to_double(booking_months(order_lines))


def national_net(lines: DataFrame) -> DataFrame:
    """Sum net visit sales from order lines or pre-aggregated visits, without shuffling by visit."""
    visit_rows = (
        lines if _is_preaggregated(lines) else lines.filter(col("visit_id").isNotNull())
    )
    return visit_rows.agg(F.sum("net").alias("national_net"))


def _aggregate_activity(visits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute visit totals and outlet counts, grouping by outlet first to avoid distinct counts."""
    per_outlet = visits.groupBy(*by, "outlet_id").agg(
        *_call_and_sales_aggs(visits),
        F.sum("line_count").alias("line_count"),
        F.sum(when(col("productive"), col("line_count")).otherwise(0)).alias(
            "ordered_lines"
        ),
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("tc", "pc", "net", "line_count", "ordered_lines")
    ]
    return per_outlet.groupBy(*by).agg(
        *sum_aggs,
        count("outlet_id").alias("outlets_visited"),
        count(when(col("pc") > 0, col("outlet_id"))).alias("outlets_ordered"),
    )


def headline_kpis(
    visits: DataFrame,
    roster: DataFrame,
    outlets: DataFrame,
    beats: DataFrame,
    productivity: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute staff, outlet, visit, conversion, sales and coverage KPIs, overall or per ``by`` key.

    ``visits`` must include ``outlet_id``. Outlets missing from the outlet master count as visited,
    so coverage can exceed 100%. Per-day metrics divide by field days, not calendar days.
    """
    staff_aggs = [
        count("*").alias("users_total"),
        count_if("is_active").alias("users_active"),
        count_if(col("is_active") & col("is_field")).alias("users_field"),
    ]
    counts = outer_join_aggregates(
        by,
        roster.groupBy(*by).agg(*staff_aggs),
        outlets.groupBy(*by).agg(count("*").alias("outlets")),
        beats.groupBy(*by).agg(
            count("*").alias("beats"), count_if("is_active").alias("beats_active")
        ),
        productivity.groupBy(*by).agg(F.sum("present_days").alias("present_days")),
        _aggregate_activity(visits, by),
    ).fillna(0)
    rates = [
        pct("pc", "tc").alias("conv"),
        ratio("tc", "present_days", 1).alias("visits_per_day"),
        pct("outlets_visited", "outlets").alias("coverage_pct"),
        pct("outlets_ordered", "outlets").alias("billed_pct"),
        ratio("net", "pc").alias("avg_order"),
        ratio("net", "present_days").alias("sales_per_day"),
        ratio("ordered_lines", "pc", 2).alias("lines_per_pc"),
    ]
    return counts.select("*", *rates).drop("ordered_lines")


def run_headline_kpis(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report staff, outlet, visit, conversion, sales and coverage KPIs in a single row."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["outlet_id"])
    roster = load_roster(read_raw(spark, source, "roster"))
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    beats = load_beats(read_raw(spark, source, "beats"))
    productivity = read_productivity(spark, source, months)
    return cast_decimals_to_double(
        headline_kpis(visits, roster, outlets, beats, productivity)
    )


def monthly_trend(
    visits: DataFrame, productivity: DataFrame, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Compute visits, conversion and sales per month and per field day, zero-filling empty months.

    ``visits`` must include ``period_name``. Both inputs must already be filtered to ``months``.
    """
    monthly_totals = outer_join_aggregates(
        ["period_name"],
        build_spine(visits.sparkSession, "period_name", months),
        visits.groupBy("period_name").agg(*_call_and_sales_aggs(visits)),
        productivity.groupBy("period_name").agg(
            count_if(col("present_days") > 0).alias("users_present"),
            F.sum("present_days").alias("present_days"),
        ),
    ).fillna(0)
    return monthly_totals.select(
        "period_name",
        "tc",
        "pc",
        pct("pc", "tc").alias("conv"),
        "net",
        "users_present",
        "present_days",
        ratio("tc", "present_days", 1).alias("vpd"),
        ratio("net", "present_days").alias("spd"),
    )


def run_monthly_trend(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report visits, conversion and sales for each reporting month, in total and per field day."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["period_name"])
    productivity = read_productivity(spark, source, months)
    trend = monthly_trend(visits, productivity, months)
    return cast_decimals_to_double(trend)


def _flag_complete_months(
    months: DataFrame, completeness_threshold: float
) -> DataFrame:
    """Add a ``complete`` flag per month, cross-multiplying the ratios for an exact comparison."""
    days_per_rep = safe_divide("present_days", "users_present")
    peak_month = F.max(
        struct(
            days_per_rep,
            col("present_days").alias("days"),
            col("users_present").alias("reps"),
        )
    ).over(Window.partitionBy())
    meets_threshold = col("present_days") * col("fullest.reps") >= Decimal(
        str(completeness_threshold)
    ) * col("fullest.days") * col("users_present")
    return (
        months.withColumn("fullest", peak_month)
        .withColumn(
            "complete",
            (col("users_present") > 0)
            & when(col("fullest.reps") > 0, meets_threshold).otherwise(
                col("present_days") >= 0
            ),
        )
        .drop("fullest")
    )


def detect_partial_months(
    productivity: DataFrame,
    months: Sequence[str] = REPORTING_MONTHS,
    completeness_threshold: float = COMPLETE_MONTH_SHARE,
) -> DataFrame:
    """Compute field days per rep for each month and use them to flag partial months.

    ``trend_role`` labels the two months that ``kpi_trend`` compares, if at least two are complete.
    """
    attendance = outer_join_aggregates(
        ["period_name"],
        build_spine(productivity.sparkSession, "period_name", months),
        productivity.groupBy("period_name").agg(
            count_if(col("present_days") > 0).alias("users_present"),
            F.sum("present_days").alias("present_days"),
        ),
    ).fillna(0)
    days_per_rep = try_divide(col("present_days").cast("double"), "users_present")
    month_index = array_position(lit(list(months)), col("period_name"))
    recency_window = Window.partitionBy("complete").orderBy(month_index.desc())
    trend_role = get(
        lit(["current", "previous"]), row_number().over(recency_window) - 1
    )
    is_comparable = col("complete") & (
        count_if("complete").over(Window.partitionBy()) > 1
    )
    return _flag_complete_months(attendance, completeness_threshold).select(
        "period_name",
        "users_present",
        "present_days",
        coalesce(days_per_rep, lit(0)).alias("days_per_rep"),
        (~col("complete")).alias("is_partial"),
        when(is_comparable, trend_role).alias("trend_role"),
    )


def run_partial_months(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report monthly field days per rep and flag the partial months excluded from the KPI trend."""
    productivity = read_productivity(spark, source, months)
    return cast_decimals_to_double(detect_partial_months(productivity, months))


def kpi_trend(
    trend: DataFrame,
    months: Sequence[str] = REPORTING_MONTHS,
    completeness_threshold: float = COMPLETE_MONTH_SHARE,
) -> DataFrame:
    """Compute the change in ``monthly_trend`` metrics between the last two complete months.

    Exports usually end mid-month, which would look like a sharp drop. A partial month has fewer
    days but a normal headcount, so it is detected from field days per rep. The conversion delta is
    in percentage points; the others are percent changes. The result is empty if fewer than two
    months are complete.
    """
    complete_months = _flag_complete_months(trend, completeness_threshold).filter(
        col("complete")
    )
    metric_cols = [
        col(metric).cast("decimal(30,4)").alias(metric) for metric in TRENDED_METRICS
    ]
    month_struct = struct("period_name", *metric_cols)
    month_window = Window.orderBy(array_position(lit(list(months)), col("period_name")))
    latest_pair = complete_months.select(
        month_struct.alias("cur"),
        lag(month_struct).over(month_window).alias("prev"),
        lead("period_name").over(month_window).alias("later"),
    ).filter(col("prev").isNotNull() & col("later").isNull())
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col("prev.period_name").alias("prev_month"),
            col("cur.period_name").alias("cur_month"),
            col("prev")[metric].alias("prev_value"),
            col("cur")[metric].alias("cur_value"),
        )
        for metric in TRENDED_METRICS
    ]
    change = col("cur_value") - col("prev_value")
    return latest_pair.select(inline(array(*metric_structs))).select(
        "*",
        when(col("metric") == "conv", change)
        .otherwise(pct(change, "prev_value"))
        .alias("delta"),
        when(col("metric") == "conv", "points")
        .otherwise("percent")
        .alias("delta_unit"),
    )


def run_kpi_trend(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the change in the main KPIs between the last two complete months."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["period_name"])
    productivity = read_productivity(spark, source, months)
    trend = monthly_trend(visits, productivity, months)
    return cast_decimals_to_double(kpi_trend(trend, months))


def headcount_arc(productivity: DataFrame, has_status: bool = True) -> DataFrame:
    """Aggregate monthly headcount and calls as reported by the source application.

    If the export has no status column (``has_status=False``), all users count as active.
    """
    is_active = col("user_status") == "Active" if has_status else lit(True)
    return productivity.groupBy("period_name").agg(
        count("*").alias("roster_rows"),
        count_if(is_active).alias("active_rows"),
        F.sum("tc").cast("long").alias("tc"),
        F.sum("pc").cast("long").alias("pc"),
        pct(F.sum("pc"), F.sum("tc")).alias("conv"),
    )


def run_headcount_arc(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report monthly headcount and calls from the productivity export."""
    has_status = "user_status" in read_raw(spark, source, "productivity").columns
    return cast_decimals_to_double(
        headcount_arc(read_productivity(spark, source, months), has_status)
    )


def roster_breakdown(roster: DataFrame, max_regions: int = 14) -> DataFrame:
    """Count all staff by designation and level, and active staff by top region, with totals."""
    counts = count_breakdowns(
        roster,
        labels={"designation": "designation", "level": "rep_level"},
        totals={
            "active": col("is_active"),
            "inactive": ~col("is_active"),
            "field": col("is_field"),
        },
    )
    top_regions = (
        roster.filter(col("is_active"))
        .groupBy("region_name")
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), "region_name")
        .limit(max_regions)
    )
    return counts.unionByName(
        top_regions.select(
            lit("region").alias("breakdown"), col("region_name").alias("label"), "n"
        )
    )


def run_roster_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Report staff by designation, level and region, with active, inactive and field totals."""
    roster = load_roster(read_raw(spark, source, "roster"))
    return roster_breakdown(roster)


def joiners_by_month(roster: DataFrame, months: int = 14) -> DataFrame:
    """Count new joiners per month for the most recent months with at least one joiner."""
    joiners = roster.filter(col("joined_ts").isNotNull()).select(
        year_month("joined_ts").alias("join_month")
    )
    return (
        joiners.groupBy("join_month")
        .agg(count("*").alias("n"))
        .orderBy(desc("join_month"))
        .limit(months)
    )


def run_joiners_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Report new joiners per month for the latest 14 months with at least one joiner."""
    roster = load_roster(read_raw(spark, source, "roster"))
    return joiners_by_month(roster)


def rep_scorecard(visits: DataFrame, productivity: DataFrame) -> DataFrame:
    """Compute visits, conversion, sales and per-field-day rates for each rep with a visit.

    ``visits`` must include ``rep``, ``zone_name``, ``rep_level`` and ``outlet_id``. Zone and level
    come from the rep's visit with the lowest order number.
    """
    rep_totals = visits.groupBy("rep").agg(
        count("*").alias("tc"),
        count_if("productive").alias("pc"),
        total("net").alias("net"),
        count_distinct("outlet_id").alias("outlets"),
        F.min(struct(visit_id_sort_key(), "zone_name", "rep_level")).alias("earliest"),
    )
    field_days = productivity.groupBy("rep").agg(
        F.sum("present_days").alias("present_days")
    )
    days_worked = greatest("present_days", lit(0))
    return rep_totals.join(field_days, "rep", "left").select(
        "rep",
        "earliest.zone_name",
        fill_blank(col("earliest.rep_level"), UNASSIGNED).alias("rep_level"),
        "tc",
        "pc",
        pct("pc", "tc").alias("conv"),
        "net",
        coalesce("present_days", lit(0)).alias("present_days"),
        ratio("tc", days_worked, 1).alias("vpd"),
        ratio("net", days_worked).alias("spd"),
        "outlets",
    )


def run_rep_scorecard(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report visits, conversion, sales and per-field-day rates for each rep."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["rep", "zone_name", "rep_level", "outlet_id"])
    productivity = read_productivity(spark, source, months)
    scorecard = rep_scorecard(visits, productivity)
    return cast_decimals_to_double(scorecard)


def idle_reps(roster: DataFrame, visits: DataFrame, listed: int = 40) -> DataFrame:
    """Return the first ``listed`` active field reps with no visits, by name, and the idle total."""
    field_staff = roster.filter(col("is_active") & col("is_field")).select("rep")
    idle_staff = lookup(
        field_staff, visits.select("rep").distinct(), "rep", how="left_anti"
    )
    ranked_reps = top_n(idle_staff, listed, "rep").select("rank_no", "rep")
    return attach_scalars(ranked_reps, idle_staff.agg(count("*").alias("idle_total")))


def run_idle_reps(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the first 40 active field reps with no visits, and the total number of idle reps."""
    roster = load_roster(read_raw(spark, source, "roster"))
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["rep"])
    return idle_reps(roster, visits)


def filter_no_sale_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with zero or negative net sales, including returns, and fill blank reasons."""
    filled_reason_cols = {
        column: fill_blank(column, NOT_RECORDED)
        for column in ("reason_cat", "reason")
        if column in visits.columns
    }
    return visits.filter(~col("productive")).withColumns(filled_reason_cols)


def no_sale_by_category(visits: DataFrame) -> DataFrame:
    """Count no-sale visits per ``reason_cat`` and attach the grand total to each row."""
    counts = (
        filter_no_sale_visits(visits)
        .groupBy("reason_cat")
        .agg(count_visits(visits).alias("n"))
    )
    return attach_scalars(counts, counts.agg(F.sum("n").alias("no_sale_total")))


def run_no_sale_by_category(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report no-sale visits per reason category."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["reason_cat"])
    return no_sale_by_category(visits)


def no_sale_by_zone(visits: DataFrame) -> DataFrame:
    """Compute the no-sale rate for each ``zone_name`` with at least one no-sale visit."""
    no_sale_count = count_visits(visits, ~col("productive"))
    return (
        visits.groupBy("zone_name")
        .agg(no_sale_count.alias("n"), count_visits(visits).alias("tc"))
        .filter(col("n") > 0)
        .withColumn("pct", pct("n", "tc"))
    )


def run_no_sale_by_zone(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the no-sale rate per zone."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["zone_name"])
    return cast_decimals_to_double(no_sale_by_zone(visits))


def no_sale_reasons(visits: DataFrame, listed: int = 14) -> DataFrame:
    """Return the most frequent ``reason`` values, each with its most frequent ``reason_cat``."""
    reason_counts = (
        filter_no_sale_visits(visits)
        .groupBy("reason", "reason_cat")
        .agg(count_visits(visits).alias("n"))
        .groupBy("reason")
        .agg(F.sum("n").alias("n"), top_label_by("reason_cat", "n").alias("reason_cat"))
    )
    top_reasons = top_n(reason_counts, listed, desc("n"), "reason")
    return top_reasons.select("reason", "rank_no", "n", "reason_cat")


def run_no_sale_reasons(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the top 14 no-sale reasons, each with its most frequent category."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["reason", "reason_cat"])
    return no_sale_reasons(visits)


def top_reasons_by_zone(visits: DataFrame, reasons_per_zone: int = 3) -> DataFrame:
    """Return the top no-sale reasons per zone, ranking zones by those reasons' visit count."""
    zone_window = Window.partitionBy("zone_name")
    rank_in_zone = row_number().over(zone_window.orderBy(desc("n"), "reason"))
    zone_rank_window = Window.orderBy(desc("explained"), "zone_name")
    return (
        filter_no_sale_visits(visits)
        .groupBy("zone_name", "reason")
        .agg(count_visits(visits).alias("n"))
        .withColumn("rank_no", rank_in_zone)
        .filter(col("rank_no") <= reasons_per_zone)
        .withColumn("explained", F.sum("n").over(zone_window))
        .select(
            "zone_name",
            col("rank_no").cast("long").alias("rank_no"),
            "reason",
            "n",
            dense_rank().over(zone_rank_window).cast("long").alias("zone_rank"),
        )
    )


def run_top_reasons_by_zone(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the top three no-sale reasons in each zone."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["zone_name", "reason"])
    return top_reasons_by_zone(visits)


def outlet_type_conversion(visits: DataFrame) -> DataFrame:
    """Compute conversion and average order value by the ``outlet_type`` recorded on the visit."""
    avg_order = ratio("net", greatest("pc", lit(1)))
    return conversion(visits, "outlet_type").withColumn("avg_order", avg_order)


def run_outlet_type_conversion(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report conversion and average order value by outlet type."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["outlet_type"])
    return cast_decimals_to_double(outlet_type_conversion(visits))
