"""Product distribution and manager metrics from the unique productive calls (UPC) pivot.

One UPC is one outlet buying one product within one month. The pivot is also the only export that
maps reps to managers. Functions expect the output of ``load_pivot`` and the months used to load it.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    inline,
    lit,
    mode,
    posexplode_outer,
    row_number,
    size,
    when,
)

from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.functions.cells import UNCATEGORISED, UNMAPPED
from beatledger.functions.measures import pct, ratio, total
from beatledger.functions.ordering import top_label_by, first_row_aggs
from beatledger.jobs.activity import rep_scorecard, visit_rollup
from beatledger.jobs.loading import (
    load_pivot,
    pivot_months,
    read_lines,
    read_productivity,
)
from beatledger.jobs.products import product_categories, filter_product_lines
from beatledger.operators.hot_keys import skew_aware_lookup
from beatledger.operators.relational import (
    outer_join_aggregates,
    cast_decimals_to_double,
    distinct_count_slot,
    build_spine,
    top_n,
    with_totals,
)
from beatledger.operators.small_groups import reduce_groups
from beatledger.sources.landed import read_raw
from beatledger.workspace import materialize

# The final month is partial if its UPC falls below this fraction of the previous month's.
COMPLETE_MONTH_SHARE = 0.7

FILTER_KEYS = ("zone_name", "period_name", "manager")


def _last_complete_month_index(
    monthly_upc: Sequence[Column], completeness_threshold: float
) -> Column:
    """Return the 1-based index of the last complete month, given one UPC expression per month."""
    if len(monthly_upc) == 1:
        return lit(1)
    *_, previous_upc, final_upc = monthly_upc
    return len(monthly_upc) - (
        final_upc < Decimal(str(completeness_threshold)) * previous_upc
    ).cast("int")


def _with_last_complete_month(
    agg_df: DataFrame, months: Sequence[str], completeness_threshold: float
) -> DataFrame:
    """Add ``last_complete`` to an aggregate whose ``by_month`` sums cover the whole pivot."""
    monthly_upc = [total(col("by_month")[i]) for i in range(len(months))]
    return with_totals(
        agg_df,
        _last_complete_month_index(monthly_upc, completeness_threshold).alias(
            "last_complete"
        ),
    )


def assortment_by_month(
    pivot: DataFrame,
    months: Sequence[str],
    completeness_threshold: float = COMPLETE_MONTH_SHARE,
) -> DataFrame:
    """Compute UPC, product and rep counts per month, flagging a partial final month."""
    unpivoted = pivot.select(
        "rep",
        "product",
        inline(arrays_zip(lit(list(months)), "by_month")).alias("period_name", "upc"),
    ).filter(col("upc") != 0)
    rep_products = unpivoted.groupBy("period_name", "rep", "product").agg(
        F.sum("upc").alias("upc"), (F.max("upc") > 0).alias("live")
    )
    monthly_counts = (
        rep_products.unionByName(
            build_spine(pivot.sparkSession, "period_name", months),
            allowMissingColumns=True,
        )
        .groupBy("period_name")
        .agg(
            total("upc").alias("upc"),
            count_distinct(when(col("live"), col("product"))).alias("skus"),
            count_distinct(when(col("live"), col("rep"))).alias("reps"),
            count_if("live").alias("pairs"),
        )
    )
    monthly_upc = [
        F.sum(when(col("period_name") == month, col("upc"))).over(Window.partitionBy())
        for month in months
    ]
    month_index = array_position(lit(list(months)), col("period_name"))
    return monthly_counts.withColumn(
        "last_complete", _last_complete_month_index(monthly_upc, completeness_threshold)
    ).select(
        "period_name",
        "upc",
        "skus",
        "reps",
        ratio("pairs", "reps", 1).alias("skus_per_rep"),
        ratio("upc", "reps").alias("upc_per_rep"),
        (month_index > col("last_complete")).alias("is_partial"),
        (month_index == col("last_complete")).alias("is_last_complete"),
    )


def run_assortment_by_month(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report monthly product distribution, flagging a partial final month."""
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    return cast_decimals_to_double(assortment_by_month(pivot, months))


def _aggregate_distributed_skus(pivot: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by product, keeping products with positive total UPC across all months."""
    totals = pivot.groupBy("product").agg(F.sum("total").alias("total_upc"), *measures)
    return totals.filter(col("total_upc") > 0)


def _monthly_sums(months: Sequence[str]) -> Column:
    return array(*(F.sum(col("by_month")[i]) for i in range(len(months)))).alias(
        "by_month"
    )


def preaggregate_skus(pivot: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pre-aggregate UPC and rep counts by product and rep bucket for use in SKU analyses."""
    return pivot.groupBy("product", distinct_count_slot(pivot, "rep")).agg(
        F.sum("total").alias("total"),
        size(collect_set("rep")).alias("reps"),
        _monthly_sums(months),
    )


def sku_distribution(
    pivot: DataFrame,
    months: Sequence[str],
    categories: DataFrame | None = None,
    listed: int = 150,
) -> DataFrame:
    """Return the top products by total UPC, with monthly UPC and the overall SKU count.

    ``category`` is included only if ``categories``, a product-to-category lookup table, is given.
    """
    preaggregated = (
        pivot if "reps" in pivot.columns else preaggregate_skus(pivot, months)
    )
    skus = _aggregate_distributed_skus(
        preaggregated, F.sum("reps").alias("reps"), _monthly_sums(months)
    )
    columns = ["product", "rank_no", "total_upc", "reps", "by_month"]
    if categories is not None:
        skus = skus.join(categories, "product", "left").fillna(
            {"category": UNCATEGORISED}
        )
        columns.append("category")
    top_skus = top_n(
        with_totals(skus, count("*").alias("sku_count")),
        listed,
        desc("total_upc"),
        "product",
    )
    return top_skus.select(*columns, "sku_count")


def run_sku_distribution(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the 150 most widely distributed products, with their monthly UPC and category."""
    lines = read_lines(spark, source, months)
    product_lines = filter_product_lines(lines)
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    categories = product_categories(product_lines)
    return cast_decimals_to_double(sku_distribution(pivot, months, categories))


def sku_concentration(
    pivot: DataFrame, rank_cutoffs: Sequence[int] = (10, 25)
) -> DataFrame:
    """Compute the top N products' share of total UPC; 100% if there are no other products."""
    skus = _aggregate_distributed_skus(pivot)
    top_totals = top_n(skus, max(rank_cutoffs), desc("total_upc")).agg(
        *[
            total("total_upc", where=col("rank_no") <= n).alias(f"top{n}")
            for n in rank_cutoffs
        ]
    )
    grand_totals = skus.agg(
        count("*").alias("sku_count"), total("total_upc").alias("total_upc")
    )
    shares = [pct(f"top{n}", "total_upc").alias(f"top{n}_share") for n in rank_cutoffs]
    return outer_join_aggregates([], grand_totals, top_totals).select(
        "sku_count", "total_upc", *shares
    )


def run_sku_concentration(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the share of total UPC from the top 10 and top 25 products."""
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    return cast_decimals_to_double(sku_concentration(pivot))


def sku_movers(
    pivot: DataFrame,
    months: Sequence[str],
    listed: int = 12,
    completeness_threshold: float = COMPLETE_MONTH_SHARE,
) -> DataFrame:
    """Return the top products by UPC gained and lost from the first to the last complete month."""
    skus = pivot.groupBy("product").agg(
        F.sum("total").alias("total_upc"), _monthly_sums(months)
    )
    upc_deltas = (
        _with_last_complete_month(skus, months, completeness_threshold)
        .filter(col("total_upc") > 0)
        .select(
            "product",
            col("by_month")[0].alias("first_upc"),
            element_at("by_month", col("last_complete")).alias("last_upc"),
        )
        .withColumn("delta", col("last_upc") - col("first_upc"))
        .filter(col("delta") != 0)
        .withColumn("direction", when(col("delta") > 0, "gaining").otherwise("fading"))
    )
    # Spark pushes the row_number limit down to each task before the shuffle.
    rank_window = Window.partitionBy("direction").orderBy(
        F.abs("delta").desc(), "product"
    )
    rank = row_number().over(rank_window)
    return (
        upc_deltas.withColumn("place", rank)
        .filter(col("place") <= listed)
        .select(
            "direction",
            col("place").cast("long").alias("rank_no"),
            "product",
            "first_upc",
            "last_upc",
            "delta",
        )
    )


def run_sku_movers(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the 12 products with the largest UPC gains and the 12 with the largest losses."""
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    return cast_decimals_to_double(sku_movers(pivot, months))


def _aggregate_rep_assortment(pivot: DataFrame, months: Sequence[str]) -> DataFrame:
    """Aggregate each rep's SKU count and UPC, in total and per month."""
    monthly_sold_flags = [F.max(col("by_month")[i]) > 0 for i in range(len(months))]
    per_product = pivot.groupBy("rep", "product").agg(
        *first_row_aggs("src_file", "src_row", "manager"),
        F.sum(when(col("total") > 0, col("total"))).alias("upc"),
        F.max("total").alias("best_row"),
        array(*monthly_sold_flags).alias("sold_in"),
        _monthly_sums(months),
    )
    # Count SKUs for every month, since the last complete month is only known after aggregation.
    monthly_skus = [count_if(col("sold_in")[i]) for i in range(len(months))]
    return per_product.groupBy("rep").agg(
        *first_row_aggs("manager"),
        count("upc").alias("skus"),
        array(*monthly_skus).alias("monthly_skus"),
        F.sum("upc").alias("upc"),
        top_label_by("product", "best_row").alias("top_sku"),
        pct(F.max("best_row"), F.sum("upc")).alias("top_share"),
        _monthly_sums(months),
    )


def rep_assortment(
    pivot: DataFrame,
    months: Sequence[str],
    completeness_threshold: float = COMPLETE_MONTH_SHARE,
) -> DataFrame:
    """Compute each selling rep's SKU count and the share of their UPC from their top pivot row.

    The manager is taken from the rep's first row.
    """
    per_rep = reduce_groups(
        pivot, ["rep"], lambda df: _aggregate_rep_assortment(df, months)
    )
    skus_last = element_at("monthly_skus", col("last_complete")).alias("skus_last")
    return (
        _with_last_complete_month(per_rep, months, completeness_threshold)
        .filter(col("skus") > 0)
        .select("rep", "manager", "skus", skus_last, "upc", "top_sku", "top_share")
    )


def run_rep_assortment(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report each rep's SKU count and their top product's share of UPC."""
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    return cast_decimals_to_double(rep_assortment(pivot, months))


def aggregate_pivot_by_rep(pivot: DataFrame) -> DataFrame:
    """Return each rep's most frequent manager and the set of ``products`` they sold.

    Ties resolve to the manager that sorts first. The product set is bounded by the catalogue size,
    regardless of the rep's row count. The result can replace the pivot as input to ``rep_manager``
    and ``manager_scorecard``.
    """
    if "products" in pivot.columns:
        return pivot
    return pivot.groupBy("rep").agg(
        mode("manager", deterministic=True).alias("manager"),
        collect_set(when(col("total") > 0, col("product"))).alias("products"),
    )


def rep_manager(pivot: DataFrame) -> DataFrame:
    """Return each rep's most frequent manager in the pivot and their count of distinct SKUs sold."""
    return aggregate_pivot_by_rep(pivot).select(
        "rep", "manager", size("products").cast("long").alias("skus")
    )


def run_rep_manager(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report each rep's manager and SKU count."""
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    return rep_manager(pivot)


def with_managers(scorecard: DataFrame, managers: DataFrame) -> DataFrame:
    """Join ``rep_manager`` output to the scorecard, replacing any ``manager`` and ``skus``."""
    return (
        scorecard.drop("manager", "skus")
        .join(managers, "rep", "left")
        .fillna({"manager": UNMAPPED, "skus": 0})
    )


def _aggregate_teams(scorecard: DataFrame, pivot: DataFrame) -> DataFrame:
    """Sum rep metrics and count distinct products per manager in a single pass.

    Each rep is exploded to one row per product, so only the first row is included in the sums.
    """
    is_first_row = coalesce("place", lit(0)) == 0
    count_aggs = [
        total(name, where=is_first_row).alias(name) for name in ("tc", "pc", "outlets")
    ]
    # A saved scorecard stores amounts as floating point; cast back to decimal for exact sums.
    amount_aggs = [
        total(col(name).cast("decimal(28,4)"), where=is_first_row).alias(name)
        for name in ("net", "present_days")
    ]
    return (
        scorecard.select("rep", "tc", "pc", "outlets", "net", "present_days")
        .join(aggregate_pivot_by_rep(pivot), "rep", "full")
        .fillna({"manager": UNMAPPED})
        .select("*", posexplode_outer("products").alias("place", "product"))
        .groupBy("manager")
        .agg(
            count_if(is_first_row & col("tc").isNotNull()).alias("reps"),
            count_distinct("product").alias("skus"),
            *count_aggs,
            *amount_aggs,
        )
        .filter(col("reps") > 0)
    )


def manager_scorecard(scorecard: DataFrame, pivot: DataFrame) -> DataFrame:
    """Roll up the rep scorecard by manager (see ``rep_manager``), computing rates from the sums.

    An outlet shared by two reps is counted twice. ``skus`` counts distinct products across the
    whole team, including reps with no visits.
    """
    team_metrics = _aggregate_teams(scorecard, pivot).select(
        "manager",
        "reps",
        "tc",
        "pc",
        pct("pc", "tc").alias("conv"),
        "net",
        "present_days",
        "outlets",
        "skus",
        ratio("tc", "present_days", 1).alias("vpd"),
        ratio("net", "present_days").alias("spd"),
        ratio("net", "pc").alias("avg_order"),
    )
    return with_totals(
        team_metrics,
        total("reps", where=col("manager") != UNMAPPED).alias("mapped_reps"),
        total("reps", where=col("manager") == UNMAPPED).alias("unmapped_reps"),
    )


def run_manager_scorecard(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report the rep scorecard rolled up by manager."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["rep", "zone_name", "rep_level", "outlet_id"])
    productivity = read_productivity(spark, source, months)
    scorecard = rep_scorecard(visits, productivity)
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    return cast_decimals_to_double(manager_scorecard(scorecard, pivot))


def filter_cube(visits: DataFrame, managers: DataFrame) -> DataFrame:
    """Build a cube of visit metrics over zone, month and manager, where '' means unfiltered.

    ``visits`` must include ``rep``, ``zone_name``, ``period_name`` and ``outlet_id``. Visits are
    pre-aggregated by rep and outlet before the manager join and the cube expansion. Distinct
    outlet counts are exact on every row.
    """
    preaggregated = visits.groupBy("rep", "zone_name", "period_name", "outlet_id").agg(
        count("*").alias("tc"),
        count_if("productive").alias("pc"),
        total("net").alias("net"),
    )
    manager_lookup = materialize(managers.select("rep", "manager"))
    per_outlet = skew_aware_lookup(
        materialize(preaggregated), manager_lookup, ["rep"], spread_by="outlet_id"
    )
    per_outlet = per_outlet.fillna({"manager": UNMAPPED})
    metric_aggs = [
        F.sum("tc").alias("tc"),
        F.sum("pc").alias("pc"),
        pct(F.sum("pc"), F.sum("tc")).alias("conv"),
        F.sum("net").alias("net"),
        count_distinct("outlet_id").alias("outlets"),
    ]
    return per_outlet.cube(*FILTER_KEYS).agg(*metric_aggs).fillna("", list(FILTER_KEYS))


def run_filter_cube(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Report visit metrics for every combination of the zone, month and manager filters."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["rep", "zone_name", "period_name", "outlet_id"])
    raw_pivot = read_raw(spark, source, "upc_pivot")
    months = pivot_months(raw_pivot, months)
    pivot = load_pivot(raw_pivot, months)
    managers = rep_manager(pivot)
    return cast_decimals_to_double(filter_cube(visits, managers))
