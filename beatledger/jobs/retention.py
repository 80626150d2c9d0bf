"""Shop retention and churn analysis. Shops are identified by name only.

Recency is measured from the latest date in the data, never from the current date: an export covers
a fixed window, so its shops must not lapse just because the export gets older.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    percentile_approx,
    size,
    trunc,
    when,
)

from beatledger.functions.calendar import REPORTING_MONTHS, format_date
from beatledger.functions.measures import pct, ratio, total
from beatledger.functions.ordering import last_row_aggs, visit_id_sort_key
from beatledger.jobs.activity import national_net, visit_rollup
from beatledger.jobs.loading import (
    clean_visit_lines,
    conform,
    load_visit_lines,
    read_lines,
)
from beatledger.operators.relational import (
    cast_decimals_to_double,
    attach_scalars,
    lookup,
    rank_all,
    build_spine,
    with_totals,
)
from beatledger.sources import layouts
from beatledger.sources.landed import read_raw
from beatledger.workspace import materialize, kept_on_disk

SEGMENTS = ("Active", "New", "At risk", "Churned")
LAPSED_SEGMENTS = ("At risk", "Churned")

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


@dataclass(frozen=True)
class Bands:
    """Maximum days since the last order for a shop to count as active or at risk.

    Shops reorder about monthly, so the defaults correspond to one and two missed order cycles.
    """

    active: int = 30
    risk: int = 60

    def __post_init__(self) -> None:
        if not 0 <= self.active <= self.risk:
            raise ValueError(f"expected 0 <= active <= risk, got {self}")

    def segment(self) -> Column:
        """Derive the segment from the ``first_date``, ``last_date`` and ``as_of`` columns."""
        return (
            when(datediff("as_of", "first_date") <= self.active, "New")
            .when(datediff("as_of", "last_date") <= self.active, "Active")
            .when(datediff("as_of", "last_date") <= self.risk, "At risk")
            .otherwise("Churned")
        )


MONTHLY_BANDS = Bands()


def outlet_rfm(
    lines: DataFrame, bands: Bands = MONTHLY_BANDS, key: str = "shop"
) -> DataFrame:
    """Compute recency, frequency, monetary value (RFM) and segment per shop from visit lines.

    Each shop is assigned the rep, distributor and route from its last line in row order. A shop
    with no valid date is churned; if no line has a valid date, the result is empty.
    """
    owner_columns = ("rep", "distributor", "beat")
    shop_history = lines.groupBy(key).agg(
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
        F.sum("net").alias("net"),
        F.sum("units").alias("units"),
        *last_row_aggs(*owner_columns),
    )
    # Aggregate distinct counts separately so each reads two columns and Spark can skip
    # deduplicating their input.
    visit_counts = lines.groupBy(key).agg(count_distinct("visit_id").alias("visits"))
    # The set is bounded by the catalogue size. count_distinct would shuffle nearly every line.
    sku_counts = lines.groupBy(key).agg(
        size(collect_set("product")).cast("long").alias("skus")
    )
    shop_metrics = shop_history.join(visit_counts, key, "left").join(
        sku_counts, key, "left"
    )
    shops = with_totals(shop_metrics, F.max("last_date").alias("as_of"))
    return shops.filter(col("as_of").isNotNull()).select(
        key,
        "first_date",
        "last_date",
        datediff("as_of", "first_date").alias("tenure_days"),
        datediff("as_of", "last_date").alias("days_since"),
        "visits",
        "skus",
        "net",
        "units",
        *owner_columns,
        bands.segment().alias("seg"),
    )


def run_outlet_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Return each shop's RFM metrics and segment: new, active, at risk or churned."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    shops = outlet_rfm(visit_lines)
    return cast_decimals_to_double(shops)


def rfm_segments(shops: DataFrame) -> DataFrame:
    """Aggregate shop count and net sales for all four segments; empty if there are no shops."""
    segment_totals = (
        shops.select("seg", "net")
        .unionByName(
            build_spine(shops.sparkSession, "seg", SEGMENTS), allowMissingColumns=True
        )
        .groupBy("seg")
        .agg(count("net").alias("n"), total("net").alias("net"))
        .select(
            "*",
            F.sum("n").over(Window.partitionBy()).alias("all_shops"),
            F.sum("net").over(Window.partitionBy()).alias("all_net"),
        )
    )
    ratio_columns = [
        pct("n", "all_shops").alias("pct"),
        pct("net", "all_net").alias("share_net"),
        ratio("net", "n").alias("avg_net"),
    ]
    return segment_totals.filter(col("all_shops") > 0).select(
        "seg", "n", "net", *ratio_columns
    )


def run_rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return the shop count and net sales of the four retention segments."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    shops = outlet_rfm(visit_lines)
    return cast_decimals_to_double(rfm_segments(shops))


def rfm_by_rep(shops: DataFrame) -> DataFrame:
    """Count each rep's shops by retention status and sum the past net sales of lapsed shops."""
    is_lapsed = col("seg").isin(*LAPSED_SEGMENTS)
    return shops.groupBy("rep").agg(
        count("*").alias("outlets"),
        count_if(~is_lapsed).alias("active"),
        count_if(col("seg") == "At risk").alias("at_risk"),
        count_if(col("seg") == "Churned").alias("churned"),
        pct(count_if(is_lapsed), count("*")).alias("lapsed_pct"),
        total("net", where=is_lapsed).alias("lapsed_net"),
    )


def run_rfm_by_rep(spark: SparkSession, source: str) -> DataFrame:
    """Return lapsed shop counts and their past net sales per assigned rep."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    shops = outlet_rfm(visit_lines)
    return cast_decimals_to_double(rfm_by_rep(shops))


def rfm_summary(
    shops: DataFrame, national: DataFrame, bands: Bands = MONTHLY_BANDS
) -> DataFrame:
    """Compute the retention KPIs and the shops' share of ``national_net``."""
    kpis = shops.agg(
        format_date(F.max("last_date")).alias("as_of"),
        lit(bands.active).alias("band_active"),
        lit(bands.risk).alias("band_risk"),
        count("*").alias("outlets"),
        count_distinct("rep").alias("reps"),
        total("net", where=col("seg") == "Churned").alias("churn_net"),
        total("net", where=col("seg") == "At risk").alias("risk_net"),
        pct(count_if(col("visits") > 1), count("*")).alias("repeat_pct"),
        F.sum("net").alias("net"),
    ).filter(col("outlets") > 0)
    national_share = when(col("national_net") != 0, pct("net", "national_net"))
    return (
        attach_scalars(kpis, national)
        .withColumn("scope_net_pct", national_share)
        .drop("net", "national_net")
    )


def run_rfm_summary(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return the retention KPIs and the share of national sales they cover."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    shops = outlet_rfm(visit_lines)
    lines = read_lines(spark, source, months)
    national = national_net(lines)
    return cast_decimals_to_double(rfm_summary(shops, national))


def lapsed_worklist(shops: DataFrame) -> DataFrame:
    """Rank at-risk and churned shops by descending net sales for follow-up calls."""
    return rank_all(
        shops.filter(col("seg").isin(*LAPSED_SEGMENTS)), desc("net"), "shop"
    ).select(
        "shop",
        "rank_no",
        "rep",
        "distributor",
        "beat",
        "seg",
        "days_since",
        "visits",
        bround("net").alias("net"),
        "skus",
        format_date("last_date", "dd MMM").alias("last_label"),
    )


def run_lapsed_worklist(spark: SparkSession, source: str) -> DataFrame:
    """Return the worklist of at-risk and churned shops, ranked by descending net sales."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    shops = outlet_rfm(visit_lines)
    return cast_decimals_to_double(lapsed_worklist(shops))


def segment_migration(lines: DataFrame, bands: Bands = MONTHLY_BANDS) -> DataFrame:
    """Recompute segments as of each month's last order date and count the segment transitions.

    Lines are pre-aggregated to one row per shop and order month before any window is applied. Each
    row is then exploded into every snapshot from its last order until the shop's next order.
    """
    shop_months = materialize(
        lines.filter(col("visit_date").isNotNull())
        .groupBy("shop", trunc("visit_date", "MM").alias("month"))
        .agg(
            F.min("visit_date").alias("opened"),
            F.max("visit_date").alias("last_date"),
            F.sum("net").alias("net"),
        )
    )
    # One snapshot date per calendar month.
    snapshots = (
        shop_months.groupBy("month")
        .agg(F.max("last_date").alias("as_of"))
        .agg(collect_list("as_of").alias("snapshots"))
    )
    shop_window = Window.partitionBy("shop").orderBy("month")
    cumulative_metrics = shop_months.select(
        "shop",
        "last_date",
        F.min("opened").over(shop_window).alias("first_date"),
        F.sum("net").over(shop_window).alias("net"),
        lead("opened").over(shop_window).alias("next_order"),
    )
    snapshots_in_range = F.filter(
        "snapshots",
        lambda as_of: (
            (as_of >= col("last_date")) & coalesce(as_of < col("next_order"), lit(True))
        ),
    )
    previous_segment = lag("seg", 1, "Unseen").over(
        Window.partitionBy("shop").orderBy("as_of")
    )
    return (
        attach_scalars(cumulative_metrics, snapshots)
        .withColumn("as_of", explode(snapshots_in_range))
        .withColumn("seg", bands.segment())
        .withColumn("prev_seg", previous_segment)
        .groupBy("as_of", "prev_seg", "seg")
        .agg(count("*").alias("shops"), F.sum("net").alias("net"))
    )


def run_segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Return month-over-month shop transitions between retention segments."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    return cast_decimals_to_double(segment_migration(visit_lines))


def _aggregate_later_orders(orders: DataFrame, marks: DataFrame) -> DataFrame:
    """Aggregate the orders placed after each distinct ``(outlet_id, last_date)`` in ``marks``.

    Orders and cutoff dates are unioned and grouped to one row per outlet and day, so one running
    total covers all cutoffs and each window partition is bounded by the number of days.
    """
    daily_totals = (
        orders.select(
            "outlet_id", col("order_ts").cast("date").alias("last_date"), "net"
        )
        .unionByName(
            marks.select("outlet_id", "last_date", lit(True).alias("marked")),
            allowMissingColumns=True,
        )
        .groupBy("outlet_id", "last_date")
        .agg(
            count("net").alias("orders"),
            F.sum("net").alias("net"),
            F.max("marked").alias("marked"),
        )
    )
    later_days_window = (
        Window.partitionBy("outlet_id")
        .orderBy(desc("last_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_aggs = [
        F.sum("orders").over(later_days_window).alias("missed_orders"),
        F.sum("net").over(later_days_window).alias("missed_net"),
        F.max(when(col("orders") > 0, col("last_date")))
        .over(later_days_window)
        .alias("latest_date"),
    ]
    return (
        daily_totals.select("outlet_id", "last_date", "marked", *window_aggs)
        .filter(col("marked"))
        .drop("marked")
    )


def false_lapses(shops: DataFrame, lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Find shops classified as lapsed that later ordered from a rep outside the visit line export.

    ``visits`` must have ``outlet_id`` and ``order_ts`` (a timestamp or a date). Each shop is mapped
    to the outlet of its highest visit ID.
    """
    visit_shops = (
        lines.filter(col("visit_id").isNotNull()).select("visit_id", "shop").distinct()
    )
    # Materializing drops the partitioning of these IDs, so Spark shuffles them to match the visit
    # rollup instead of reshuffling all visits for the join.
    exported_visit_ids = materialize(
        visit_shops.select("visit_id").distinct().withColumn("exported", lit(True))
    )
    candidate_visits = materialize(
        visits.filter(col("outlet_id").isNotNull())
        .join(exported_visit_ids, "visit_id", "left")
        .filter(col("exported") | col("productive") & col("order_ts").isNotNull())
        .select("visit_id", "outlet_id", "order_ts", "net", "exported")
    )
    shop_outlets = (
        lookup(
            visit_shops,
            candidate_visits.filter(col("exported")),
            "visit_id",
            how="inner",
        )
        .groupBy("shop")
        .agg(max_by("outlet_id", visit_id_sort_key()).alias("outlet_id"))
    )
    is_lapsed = col("seg").isin(*LAPSED_SEGMENTS)
    lapsed_shops = materialize(
        shops.filter(is_lapsed & (col("shop") != "") & col("last_date").isNotNull())
        .join(shop_outlets, "shop")
        .select("shop", "outlet_id", "seg", "last_date")
    )
    missed_orders = _aggregate_later_orders(
        candidate_visits.filter(col("exported").isNull()), lapsed_shops
    ).filter(col("missed_orders") > 0)
    return lookup(lapsed_shops, missed_orders, "outlet_id", "last_date", how="inner")


def run_false_lapses(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return worklist shops that later ordered from a rep outside the visit line export."""
    lines = read_lines(spark, source, months)
    # Only the order date is needed, and dates compress far better than timestamps in a shuffle.
    lines_with_date = lines.withColumn("order_ts", col("order_ts").cast("date"))
    visits = visit_rollup(lines_with_date, ["outlet_id", "order_ts"])
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    # Persist the visit lines so each consumer does not repeat the deduplication shuffle.
    with kept_on_disk(visit_lines):
        shops = outlet_rfm(visit_lines)
        return cast_decimals_to_double(false_lapses(shops, visit_lines, visits))


def compute_reorder_gaps(lines: DataFrame, cycle_days: int = 30) -> DataFrame:
    """Summarize the days between a shop's orders per distributor, to validate the recency bands.

    Order dates are deduplicated per shop first, so each window partition has at most one row per day.
    """
    shop_window = Window.partitionBy("distributor", "shop").orderBy("visit_date")
    previous_date = lag("visit_date").over(shop_window)
    quantiles = percentile_approx("gap", lit([0.5, 0.9]), QUANTILE_ACCURACY)
    return (
        lines.filter(col("visit_date").isNotNull() & (col("shop") != ""))
        .select("distributor", "shop", "visit_date")
        .distinct()
        .select("distributor", datediff("visit_date", previous_date).alias("gap"))
        .filter(col("gap").isNotNull())
        .groupBy("distributor")
        .agg(
            count("*").alias("gaps"),
            *[count_if(col("gap") > cycle_days).alias(f"gaps_over_{cycle_days}")],
            quantiles[0].alias("p50_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def run_approx_reorder_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate median and 90th percentile of days between orders per distributor."""
    # Duplicate visit lines do not affect the result, so skip deduplication to avoid a shuffle.
    raw_lines = conform(read_raw(spark, source, "visit_lines"), layouts.VISIT_LINES)
    visit_lines = clean_visit_lines(raw_lines)
    return compute_reorder_gaps(visit_lines)
