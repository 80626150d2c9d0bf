"""Distributor, beat and SKU metrics computed from the visit lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from beatledger.functions.calendar import REPORTING_MONTHS, format_date
from beatledger.functions.measures import pct, ratio, total
from beatledger.functions.ordering import top_label_by
from beatledger.jobs.activity import national_net
from beatledger.jobs.loading import (
    clean_visit_lines,
    conform,
    load_visit_lines,
    read_lines,
)
from beatledger.operators.relational import (
    outer_join_aggregates,
    cast_decimals_to_double,
    top_n,
    with_totals,
)
from beatledger.sources import layouts
from beatledger.sources.landed import read_raw
from beatledger.workspace import materialize

# Maps each distinct-count metric to the column it counts.
_DISTINCT_COUNT_COLUMNS = {
    "visits": "visit_id",
    "outlets": "shop",
    "beats": "beat",
    "skus": "product",
    "reps": "rep",
    "distributors": "distributor",
}


def _distinct_count_aggs(measures: Sequence[str]) -> list[Column]:
    return [
        count_distinct(_DISTINCT_COUNT_COLUMNS[name]).alias(name) for name in measures
    ]


def _count_distinct_by_key(
    lines: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Count the distinct values of visit-level columns per key.

    Spark expands every row once per distinct count, so the lines are first deduplicated to roughly
    one row per visit.
    """
    deduplicated = lines.select(
        *keys, *(_DISTINCT_COUNT_COLUMNS[name] for name in measures)
    ).distinct()
    return deduplicated.groupBy(*keys).agg(*_distinct_count_aggs(measures))


def _top_keys_by_sales(
    lines: DataFrame, keys: Sequence[str], listed: int, *measures: str
) -> DataFrame:
    """Return the top keys by sales, running the expensive distinct counts only on their lines."""
    sort_order = (desc("net"), *keys)
    top_keys = (
        lines.groupBy(*keys)
        .agg(F.sum("net").alias("net"))
        .orderBy(*sort_order)
        .limit(listed)
    )
    metrics = (
        lines.join(broadcast(top_keys), list(keys), "left_semi")
        .groupBy(*keys)
        .agg(
            F.sum("net").alias("net"),
            F.sum("units").alias("units"),
            *_distinct_count_aggs(measures),
        )
    )
    return top_n(metrics, listed, *sort_order)


def distributor_scorecard(lines: DataFrame) -> DataFrame:
    """Compute sales, reach, share of total sales and best-selling product per distributor."""
    sales = (
        lines.groupBy("distributor", "product")
        .agg(F.sum("net").alias("net"), F.sum("units").alias("units"))
        .groupBy("distributor")
        .agg(
            F.sum("net").alias("net"),
            F.sum("units").alias("units"),
            count("*").alias("skus"),
            top_label_by("product", "net").alias("top_sku"),
        )
    )
    distinct_counts = _count_distinct_by_key(
        lines, ["distributor"], "visits", "outlets", "beats", "reps"
    )
    return with_totals(
        sales.join(distinct_counts, "distributor"), F.sum("net").alias("all_net")
    ).select(
        "distributor",
        "net",
        "units",
        "visits",
        "outlets",
        "beats",
        "skus",
        "reps",
        ratio("net", "visits").alias("avg_order"),
        ratio("net", "outlets").alias("per_outlet"),
        pct("net", "all_net").alias("share_pct"),
        "top_sku",
    )


def run_distributor_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return sales, reach and best-selling product per distributor."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    return cast_decimals_to_double(distributor_scorecard(visit_lines))


def distributor_summary(
    lines: DataFrame, national: DataFrame, top_n_sizes: Sequence[int] = (5, 10)
) -> DataFrame:
    """Compute network totals, date range, sales concentration and share of ``national_net``.

    The top-n share is 0 when there are fewer than n distributors.
    """
    subtotals = materialize(
        lines.groupingSets(
            [["distributor"], ["product"]], "distributor", "product"
        ).agg(
            F.sum("net").alias("net"),
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
        )
    )
    sales = subtotals.filter(col("distributor").isNotNull())
    top_n_aggs = [
        when(count("*") >= n, total("net", where=col("rank_no") <= n))
        .otherwise(0)
        .alias(f"top{n}")
        for n in top_n_sizes
    ]
    date_and_sku_aggs = [
        coalesce(format_date(F.min("first_date")), lit("")).alias("date_from"),
        coalesce(format_date(F.max("last_date")), lit("")).alias("date_to"),
        count_distinct("product").alias("skus"),
    ]
    metrics = outer_join_aggregates(
        [],
        sales.agg(count("*").alias("distributors"), total("net").alias("net")),
        top_n(sales, max(top_n_sizes), desc("net")).agg(*top_n_aggs),
        _count_distinct_by_key(lines, [], "outlets", "visits", "beats", "reps"),
        subtotals.agg(*date_and_sku_aggs),
        national,
    )
    return metrics.select(
        "distributors",
        "outlets",
        "visits",
        "beats",
        "skus",
        "reps",
        "net",
        "date_from",
        "date_to",
        *[pct(f"top{n}", "net").alias(f"top{n}_share") for n in top_n_sizes],
        when(col("national_net") != 0, pct("net", "national_net")).alias(
            "coverage_of_national"
        ),
    )


def run_distributor_summary(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return network totals, date range, sales concentration and share of national sales."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    lines = read_lines(spark, source, months)
    national = national_net(lines)
    return cast_decimals_to_double(distributor_summary(visit_lines, national))


def repeat_purchase(lines: DataFrame) -> DataFrame:
    """Count the shops that ordered on one, two, and three or more visits.

    Also accepts pre-aggregated input with one row per shop and a ``visits`` column, such as the
    output of ``outlet_rfm``.
    """
    visit_count = count_distinct("visit_id").alias("visits")
    per_shop = (
        lines if "visits" in lines.columns else lines.groupBy("shop").agg(visit_count)
    )
    counts = per_shop.agg(
        count_if(col("visits") == 1).alias("once"),
        count_if(col("visits") == 2).alias("twice"),
        count_if(col("visits") >= 3).alias("thrice_plus"),
        count("*").alias("shops"),
    )
    return counts.withColumn("repeat_pct", pct(col("shops") - col("once"), "shops"))


def run_repeat_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of shops that ordered once, twice, and three or more times."""
    # Duplicate visit lines do not affect the result, so skip deduplication to avoid a shuffle.
    raw_lines = conform(read_raw(spark, source, "visit_lines"), layouts.VISIT_LINES)
    visit_lines = clean_visit_lines(raw_lines)
    return cast_decimals_to_double(repeat_purchase(visit_lines))


def beat_performance(lines: DataFrame, listed: int = 60) -> DataFrame:
    """Return the top (beat, distributor) pairs by sales, with outlet, visit and SKU counts."""
    top_beats = _top_keys_by_sales(
        lines, ["beat", "distributor"], listed, "outlets", "visits", "skus"
    )
    return top_beats.select(
        "beat", "distributor", "rank_no", "net", "outlets", "visits", "skus"
    )


def run_beat_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 60 (beat, distributor) pairs by sales."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    return cast_decimals_to_double(beat_performance(visit_lines))


def sku_velocity(lines: DataFrame, listed: int = 40) -> DataFrame:
    """Compute units sold per purchasing shop for the top products by sales."""
    return _top_keys_by_sales(
        lines, ["product"], listed, "outlets", "distributors"
    ).select(
        "product",
        "rank_no",
        "net",
        "units",
        "outlets",
        "distributors",
        ratio("units", "outlets", 1).alias("per_outlet"),
    )


def run_sku_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Return units sold per shop for the top 40 products by distributor sales."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    return cast_decimals_to_double(sku_velocity(visit_lines))
