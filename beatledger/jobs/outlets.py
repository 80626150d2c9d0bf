"""Outlet coverage metrics and entity resolution between shop names and outlet ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.functions.cells import UNTAGGED
from beatledger.functions.measures import pct
from beatledger.jobs.activity import visit_rollup
from beatledger.jobs.loading import (
    clean_visit_lines,
    conform,
    load_beat_coverage,
    load_order_lines,
    load_outlets,
    read_lines,
)
from beatledger.operators.components import connected_components
from beatledger.operators.relational import (
    cast_decimals_to_double,
    count_breakdowns,
    lookup,
    salted_join,
)
from beatledger.sources import layouts
from beatledger.sources.landed import read_raw
from beatledger.workspace import materialize, staged


def outlet_mix(outlets: DataFrame) -> DataFrame:
    """Count outlets by type, zone and channel, with totals for all and for untagged outlets."""
    return count_breakdowns(
        outlets,
        labels={"type": "outlet_type", "zone": "zone_name", "channel": "channel"},
        totals={"all": lit(True), "untagged": col("outlet_type") == UNTAGGED},
    )


def run_outlet_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count master outlets by type, zone and channel."""
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    return outlet_mix(outlets)


def flag_outlet_activity(outlets: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``visited`` and ``ordered`` flags to each master outlet.

    ``visits`` must include ``outlet_id``. Visits are aggregated to one row per outlet before the
    join, so a catch-all outlet does not become a hot key.
    """
    visited_outlets = visits.groupBy("outlet_id").agg(
        bool_or("productive").alias("bought")
    )
    return outlets.join(visited_outlets, "outlet_id", "left").select(
        "outlet_id",
        "zone_name",
        "outlet_type",
        col("bought").isNotNull().alias("visited"),
        coalesce("bought", lit(False)).alias("ordered"),
    )


def run_outlet_activity(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return master outlets with a non-null id, with ``visited`` and ``ordered`` flags."""
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    order_lines = read_lines(spark, source, months)
    visits = visit_rollup(order_lines, ["outlet_id"])
    return flag_outlet_activity(outlets.filter(col("outlet_id").isNotNull()), visits)


def zone_coverage(outlets: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute each zone's sales and the percentages of its outlets visited and billed.

    ``visits`` must include ``outlet_id`` and ``zone_name``. Coverage is grouped by the outlet's
    zone in the master, and sales by the zone recorded on the visit.
    """
    outlet_zone_totals = materialize(
        visits.groupBy("outlet_id", "zone_name").agg(
            bool_or("productive").alias("productive"), F.sum("net").alias("net")
        )
    )
    coverage = (
        flag_outlet_activity(outlets, outlet_zone_totals)
        .groupBy("zone_name")
        .agg(
            count("*").alias("outlets"),
            count_if("visited").alias("visited"),
            count_if("ordered").alias("ordered"),
        )
    )
    zone_sales = outlet_zone_totals.groupBy("zone_name").agg(F.sum("net").alias("net"))
    return coverage.join(zone_sales, "zone_name", "left").select(
        *coverage.columns,
        pct("visited", "outlets").alias("visited_pct"),
        pct("ordered", "outlets").alias("ordered_pct"),
        coalesce("net", lit(0)).alias("net"),
    )


def run_zone_coverage(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Compute the percentages of master outlets visited and billed in each zone."""
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    order_lines = read_lines(spark, source, months)
    visits = visit_rollup(order_lines, ["outlet_id", "zone_name"])
    return cast_decimals_to_double(zone_coverage(outlets, visits))


def type_coverage(outlets: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the percentage of master outlets that ordered, by their type in the master."""
    return (
        flag_outlet_activity(outlets, visits)
        .groupBy("outlet_type")
        .agg(count("*").alias("outlets"), count_if("ordered").alias("ordered"))
        .withColumn("ordered_pct", pct("ordered", "outlets"))
    )


def run_type_coverage(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Compute the percentage of master outlets that ordered, per outlet type."""
    outlets = load_outlets(read_raw(spark, source, "outlets"))
    order_lines = read_lines(spark, source, months)
    visits = visit_rollup(order_lines, ["outlet_id"])
    return cast_decimals_to_double(type_coverage(outlets, visits))


def zero_sale_beats(beat_coverage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all routes and those with zero or negative net sales."""
    return (
        beat_coverage.filter(col("beat").isNotNull())
        .groupBy(*by, "beat")
        .agg(F.sum("net").alias("net"))
        .groupBy(*by)
        .agg(
            count("*").alias("beats_total"),
            count_if(col("net") <= 0).alias("beats_zero"),
        )
    )


def run_zero_sale_beats(spark: SparkSession, source: str) -> DataFrame:
    """Count all routes and those with zero or negative net sales."""
    beat_coverage = load_beat_coverage(read_raw(spark, source, "beat_coverage"))
    return zero_sale_beats(beat_coverage)


def _build_identity_edges(visit_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Build (shop name, outlet id) edges connecting all names and ids that share a visit.

    Each name is linked to the visit's minimum id, and each id to its minimum name. This gives the
    same connected components as a per-visit cross join, but scales linearly with the input.
    """
    shop_names = visit_lines.filter(col("shop") != "").select("visit_id", "shop")
    outlet_ids = order_lines.filter(col("outlet_id").isNotNull()).select(
        "visit_id", "outlet_id"
    )
    visit_identifiers = (
        shop_names.unionByName(outlet_ids, allowMissingColumns=True)
        .filter(col("visit_id").isNotNull())
        .distinct()
    )
    # The count stops the optimizer dropping the distinct here, so both branches reuse one shuffle.
    min_identifiers = (
        visit_identifiers.groupBy("visit_id")
        .agg(
            F.min("shop").alias("first_name"),
            F.min("outlet_id").alias("first_id"),
            count("*").alias("n"),
        )
        .filter(
            (col("n") > 1) & col("first_name").isNotNull() & col("first_id").isNotNull()
        )
    )
    edge_cols = [
        coalesce("shop", "first_name").alias("shop"),
        coalesce("outlet_id", "first_id").alias("outlet_id"),
    ]
    return (
        lookup(visit_identifiers, min_identifiers, "visit_id", how="inner")
        .select(*edge_cols)
        .distinct()
    )


def outlet_identity_groups(visit_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Group shop names and outlet ids into connected components based on shared visits.

    Returns one row per linked name. Multiple names in a group indicate a renamed shop, and multiple
    ids a shared name. ``group_id`` is the group's minimum outlet id.
    """
    name_id_edges = staged(_build_identity_edges(visit_lines, order_lines), "links")
    min_ids = name_id_edges.groupBy("shop").agg(F.min("outlet_id").alias("low"))
    id_edges = lookup(name_id_edges, min_ids, "shop").filter(
        col("outlet_id") != col("low")
    )
    components = connected_components(
        staged(id_edges.select(col("outlet_id").alias("high"), "low"), "edges")
    )
    components = components.select(col("high").alias("outlet_id"), "low")
    members = salted_join(
        name_id_edges, components, "outlet_id", spread_by="shop", how="left"
    ).select("shop", "outlet_id", coalesce("low", "outlet_id").alias("group_id"))
    members = staged(members, "members")
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("shop").alias("group_shops"),
        count_distinct("outlet_id").alias("group_outlets"),
    )
    shops = members.select("shop", "group_id").distinct()
    shops_with_sizes = salted_join(shops, group_sizes, "group_id", spread_by="shop")
    return shops_with_sizes.select("shop", *group_sizes.columns)


def run_outlet_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group linked shop names and outlet ids to identify renamed shops and shared names."""
    # Duplicate visit lines do not affect the result, so skip deduplication to avoid a shuffle.
    raw_lines = conform(read_raw(spark, source, "visit_lines"), layouts.VISIT_LINES)
    visit_lines = clean_visit_lines(raw_lines)
    order_lines = load_order_lines(read_raw(spark, source, "order_lines"))
    return outlet_identity_groups(visit_lines, order_lines)
