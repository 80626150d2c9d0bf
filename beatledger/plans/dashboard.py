"""Layout of the dashboard's JSON document: keys, nesting and row order."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    when,
)

from beatledger.functions.measures import total
from beatledger.jobs.retention import SEGMENTS
from beatledger.sinks.json_document import (
    JsonArray,
    JsonMembers,
    document_values,
    collect_sorted,
)

Sections = Mapping[str, DataFrame]
JsonFragments = Iterator[JsonArray | JsonMembers]


def _row_to_struct(rows: DataFrame, *excluded: str, **aliases: str) -> Column:
    """Build a struct of the aliased columns followed by all other non-excluded columns."""
    aliased_cols = [col(column).alias(key) for key, column in aliases.items()]
    return struct(
        *aliased_cols,
        *(c for c in rows.columns if c not in (*excluded, *aliases.values())),
    )


def _pivot_totals(breakdown_df: DataFrame, **labels: str) -> DataFrame:
    """Pivot the "total" rows into a single row, with one count column per key in ``labels``."""
    counts = [
        F.max(when(col("label") == label, col("n"))).alias(key)
        for key, label in labels.items()
    ]
    return breakdown_df.filter(col("breakdown") == "total").agg(*counts)


def _breakdown_array(
    path: str, breakdown_df: DataFrame, breakdown: str, key: str = "name"
) -> JsonArray:
    df = breakdown_df.filter(col("breakdown") == breakdown)
    return JsonArray(path, df, struct(col("label").alias(key), "n"), -col("n"), "label")


def _overview_fragments(
    sections: Sections, month_order: Column, label: str
) -> JsonFragments:
    if df := sections.get("headline_kpis"):
        kpis_df = df.select(
            lit(label).alias("quarter"), "*", col("line_count").alias("lines")
        )
        yield JsonMembers("kpis", kpis_df.drop("line_count"))
    if df := sections.get("monthly_trend"):
        df = df.withColumnsRenamed({"users_present": "users", "present_days": "days"})
        yield JsonArray(
            "monthly", df, _row_to_struct(df, month="period_name"), month_order
        )
    if df := sections.get("headcount_arc"):
        df = df.withColumnsRenamed({"roster_rows": "roster", "active_rows": "active"})
        yield JsonArray("arc", df, _row_to_struct(df, month="period_name"), month_order)


def _people_fragments(sections: Sections) -> JsonFragments:
    if df := sections.get("roster_breakdown"):
        yield _breakdown_array("people.by_designation", df, "designation")
        yield _breakdown_array("people.by_level", df, "level")
        yield _breakdown_array("people.by_region", df, "region")
        yield JsonMembers(
            "people",
            _pivot_totals(df, active="active", inactive="inactive", field="field"),
        )
    if df := sections.get("joiners_by_month"):
        yield JsonArray(
            "people.joiners",
            df,
            _row_to_struct(df, month="join_month"),
            text="join_month",
        )
    if df := sections.get("idle_reps"):
        yield JsonMembers(
            "people", df.agg(coalesce(F.max("idle_total"), lit(0)).alias("idle"))
        )
        yield JsonArray("people.idle_names", df, "rep", col("rank_no"))
    if df := sections.get("rep_scorecard"):
        user = _row_to_struct(
            df, user="rep", zone="zone_name", level="rep_level", days="present_days"
        )
        yield JsonArray("users", df, user, -col("net"), "rep")


def _no_sale_fragments(sections: Sections) -> JsonFragments:
    if df := sections.get("no_sale_by_category"):
        category = struct(col("reason_cat").alias("name"), "n")
        yield JsonMembers("nosale", df.agg(total("n").alias("total")))
        yield JsonArray("nosale.by_category", df, category, -col("n"), "reason_cat")
    if df := sections.get("no_sale_reasons"):
        reason = struct(
            col("reason").alias("name"), "n", col("reason_cat").alias("cat")
        )
        yield JsonArray("nosale.by_reason", df, reason, col("rank_no"))
    if df := sections.get("no_sale_by_zone"):
        zone = _row_to_struct(df, zone="zone_name")
        yield JsonArray("nosale.by_zone", df, zone, -col("tc"), "zone_name")
    if df := sections.get("outlet_type_conversion"):
        df = df.withColumnRenamed("avg_order", "avg")
        outlet_type = _row_to_struct(df, type="outlet_type")
        yield JsonArray("nosale.by_type", df, outlet_type, -col("tc"), "outlet_type")
    if df := sections.get("top_reasons_by_zone"):
        reasons = collect_sorted("rank_no", struct(col("reason").alias("name"), "n"))
        zones_df = df.groupBy("zone_rank", "zone_name").agg(reasons.alias("top"))
        zone = struct(col("zone_name").alias("zone"), "top")
        yield JsonArray("nosale.reason_by_zone", zones_df, zone, col("zone_rank"))


def _outlet_fragments(sections: Sections) -> JsonFragments:
    if df := sections.get("outlet_mix"):
        yield JsonMembers(
            "outlets", _pivot_totals(df, total="all", untagged="untagged")
        )
        yield _breakdown_array("outlets.by_type", df, "type", key="type")
        yield _breakdown_array("outlets.by_zone", df, "zone", key="zone")
        yield _breakdown_array("outlets.channels", df, "channel")
    if df := sections.get("zone_coverage"):
        zone = _row_to_struct(df, zone="zone_name")
        yield JsonArray("outlets.zone_coverage", df, zone, -col("outlets"), "zone_name")
    if df := sections.get("type_coverage"):
        outlet_type = _row_to_struct(df, type="outlet_type")
        yield JsonArray(
            "outlets.type_coverage", df, outlet_type, -col("outlets"), "outlet_type"
        )
    if df := sections.get("zero_sale_beats"):
        yield JsonMembers("outlets", df)


def _category_fragments(sections: Sections) -> JsonFragments:
    if zones_df := sections.get("zone_totals"):
        zone = _row_to_struct(zones_df, "zone_rank", zone="zone_name")
        yield JsonArray("category.zones", zones_df, "zone_name", col("zone_rank"))
        yield JsonArray("category.zone_totals", zones_df, zone, col("zone_rank"))
    if zones_df and (df := sections.get("category_tail_rollup")):
        cell = struct(
            col("zone_name").alias("zone"),
            "net",
            col("share_pct").alias("share"),
            "outlets",
        )
        matrix_df = (
            df.join(zones_df.select("zone_name", "zone_rank"), "zone_name")
            .groupBy("cat_rank", "category", "cat_net", "cat_outlets")
            .agg(collect_sorted("zone_rank", cell).alias("cells"))
        )
        matrix_row = _row_to_struct(
            matrix_df,
            "cat_rank",
            cat="category",
            total="cat_net",
            outlets="cat_outlets",
        )
        yield JsonArray("category.matrix", matrix_df, matrix_row, col("cat_rank"))
    if df := sections.get("category_whitespace"):
        gap = _row_to_struct(df, "rank_no", cat="category", zone="zone_name")
        yield JsonArray("category.whitespace", df, gap, col("rank_no"))
    if df := sections.get("product_rankings"):
        df = df.withColumnRenamed("line_count", "lines")
        product = _row_to_struct(
            df, "list_name", "rank_no", name="product", cat="category"
        )
        for key, list_name in (("top", "top"), ("tail", "tail"), ("all", "catalogue")):
            ranking_df = df.filter(col("list_name") == list_name)
            yield JsonArray(
                f"category.{key}_products", ranking_df, product, col("rank_no")
            )
    if df := sections.get("division_sales"):
        division = _row_to_struct(df, "rank_no", name="division")
        yield JsonArray("category.divisions", df, division, col("rank_no"))
    if df := sections.get("category_by_outlet_type"):
        cells = collect_sorted(
            "type_rank", struct(col("outlet_type").alias("type"), "net")
        )
        matrix_df = df.groupBy("cat_rank", "category").agg(cells.alias("cells"))
        matrix_row = _row_to_struct(matrix_df, "cat_rank", cat="category")
        yield JsonArray("category.cat_by_type", matrix_df, matrix_row, col("cat_rank"))
        types_df = df.select("type_rank", "outlet_type").distinct()
        yield JsonArray("category.types", types_df, "outlet_type", col("type_rank"))
    if df := sections.get("catalogue_health"):
        yield JsonMembers("category", df)


def _data_quality_fragments(
    sections: Sections, has_channel_summary: bool
) -> JsonFragments:
    if df := sections.get("data_quality"):
        quality_df = df.withColumn("no_mt", col("mt_outlets")).drop("mt_outlets")
        if has_channel_summary:
            quality_df = quality_df.withColumn("channel_check", lit(True))
        yield JsonMembers("quality", quality_df)


def _assortment_fragments(sections: Sections, month_order: Column) -> JsonFragments:
    if df := sections.get("assortment_by_month"):
        full_months_df = df.filter(~col("is_partial"))
        month_range_df = df.agg(
            F.max(when(col("is_partial"), col("period_name"))).alias("partial_month"),
            min_by("period_name", month_order).alias("first_month"),
            F.max(when(col("is_last_complete"), col("period_name"))).alias(
                "last_month"
            ),
        )
        totals = _row_to_struct(
            df, "is_partial", "is_last_complete", month="period_name"
        )
        yield JsonArray("assortment.months", df, "period_name", month_order)
        yield JsonArray(
            "assortment.full_months", full_months_df, "period_name", month_order
        )
        yield JsonMembers("assortment", month_range_df)
        yield JsonArray("assortment.totals", df, totals, month_order)
    if df := sections.get("sku_distribution"):
        df = df.withColumnRenamed("category", "cat")
        sku = _row_to_struct(
            df, "rank_no", "sku_count", name="product", total="total_upc"
        )
        yield JsonArray("assortment.skus", df, sku, col("rank_no"))
    if df := sections.get("sku_concentration"):
        yield JsonMembers("assortment", df.drop("total_upc"))
    if df := sections.get("rep_assortment"):
        yield JsonArray("assortment.reps", df, _row_to_struct(df), -col("upc"), "rep")
    if df := sections.get("sku_movers"):
        mover = _row_to_struct(
            df,
            "direction",
            "rank_no",
            name="product",
            first="first_upc",
            last="last_upc",
        )
        for direction in ("gaining", "fading"):
            movers_df = df.filter(col("direction") == direction)
            yield JsonArray(f"assortment.{direction}", movers_df, mover, col("rank_no"))
    if df := sections.get("manager_scorecard"):
        df = df.withColumnRenamed("present_days", "days")
        count_cols = ("mapped_reps", "unmapped_reps")
        manager = _row_to_struct(df, *count_cols, name="manager")
        count_aggs = [coalesce(F.max(name), lit(0)).alias(name) for name in count_cols]
        yield JsonArray("hierarchy.managers", df, manager, -col("net"), "manager")
        yield JsonMembers("hierarchy", df.agg(*count_aggs))


def _distributor_fragments(sections: Sections) -> JsonFragments:
    if df := sections.get("distributor_scorecard"):
        df = df.withColumn("share", col("share_pct"))
        distributor = _row_to_struct(df, "share_pct", name="distributor")
        yield JsonArray(
            "distributors.rows", df, distributor, -col("net"), "distributor"
        )
    if df := sections.get("distributor_summary"):
        aliases = {"count": "distributors", "from": "date_from", "to": "date_to"}
        summary_df = df.select(_row_to_struct(df, **aliases).alias("summary"))
        yield JsonMembers("distributors", summary_df.select("summary.*"))
    if df := sections.get("repeat_purchase"):
        yield JsonMembers(
            "distributors.repeat", df.withColumn("total", col("shops")).drop("shops")
        )
    if df := sections.get("beat_performance"):
        yield JsonArray(
            "distributors.beat_rows", df, _row_to_struct(df, "rank_no"), col("rank_no")
        )
    if df := sections.get("sku_velocity"):
        df = df.withColumnRenamed("distributors", "dists")
        velocity = _row_to_struct(df, "rank_no", name="product")
        yield JsonArray("distributors.velocity", df, velocity, col("rank_no"))


def _retention_fragments(sections: Sections) -> JsonFragments:
    if df := sections.get("rfm_summary"):
        bands = struct(
            col("band_active").alias("active"), col("band_risk").alias("risk")
        )
        yield JsonMembers(
            "rfm", df.withColumn("bands", bands).drop("band_active", "band_risk")
        )
    if df := sections.get("rfm_segments"):
        df = df.withColumnRenamed("avg_net", "avg")
        segment_order = array_position(lit(list(SEGMENTS)), col("seg"))
        yield JsonArray("rfm.segments", df, _row_to_struct(df), segment_order)
    if df := sections.get("lapsed_worklist"):
        renames = {"distributor": "dist", "days_since": "days", "last_label": "last"}
        df = df.withColumnsRenamed(renames)
        yield JsonArray("rfm.rows", df, _row_to_struct(df, "rank_no"), col("rank_no"))
    if df := sections.get("rfm_by_rep"):
        df = df.withColumnRenamed("at_risk", "risk")
        yield JsonArray("rfm.by_rep", df, _row_to_struct(df), -col("lapsed_net"), "rep")


def build_dashboard_document(
    sections: Mapping[str, DataFrame],
    months: Sequence[str],
    label: str,
    has_channel_summary: bool = False,
) -> DataFrame:
    """Assemble the sections into the dashboard document, omitting the keys of missing sections.

    ``label`` names the reporting window. ``has_channel_summary`` indicates that a channel summary
    was delivered with the exports.
    """
    month_order = array_position(lit(list(months)), col("period_name"))
    fragments = [
        *_overview_fragments(sections, month_order, label),
        *_people_fragments(sections),
        *_no_sale_fragments(sections),
        *_outlet_fragments(sections),
        *_category_fragments(sections),
        *_data_quality_fragments(sections, has_channel_summary),
        *_assortment_fragments(sections, month_order),
        *_distributor_fragments(sections),
        *_retention_fragments(sections),
    ]
    return document_values(fragments)
