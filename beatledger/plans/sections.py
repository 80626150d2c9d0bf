"""Report section builders, grouped into a core block and three that need an optional export."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatledger.errors import UnknownSectionError
from beatledger.jobs import (
    activity,
    assortment,
    distributors,
    outlets,
    products,
    quality,
    retention,
)
from beatledger.parallel import run_concurrently
from beatledger.plans.tables import Tables
from beatledger.sources import layouts

SectionBuilder = Callable[[], DataFrame]


@dataclass(frozen=True)
class CoreFigures:
    """Core results that the optional blocks depend on, either newly computed or persisted."""

    rep_scorecard: SectionBuilder
    national: SectionBuilder
    product_categories: Callable[[], DataFrame | None]

    @classmethod
    def fresh(cls, tables: Tables) -> "CoreFigures":
        return cls(
            rep_scorecard=lambda: tables.rep_scorecard,
            national=lambda: tables.national,
            product_categories=lambda: tables.product_sales.select(
                "product", "category"
            ),
        )


def get_core_builders(t: Tables) -> dict[str, SectionBuilder]:
    """Return builders for the sections derived from the six required exports."""
    return {
        "headline_kpis": lambda: activity.headline_kpis(
            t.counted_visits("outlet_id"), t.roster, t.outlets, t.beats, t.productivity
        ),
        "monthly_trend": lambda: t.monthly_trend,
        "headcount_arc": lambda: activity.headcount_arc(
            t.productivity, t.has_user_status
        ),
        "roster_breakdown": lambda: activity.roster_breakdown(t.roster),
        "joiners_by_month": lambda: activity.joiners_by_month(t.roster),
        "idle_reps": lambda: activity.idle_reps(t.roster, t.visiting_reps),
        "rep_scorecard": lambda: t.rep_scorecard,
        "no_sale_by_category": lambda: activity.no_sale_by_category(
            t.counted_visits("reason_cat")
        ),
        "no_sale_by_zone": lambda: activity.no_sale_by_zone(
            t.counted_visits("zone_name")
        ),
        "no_sale_reasons": lambda: activity.no_sale_reasons(
            t.counted_visits("reason", "reason_cat")
        ),
        "top_reasons_by_zone": lambda: activity.top_reasons_by_zone(
            t.counted_visits("zone_name", "reason")
        ),
        "outlet_type_conversion": lambda: activity.outlet_type_conversion(
            t.counted_visits("outlet_type")
        ),
        "outlet_mix": lambda: outlets.outlet_mix(t.outlets),
        "zone_coverage": lambda: outlets.zone_coverage(
            t.outlets, t.counted_visits("outlet_id", "zone_name")
        ),
        "type_coverage": lambda: outlets.type_coverage(
            t.outlets, t.counted_visits("outlet_id")
        ),
        "zero_sale_beats": lambda: outlets.zero_sale_beats(t.beat_coverage),
        "zone_totals": lambda: products.zone_totals(t.zone_sales, t.outlets),
        "category_tail_rollup": lambda: products.category_tail_rollup(
            t.matrix, t.sold_to_outlets
        ),
        "category_whitespace": lambda: products.category_whitespace(t.matrix),
        "product_rankings": lambda: products.product_rankings(t.product_sales),
        "catalogue_health": lambda: products.catalogue_health(t.sold_overall),
        "division_sales": lambda: products.division_sales(t.sold_overall),
        "category_by_outlet_type": lambda: products.category_by_outlet_type(
            t.sold_overall, t.outlets
        ),
        "data_quality": lambda: quality.data_quality(
            t.outlets,
            t.sold_overall,
            t.roster,
            t.beat_coverage,
            t.counted_visits("reason"),
        ),
    }


def _get_pivot_builders(t: Tables, core: CoreFigures) -> dict[str, SectionBuilder]:
    return {
        "assortment_by_month": lambda: assortment.assortment_by_month(
            t.pivot, t.pivot_months
        ),
        "sku_distribution": lambda: assortment.sku_distribution(
            t.sku_pivot, t.pivot_months, core.product_categories()
        ),
        "sku_concentration": lambda: assortment.sku_concentration(t.sku_pivot),
        "sku_movers": lambda: assortment.sku_movers(t.sku_pivot, t.pivot_months),
        "rep_assortment": lambda: assortment.rep_assortment(t.pivot, t.pivot_months),
        "rep_manager": lambda: t.rep_manager,
        "manager_scorecard": lambda: assortment.manager_scorecard(
            core.rep_scorecard(), t.rep_pivot
        ),
    }


def _get_visit_line_builders(
    t: Tables, core: CoreFigures, has_shops: bool = False
) -> dict[str, SectionBuilder]:
    """Return builders for the sections derived from visit lines.

    ``has_shops`` means ``t.shops`` lists every shop, which requires at least one valid visit date.
    """
    return {
        "distributor_scorecard": lambda: distributors.distributor_scorecard(
            t.visit_lines
        ),
        "distributor_summary": lambda: distributors.distributor_summary(
            t.visit_lines, core.national()
        ),
        "repeat_purchase": lambda: distributors.repeat_purchase(
            t.shops if has_shops else t.visit_lines
        ),
        "beat_performance": lambda: distributors.beat_performance(t.visit_lines),
        "sku_velocity": lambda: distributors.sku_velocity(t.visit_lines),
    }


def _get_retention_builders(t: Tables, core: CoreFigures) -> dict[str, SectionBuilder]:
    return {
        "rfm_segments": lambda: retention.rfm_segments(t.shops),
        "rfm_by_rep": lambda: retention.rfm_by_rep(t.shops),
        "rfm_summary": lambda: retention.rfm_summary(t.shops, core.national(), t.bands),
        "lapsed_worklist": lambda: retention.lapsed_worklist(t.shops),
    }


def _get_detail_table_builders(t: Tables) -> dict[str, SectionBuilder]:
    """Return builders for the detail tables behind the report's rankings and totals."""
    return {
        "visit_rollup": lambda: t.all_visits,
        "product_sales": lambda: t.product_sales,
        "category_zone_matrix": lambda: t.matrix.select(*products.MATRIX_COLUMNS),
        "outlet_rfm": lambda: t.shops,
    }


def get_optional_builders(
    tables: Tables, core: CoreFigures
) -> dict[str, dict[str, SectionBuilder]]:
    """Return section builders, grouped by block, for the optional exports that have data.

    The retention block also requires at least one valid visit date.
    """

    def has_rows(table: str) -> bool:
        return table in tables.raw and not tables.raw[table].isEmpty()

    blocks = {}
    if has_rows(layouts.UPC_PIVOT):
        blocks["pivot"] = _get_pivot_builders(tables, core)
    if has_rows(layouts.VISIT_LINES.table):
        has_visit_date = not tables.repeated_visit_lines.filter(
            col("visit_date").isNotNull()
        ).isEmpty()
        blocks["lines"] = _get_visit_line_builders(
            tables, core, has_shops=has_visit_date
        )
        if has_visit_date:
            blocks["rfm"] = _get_retention_builders(tables, core)
    return blocks


def build_sections(
    spark: SparkSession, tables: Tables, names: Collection[str]
) -> dict[str, DataFrame]:
    """Build the named sections or detail tables, from any block, without publishing them."""
    core = CoreFigures.fresh(tables)
    builders = get_core_builders(tables) | _get_detail_table_builders(tables)
    for get_builders in (
        _get_pivot_builders,
        _get_visit_line_builders,
        _get_retention_builders,
    ):
        builders |= get_builders(tables, core)
    if unknown := sorted(set(names) - set(builders)):
        raise UnknownSectionError(
            f"no section is named {unknown}; choose from {sorted(builders)}"
        )
    return dict(zip(names, run_concurrently(spark, (builders[name] for name in names))))
