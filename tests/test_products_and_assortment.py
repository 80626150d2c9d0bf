"""Tests for category, product, pivot and manager metrics against hand-computed results."""

from decimal import Decimal

import pytest

from beatledger.jobs import assortment, products
from tests.support.exports import make_tables
from tests.support.frames import collect_single_row, table

ZONES = [dict(outlet_id=1, zone_name="East"), dict(outlet_id=2, zone_name="West")]


def make_sale(zone, category, net, outlet_id=1):
    return dict(
        zone_name=zone, category=category, product="P", net=net, outlet_id=outlet_id
    )


def test_whitespace_includes_cells_with_no_sales(spark):
    lines = [
        make_sale("East", "X", 100),
        make_sale("West", "X", 100),
        make_sale("West", "Y", 200),
    ]
    gaps_df = products.category_whitespace(
        make_tables(spark, order_lines=lines, outlets=ZONES).matrix
    )
    assert table(
        gaps_df, "rank_no", "category", "zone_name", "zone_share", "gap", "upside"
    ) == [
        (1, "X", "West", Decimal("33.3"), Decimal("16.7"), 50),
        (2, "Y", "East", 0, 50, 50),
    ]


def test_whitespace_handles_very_large_sales(spark):
    amount = 9 * 10**13
    lines = [make_sale("East", "X", amount), make_sale("West", "Y", amount)] * 400
    gaps_df = products.category_whitespace(
        make_tables(spark, order_lines=lines, outlets=ZONES).matrix
    )
    assert table(gaps_df, "gap", "upside") == [(50, 200 * amount)] * 2


def test_tail_rollup_counts_distinct_outlets_and_preserves_sales(spark):
    lines = [
        make_sale("East", "A", 70),
        make_sale("East", "B", 20),
        make_sale("East", "C", 10),
        make_sale("", "C", 1, 2),
    ]
    tables = make_tables(spark, order_lines=lines, outlets=ZONES)
    assert table(
        products.category_tail_rollup(tables.matrix, tables.sold, listed=1)
    ) == [
        (1, "East", "A", 70, 1, 70, 70, 1),
        (2, "East", "All other categories (2)", 31, 2, 30, 30, 0),
    ]
    all_categories_df = products.category_tail_rollup(
        tables.matrix, tables.sold, listed=3
    )
    assert table(all_categories_df, "category") == [("A",), ("B",), ("C",)]


def test_product_category_comes_from_first_line_even_if_blank(spark):
    lines = [
        dict(product="P", category="Tea", src_file="b"),
        dict(product="P", src_file="a"),
    ]
    assert (
        collect_single_row(make_tables(spark, order_lines=lines).product_sales).category
        == "Uncategorised"
    )


def test_row_limits_are_applied_after_counting(spark):
    tables = make_tables(
        spark,
        order_lines=[dict(product=f"P{n}", net=n - 5) for n in range(300)],
        upc_pivot=[dict(product=f"P{n}", may_upc=1) for n in range(300)],
    )
    min_net_df = (
        products.product_rankings(tables.product_sales).groupBy("list_name").min("net")
    )
    assert table(min_net_df) == [("catalogue", 45), ("tail", 1), ("top", 275)]
    distribution_df = assortment.sku_distribution(tables.pivot, tables.months)
    assert table(distribution_df, "sku_count") == [(300,)] * 150
    assert "category" not in distribution_df.columns


def test_pivot_keys_are_forward_filled_within_each_file(spark):
    rows = [
        dict(src_file="a", manager="M", rep="R1"),
        dict(src_file="a", rep="R2"),
        dict(src_file="a", manager=" "),
        dict(src_file="a", rep="R3"),
        dict(src_file="b"),
    ]
    filled_rows = table(
        make_tables(spark, upc_pivot=rows).pivot, "src_row", "manager", "rep"
    )
    assert [row[1:] for row in filled_rows] == [
        ("M", "R1"),
        ("M", "R2"),
        ("Unassigned", "R2"),
        ("Unassigned", "R3"),
        ("Unassigned", ""),
    ]


@pytest.mark.parametrize(("august", "last_complete"), [(70, "August"), (69, "July")])
def test_final_month_below_70_percent_is_partial(spark, august, last_complete):
    tables = make_tables(
        spark, upc_pivot=[dict(product="P", july_upc=100, august_upc=august)]
    )
    monthly_df = assortment.assortment_by_month(tables.pivot, tables.months)
    assert (
        collect_single_row(monthly_df.filter("is_last_complete")).period_name
        == last_complete
    )
    mover = collect_single_row(assortment.sku_movers(tables.pivot, tables.months))
    assert mover.delta == (70 if last_complete == "August" else 100)


def test_assortment_includes_only_months_in_pivot(spark):
    tables = make_tables(
        spark, months=["August", "September"], upc_pivot=[dict(august_upc=3)]
    )
    monthly_df = assortment.assortment_by_month(tables.pivot, tables.pivot_months)
    assert table(monthly_df, "period_name", "upc", "is_last_complete") == [
        ("August", 3, True)
    ]


def test_rep_top_sku_comes_from_largest_single_row(spark):
    rows = [
        dict(rep="R", product=p, april_upc=n) for p, n in (("X", 3), ("X", 3), ("Y", 4))
    ]
    tables = make_tables(spark, upc_pivot=rows)
    rep = collect_single_row(assortment.rep_assortment(tables.pivot, tables.months))
    assert (rep.skus, rep.top_sku, rep.top_share) == (2, "Y", 40)


def test_manager_scorecard_double_counts_shared_outlets_and_includes_skus_of_reps_without_visits(
    spark,
):
    tables = make_tables(
        spark,
        order_lines=[
            dict(visit_id=n, rep=rep, outlet_id=1) for n, rep in enumerate("ABZ")
        ],
        upc_pivot=[
            dict(manager="M", rep=r, product=p, may_upc=1)
            for r, p in ("AX", "BX", "CY")
        ],
    )
    scorecard_df = assortment.manager_scorecard(tables.rep_scorecard, tables.pivot)
    assert table(
        scorecard_df,
        "manager",
        "reps",
        "outlets",
        "skus",
        "mapped_reps",
        "unmapped_reps",
    ) == [
        ("M", 2, 2, 2, 2, 1),
        ("Unmapped", 1, 1, 0, 2, 1),
    ]
