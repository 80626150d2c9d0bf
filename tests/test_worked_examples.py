"""Query tests with hand-computed results, covering ties at row limits and division by zero."""

import pytest

from beatledger.jobs import (
    activity,
    assortment,
    distributors,
    outlets,
    products,
    quality,
    retention,
)
from tests.support.exports import productivity_file, write_exports
from tests.support.frames import table


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on exports (lists of dicts) and collects sorted rows."""

    def run_query(query, *columns, **exports):
        return table(query(spark, write_exports(tmp_path, **exports)), *columns)

    return run_query


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def visits(columns, *values):
    """Build one order line per visit, with sequential visit IDs starting at 1."""
    return [dict(visit_id=n, **row) for n, row in enumerate(rows(columns, *values), 1)]


def test_roster_breakdown_limits_tied_regions_to_14_and_counts_inactive_field_staff(
    answer,
):
    roster = [dict(region_name=f"R{n:02}", is_active="true") for n in [*range(15), 14]]
    roster += [
        dict(region_name="R13", designation='="Rep"', rep_level="L1", is_field="TRUE")
    ]
    assert answer(activity.run_roster_breakdown, roster=roster) == [
        ("designation", "Rep", 1),
        ("designation", "Unassigned", 16),
        ("level", "L1", 1),
        ("level", "Unassigned", 16),
        *(("region", f"R{n:02}", 1) for n in range(13)),
        ("region", "R14", 2),
        ("total", "active", 16),
        ("total", "field", 1),
        ("total", "inactive", 1),
    ]


def test_joiners_by_month_returns_latest_14_non_empty_months(answer):
    dates = [f"{year}-03-31" for year in range(2001, 2016)] + [
        "2015-03-01 08:00:00",
        "2016-02-30",
    ]
    assert answer(
        activity.run_joiners_by_month, roster=[dict(joined_on=day) for day in dates]
    ) == [
        *((f"{year}-03", 1) for year in range(2002, 2015)),
        ("2015-03", 2),
    ]


def test_no_sale_by_category_defaults_blank_category_and_counts_returns_as_no_sale(
    answer,
):
    lines = visits(
        "reason_cat net", (None, 0), ("Not recorded", -5), ("Stock", 4), ("stock", 1)
    )
    lines += [dict(visit_id=3, reason_cat="Other", net=-4)]
    assert answer(activity.run_no_sale_by_category, order_lines=lines) == [
        ("Not recorded", 2, 3),
        ("Stock", 1, 3),
    ]


def test_no_sale_by_zone_excludes_zones_with_only_productive_visits(answer):
    lines = visits("zone_name net", ("W", 0), *[("W", 1)] * 15, ("E", 1), (" ", 0))
    assert answer(activity.run_no_sale_by_zone, order_lines=lines) == [
        ("Unmapped", 1, 1, 100),
        ("W", 1, 16, 6.2),
    ]


def test_zone_rank_counts_only_top_reasons(answer):
    reasons = [*(("W", r) for r in "ddcba"), *[("E", "x")] * 4, ("A", None)]
    actual = answer(
        activity.run_top_reasons_by_zone,
        *("zone_rank", "zone_name", "rank_no", "reason", "n"),
        order_lines=visits("zone_name reason", *reasons),
    )
    assert actual == [
        (1, "E", 1, "x", 4),
        (2, "W", 1, "d", 2),
        (2, "W", 2, "a", 1),
        (2, "W", 3, "b", 1),
        (3, "A", 1, "Not recorded", 1),
    ]


def test_average_order_falls_back_to_rounded_net_without_orders(answer):
    lines = visits("outlet_type net", ("Bar", 4), ("Bar", 2), ("Bar", -1), (None, -3.5))
    assert answer(activity.run_outlet_type_conversion, order_lines=lines) == [
        ("Bar", 3, 2, 66.7, 5, 2),
        ("Untagged", 1, 0, 0, -3.5, -4),
    ]


OUTLET_MASTER_ROWS = rows(
    "outlet_id outlet_type zone_name channel",
    (1, "Bar", "W", "MT"),
    (1, "Later", "E", "GT"),
    (2, "Bar", None, None),
    (3, "Bar", "W", "mt"),
    (None, None, "W", None),
    (None, "Later", "E", "MT"),
)


def test_outlet_mix_keeps_first_row_per_outlet_id_including_null(answer):
    assert answer(outlets.run_outlet_mix, outlets=OUTLET_MASTER_ROWS) == [
        ("channel", "", 2),
        ("channel", "MT", 1),
        ("channel", "mt", 1),
        ("total", "all", 4),
        ("total", "untagged", 1),
        ("type", "Bar", 3),
        ("type", "Untagged", 1),
        ("zone", "Unmapped", 1),
        ("zone", "W", 3),
    ]


def test_type_coverage_uses_master_type_and_does_not_match_null_join_keys(answer):
    lines = visits(
        "outlet_id net outlet_type", (1, 5, "X"), (1, 5), (2, 0), (None, 5), (9, 5)
    )
    assert answer(
        outlets.run_type_coverage, outlets=OUTLET_MASTER_ROWS, order_lines=lines
    ) == [
        ("Bar", 3, 1, 33.3),
        ("Untagged", 1, 0, 0),
    ]


def test_category_by_outlet_type_breaks_ties_by_name_in_both_dimensions(answer):
    master = [dict(outlet_id=n, outlet_type=f"T{min(n, 7)}") for n in range(9)]
    lines = [
        dict(product="P", category=f"C{n}", outlet_type="T6", net=1) for n in range(9)
    ]
    lines += [dict(product="P", category="C8", outlet_type="T0", net=2)]
    actual = answer(
        products.run_category_by_outlet_type, outlets=master, order_lines=lines
    )
    assert actual == sorted(
        (
            f"C{cat_id}",
            f"T{type_id}",
            cat_rank,
            type_rank,
            2 if (cat_id, type_id) == (8, 0) else 0,
        )
        for cat_rank, cat_id in enumerate([8, 0, 1, 2, 3, 4, 5, 6], 1)
        for type_rank, type_id in enumerate([7, 0, 1, 2, 3, 4, 5], 1)
    )


SALES = rows(
    "product category division net period_name",
    ("P", "Tea", "Food", 5),
    ("p", None, None, 5),
    ("Q", "Uncategorised", "Care", 2),
    ("Q", "Tea", "Care", -2),
    ("R", "Tea", "Care", -1),
    (" ", "No product", "None", 99),
    ("S", "Too early", "None", 99, "March"),
)


def test_catalogue_health_counts_zero_net_sales_as_dead_sku(answer):
    assert answer(products.run_catalogue_health, order_lines=SALES) == [(2, 2, 2)]


def test_division_sales_breaks_ties_by_name(answer):
    assert answer(products.run_division_sales, order_lines=SALES) == [
        ("Care", 3, -1),
        ("Food", 1, 5),
        ("Unassigned", 2, 5),
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([5, *[1] * 27, 0, -3], (28, 32, 43.8, 90.6)),
        ([2, 1], (2, 3, 100, 100)),
        ([0], (0, 0, 0, 0)),
    ],
)
def test_sku_concentration_counts_only_products_with_positive_upc(
    answer, counts, expected
):
    pivot = [
        dict(rep="R", product=f"P{n}", may_upc=upc) for n, upc in enumerate(counts)
    ]
    assert answer(assortment.run_sku_concentration, upc_pivot=pivot) == [expected]


def test_filter_cube_counts_distinct_outlets_per_cell(answer):
    lines = visits("rep zone_name outlet_id net", ("R", "W", 1, 6), ("r", "W", 1, -1))
    pivot = [dict(manager="M", rep="R")]
    by_manager = [
        ("", 2, 1, 50, 5, 1),
        ("M", 1, 1, 100, 6, 1),
        ("Unmapped", 1, 0, 0, -1, 1),
    ]
    assert answer(assortment.run_filter_cube, order_lines=lines, upc_pivot=pivot) == [
        (zone, month, *manager_row)
        for zone in ("", "W")
        for month in ("", "April")
        for manager_row in by_manager
    ]


# The latest date is 31 July, which is 30 days after 1 July and 60 after 1 June.
SHOPS = rows(
    "visit_id shop visit_date rep net",
    (1, "new", "31/7/2025", "Al", 1),
    (2, "edge", "1/7/2025", "Al", 4),
    (3, "quiet", "1/6/2025", "Bo", 1),
    (4, "quiet", "1/4/2025", "Al", 2),
    (5, "gone", "31/5/2025", None, 8),
)


def test_rfm_segments_zero_fills_empty_segments(answer):
    assert answer(retention.run_rfm_segments, visit_lines=SHOPS) == [
        ("Active", 0, 0, 0, 0, 0),
        ("At risk", 1, 3, 25, 18.8, 3),
        ("Churned", 1, 8, 25, 50, 8),
        ("New", 2, 5, 50, 31.2, 2),
    ]


def test_rfm_by_rep_assigns_shop_to_rep_on_last_row_regardless_of_date(answer):
    assert answer(retention.run_rfm_by_rep, visit_lines=SHOPS) == [
        ("", 1, 0, 0, 1, 100, 8),
        ("Al", 3, 2, 1, 0, 33.3, 3),
    ]


@pytest.mark.parametrize(("national", "scope"), [(256, 6.2), (0, None)])
def test_rfm_summary_scope_is_null_without_national_sales(answer, national, scope):
    actual = answer(
        retention.run_rfm_summary,
        visit_lines=SHOPS,
        order_lines=visits("net", [national]),
    )
    assert actual == [("31 Jul 2025", 30, 60, 4, 2, 8, 3, 25, scope)]


def test_distributor_top_product_is_ranked_by_total_sales_then_name(answer):
    lines = rows(
        "distributor visit_id shop product net units",
        ("D", 1, "S", "B", 2.5, 1),
        ("D", 1, "S", "B", 2.5, 1),
        ("D", 1, "S", "A", 1, 2),
        ("D", 2, "S", "A", 1.5, 3),
        (None, None, None, None, 75, 0),
    )
    assert answer(distributors.run_distributor_scorecard, visit_lines=lines) == [
        ("D", 5, 6, 2, 1, 1, 2, 1, 2, 5, 6.2, "A"),
        ("Unmapped", 75, 0, 0, 1, 1, 1, 1, 0, 75, 93.8, ""),
    ]


def test_beat_performance_breaks_tie_at_60_row_limit_by_distributor(answer):
    lines = [dict(beat=f"B{n:02}", distributor="D", net=1) for n in range(59)]
    lines += [dict(beat="B58", distributor="C", net=1)]
    lines += [dict(beat="Z", net=1, shop=shop, visit_id=7) for shop in "ST"]
    assert answer(distributors.run_beat_performance, visit_lines=lines) == [
        *((f"B{n:02}", "D", n + 2, 1, 1, 0, 1) for n in range(58)),
        ("B58", "C", 60, 1, 1, 0, 1),
        ("Z", "Unmapped", 1, 2, 2, 1, 1),
    ]


def test_sku_velocity_ranks_by_sales_not_units(answer):
    lines = [dict(product=f"P{n:02}", net=1, units=n) for n in range(40)]
    lines += [
        dict(product="Z", shop=s, net=1, units=u) for s, u in zip("abcd", (1, 1, 1, -2))
    ]
    assert answer(distributors.run_sku_velocity, visit_lines=lines) == [
        *((f"P{n:02}", n + 2, 1, n, 1, 1, n) for n in range(39)),
        ("Z", 1, 4, 1, 4, 1, 0.2),
    ]


@pytest.mark.parametrize(
    ("master", "figures"), [(OUTLET_MASTER_ROWS, (1, 25, 1)), ([], (0, 0, 0))]
)
def test_data_quality_counts_blanks_and_default_labels_as_missing(
    answer, master, figures
):
    reasons = visits(
        "reason net", (None, 0), ("Not recorded", 0), ("Closed", 0), (None, 1)
    )
    actual = answer(
        quality.run_data_quality,
        outlets=master,
        order_lines=SALES + reasons,
        roster=rows("designation", ['=""'], ["Unassigned"], ["Rep"]),
        beat_coverage=rows("beat net", ("B", 1), ("B", -1), ("B ", 1), (None, 0)),
    )
    assert actual == [(*figures, 2, 2, 2, 1, 2)]


def test_export_scope_deduplicates_covered_visits_and_uses_order_value(answer):
    actual = answer(
        quality.run_export_scope,
        order_lines=visits(
            "zone_name rep net", ("W", "Al", 1), ("W", "Bo", 15), ("E", "Al", 0)
        ),
        visit_lines=rows(
            "visit_id rep net", (1, "Al", 50), (1, "Al", 60), (3, "bo", 1)
        ),
        upc_pivot=[dict(rep=" Bo ")],
    )
    assert actual == [("E", 1, 0, 1, 0, 0, 0), ("W", 2, 1, 1, 16, 1, 6.2)]


def test_reconcile_rep_months_has_inclusive_one_point_tolerance(answer):
    reported = rows("rep tc pc", ("A", 100, 99), ("B", 1000, 989), ("C", 0, 5))
    actual = answer(
        quality.run_reconcile_rep_months,
        order_lines=visits("rep net", ("A", 1), ("B", 1), ("C", 0), ("D", 1)),
        productivity=[*reported, dict(rep="D", tc=2, src_file=productivity_file(5))],
    )
    assert actual == [
        ("A", "April", 1, 1, 100, 99, "ok"),
        ("B", "April", 1, 1, 1000, 989, "differs"),
        ("C", "April", 1, 0, 0, 5, "ok"),
        ("D", "April", 1, 1, None, None, "not_reported"),
        ("D", "May", None, None, 2, 0, "no_visits"),
    ]


def test_reconcile_upc_deduplicates_shop_purchases_within_a_month(answer):
    purchases = [
        ("S", day, 1) for day in ("1/4/2025", "2/4/2024", "1/5/2025", "1/3/2025")
    ]
    lines = rows(
        "shop visit_date net", *purchases, ("T", "3/4/2025", 0), ("U", None, 1)
    )
    actual = answer(
        quality.run_reconcile_upc,
        visit_lines=[dict(rep="R", product="P", **line) for line in lines],
        upc_pivot=[
            dict(rep="R", product="P", april_upc=1, june_upc=2),
            dict(june_upc=1),
        ],
    )
    assert actual == [("R", "P", "June", 0, 3, 3), ("R", "P", "May", 1, 0, -1)]


def test_month_exactly_at_70_percent_threshold_is_complete(answer):
    days = [(4, 20), (5, 13.5), (6, 10), (6, 18), (6, 0), (8, 3)]
    productivity = [
        dict(src_file=productivity_file(month), present_days=n) for month, n in days
    ]
    assert answer(activity.run_partial_months, productivity=productivity) == [
        ("April", 1, 20, 20, False, "previous"),
        ("August", 1, 3, 3, True, None),
        ("July", 0, 0, 0, True, None),
        ("June", 2, 28, 14, False, "current"),
        ("May", 1, 13.5, 13.5, True, None),
    ]
    april = productivity[:1]
    actual = answer(
        activity.run_partial_months, "is_partial", "trend_role", productivity=april
    )
    assert actual == [(False, None), *[(True, None)] * 4]


def test_december_order_booked_in_january_rolls_over_to_next_year(answer):
    lines = visits(
        "order_date period_name net",
        ("2024-12-30", "January", 5),
        ("2024-04-01", "April", 0),
        (None, None, 1),
        ("2025-04-01", "april", 2),
        ("soon", "April", 3),
    )
    lines += [dict(visit_id=3, order_date="2025-04-09", period_name="March", net=1)]
    assert answer(activity.run_booking_months, order_lines=lines) == [
        ("2024-04", "2024-04", 0, 1, 0, 0),
        ("2025-01", "2024-12", 1, 1, 1, 5),
        ("2026-03", "2025-04", 11, 1, 1, 2),
        ("Unknown", "2025-04", None, 1, 1, 2),
        ("Unknown", "Unknown", None, 1, 1, 3),
    ]


OUTLET_BASE_ROWS = rows(
    "outlet_id zone_name channel",
    (1, "West", "GT"),
    (1, "East", "MT"),
    (2, "West", None),
    (3, "East", "MT"),
    (4, "North", "GT"),
    (None, "East", "GT"),
)
BOOKED_LINES = visits(
    "outlet_id zone_name product category qty net",
    (1, "West", "P", "Tea", 2, 10),
    (1, "West", "Q", "Tea", 1, 5),
    (2, "West", "P", None, 1, 0),
    (3, "East", None, None, 0, 4),
    (9, "North", "P", "Tea", 3, -6),
    (None, "West", "P", "Tea", 1, 1),
)


def test_channel_uses_first_master_row_and_labels_unmatched_outlets_unmapped(answer):
    assert answer(
        products.run_channel_category_sales,
        outlets=OUTLET_BASE_ROWS,
        order_lines=BOOKED_LINES,
    ) == [
        ("", "Uncategorised", 0, 1, 1, 1),
        ("GT", "Tea", 15, 3, 2, 1),
        ("Unmapped", "Tea", -5, 4, 2, 1),
    ]


def test_zone_totals_filter_zones_on_all_lines_but_sum_only_product_lines(answer):
    assert answer(
        products.run_zone_totals, outlets=OUTLET_BASE_ROWS, order_lines=BOOKED_LINES
    ) == [
        ("East", 1, 0, 0),
        ("West", 2, 16, 2),
    ]


def test_outlet_activity_ordered_flag_requires_visit_with_positive_net(answer):
    assert answer(
        outlets.run_outlet_activity, outlets=OUTLET_BASE_ROWS, order_lines=BOOKED_LINES
    ) == [
        (1, "West", "Untagged", True, True),
        (2, "West", "Untagged", True, False),
        (3, "East", "Untagged", True, True),
        (4, "North", "Untagged", False, False),
    ]
