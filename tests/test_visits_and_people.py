"""Tests for visit aggregation, headline KPIs, rep metrics and data quality checks."""

from datetime import datetime
from decimal import Decimal

import pytest

from beatledger.errors import MissingColumnError
from beatledger.jobs import activity, loading, outlets, quality
from beatledger.jobs.loading import warn_of_files_without_month
from beatledger.jobs.quality import warn_of_overlap
from tests.support.exports import productivity_file, make_tables
from tests.support.frames import collect_single_row, table


def test_visit_uses_first_line_text_and_first_non_null_ids(spark):
    lines = [
        dict(
            visit_id=1,
            src_file="b",
            outlet_id=8,
            reason="Later",
            product="Tea",
            net=100,
        ),
        dict(visit_id=1, src_file="a", reason=" ", order_date="junk"),
        dict(
            visit_id=1,
            src_file="a",
            outlet_id=7,
            order_date="2025-04-02",
            product="Tea",
            net=-100,
        ),
        dict(visit_id=1, src_file="A", period_name="March", outlet_id=9, net=5),
        dict(visit_id=None, product="Tea", net=50),
    ]
    visit = collect_single_row(make_tables(spark, order_lines=lines).all_visits)
    assert (visit.outlet_id, visit.order_ts, visit.reason) == (
        7,
        datetime(2025, 4, 2),
        "",
    )
    assert (visit.net, visit.line_count, visit.productive) == (0, 2, False)
    assert (visit.zone_name, visit.outlet_type) == ("Unmapped", "Untagged")


def test_headline_kpis_count_unmatched_outlets_and_round_half_even(spark):
    lines = [dict(visit_id=n, outlet_id=1 + n % 2) for n in range(14)]
    lines += [
        dict(visit_id=20, outlet_id=1, product="Tea", net=12.5),
        dict(visit_id=21, net=-2),
    ]
    t = make_tables(spark, order_lines=lines, outlets=[dict(outlet_id=1)] * 2)
    kpis = collect_single_row(
        activity.headline_kpis(
            t.all_visits, t.roster, t.outlets, t.beats, t.productivity
        )
    )
    assert (kpis.tc, kpis.pc, kpis.conv, kpis.avg_order) == (16, 1, Decimal("6.2"), 10)
    assert (kpis.coverage_pct, kpis.billed_pct, kpis.visits_per_day) == (200, 100, 0)


def test_monthly_trend_supports_custom_months_and_zero_fills_empty_months(spark):
    t = make_tables(
        spark,
        months=["December", "January"],
        order_lines=[
            dict(visit_id=1, period_name="January", net=9),
            dict(visit_id=2, net=1),
        ],
        productivity=[dict(src_file=productivity_file(1), present_days=2)],
    )
    trend = table(t.monthly_trend, "period_name", "tc", "present_days", "spd")
    assert trend == [("December", 0, 0, 0), ("January", 1, 2, 4)]
    assert table(activity.headcount_arc(t.productivity), "period_name") == [
        ("January",)
    ]


@pytest.mark.parametrize(
    ("days", "compared"),
    [
        ((20, 20, 14), [("May", "June")]),
        ((20, 20, 13.5), [("April", "May")]),
        ((20, 5, 5), []),
    ],
)
def test_trend_compares_only_complete_months(spark, days, compared):
    records = [
        dict(src_file=productivity_file(m), present_days=d)
        for m, d in enumerate(days, 4)
    ]
    t = make_tables(spark, productivity=records)
    assert (
        table(activity.kpi_trend(t.monthly_trend), "prev_month", "cur_month")
        == compared * 6
    )


def test_trend_reports_conversion_delta_in_points_and_sales_delta_in_percent(spark):
    sales = [("April", 100), ("April", 0), ("May", 75), ("May", 75)]
    t = make_tables(
        spark,
        order_lines=[
            dict(visit_id=n, period_name=m, net=v) for n, (m, v) in enumerate(sales)
        ],
        productivity=[
            dict(src_file=productivity_file(m), present_days=1) for m in (4, 5)
        ],
    )
    deltas_df = activity.kpi_trend(t.monthly_trend).filter("metric IN ('conv', 'net')")
    assert table(deltas_df, "metric", "delta", "delta_unit") == [
        ("conv", 50, "points"),
        ("net", 50, "percent"),
    ]


def test_headcount_treats_all_rows_as_active_when_status_column_is_missing(spark):
    t = make_tables(
        spark, productivity=[dict(user_status="Active"), dict(user_status=None)]
    )
    assert (
        collect_single_row(
            activity.headcount_arc(t.productivity, t.has_user_status)
        ).active_rows
        == 1
    )
    t.raw["productivity"] = t.raw["productivity"].drop("user_status")
    assert (
        collect_single_row(
            activity.headcount_arc(t.productivity, t.has_user_status)
        ).active_rows
        == 2
    )


@pytest.mark.parametrize("id_type", ["BIGINT", "STRING"])
def test_rep_scorecard_uses_zone_of_numerically_lowest_visit_id(spark, id_type):
    lines = [dict(visit_id=10, zone_name="East"), dict(visit_id=9, zone_name="West")]
    t = make_tables(spark, order_lines=lines, productivity=[dict(present_days=-1)])
    visits_df = t.all_visits.withColumn("visit_id", t.all_visits.visit_id.cast(id_type))
    rep = collect_single_row(activity.rep_scorecard(visits_df, t.productivity))
    assert (rep.rep, rep.zone_name, rep.rep_level, rep.vpd) == (
        "",
        "West",
        "Unassigned",
        0,
    )


def test_idle_reps_total_is_computed_before_limit(spark):
    staff = [
        dict(rep=name, is_active="true", is_field="true")
        for name in ("B", "B", "a", "A", "C")
    ]
    t = make_tables(spark, roster=staff, order_lines=[dict(visit_id=1, rep="A")])
    assert table(activity.idle_reps(t.roster, t.all_visits, listed=2)) == [
        (1, "B", 4),
        (2, "B", 4),
    ]


def test_no_sale_reasons_break_category_ties_by_name(spark):
    lines = [dict(visit_id=n, reason_cat=category) for n, category in enumerate("BABA")]
    reasons_df = activity.no_sale_reasons(
        make_tables(spark, order_lines=lines).all_visits
    )
    assert table(reasons_df) == [("Not recorded", 1, 4, "A")]


def test_zone_coverage_groups_outlets_by_master_zone_and_sales_by_visit_zone(spark):
    t = make_tables(
        spark,
        outlets=[
            dict(outlet_id=1, zone_name="East"),
            dict(outlet_id=None, zone_name="West"),
        ],
        order_lines=[
            dict(visit_id=1, outlet_id=1, zone_name="West", net=5),
            dict(visit_id=2, outlet_id=None, zone_name="Moon", net=7),
        ],
    )
    coverage_df = outlets.zone_coverage(t.outlets, t.all_visits)
    assert table(coverage_df, "zone_name", "ordered", "net") == [
        ("East", 1, 0),
        ("West", 0, 5),
    ]


def test_reconciliation_flags_lines_without_visit_id_and_conversion_mismatch(spark):
    lines = [dict(visit_id=n, net=10 * (n == 0)) for n in range(5)] + [dict(net=50)]
    t = make_tables(spark, order_lines=lines, productivity=[dict(tc=100, pc=10)])
    checks_df = quality.reconcile_totals(t.lines, t.visits(), t.productivity)
    assert table(checks_df) == [
        ("conversion", 20, 10, 10, False),
        ("net", 10, 60, -50, False),
    ]


def test_warns_when_two_of_three_export_files_overlap(spark, caplog):
    ids_by_file = {"a": (1, 2, 2), "b": (2, 3), "c": (4,)}
    lines = [
        dict(src_file=file, visit_id=n)
        for file, ids in ids_by_file.items()
        for n in ids
    ]
    overlap_df = warn_of_overlap(make_tables(spark, order_lines=lines).order_lines)
    assert table(overlap_df) == [(2, 2, "a", "b", False)]
    assert "1 order numbers are in more than one export file" in caplog.text


def test_warning_lists_productivity_filenames_without_a_month(spark, caplog):
    t = make_tables(spark, productivity=[dict(src_file="undated.xlsx"), dict()])
    warn_of_files_without_month(t.all_productivity)
    assert "1 productivity files name no month, such as ['undated.xlsx']" in caplog.text


def test_loader_raises_on_missing_required_columns_and_defaults_optional_columns(spark):
    raw_df = make_tables(spark, outlets=[dict(outlet_id=1)]).raw["outlets"]
    assert (
        collect_single_row(loading.load_outlets(raw_df.drop("territory"))).territory
        == ""
    )
    with pytest.raises(
        MissingColumnError, match="outlets lacks .*: zone_name, channel"
    ):
        loading.load_outlets(raw_df.drop("channel", "zone_name"))
