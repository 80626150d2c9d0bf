"""Tests for retention and distributor analyses of visit lines, with hand-computed expectations."""

from datetime import date, timedelta

from beatledger.jobs import distributors, retention
from tests.support.exports import make_tables
from tests.support.frames import collect_single_row, table

AS_OF = date(2025, 8, 12)


def line(shop, days_ago, **fields):
    return dict(
        shop=shop, visit_date=f"{AS_OF - timedelta(days_ago):%d/%m/%Y}", **fields
    )


def test_deduplication_drops_only_exact_raw_duplicates(spark):
    lines = [
        dict(shop="S", src_file="b"),
        dict(shop="S", src_file="a"),
        dict(shop="S ", src_file="c"),
    ]
    deduplicated_df = make_tables(spark, visit_lines=lines).visit_lines
    assert table(deduplicated_df, "src_file", "shop") == [("a", "S"), ("c", "S")]


def test_segments_at_recency_band_boundaries(spark):
    visit_ages = {
        "a": (0,),
        "b": (30,),
        "c": (30, 31),
        "d": (31,),
        "e": (60,),
        "f": (61,),
    }
    lines = [line(shop, age) for shop in visit_ages for age in visit_ages[shop]] + [
        dict(shop="undated")
    ]
    tables = make_tables(spark, visit_lines=lines)
    segments = [segment for _, segment in table(tables.shops, "shop", "seg")]
    assert segments == [
        "New",
        "New",
        "Active",
        "At risk",
        "At risk",
        "Churned",
        "Churned",
    ]
    weekly_rfm_df = retention.outlet_rfm(
        tables.visit_lines, retention.Bands(active=7, risk=30)
    )
    assert table(weekly_rfm_df.filter("seg = 'At risk'"), "shop") == [("b",), ("c",)]


def test_shop_rep_comes_from_last_row_not_latest_date(spark):
    shop = collect_single_row(
        make_tables(
            spark, visit_lines=[line("S", 0, rep="R1"), line("S", 90, rep="R2")]
        ).shops
    )
    assert (shop.rep, shop.last_date, shop.tenure_days) == ("R2", AS_OF, 90)


def test_lapsed_worklist_is_ranked_before_rounding(spark):
    lines = [
        line("now", 0),
        line("a", 97, net=2.4),
        line("b", 97, net=2.5),
        dict(shop="c"),
    ]
    worklist_df = retention.lapsed_worklist(make_tables(spark, visit_lines=lines).shops)
    assert table(worklist_df, "rank_no", "shop", "net", "last_label") == [
        (1, "b", 2, "07 May"),
        (2, "a", 2, "07 May"),
        (3, "c", 0, None),
    ]


def test_no_valid_dates_yields_distributors_but_no_segments(spark):
    tables = make_tables(spark, visit_lines=[dict(shop="S", visit_date="soon", net=5)])
    assert retention.rfm_segments(tables.shops).isEmpty()
    summary = collect_single_row(
        distributors.distributor_summary(tables.visit_lines, tables.national)
    )
    assert (summary.distributors, summary.date_from, summary.coverage_of_national) == (
        1,
        "",
        None,
    )


def test_top_n_share_is_zero_with_fewer_than_n_distributors(spark):
    tables = make_tables(
        spark, visit_lines=[dict(distributor=f"D{n}", net=10) for n in range(8)]
    )
    summary = collect_single_row(
        distributors.distributor_summary(tables.visit_lines, tables.national)
    )
    assert (summary.top5_share, summary.top10_share) == (62.5, 0)


def test_repeat_purchase(spark):
    visits_by_shop = {"a": [1], "b": [2, 3, 3], "c": [4, 5, 6], "d": [None]}
    lines = [
        dict(shop=shop, visit_id=n)
        for shop in visits_by_shop
        for n in visits_by_shop[shop]
    ]
    counts_df = distributors.repeat_purchase(
        make_tables(spark, visit_lines=lines).visit_lines
    )
    assert table(counts_df) == [(1, 1, 1, 4, 75)]


def test_inactive_shop_migrates_between_segments_without_new_orders(spark):
    lines = [line("quiet", 80, net=5), line("other", 45), line("other", 0)]
    migration_df = retention.segment_migration(
        make_tables(spark, visit_lines=lines).visit_lines
    )
    transitions = [
        row[1:]
        for row in table(migration_df.filter("net = 5"), "as_of", "prev_seg", "seg")
    ]
    assert transitions == [
        ("Unseen", "New"),
        ("New", "At risk"),
        ("At risk", "Churned"),
    ]


def test_shops_sharing_an_outlet_each_count_its_later_orders(spark):
    def make_order(visit_id, days_ago, net=10):
        return dict(
            visit_id=visit_id,
            outlet_id=7,
            order_date=AS_OF - timedelta(days_ago),
            net=net,
        )

    tables = make_tables(
        spark,
        visit_lines=[
            line("now", 0),
            line("old", 70, visit_id=1),
            line("recent", 40, visit_id=2),
        ],
        order_lines=[
            make_order(1, 70),
            make_order(2, 40),
            make_order(3, 40),
            make_order(4, 9),
            make_order(5, 2, net=0),
        ],
    )
    false_lapses_df = retention.false_lapses(
        tables.shops, tables.visit_lines, tables.all_visits
    )
    latest_date = AS_OF - timedelta(9)
    assert table(
        false_lapses_df, "shop", "missed_orders", "missed_net", "latest_date"
    ) == [
        ("old", 2, 20, latest_date),
        ("recent", 1, 10, latest_date),
    ]
