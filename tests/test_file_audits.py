"""Tests for summary reconciliation and outlet master diffs. All input files are synthetic."""

from decimal import Decimal

from beatledger.jobs import exports
from beatledger.jobs.summaries import audit_summaries, reconcile_channel_summary
from beatledger.sources import layouts
from tests.support.files import (
    make_drop_folder,
    make_export_file,
    make_files_df,
    make_workbook,
)
from tests.support.frames import table

HEADERS = ["Value", " Shop Channel ", "Category"]
ORDERS = [
    dict(
        visit_id=1,
        period_name="April",
        outlet_id=1,
        product="P",
        net=net,
        category=category,
    )
    for net, category in ((10, "Tea"), (6, "Soap"), (0, "Salt"))
]


def make_folder_with_summaries(name, *summaries):
    contents = make_drop_folder(
        name, orders=ORDERS, outlets=[dict(outlet_id=1, channel="GT")]
    )
    return contents | {
        f"{name}/ProductPerformance_{n}.xlsx": make_workbook({"S": rows})
        for n, rows in enumerate(summaries, 1)
    }


def test_audit_checks_each_summary_cell_and_requires_both_sides_to_pass(spark):
    first_summary = [
        ["Totals"],
        HEADERS,
        [10.4, "GT", "Tea"],
        [3, "MT", "Tea"],
        [0, "MT", "Soap"],
    ]
    second_summary = [HEADERS, [999, "GT", "Tea"], [2, "GT", "Soap"], [4, "GT", "Soap"]]
    second_summary += [["-", "GT", "Salt"]]
    files_df = make_files_df(
        spark,
        make_folder_with_summaries("a", first_summary, second_summary)
        | make_folder_with_summaries("no summary"),
    )
    audit_df = audit_summaries(files_df).drop("folder", "problem", "diff")
    assert [(path[-6], *rest) for path, *rest in table(audit_df)] == [
        ("1", "GT", "Salt", None, 0, "not_in_summary"),
        ("1", "GT", "Soap", None, 6, "not_in_summary"),
        ("1", "GT", "Tea", Decimal("10.4"), 10, "ok"),
        ("1", "MT", "Soap", 0, None, "no_orders"),
        ("1", "MT", "Tea", 3, None, "no_orders"),
        ("2", "GT", "Salt", 0, 0, "junk_value"),
        ("2", "GT", "Soap", 6, 6, "ok"),
        ("2", "GT", "Tea", 999, 10, "differs"),
    ]


def test_audit_reports_reason_and_skips_comparison_for_unusable_input(spark):
    valid_summary = [HEADERS, [10, "GT", "Tea"]]
    extra_orders_file = "Secondary_Order_Dump_2.xlsx"
    contents = {
        **make_folder_with_summaries("cut", valid_summary),
        f"cut/{extra_orders_file}": make_export_file(layouts.ORDERS_EXPORT, ORDERS)[
            :80
        ],
        **make_folder_with_summaries("netless", valid_summary),
        f"netless/{extra_orders_file}": make_export_file(
            layouts.ORDERS_EXPORT, ORDERS, without=["net"]
        ),
        **make_folder_with_summaries(
            "valueless", [["Amount", "Shop Channel", "Category"], [500, "MT", "Tea"]]
        ),
        "valueless/ProductPerformance_2.xlsx": b"",
        "alone/ProductPerformance.xlsx": make_workbook({"S": valid_summary}),
        **make_drop_folder("idle"),
        "idle/ProductPerformance.xlsx": make_workbook({"S": [HEADERS]}),
    }
    audit_df = audit_summaries(make_files_df(spark, contents))
    assert table(audit_df, "folder", "verdict", "problem") == [
        ("alone", "unusable_orders", "orders: no_file; outlets: no_file"),
        ("cut", "unusable_orders", "orders: unreadable"),
        ("idle", "empty", None),
        ("netless", "unusable_orders", "orders: no_column (NetValue)"),
        ("valueless", "unusable_summary", "no_column (Value)"),
        ("valueless", "unusable_summary", "unreadable"),
    ]


def test_later_summary_supersedes_earlier_one_at_same_path(spark):
    files_df = make_files_df(
        spark, make_folder_with_summaries("a", [HEADERS, [1, "GT", "Tea"]])
    )
    later_contents = {
        "a/ProductPerformance_1.xlsx": make_workbook(
            {"S": [HEADERS, [10, "GT", "Tea"]]}
        )
    }
    audit_df = audit_summaries(files_df, make_files_df(spark, later_contents))
    assert table(audit_df.filter("category = 'Tea'"), "summary_net", "verdict") == [
        (10, "ok")
    ]


def test_reconciles_summaries_from_both_drops_against_landed_orders(spark, caplog):
    tea_summary = [HEADERS, [10, "GT", "Tea"]]
    summary_rows = [
        [10.9, "GT", " Tea"],
        [3, "GT", "Soap"],
        [4, "GT", "Soap"],
        ["junk", None, None],
    ]
    contents = {
        **make_folder_with_summaries(
            "a", [HEADERS, [1, "GT", "Tea"]], [HEADERS, ["-", "GT", "Salt"]]
        ),
        **make_folder_with_summaries(
            "rejected", tea_summary, [["Shop Channel", "Category"]]
        ),
        "rejected/A_Users.csv": b"",
        **make_drop_folder("idle"),
        "idle/ProductPerformance.xlsx": make_workbook({"S": [HEADERS]}),
    }
    later_contents = {
        "a/ProductPerformance_1.xlsx": make_workbook(
            {"S": [["Totals"], HEADERS, *summary_rows]}
        ),
        "a/ProductPerformance_2.xlsx": b"",
        "alone/ProductPerformance_1.xlsx": make_workbook({"S": tea_summary}),
    }
    reconciled_df = reconcile_channel_summary(
        make_files_df(spark, contents), make_files_df(spark, later_contents)
    )
    assert [
        (folder, path[-6], *rest) for folder, path, *rest in table(reconciled_df)
    ] == [
        ("a", "1", "", "Uncategorised", 0, None, 0, "only_summary", None),
        ("a", "1", "GT", "Salt", None, 0, 0, "only_orders", None),
        ("a", "1", "GT", "Soap", 7, 6, 1, "differs", None),
        ("a", "1", "GT", "Tea", Decimal("10.9"), 10, Decimal("0.9"), "ok", None),
        ("a", "2", "GT", "Salt", 0, 0, 0, "ok", None),
        ("a", "2", "GT", "Soap", None, 6, -6, "only_orders", None),
        ("a", "2", "GT", "Tea", None, 10, -10, "only_orders", None),
        ("alone", "1", "", "", None, None, None, "unusable", "not_landed"),
        ("rejected", "1", "", "", None, None, None, "unusable", "not_landed"),
        ("rejected", "2", "", "", None, None, None, "unusable", "no_column"),
    ]
    assert "'unusable': 3" in caplog.text


def test_unselected_outlet_masters_are_diffed_after_cleaning(spark):
    def make_master(*rows, without=()):
        columns = ("outlet_id", "zone_name", "channel", "territory")
        return make_export_file(
            layouts.OUTLETS_EXPORT, [dict(zip(columns, r)) for r in rows], without
        )

    base_master = make_master(
        (1, "W"), (2, None), (3, "W", "GT", "T"), (4, "W"), (None, "W")
    )
    updated_rows = [(1, " W "), (1, "E"), (2, "Unmapped"), (3, "w", "GT"), ("04",)]
    updated_master = make_master(*updated_rows, without=["territory"])
    versions = {
        "a/{}1": base_master,
        "a/{}2": updated_master,
        "a/{}3": make_master(without=["channel"]),
        "a/{}4": base_master,
        "b/{}1": b"",
        "b/{}2": base_master,
        "c/{}1": base_master,
    }
    contents = {
        f"{p.format('Outlet_Dump_GeoHierarchy')}.xlsx": v for p, v in versions.items()
    }
    changes = table(exports.diff_outlet_masters(make_files_df(spark, contents)))
    assert [
        (path[0], path[-6], base_path[-6], *rest) for path, base_path, *rest in changes
    ] == [
        ("a", "2", "1", "04", "added", []),
        ("a", "2", "1", "3", "changed", ["territory", "zone_name"]),
        ("a", "2", "1", "4", "removed", []),
        ("a", "3", "1", "", "unusable", []),
        ("b", "2", "1", "", "unusable", []),
    ]
