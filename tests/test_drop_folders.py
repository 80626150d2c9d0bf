"""Tests for drop folder discovery, validation and refresh. All input files are synthetic."""

from datetime import datetime

import pytest

from beatledger.errors import MissingColumnError, MissingInputError, OutputExistsError
from beatledger.jobs import exports
from beatledger.plans.tables import Tables
from beatledger.sources import drops, layouts
from tests.support.exports import generate_dirty_exports, productivity_file, make_tables
from tests.support.files import (
    make_drop_folder,
    make_export_file,
    make_files_df,
    make_pivot_file,
    make_workbook,
    write_files,
)
from tests.support.frames import collect_single_row, table

ORDERS_FILE = "Secondary_Order_Dumpx01-04-25_to_.xlsx"
SUMMARY = [
    ["Totals"],
    ["Value", " Shop Channel ", "Category"],
    [10.4, "GT", "Tea"],
    [3, "MT", "Tea"],
]


def order(visit_id, net, **extra_fields):
    return dict(
        visit_id=visit_id,
        period_name="April",
        outlet_id=1,
        product="P",
        net=net,
        **extra_fields,
    )


def test_selects_exports_by_file_name(spark):
    expected = {
        "X_Users_Beats.csv": ("", "roster", True),
        "a/Outlet_Dump_GeoHierarchy_10.xlsx": ("a", "outlets", True),
        "a/Outlet_Dump_GeoHierarchy_9.xlsx": ("a", "outlets", False),
        "a/Secondary_Order_Dump.xlsx": ("a", "orders", True),
        "a/Secondary_Order_Dump_1.xlsx.tmp": ("a", None, False),
        "a/Secondary_Order_Dump_ProductPerformance.xlsx": ("a", "orders", True),
        "a/b/Outlet_Dump_GeoHierarchy_9.xlsx": ("a/b", "outlets", True),
        "a/x_users.csv": ("a", None, False),
        "a/~$ProductPerformance\n.xlsx": ("a", "performance", True),
        "x_Users/notes.csv": ("x_Users", None, False),
    }
    selection_df = drops.select_exports(
        make_files_df(spark, dict.fromkeys(expected, b""))
    )
    assert {path: tuple(rest) for path, *rest in table(selection_df)} == expected


def test_classifies_product_exports_by_first_sheet_headers(spark):
    cases = [
        ({"S": [["Visit Id"], [" L2Position User\xa0"]]}, "upc"),
        ({"S": [[], ["Shop Channel", "Visit Id"]]}, "sku"),
        ({"S": SUMMARY}, "summary"),
        ({"S": [["visit id"], [], ["Visit Id"]], "T": [["Visit Id"]]}, "unknown"),
        ({"S": []}, "unknown"),
        ({"S": [["Visit Id"]], "T": "<row>"}, "unreadable"),
    ]
    files_df = make_files_df(
        spark,
        {
            f"ProductPerformance{n}.xlsx": make_workbook(s)
            for n, (s, _) in enumerate(cases)
        },
    )
    classified_df = drops.classify_exports(
        drops.decode_blocks_by_kind(
            files_df, layouts.PERFORMANCE_EXPORT, with_rows=False
        )
    )
    assert [layout for _, layout in table(classified_df)] == [
        layout for _, layout in cases
    ]


def test_header_check_reports_each_failure_type(spark):
    padded_headers = {
        layouts.PRODUCTIVITY_EXPORT.sheet: [[" User", "TC ", "PC", "Total Present\t"]]
    }
    files_df = make_files_df(
        spark,
        {
            "a/Secondary_Order_Dump_1.xlsx": make_export_file(
                layouts.ORDERS_EXPORT, [], without=["net"]
            ),
            "a/Secondary_Order_Dump_2.xlsx": make_export_file(
                layouts.ORDERS_EXPORT, [], without=["qty"]
            ),
            "a/Outlet_Dump_GeoHierarchy_1.xlsx": make_workbook({"Sheet2": [["Zone"]]}),
            "a/Outlet_Dump_GeoHierarchy_2.xlsx": b"not chosen, so never opened",
            "a/X_Users.csv": b"",
            "a/Employee_Productivity_Report.xlsx": make_workbook(padded_headers),
            "a/Beat_Visit_Coverage.xlsx": make_workbook(
                {"BVCR": [[], ["Beats", "Net Sale Value"]]}
            ),
            "strays/notes.txt": b"",
        },
    )
    checks_df = drops.check_export_headers(
        files_df, drops.decode_selected_files(files_df, with_rows=False)
    )
    rows = table(checks_df)
    assert [row[1:] for row in rows[:6]] == [
        ("beats", 0, "no_file", []),
        ("coverage", 1, "no_column", ["Beats", "Net Sale Value"]),
        ("orders", 2, "ok", []),
        ("outlets", 1, "no_sheet", []),
        ("productivity", 1, "ok", []),
        ("roster", 1, "unreadable", []),
    ]
    assert [(row[0], row[3]) for row in rows[6:]] == [("strays", "no_file")] * 6


def test_unions_order_workbooks_by_header_name(spark, tmp_path):
    first_sheet = [
        ["NetValue", "Order No", "NetValue", "Extra"],
        [" 7 ", "007", 9, "x"],
    ]
    second_sheet = [["Order No", " Zone", "Order Date"], [], [8, "West", "2025-04-02"]]
    contents = {
        "a/Secondary_Order_Dump_1.xlsx": make_workbook(
            {"S": first_sheet, "Filters": first_sheet}
        ),
        "b/Secondary_Order_Dump_1.xlsx": make_workbook({"S": second_sheet}),
        "b/Secondary_Order_Dump_2.xlsx": b"",
    }
    store = exports.land_order_workbooks(make_files_df(spark, contents), tmp_path)
    assert table(
        store.read(exports.ROWS_TABLE),
        "src_row",
        "visit_id",
        "order_ts",
        "zone_name",
        "net",
    ) == [
        (2, "007", None, "Unmapped", 7),
        (3, "8", datetime(2025, 4, 2), "Unmapped", 0),
    ]
    counts = table(store.read(exports.FILE_COUNTS_TABLE), "file_path", "row_count")
    assert counts == list(zip(contents, (1, 1, 0)))


def test_unpivot_uses_only_each_workbooks_own_upc_months(spark):
    rows_with_merged_cells = [
        [None, None, None, None, "May", None, "March", "May", "July "],
        [
            "L2Position User",
            "Code",
            "Rep",
            "Product",
            "Value",
            "UPC",
            "UPC",
            "UPC",
            "UPC",
        ],
        ["M", "C", "R", "P", 99, 4, 99, 99, 99],
        [None, None, None, "Q", 99, "junk"],
    ]
    rows_without_manager = [
        [None] * 4 + ["June"],
        ["L2Position User", None, None, None, "UPC"],
        [None, None, "S"],
    ]
    contents = {
        f"{name}/ProductPerformance.xlsx": make_workbook({"S": rows})
        for name, rows in (("a", rows_with_merged_cells), ("b", rows_without_manager))
    }
    unpivoted_df = exports.unpivot_upc_workbooks(
        drops.decode_blocks_by_kind(
            make_files_df(spark, contents), layouts.PERFORMANCE_EXPORT
        )
    )
    assert [row[1:] for row in table(unpivoted_df)] == [
        (3, "May", "M", "C", "R", "P", 4),
        (4, "May", "M", "C", "R", "Q", 0),
        (3, "June", "Unassigned", "", "S", "", 0),
    ]


def test_folders_refresh_independently_and_rerun_overwrites_output(spark, tmp_path):
    populated_folder = make_drop_folder(
        "rich",
        orders=[order(1, 10), order(1, 10), order("01", 0)],
        outlets=[dict(outlet_id=1), dict(outlet_id=1), dict(outlet_id=2)],
        roster=[dict(is_active='="True"', is_field="TRUE")],
        beats=[dict(is_active='="true"')],
        productivity=[dict(present_days=8)],
        coverage=[dict(beat="B", net=0)],
    )
    populated_folder["rich/ProductPerformance.xlsx"] = make_workbook({"S": SUMMARY})
    invalid_folder = make_drop_folder("broken", orders=[order(1, 500)]) | {
        "broken/A_Users.csv": b"User Name"
    }
    files_df = make_files_df(
        spark, populated_folder | invalid_folder | make_drop_folder("idle")
    )
    store = exports.refresh_drop_folders(files_df, tmp_path)
    assert table(exports.read_folder_outcomes(store)) == [
        ("broken", False, *[None] * 13),
        ("idle", True, *[0] * 12, False),
        ("rich", True, 1, 2, 1, 2, 1, 50, 20, 8, 2, 1, 50, 1, True),
    ]
    assert collect_single_row(
        store.read(exports.REJECTED_FOLDERS_TABLE)
    ).reason.startswith("roster: no_column (DOJ, ")
    kpis_df = spark.read.json(store.file(exports.KPIS_FILE))
    assert table(kpis_df, "folder", "net") == [("idle", 0), ("rich", 20)]

    store = exports.refresh_drop_folders(files_df.limit(0), tmp_path)
    assert exports.read_folder_outcomes(store).isEmpty()


def test_valid_folders_land_together_and_rerun_overwrites_output(spark, tmp_path):
    contents = make_drop_folder("a", beats=[dict(beat='=" B "', mapped_outlets=3)] * 2)
    contents |= make_drop_folder("bad", beats=[dict(beat="X")]) | {
        "bad/A_Users.csv": b""
    }
    pivot_rows = [dict(rep="R", may_upc=2), dict(product="P")]
    contents["a/ProductPerformance_1.xlsx"] = make_pivot_file(pivot_rows)
    contents["a/ProductPerformance_2.xlsx"] = make_workbook(
        {"S": [["Shop", "Visit Id"], ["S", "07"]]}
    )
    contents["a/ProductPerformance_3.xlsx"] = make_workbook({"S": SUMMARY})
    files_df = make_files_df(spark, contents)
    store = exports.land_drop_folders(files_df, tmp_path)
    assert table(exports.read_landed_rows(store).drop("src_file")) == [
        ("a", "beats", 2, [" B ", None, "3"]),
        ("a", "beats", 3, [" B ", None, "3"]),
        ("a", "upc_pivot", 3, [None, None, "R", None, None, "2", None, None, None]),
        ("a", "upc_pivot", 4, [None, None, None, "P", *[None] * 5]),
        ("a", "visit_lines", 2, ["07", None, None, None, None, "S", None, None, None]),
    ]
    assert table(store.read(exports.REJECTED_FOLDERS_TABLE)) == [
        ("bad", "roster: unreadable")
    ]
    store = exports.land_drop_folders(
        files_df.filter("file_path LIKE 'bad/%'"), tmp_path
    )
    assert exports.read_landed_rows(store).isEmpty()


def test_combined_report_orders_rows_by_folder(spark, tmp_path):
    # Sorting by full path would reverse these folders, and one folder name encodes its own month.
    later_folder = "a 01-06-25_to_"
    contents = make_drop_folder(
        "a",
        orders=[
            order(9, 10, rep="First", zone_name="W"),
            order(10, 1, rep="First", zone_name="E"),
        ],
        roster=[dict(joined_on="07-May-2025")],
    )
    contents |= make_drop_folder(
        later_folder, orders=[order(9, 5, rep="B")], productivity=[dict(present_days=2)]
    )
    contents["a/ProductPerformance.xlsx"] = make_export_file(
        layouts.PERFORMANCE_EXPORT,
        [dict(visit_id=9, shop="S", net=4)],
        layout=layouts.VISIT_LINES,
    )
    report, landing_store = exports.refresh_from_files(
        make_files_df(spark, contents), tmp_path, date_formats=["dd-MMM-yyyy"]
    )
    assert table(landing_store.read(exports.ACCEPTED_FOLDERS_TABLE)) == [
        ("a",),
        (later_folder,),
    ]
    assert table(report.contents().groupBy("block_name").count()) == [
        ("core", 24),
        ("lines", 5),
    ]
    assert table(report.section("rep_scorecard"), "rep", "zone_name", "net") == [
        ("First", "W", 16)
    ]
    active_months_df = report.section("monthly_trend").filter("present_days > 0")
    assert table(active_months_df, "period_name") == [("April",)]
    assert table(report.section("joiners_by_month")) == [("2025-05", 1)]


def test_preferred_master_file_overrides_default_selection(spark, tmp_path):
    newer_master = {
        "drop/z_Beats.csv": make_export_file(layouts.BEATS_EXPORT, [dict(beat="newer")])
    }
    write_files(
        tmp_path, make_drop_folder("drop", beats=[dict(beat="first")]) | newer_master
    )
    exports.land_drop_folder(
        spark, tmp_path / "drop", tmp_path / "out", preferred=["z_Beats.csv"]
    )
    assert table(Tables.read(spark, tmp_path / "out").beats, "beat") == [("newer",)]
    with pytest.raises(MissingInputError, match="Beats.csv is not among"):
        exports.land_drop_folder(
            spark, tmp_path / "drop", tmp_path / "no", preferred=["Beats.csv"]
        )


def test_scan_lists_empty_files_once_with_special_characters_in_path(spark, tmp_path):
    contents = {"a b/é %20+.csv": b"x", "a b/é %41+#.xlsx": b"", "notes.txt": b""}
    files_df = drops.scan_files(spark, write_files(tmp_path, contents), recursive=True)
    assert table(files_df, "file_path", "file_bytes") == [
        (f"file:{tmp_path}/{path}", content)
        for path, content in list(contents.items())[:2]
    ]


def test_tables_round_trip_through_export_files(spark, tmp_path):
    file_names = {
        kind.layout.table: kind.pattern.replace("*", "x")
        for kind in layouts.REQUIRED_KINDS
    }
    file_names["productivity"] = productivity_file(4)
    file_names |= {
        "upc_pivot": "a ProductPerformance.xlsx",
        "visit_lines": "b ProductPerformance.xlsx",
    }
    # Files cannot distinguish empty strings from nulls, so the input rows use only nulls.
    rows = {
        name: [
            {c: v for c, v in row.items() if v != ""} | {"src_file": file_names[name]}
            for row in generated_rows
        ]
        for name, generated_rows in generate_dirty_exports(seed=2).items()
    }
    contents = {
        file_names[k.layout.table]: make_export_file(k, rows[k.layout.table])
        for k in layouts.REQUIRED_KINDS
    }
    contents[file_names["upc_pivot"]] = make_pivot_file(rows["upc_pivot"])
    contents[file_names["visit_lines"]] = make_export_file(
        layouts.PERFORMANCE_EXPORT, rows["visit_lines"], layout=layouts.VISIT_LINES
    )
    exports.land_drop_folder(
        spark, write_files(tmp_path / "drop", contents), tmp_path / "landed"
    )
    landed = Tables.read(spark, tmp_path / "landed")
    original = make_tables(spark, **rows)
    for name in (
        "rep_scorecard",
        "matrix",
        "shops",
        "upc",
        "roster",
        "beats",
        "beat_coverage",
    ):
        assert table(getattr(landed, name).drop("src_row")) == table(
            getattr(original, name).drop("src_row")
        )


def test_configured_null_markers_land_as_nulls(spark, tmp_path):
    write_files(
        tmp_path,
        make_drop_folder("drop", orders=[order(1, 5, zone_name="NA", rep="Nan")]),
    )
    exports.land_drop_folder(
        spark, tmp_path / "drop", tmp_path / "landed", missing=["NA", "nan"]
    )
    lines_df = Tables.read(spark, tmp_path / "landed").lines
    assert table(lines_df, "zone_name", "rep") == [("Unmapped", "Nan")]


def test_landing_rejects_existing_output_folder(spark, tmp_path):
    with pytest.raises(OutputExistsError):
        exports.land_drop_folder(spark, tmp_path, tmp_path)


@pytest.mark.parametrize(
    ("orders", "error", "message"),
    [
        (b"", MissingInputError, "orders: unreadable"),
        (
            make_export_file(layouts.ORDERS_EXPORT, [], without=["net"]),
            MissingColumnError,
            "NetValue",
        ),
    ],
    ids=["file", "column"],
)
def test_landing_invalid_input_raises_and_writes_no_output(
    spark, tmp_path, orders, error, message
):
    write_files(tmp_path, make_drop_folder("drop") | {f"drop/{ORDERS_FILE}": orders})
    with pytest.raises(error, match=message):
        exports.land_drop_folder(spark, tmp_path / "drop", tmp_path / "landed")
    assert not (tmp_path / "landed").exists()
