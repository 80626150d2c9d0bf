"""Tests for full-row duplicates in exports. All files, valid or corrupt, are synthetic."""

import pytest

from beatledger.errors import MissingColumnError
from beatledger.jobs import repeats
from beatledger.jobs.loading import load_visit_lines
from beatledger.sources import drops, layouts
from tests.support.exports import make_tables
from tests.support.files import make_files_df, make_workbook
from tests.support.frames import table

FIRST_SHEET = [
    ["Visit Id", "Shop", "Note", None, "Note"],
    [1, "S", "x"],
    [1, "S", None, None, "x"],
    [1, "S", "x"],
    [1, "S ", "x"],
    [2, "S", None, "u", None, "v"],
]
SECOND_SHEET = [
    ["Note", "Batch", "Shop", "Visit Id"],
    ["x", None, "S", 1],
    ["x", "B7", "S", 1],
    [None, None, "S", 2, "u", "v"],
    [None, None, "S", 2, "v", "u"],
]
SHEETS_BY_PATH = {
    "a/ProductPerformance_1.xlsx": FIRST_SHEET,
    "a/ProductPerformance_2.xlsx": SECOND_SHEET,
}


def make_files_from_sheets(spark, sheets, **extra_files):
    workbooks = {
        path: make_workbook({"S": rows, "Again": rows}) for path, rows in sheets.items()
    }
    return make_files_df(spark, workbooks | extra_files)


def test_duplicates_are_matched_by_header_within_folder_and_table(
    spark, tmp_path, caplog
):
    sheets = {
        **SHEETS_BY_PATH,
        "a/Secondary_Order_Dump_3.xlsx": FIRST_SHEET,
        "a/ProductPerformance_4.xlsx": [["Shop Channel"], ["GT"], ["GT"]],
        "b/ProductPerformance_5.xlsx": SECOND_SHEET[:2],
    }
    files_df = make_files_from_sheets(
        spark, sheets, **{"a/Secondary_Order_Dump_0.xlsx": b"cut"}
    )
    store = repeats.find_duplicate_export_rows(files_df, tmp_path)
    duplicates = table(store.read(repeats.DUPLICATES_TABLE))
    assert [
        (path[-6], row, name, first_path[-6], *rest)
        for path, row, name, first_path, *rest in duplicates
    ] == [
        ("1", 4, "visit_lines", "1", 2, 3),
        ("2", 2, "visit_lines", "1", 2, 3),
        ("2", 4, "visit_lines", "1", 6, 2),
        ("3", 4, "order_lines", "3", 2, 2),
    ]
    deduplicated_rows = table(store.read("visit_lines"), "src_file", "src_row")
    assert [
        f"{name[-6]}:{row}" for name, row in deduplicated_rows
    ] == "1:2 1:3 1:5 1:6 2:3 2:5 5:2".split()
    assert "1 order lines repeat an earlier one" in caplog.text


def test_whole_row_deduplication_keeps_lines_differing_only_in_unmapped_columns(spark):
    raw_df = drops.extract_raw_visit_lines(
        drops.decode_blocks_by_kind(
            make_files_from_sheets(spark, SHEETS_BY_PATH), layouts.PERFORMANCE_EXPORT
        )
    )
    assert load_visit_lines(raw_df).count() == 3
    assert load_visit_lines(raw_df, whole_rows=True).count() == 6
    with pytest.raises(MissingColumnError, match="row_digest"):
        load_visit_lines(make_tables(spark).raw["visit_lines"], whole_rows=True)
