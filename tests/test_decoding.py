"""Tests for decoding workbooks and CSV files into rows. The corrupt files are synthetic."""

import csv
import io
import random

from beatledger.jobs import exports
from beatledger.sources import sheets, xlsx
from tests.support.files import make_files_df, make_workbook
from tests.support.frames import table


def decoded(spark, content):
    blocks = sheets.decode_workbook_blocks(make_files_df(spark, {"a/b.xlsx": content}))
    return table(
        sheets.explode_sheet_rows(blocks), "sheet_no", "sheet_name", "src_row", "cells"
    )


def test_preserves_sheet_numbers_and_row_and_cell_positions(spark):
    content = make_workbook(
        {
            "One & all": [["a"], [], [None, " b ", None, 5, ""], [""]],
            "Two": [[None] * 27 + [1]],
        }
    )
    assert decoded(spark, content) == [
        (1, "One & all", 1, ["a"]),
        (1, "One & all", 3, [None, " b ", None, "5"]),
        (2, "Two", 1, [None] * 27 + ["1"]),
    ]


def test_decodes_all_cell_types(spark):
    shared_strings = (
        "<si><t>Tom &amp; Jo</t></si><si><t/></si><si><t>a_x000D_b_x005F_x0041_</t></si>"
        "<si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    )
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/>'
        '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    cells = {
        '<c t="s"><v>0</v></c>': "Tom & Jo",
        '<c t="s"><v>1</v></c>': None,
        '<c t="s"><v>2</v></c>': "a\rb_x0041_",
        '<c t="s" s="1"><v>3</v></c>': "rich",
        '<c t="b"><v>1</v></c>': "TRUE",
        '<c t="b"><v>0</v></c>': "FALSE",
        '<c s="1"/>': None,
        '<c s="1"><v>45749.499999999</v></c>': "2025-04-02 12:00:00",
        '<c s="2"><v>45749</v></c>': "2025-04-02 00:00:00",
        '<c s="1"><v>40000042517</v></c>': "40000042517",
        '<c s="3"><v>1.250E+03</v></c>': "1.250E+03",
        '<c t="d"><v>2025-04-02T08:30:00</v></c>': "2025-04-02 08:30:00",
        "<c><f>1+1</f><v>2</v></c>": "2",
        '<c t="str"><f>A1</f><v>text</v></c>': "text",
        '<c t="e"><v>#N/A</v></c>': "#N/A",
    }
    content = make_workbook(
        {"S": f"<row>{''.join(cells)}</row>"}, shared_strings, styles
    )
    assert decoded(spark, content) == [(1, "S", 1, list(cells.values()))]


def test_supports_1904_date_system(spark):
    styles = '<cellXfs><xf numFmtId="14"/></cellXfs>'
    properties = '<workbookPr date1904="1"/>'
    content = make_workbook(
        {"S": "<row><c><v>1</v></c></row>"}, styles=styles, properties=properties
    )
    assert decoded(spark, content) == [(1, "S", 1, ["1904-01-02 00:00:00"])]


def test_decodes_all_rows_of_multi_block_sheet(spark):
    row_count = 2 * xlsx.BLOCK_ROWS + 1
    rows = decoded(spark, make_workbook({"S": [[n] for n in range(1, row_count + 1)]}))
    assert [row[2:] for row in rows] == [(n, [str(n)]) for n in range(1, row_count + 1)]


def test_corrupt_workbooks_are_skipped_and_reported(spark, tmp_path):
    valid_workbook = make_workbook({"S": [["a"]]})
    corrupt_files = {
        "cut.xlsx": valid_workbook[:-40],
        "empty.xlsx": b"",
        "late damage.xlsx": make_workbook({"S": [["a"]], "T": "<row><c>"}),
        "no such string.xlsx": make_workbook({"S": '<row><c t="s"><v>9</v></c></row>'}),
    }
    files_df = make_files_df(
        spark,
        {"good.xlsx": valid_workbook, "good.xlsx.tmp": valid_workbook, **corrupt_files},
    )
    store = exports.land_workbooks(files_df, tmp_path)
    assert table(store.read(exports.ROWS_TABLE), "file_path", "cells") == [
        ("good.xlsx", ["a"])
    ]
    errors_by_path = dict(table(store.read(exports.UNREADABLE_FILES_TABLE)))
    assert list(errors_by_path) == list(corrupt_files)
    assert "not a zip file" in errors_by_path["empty.xlsx"]


def decode_csv_cells(spark, contents):
    cells_df = sheets.csv_cells(
        sheets.decode_csv_blocks(make_files_df(spark, contents))
    )
    return table(cells_df, "file_path", "src_row", "col_no", "header_name", "cell")


def test_csv_handles_formula_wrappers_quotes_and_ragged_records(spark):
    text = '\ufeffA,"B,b"\r\n="x "y"", pad \n\n"=""p, q""",="",extra\r\n"two\r\nlines"\n"",a\rb'
    assert [row[1:] for row in decode_csv_cells(spark, {"f.csv": text.encode()})] == [
        (2, 1, "A", 'x "y"'),
        (2, 2, "B,b", " pad "),
        (3, 1, "A", "p, q"),
        (3, 2, "B,b", ""),
        (4, 1, "A", "two\r\nlines"),
        (4, 2, "B,b", None),
        (5, 1, "A", None),
        (5, 2, "B,b", "a\rb"),
    ]


def test_csv_parser_matches_stdlib_on_random_input(spark):
    rng = random.Random(5)
    tokens = ["a", "é", " ", ",", ",", '"', '"', "\n", "\r\n"]
    texts = {f"{n:03}.csv": "".join(rng.choices(tokens, k=n % 40)) for n in range(400)}
    expected = []
    for path, text in texts.items():
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        for row_number, record in enumerate(records, 2):
            fields = zip(header, record + [""] * len(header))
            expected += [
                (path, row_number, n, name, cell or None)
                for n, (name, cell) in enumerate(fields, 1)
            ]
    assert (
        decode_csv_cells(spark, {path: text.encode() for path, text in texts.items()})
        == expected
    )


def test_decodes_all_rows_of_multi_block_csv(spark):
    numbers = range(1, 2 * xlsx.BLOCK_ROWS + 2)
    rows = decode_csv_cells(spark, {"f.csv": "\n".join(map(str, numbers)).encode()})
    assert [(row[1], row[-1]) for row in rows] == [(n, str(n)) for n in numbers[1:]]


def test_long_csv_fields_are_not_truncated(spark):
    note = 'say ""this"",\n' * 50_000
    rows = decode_csv_cells(spark, {"f.csv": f'Note\n"{note}"\n'.encode()})
    assert [row[-1] for row in rows] == [note.replace('""', '"')]


def test_empty_and_undecodable_csv_files_are_reported(spark, tmp_path):
    contents = {
        "blank.csv": b"\xef\xbb\xbf\n",
        "empty.csv": b"",
        "latin.csv": b"A\ncaf\xe9",
        "ok.csv": b"A",
    }
    store = exports.land_csv_files(make_files_df(spark, contents), tmp_path)
    assert store.read(exports.ROWS_TABLE).isEmpty()
    assert table(store.read(exports.UNREADABLE_FILES_TABLE)) == [
        ("blank.csv", "empty file"),
        ("empty.csv", "empty file"),
        ("latin.csv", "not UTF-8 text"),
    ]
