"""In-memory builders for workbooks, CSV files and drop folders with synthetic contents."""

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.sources import layouts
from tests.support.frames import make_df

DROPPED_AT = datetime(2025, 8, 14, 12, 0)
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def make_sheet_xml(rows):
    """Serialize rows of Python values to sheet XML, omitting cells that are None."""
    xml = []
    for row_number, row in enumerate(rows, 1):
        xml.append(f'<row r="{row_number}">')
        for index, value in enumerate(row):
            ref_attr = f'r="{_column_letters(index)}{row_number}"'
            if isinstance(value, str):
                xml.append(
                    f'<c {ref_attr} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                xml.append(f"<c {ref_attr}><v>{value}</v></c>")
        xml.append("</row>")
    return "".join(xml)


def make_workbook(sheets, strings="", styles="", properties=""):
    """Build XLSX bytes from ``{name: rows or sheet XML}``, numbering parts in reverse tab order."""
    parts = {
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    relationships = {
        "s": ("sharedStrings", "sharedStrings.xml"),
        "t": ("styles", "/xl/styles.xml"),
    }
    sheets_xml = ""
    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        rows_xml = rows if isinstance(rows, str) else make_sheet_xml(rows)
        target = f"worksheets/sheet{sheet_id}.xml"
        body = f"<sheetData>{rows_xml}</sheetData>"
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}">{body}</worksheet>'
        )
        relationships[f"r{sheet_id}"] = ("worksheet", target)
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"{properties}<sheets>{sheets_xml}</sheets></workbook>"
    )
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def make_csv_file(rows):
    def quote_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    return "".join(",".join(map(quote_field, row)) + "\r\n" for row in rows).encode(
        "utf-8-sig"
    )


def make_export_file(kind, rows, without=(), layout=None):
    """Build an export file from dicts keyed by column name, with the columns in reverse order."""
    headers = (layout or kind.layout).headers
    columns = [column for column in reversed(headers) if column not in without]
    cells = [
        [headers[c] for c in columns],
        *([row.get(c) for c in columns] for row in rows),
    ]
    if kind.pattern.endswith(".csv"):
        return make_csv_file(cells)
    return make_workbook(
        {"Cover": [["Title"]], kind.sheet: cells} if kind.sheet else {"Data": cells}
    )


def make_pivot_file(rows):
    columns = [*layouts.PIVOT_KEYS, *map(layouts.pivot_column, REPORTING_MONTHS)]
    headers = [
        [None] * 4 + list(REPORTING_MONTHS),
        ["L2Position User", "", "", ""] + ["UPC"] * 5,
    ]
    return make_workbook(
        {"Report": headers + [[row.get(c) for c in columns] for row in rows]}
    )


def make_drop_folder(folder, **rows_by_kind):
    """Return ``{path: bytes}`` for a folder's six required exports, given rows by export kind."""
    return {
        f"{folder}/{kind.pattern.replace('*', 'x01-04-25_to_')}": make_export_file(
            kind, rows_by_kind.get(kind.name, [])
        )
        for kind in layouts.REQUIRED_KINDS
    }


def make_files_df(spark, contents):
    rows = [(path, DROPPED_AT, content) for path, content in contents.items()]
    return make_df(
        spark, "file_path STRING, dropped_at TIMESTAMP_NTZ, file_bytes BINARY", rows
    )


def write_files(root, contents):
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
