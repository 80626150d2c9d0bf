"""Per-file step of workbook ingestion: parse an Office Open XML workbook into Arrow blocks.

This module is pickled by value for the executors, so it must not import other library modules.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

# Kept small because Spark reads a staged table in batches of several thousand blocks.
BLOCK_ROWS = 50

_CELLS_TYPE = pa.list_(pa.string())
BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "header": _CELLS_TYPE,
        "subheader": _CELLS_TYPE,
        "rows": pa.list_(pa.struct({"src_row": pa.int64(), "cells": _CELLS_TYPE})),
        "problem": pa.string(),
        "takes_back": pa.bool_(),
    }
)

# Built-in number formats for dates and times (ECMA-376, part 1, section 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_MAX_COLUMNS = 16384


def _extract_text(string: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string element, excluding phonetic hints."""
    text = ""
    for child in string:
        if child.tag.endswith("t"):
            text += child.text or ""
        elif child.tag.endswith("r"):
            text += child.findtext("{*}t", "")
    if "_x" in text:
        return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"no column is named {letters!r}")
    return number - 1


class _WorkbookReader:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._related("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        book = self._parse(main_part)
        relationships = self._related(main_part)
        parts = dict(relationships.values())
        self.sheets = [
            (sheet.get("name"), relationships[rel_id][1])
            for sheet in book.iterfind("{*}sheets/{*}sheet")
            for key, rel_id in sheet.items()
            if key.endswith("}id")
        ]
        if not self.sheets:
            raise ValueError("the workbook has no sheets")
        sst_part = parts.get("sharedStrings")
        self._strings = (
            list(map(_extract_text, self._items(sst_part, "sst", "si")))
            if sst_part
            else []
        )
        self._date_styles = (
            self._read_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        is_1904 = any(
            p.get("date1904") in ("1", "true") for p in book.iterfind("{*}workbookPr")
        )
        self._day_zero = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
        self._columns: dict[str, int] = {}

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _items(
        self, part: str, list_tag: str, item_tag: str
    ) -> Iterator[ElementTree.Element]:
        """Stream a list element's items from the archive, releasing each one to bound memory."""
        parent, item, qualified_tag = None, None, None
        for _, element in ElementTree.iterparse(self._archive.open(part), ["start"]):
            if element.tag == qualified_tag:
                if item is not None:
                    yield item
                item = element
                parent.clear()
            elif parent is None and element.tag.endswith(list_tag):
                parent = element
                qualified_tag = element.tag.removesuffix(list_tag) + item_tag
        if item is not None:
            yield item

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as ``(type, target path)``, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", name + ".rels")
        relationships = (
            self._parse(rels_path) if rels_path in self._archive.namelist() else ()
        )
        return {
            rel.get("Id"): (
                rel.get("Type").rpartition("/")[2],
                posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                    "/"
                ),
            )
            for rel in relationships
        }

    def _read_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", ""))
            is_date[custom_format.get("numFmtId")] = bool(
                re.search("[dmyhs]", code, re.IGNORECASE)
            )
        formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index) for index, style in formats if is_date.get(style.get("numFmtId"))
        }

    def _value(self, cell: ElementTree.Element, prefix: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            string = cell.find(prefix + "is")
            return None if string is None else _extract_text(string)
        raw_value = cell.findtext(prefix + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value in ("1", "true") else "FALSE"
        try:
            if cell_type == "d":
                return datetime.fromisoformat(raw_value).strftime("%Y-%m-%d %H:%M:%S")
            if cell_type == "n" and cell.get("s", "0") in self._date_styles:
                return str(
                    self._day_zero + timedelta(seconds=round(float(raw_value) * 86400))
                )
        except (OverflowError, ValueError):
            return raw_value
        return raw_value

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cell values of each non-empty row."""
        row_number = 0
        for row in self._items(part, "sheetData", "row"):
            prefix = row.tag[:-3]
            row_number = int(row.get("r", row_number + 1))
            values, column = {}, -1
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters and letters not in self._columns:
                    self._columns[letters] = _column_index(letters)
                column = self._columns.get(letters, column + 1)
                if value := self._value(cell, prefix):
                    values[column] = value
            if values:
                yield row_number, list(map(values.get, range(max(values) + 1)))


def _block(**fields: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields], BLOCK_SCHEMA)


def _iter_sheet_blocks(
    path: str, content: bytes, with_rows: bool
) -> Iterator[pa.RecordBatch]:
    workbook = _WorkbookReader(content)
    for sheet_no, (name, part) in enumerate(workbook.sheets, 1):
        row_iter = workbook.rows(part)
        rows = list(islice(row_iter, BLOCK_ROWS))
        header_rows = dict(rows[:2])
        sheet = {"file_path": path, "sheet_no": sheet_no, "sheet_name": name}
        sheet.update(header=header_rows.get(1, []), subheader=header_rows.get(2, []))
        yield _block(**sheet, rows=rows if with_rows else [])
        while rows := list(islice(row_iter, BLOCK_ROWS)):
            if with_rows:
                yield _block(**sheet, rows=rows)


def decode(
    files: Iterator[pa.RecordBatch], with_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``(file_path, file_bytes)``, yielding each block as soon as it is full.

    A corrupt file ends with an error block, which sets ``takes_back`` if earlier blocks from the
    file must be retracted. Corruption can raise almost any exception, so all are caught except
    ``MemoryError``, which is not caused by the file and fails the task so that Spark retries it.
    """
    for batch in files:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            has_yielded = False
            try:
                for block in _iter_sheet_blocks(path, content.as_py(), with_rows):
                    yield block
                    has_yielded = True
            except MemoryError:
                raise
            except Exception as error:
                message = f"{type(error).__name__}: {error}"
                yield _block(file_path=path, problem=message, takes_back=has_yielded)
