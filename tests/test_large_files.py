"""Tests for files too large to load in a single task. All data, valid or corrupt, is synthetic."""

import csv
import io
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, substring_index

from beatledger.jobs import exports
from beatledger.sources import csv_ranges, drops, layouts, manifest, sheets, xlsx
from tests.support.files import (
    make_drop_folder,
    make_files_df,
    make_sheet_xml,
    make_workbook,
    write_files,
)
from tests.support.frames import table
from tests.support.settings import CLUSTER_SETTINGS, CODEGEN_SETTINGS, spark_settings


def generate_random_csv_texts(count, max_tokens):
    rng = random.Random(count)
    tokens = ["a", "é", "😀", ",", ",", '"', '"', ',"', "\n", "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=1 + n % max_tokens)) for n in range(count)]
    texts += [
        '"h\n\nead",b\n\n\n"x\n' + "y\n" * 30 + '",z\n1,2',
        'a\n"open\n\n',
        'a\n"open\n\nend',
    ]
    return {f"{n:03}.csv": text for n, text in enumerate(texts)}


def encode_texts(texts):
    encodings = ["utf-8", "utf-8-sig"] * len(texts)
    return {
        path: text.encode(encoding)
        for (path, text), encoding in zip(texts.items(), encodings)
    }


def assert_matches_stdlib_csv(blocks_df, texts):
    expected = []
    for path, text in texts.items():
        records = list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for row_number, record in enumerate(records, 1):
            expected.append(
                (path, row_number, records[0], [cell or None for cell in record])
            )
    named_blocks_df = blocks_df.withColumn(
        "name", substring_index("file_path", "/", -1)
    )
    rows_df = sheets.block_rows(named_blocks_df, ["name", "header"])
    assert table(rows_df, "name", "src_row", "header", "cells") == expected


@pytest.mark.parametrize(
    ("range_chars", "settings"), [(1, CODEGEN_SETTINGS), (9, CLUSTER_SETTINGS)]
)
def test_csv_records_are_independent_of_range_boundaries(spark, range_chars, settings):
    texts = generate_random_csv_texts(300, 60)
    with spark_settings(spark, settings):
        blocks_df = sheets.decode_csv_blocks(
            make_files_df(spark, encode_texts(texts)), range_chars
        )
        assert_matches_stdlib_csv(blocks_df, texts)


def walk_files(spark, folder, whole_csv_bytes):
    return manifest.fetch_files(manifest.walk(spark, folder), whole_csv_bytes)


@pytest.mark.parametrize("scan", [drops.scan_files, walk_files])
def test_files_on_disk_are_read_in_byte_ranges(spark, tmp_path, monkeypatch, scan):
    monkeypatch.setattr(csv_ranges, "RANGE_LINES", 2)
    texts = generate_random_csv_texts(24, 60)
    unreadable_files = {
        "x blank é.csv": b"\n\r\n" * 20,
        "x %41+.csv": b"A\n" * 30 + b"caf\xe9",
    }
    folder = write_files(tmp_path, encode_texts(texts) | unreadable_files)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "32"}):
        blocks_df = sheets.decode_csv_blocks(scan(spark, folder, whole_csv_bytes=4))
    assert_matches_stdlib_csv(blocks_df, texts)
    assert table(sheets.unreadable_files(blocks_df))[-2:] == [
        (f"file:{folder}/x %41+.csv", "not UTF-8 text"),
        (f"file:{folder}/x blank é.csv", "empty file"),
    ]


def test_large_master_file_is_split_across_tasks_and_keeps_row_numbers(spark, tmp_path):
    beats = [dict(beat=f'Route {n},\n"north"') for n in range(2, 3002)]
    folder = write_files(tmp_path / "drop", make_drop_folder("a", beats=beats))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        files_df = drops.scan_files(spark, folder, recursive=True, whole_csv_bytes=1000)
        chunk_sizes = table(
            files_df.filter("piece IS NOT NULL").select(length("file_bytes"))
        )
        blocks_df = drops.decode_selected_files(files_df)
    assert len(chunk_sizes) > 40 and max(chunk_sizes) < (2000,)
    assert exports.rejected_folders(files_df, blocks_df).isEmpty()
    ingested_rows = table(
        drops.extract_raw_table(blocks_df, layouts.BEATS_EXPORT), "src_row", "beat"
    )
    assert ingested_rows == [(n, row["beat"]) for n, row in enumerate(beats, 2)]


def test_scan_files_does_not_collect_paths_into_python(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(type(spark.range(1)), "inputFiles")
    monkeypatch.delattr(type(spark), "createDataFrame")
    contents = {f"{n % 3}/{n}.csv": b"x" * (n % 2) for n in range(12)}
    files_df = drops.scan_files(spark, write_files(tmp_path, contents), recursive=True)
    expected = sorted(
        (f"file:{tmp_path}/{path}", content) for path, content in contents.items()
    )
    assert table(files_df, "file_path", "file_bytes") == expected


def test_xlsx_decode_memory_does_not_grow_with_row_count():
    def measure_peak_memory(row_count):
        content = make_workbook({"S": [[n, "some text"] for n in range(row_count)]})
        batch = pa.record_batch({"file_path": ["a.xlsx"], "file_bytes": [content]})
        arrow_baseline = pa.total_allocated_bytes()
        arrow_peak = 0
        decoded_count = 0
        tracemalloc.start()
        for block in xlsx.decode([batch], with_rows=True):
            decoded_count += len(block["rows"][0])
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
        _, python_peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert decoded_count == row_count
        return arrow_peak + python_peak - len(content)

    assert measure_peak_memory(12_000) < 1.2 * measure_peak_memory(2000)


def test_truncated_workbook_discards_already_decoded_blocks(spark):
    rows = [[n] for n in range(40 * xlsx.BLOCK_ROWS)]
    contents = {"cut.xlsx": make_sheet_xml(rows) + "<row><c>", "whole.xlsx": rows}
    files_df = make_files_df(
        spark, {path: make_workbook({"S": sheet}) for path, sheet in contents.items()}
    )
    assert (
        sheets.decode_provisional_blocks(files_df)
        .filter("file_path = 'cut.xlsx'")
        .count()
        > 20
    )
    blocks_df = sheets.decode_workbook_blocks(files_df)
    counts_df = blocks_df.groupBy("file_path").agg(F.count("rows"), F.count("problem"))
    assert table(counts_df) == [("cut.xlsx", 0, 1), ("whole.xlsx", 40, 0)]
