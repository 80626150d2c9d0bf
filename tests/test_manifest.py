"""Tests for executor-side drop folder listing and the file inventory. All data is synthetic."""

import codecs
import hashlib
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from beatledger.cli import main
from beatledger.errors import MissingInputError
from beatledger.jobs import inventory
from beatledger.sinks.store import Store
from beatledger.sources import drops, file_access, layouts, manifest
from tests.support.files import make_drop_folder, write_files
from tests.support.frames import make_df, table


def test_walk_matches_spark_file_index(spark, tmp_path):
    export_files = {
        "top.csv": b"a",
        "n/empty.xlsx": b"",
        "n/o/%41+ é.xlsx": b"b",
        "s p/_k=1.csv": b"c",
    }
    ignored_files = dict.fromkeys(
        ["n/notes.txt", "n/.lock.csv", "_temporary/x.csv", "n/A.CSV"], b"d"
    )
    folder = write_files(tmp_path, export_files | ignored_files)
    (tmp_path / "bare").mkdir()
    manifest_df = manifest.walk(spark, folder)
    assert table(manifest_df, "file_path", "size") == sorted(
        (f"file:{folder}/{path}", len(content))
        for path, content in export_files.items()
    )
    walked_df = manifest.fetch_files(manifest_df)
    indexed_df = drops.scan_files(spark, folder, recursive=True)
    assert not any(folder in path for path in walked_df.inputFiles())
    assert walked_df.dtypes == indexed_df.dtypes
    # The file index provides no drop timestamp for empty files.
    normalized_rows = [
        (path, time if data else None, data) for path, time, data in table(walked_df)
    ]
    assert normalized_rows == table(indexed_df)


@settings(deadline=None, max_examples=60)
@given(
    st.text("aé\n\n\r", max_size=40),
    st.booleans(),
    st.integers(1, 12),
    st.integers(1, 6),
)
def test_byte_ranges_return_each_line_intact_exactly_once(
    tmp_path_factory, text, has_bom, range_size, step
):
    path = tmp_path_factory.mktemp("ranges") / "a.csv"
    size = path.write_bytes(codecs.BOM_UTF8 * has_bom + text.encode() + b"z")
    byte_ranges = [
        (f"file:{path}", size, n, min(n + range_size, size), step)
        for n in range(0, size, range_size)
    ]
    chunks = (
        file_access.read_lines(*map(pa.array, zip(*byte_ranges))).flatten().to_pylist()
    )
    assert b"".join(chunks) == text.encode() + b"z"
    assert all(chunk.endswith(b"\n") for chunk in chunks[:-1])


def test_fetch_opens_only_required_files_and_fails_on_size_change(spark, tmp_path):
    beats = [dict(beat=f'Route {n},\n"north"') for n in range(2, 302)]
    unused_files = {
        "a/attendance.xlsx": b"x",
        "a/notes.csv": b"x\n" * 900,
        "a/z_Beats.csv": b"x",
    }
    folder = write_files(tmp_path, make_drop_folder("a", beats=beats) | unused_files)
    files_df = manifest.fetch_files(manifest.walk(spark, folder), whole_csv_bytes=500)
    write_files(
        tmp_path, {path: content + b"more" for path, content in unused_files.items()}
    )
    beats_df = drops.extract_raw_table(
        drops.decode_selected_files(files_df), layouts.BEATS_EXPORT
    )
    assert table(beats_df, "src_row", "beat") == [
        (n, row["beat"]) for n, row in enumerate(beats, 2)
    ]
    with pytest.raises(PythonException, match="changed in size"):
        files_df.collect()


def test_walk_accepts_empty_folder_but_rejects_missing_folder_or_unsupported_scheme(
    spark, tmp_path, monkeypatch
):
    assert manifest.fetch_files(manifest.walk(spark, str(tmp_path))).collect() == []
    with pytest.raises(MissingInputError, match="does not exist"):
        manifest.walk(spark, str(tmp_path / "nowhere"))
    monkeypatch.delitem(file_access.SCHEMES, "file")
    with pytest.raises(MissingInputError, match="cannot walk"):
        manifest.walk(spark, str(tmp_path))


def test_inventory_marks_earliest_duplicate_file_as_original(spark, caplog):
    original_path = "b/Secondary_Order_Dump.xlsx"
    cases = [
        ("a/Secondary_Order_Dump.xlsx", 3, b"orders", "copy", original_path),
        ("a/backup.xlsx", 1, b"orders", "stray", None),
        ("a/x_Users.csv", 5, b"staff", "original", None),
        ("a/y_Users.csv", 4, b"staff", "passed_over", None),
        ("b/Secondary_Order_Dump (1).xlsx", 3, b"orders", "copy", original_path),
        (original_path, 2, b"orders", "original", None),
        ("b/Secondary_Order_Dump_2.xlsx", 2, b"orders", "copy", original_path),
        ("b/Secondary_Order_Dump_3.xlsx", 2, b"", "empty", None),
        ("b/Secondary_Order_Dump_4.xlsx", 3, b"", "empty", None),
    ]
    rows = [(path, datetime(2025, 5, day), content) for path, day, content, *_ in cases]
    files_df = make_df(
        spark, "file_path STRING, dropped_at TIMESTAMP_NTZ, file_bytes BINARY", rows
    )
    actual = table(
        inventory.write_inventory(files_df), "file_path", "status", "copy_of"
    )
    assert actual == [(path, *expected) for path, _, _, *expected in cases]
    assert "3 files repeat another" in caplog.text


def test_inventory_lists_chunked_file_once_with_total_size(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a_Beats.csv": b"Beat\n" * 50, "a_Users.csv": b"User"}
    )
    files_df = manifest.fetch_files(manifest.walk(spark, folder), whole_csv_bytes=100)
    assert table(
        inventory.export_inventory(files_df), "kind", "size", "sha256", "status"
    ) == [
        ("beats", 250, None, "original"),
        ("roster", 4, hashlib.sha256(b"User").hexdigest(), "original"),
    ]


def test_cli_walk_flag_uses_manifest_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(drops, "scan_files")
    input_dir = write_files(
        tmp_path / "areas", {"a/x_Users.csv": b"User", "b/x_Beats.csv": b""}
    )
    main(["inventory", input_dir, str(tmp_path / "out"), "--walk"])
    inventory_df = Store(spark, str(tmp_path / "out")).read(inventory.INVENTORY_TABLE)
    assert table(inventory_df, "kind", "status") == [
        ("beats", "empty"),
        ("roster", "original"),
    ]
