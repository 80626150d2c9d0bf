"""Tests that stored tables reach the same state regardless of batching, replays or failures."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from beatledger.errors import SettingsMismatchError, MissingInputError
from beatledger.filesystem import Folder
from beatledger.jobs import streams, updates
from beatledger.jobs.streams import read_stream
from beatledger.jobs.updates import APPLIED_FILES_TABLE
from beatledger.operators.relational import cast_decimals_to_double
from beatledger.plans.tables import Tables
from beatledger.sinks import store as stores
from beatledger.sinks.store import Store
from beatledger.sources import layouts
from tests.support.exports import landed, make_tables
from tests.support.files import DROPPED_AT, make_export_file, make_files_df
from tests.support.frames import assert_matches_sql, table
from tests.support.settings import CLUSTER_SETTINGS, spark_settings

BATCH_JOBS = {
    "merge_order_exports": (
        updates.merge_order_exports,
        lambda store: store.read(updates.LINES),
    ),
    "incremental_month_refresh": (
        updates.apply_order_exports,
        lambda store: cast_decimals_to_double(store.read(updates.METRICS_TABLE)),
    ),
}
STREAMS = {
    "stream_visit_conversion": "order_lines",
    "stream_daily_sales": "order_lines",
    "stream_shop_recency": "visit_lines",
}


def inject_commit_failure(patch, after=False):
    """Make the job fail just before a store commit, or just after it if `after` is true."""
    original_rename = Folder.rename

    def failing_rename(folder, *names):
        if after:
            original_rename(folder, *names)
        raise InterruptedError

    patch.setattr(Folder, "rename", failing_rename)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_handle_out_of_order_batches_failures_and_replays(
    spark, awkward, tmp_path, monkeypatch, name
):
    apply_batch, read_result = BATCH_JOBS[name]
    lines_df = Tables.read(spark, awkward).order_lines

    def ingest_files(*files):
        apply_batch(
            Store(spark, tmp_path), lines_df.filter(lines_df.src_file.isin(*files))
        )

    ingest_files("a_2.xlsx")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        ingest_files("é.xlsx")
    ingest_files("B.xlsx", "é.xlsx")
    ingest_files("a.xlsx", "a_2.xlsx")
    ingest_files("B.xlsx")
    store = Store(spark, tmp_path)
    assert_matches_sql(read_result(store), name, awkward)
    assert store.read(APPLIED_FILES_TABLE).count() == 4


@pytest.mark.parametrize(
    ("name", "stored"),
    [
        ("merge_order_exports", updates.LINES),
        ("incremental_month_refresh", updates.VISITS_TABLE),
    ],
)
def test_only_affected_month_partitions_are_rewritten(spark, tmp_path, name, stored):
    rows = [("a", 1, "April"), ("a", 2, "May"), ("b", 2, "June"), ("b", 3, "June")]
    raw_lines = [
        dict(src_file=file, visit_id=n, period_name=month, net=1)
        for file, n, month in rows
    ]
    lines_df = make_tables(spark, order_lines=raw_lines).order_lines
    store = Store(spark, tmp_path)
    apply_batch, _ = BATCH_JOBS[name]
    apply_batch(store, lines_df.filter("src_file = 'a'"))
    april_paths, may_paths = (
        store.locations(stored, [month]) for month in ("April", "May")
    )
    apply_batch(store, lines_df)
    assert store.locations(stored, ["April"]) == april_paths
    assert store.locations(stored, ["May"]) != may_paths


def test_incremental_refresh_rejects_changed_reporting_months(spark, tmp_path):
    lines_df = make_tables(spark).order_lines
    store = Store(spark, tmp_path)
    updates.apply_order_exports(store, lines_df, ["April"])
    with pytest.raises(SettingsMismatchError, match="April"):
        updates.apply_order_exports(store, lines_df, ["April", "May"])


@pytest.mark.parametrize("name", STREAMS)
def test_streams_handle_arbitrary_batching_and_commit_failures(
    spark, awkward, tmp_path, monkeypatch, name
):
    source_table = pq.read_table(f"{awkward}/{STREAMS[name]}.parquet")
    shuffled_indices = random.Random(4).sample(
        range(len(source_table)), len(source_table)
    )
    input_dir = tmp_path / f"{STREAMS[name]}.parquet"
    input_dir.mkdir()

    def run_stream():
        module = streams if name.startswith("stream_") else updates
        return getattr(module, f"run_{name}")(spark, tmp_path, tmp_path / "store")

    assert run_stream().isEmpty()
    for batch_index, failure_point in enumerate([None, "before", "after"]):
        pq.write_table(
            source_table.take(shuffled_indices[batch_index::3]),
            input_dir / f"{batch_index}.parquet",
        )
        if failure_point:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                inject_commit_failure(patch, after=failure_point == "after")
                run_stream()
        result_df = run_stream()
    assert_matches_sql(result_df, name, awkward)


def test_running_stream_ingests_one_new_file_per_micro_batch(spark, tmp_path):
    input_dir = tmp_path / "order_lines.parquet"
    output = tmp_path / "store"
    input_dir.mkdir()
    stream_df = read_stream(spark, tmp_path, "order_lines", files_per_batch=1)
    sale_table = landed(
        "order_lines", [dict(product="P", order_date="2025-04-01", net=3)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_daily_sales, stream_df, output, "100 milliseconds"
        )
        for name in ("first", "second"):
            pq.write_table(sale_table, tmp_path / name)
            (input_dir / name).hardlink_to(tmp_path / name)
        deadline = time.monotonic() + 120
        while (
            not (output / "progress/commits/1").exists() and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert table(future.result(), "line_count", "net") == [(2, 6)]


def test_store_without_streaming_checkpoint_is_rejected(spark, awkward, tmp_path):
    streams.run_stream_daily_sales(spark, awkward, tmp_path / "store")
    shutil.copytree(
        tmp_path / "store", tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(MissingInputError, match="files already read"):
        streams.run_stream_daily_sales(spark, awkward, tmp_path / "copy")


def test_undated_product_lines_are_quarantined(spark, tmp_path):
    lines = [
        dict(product="P", order_date=day, net=3)
        for day in ("2025-04-01", "junk", "junk")
    ]
    pq.write_table(
        landed("order_lines", [*lines, dict()]), tmp_path / "order_lines.parquet"
    )
    daily_sales_df = streams.run_stream_daily_sales(spark, tmp_path, tmp_path / "store")
    assert table(daily_sales_df, "net") == [(3,)]
    undated_df = Store(spark, tmp_path / "store").read(streams.UNDATED_LINES_TABLE)
    assert table(undated_df, "src_row", "net") == [(3, 3), (4, 3)]


def test_shop_lapses_without_receiving_new_rows(spark, tmp_path):
    input_dir = tmp_path / "visit_lines.parquet"
    input_dir.mkdir()
    snapshots = []
    for shop, day in (("undated", None), ("old", "1/4/2025"), ("young", "15/5/2025")):
        pq.write_table(
            landed("visit_lines", [dict(shop=shop, visit_date=day)]), input_dir / shop
        )
        snapshots.append(
            table(
                streams.run_stream_shop_recency(spark, tmp_path, tmp_path / "store"),
                "shop",
                "seg",
            )
        )
    assert snapshots == [
        [],
        [("old", "New"), ("undated", "Churned")],
        [("old", "At risk"), ("undated", "Churned"), ("young", "New")],
    ]


def test_each_workbook_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "export_files.parquet"
    input_dir.mkdir()
    valid_bytes = make_export_file(
        layouts.ORDERS_EXPORT, [dict(visit_id=1, net=2.5)] * 2
    )
    first_path, second_path, corrupt_path = (
        f"a/Secondary_Order_Dump_{n}.xlsx" for n in range(3)
    )

    def ingest_batch(name, bytes_by_path):
        rows = [
            dict(file_path=p, dropped_at=DROPPED_AT, file_bytes=b)
            for p, b in bytes_by_path.items()
        ]
        pq.write_table(pa.Table.from_pylist(rows), input_dir / name)
        return streams.run_stream_export_intake(spark, tmp_path, tmp_path / "store")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, after=True)
        ingest_batch("monday", {first_path: valid_bytes, "a/notes.xlsx": valid_bytes})
    # The second batch redelivers the first file and includes a deliberately corrupted one.
    log_df = ingest_batch(
        "tuesday",
        {
            first_path: valid_bytes,
            second_path: make_export_file(layouts.ORDERS_EXPORT, []),
            corrupt_path: valid_bytes[:50],
        },
    )
    assert table(log_df) == [
        (first_path, DROPPED_AT, True, 2, 5),
        (second_path, DROPPED_AT, True, 0, 0),
        (corrupt_path, DROPPED_AT, False, 0, 0),
    ]
    store = Store(spark, tmp_path / "store")
    assert store.read(streams.ORDER_LINES_TABLE).count() == 2
    assert table(store.read(streams.UNREADABLE_FILES_TABLE), "file_path") == [
        (corrupt_path,)
    ]


def test_duplicate_path_within_batch_is_ingested_once(spark, tmp_path):
    path = "a/Secondary_Order_Dump.xlsx"
    later_ts = DROPPED_AT + timedelta(hours=1)
    original_bytes, amended_bytes = (
        make_export_file(layouts.ORDERS_EXPORT, [dict(net=net)]) for net in (7, 3)
    )
    deliveries = [
        (later_ts, amended_bytes),
        (DROPPED_AT, original_bytes),
        (DROPPED_AT, original_bytes),
    ]
    rows = [
        dict(file_path=path, dropped_at=ts, file_bytes=content)
        for ts, content in deliveries
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "export_files.parquet")
    log_df = streams.run_stream_export_intake(spark, tmp_path, tmp_path / "store")
    assert table(log_df) == [(path, DROPPED_AT, True, 1, 7)]
    assert table(
        Store(spark, tmp_path / "store").read(streams.ORDER_LINES_TABLE), "net"
    ) == [(7,)]


def test_file_deduplication_uses_broadcast_joins_to_avoid_shuffling_contents(
    spark, tmp_path, capsys
):
    files_df = make_files_df(spark, {"known": b"1", "new": b"2"})
    with spark_settings(spark, CLUSTER_SETTINGS), Store(
        spark, tmp_path
    ).change() as transaction:
        transaction.append(
            streams.INTAKE_LOG_TABLE, files_df.filter("file_path = 'known'")
        )
        new_files_df = streams._deduplicate_new_files(
            files_df, streams._summarise_batch_paths(transaction, files_df)
        )
        assert table(new_files_df, "file_path") == [("new",)]
        new_files_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Join ") == plan.count("BroadcastHashJoin ") == 2


def test_micro_batch_writes_only_affected_shops(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MERGED_AT_ONCE", 3)
    input_dir = tmp_path / "visit_lines.parquet"
    folder_row_counts = []
    input_dir.mkdir()
    for visit_id, shops in enumerate(["abcde", "a", "a"]):
        lines = [
            dict(shop=shop, visit_id=visit_id, visit_date="1/4/2025", net=1)
            for shop in shops
        ]
        pq.write_table(landed("visit_lines", lines), input_dir / str(visit_id))
        result_df = streams.run_stream_shop_recency(spark, tmp_path, tmp_path / "store")
        folders = Store(spark, tmp_path / "store").locations(streams.SHOPS_TABLE)
        folder_row_counts.append([len(pq.read_table(folder)) for folder in folders])
    assert folder_row_counts == [[5], [5, 1], [5]]
    assert table(result_df, "shop", "visits", "net")[:2] == [("a", 3, 3), ("b", 1, 1)]
