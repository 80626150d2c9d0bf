"""Tests that visit ledger updates scale with batch size and match a full recomputation."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from beatledger.errors import SettingsMismatchError
from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.jobs import activity, ledger
from beatledger.jobs.updates import METRICS_TABLE, VISITS_TABLE, select_visit_inputs
from beatledger.operators.key_ranges import KeyRanges
from beatledger.sinks import store as stores
from beatledger.sinks.store import Store
from tests.support.exports import make_tables
from tests.support.frames import make_df, count_scanned_rows, table


def line(visit_id, src_row, month, zone, net):
    return dict(
        visit_id=visit_id, src_row=src_row, period_name=month, zone_name=zone, net=net
    )


def post_to_ledger(store, rows, months=REPORTING_MONTHS):
    lines_df = make_tables(store.spark, order_lines=rows).order_lines
    with store.change() as transaction:
        ledger.post_lines(
            transaction, select_visit_inputs(lines_df, "zone_name", months), months
        )


def test_late_arriving_line_upserts_one_visit_and_adjusts_metrics(spark, tmp_path):
    store = Store(spark, tmp_path)
    history = [line(n, 10 + n, "May", "West", 10) for n in range(200)]
    post_to_ledger(store, [*history, line(500, 500, "June", "East", 7)])
    initial_locations = store.locations(VISITS_TABLE)

    post_to_ledger(store, [line(500, 2, "April", "North", -7)])
    assert store.locations(VISITS_TABLE)[:-1] == initial_locations
    assert len(pq.read_table(store.locations(VISITS_TABLE)[-1])) == 1
    assert table(store.read(ledger.MOVEMENTS_TABLE).filter("posting = 2")) == [
        ("April", "North", 1, 0, 0, 2),
        ("June", "East", -1, -1, -7, 2),
    ]
    assert table(store.read(METRICS_TABLE)) == [
        ("April", "North", 1, 0, 0, 0),
        ("May", "West", 200, 200, 100, 2000),
    ]
    assert table(ledger.read_metrics_as_of(store, 1))[0] == ("June", "East", 1, 1, 7)


def test_visits_and_metrics_match_full_recomputation_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MERGED_AT_ONCE", 3)
    rng = random.Random(3)
    store = Store(spark, tmp_path)
    months = ["March", "April", "May"]
    amounts = [-5, 0, 2.5, 5]
    rows = [
        line(
            rng.choice([None, *range(25)]),
            n,
            *map(rng.choice, (months, "WE ", amounts)),
        )
        for n in rng.sample(range(2, 122), 120)
    ]
    for batch in range(4):
        post_to_ledger(store, rows[batch::4])
    visits_df = make_tables(spark, order_lines=rows).visits("period_name", "zone_name")
    columns = ("visit_id", "period_name", "zone_name", "net", "productive")
    assert table(ledger.read_current_visits(store), *columns) == table(
        visits_df, *columns
    )
    assert table(store.read(METRICS_TABLE)) == table(
        activity.conversion(visits_df, *columns[1:3])
    )
    compacted_ids, _ = (
        pq.read_table(folder)["visit_id"] for folder in store.locations(VISITS_TABLE)
    )
    assert compacted_ids.to_pylist() == sorted(set(compacted_ids.to_pylist()))


def test_export_movements_match_posting_files_sequentially(spark, tmp_path):
    lines_by_file = {
        "a": [line(1, 2, "April", "W", 10), line(2, 3, "April", "W", 0)],
        "b": [line(1, 2, "May", "E", -10), line(3, 3, "May", "E", 4)],
    }
    store, rows = Store(spark, tmp_path), []
    for file_name, lines in lines_by_file.items():
        rows += [dict(row, src_file=file_name) for row in lines]
        post_to_ledger(store, rows[-len(lines) :])
    movements = table(
        ledger.compute_export_movements(make_tables(spark, order_lines=rows).lines)
    )
    assert movements == [
        ("a", "April", "W", 2, 1, 10, 0, 0),
        ("b", "April", "W", 0, -1, -10, 1, -10),
        ("b", "May", "E", 1, 1, 4, 0, 0),
    ]
    assert table(store.read(ledger.MOVEMENTS_TABLE).drop("posting")) == sorted(
        row[1:6] for row in movements
    )


def test_year_month_periods_distinguish_same_month_across_years(spark, tmp_path):
    store = Store(spark, tmp_path)
    years = (2023, 2024, 2025)
    rows = [
        dict(line(year, year, "April", "W", 1), order_date=f"{year}-04-02")
        for year in years
    ]
    post_to_ledger(store, rows, ["2024-04", "2025-04"])
    assert table(store.read(METRICS_TABLE), "period_name", "tc") == [
        ("2024-04", 1),
        ("2025-04", 1),
    ]


def test_ledger_rejects_changed_reporting_months(spark, tmp_path):
    store = Store(spark, tmp_path)
    post_to_ledger(store, [], ["April"])
    with pytest.raises(SettingsMismatchError, match="April"):
        post_to_ledger(store, [], ["May"])


def test_key_ranges_skip_data_between_distant_keys(spark, tmp_path):
    spark.range(0, 100_000, 1, 20).write.parquet(str(tmp_path / "history"))
    ranges = KeyRanges.of(
        make_df(spark, "id BIGINT", [(7,), (None,), (99_990,), (99_999,)]), "id"
    )
    assert ranges.bounds == ((7, 7), (99_990, 99_999))
    assert (
        count_scanned_rows(ranges.within(spark.read.parquet(str(tmp_path / "history"))))
        <= 10_000
    )


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("BIGINT", [-(2**63), 2**63 - 1, *(3**n for n in range(39))]),
        ("STRING", ["9", "10", "007", "SO-1", "é", "", "9" * 30, "5000000"]),
        ("BIGINT", []),
    ],
)
def test_key_ranges_cover_all_non_null_keys_within_max_ranges(spark, kind, keys):
    keys_df = make_df(spark, f"id {kind}", [(key,) for key in [*keys, None]])
    ranges = KeyRanges.of(keys_df, "id", max_ranges=3)
    assert len(ranges.bounds) <= 3
    assert table(ranges.within(keys_df)) == table(keys_df.filter(col("id").isNotNull()))
