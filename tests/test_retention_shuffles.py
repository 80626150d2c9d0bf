"""Tests that false lapse detection shuffles each large table once (synthetic data)."""

from datetime import date

import pytest
from pyspark.sql.functions import arrow_udf

from beatledger.jobs import retention
from beatledger.operators import small_groups
from beatledger.workspace import kept_on_disk
from tests.support.exports import write_exports
from tests.support.frames import assert_matches_sql, table
from tests.support.settings import CLUSTER_SETTINGS, spark_settings


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan of each checkpointed DataFrame before it executes."""
    plans = []
    original_checkpoint = type(spark.range(1)).checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", checkpoint_spy)
    return plans


def test_visit_lines_are_scanned_once(spark, awkward, monkeypatch):
    original_load = retention.load_visit_lines
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def count_rows(batch):
        rows_read.add(len(batch))
        return batch.is_valid()

    def load_with_row_count(raw_df):
        return original_load(raw_df.filter(count_rows.asNondeterministic()("src_row")))

    monkeypatch.setattr(retention, "load_visit_lines", load_with_row_count)
    assert_matches_sql(
        retention.run_false_lapses(spark, awkward), "false_lapses", awkward
    )
    assert rows_read.value == retention.read_raw(spark, awkward, "visit_lines").count()


def test_no_shuffle_between_visit_rollup_and_join(
    spark, awkward, monkeypatch, checkpointed_plans
):
    monkeypatch.setattr(small_groups, "SMALL_BYTES", -1)
    with spark_settings(
        spark, {**CLUSTER_SETTINGS, "spark.sql.shuffle.partitions": "8"}
    ):
        assert_matches_sql(
            retention.run_false_lapses(spark, awkward), "false_lapses", awkward
        )
    (plan,) = (plan for plan in checkpointed_plans if "productive" in plan)
    between_join_and_rollup = plan.partition("Join")[2].partition("Aggregate")[0]
    assert between_join_and_rollup and "Exchange" not in between_join_and_rollup


def test_order_timestamps_are_cast_to_date_before_shuffle(spark, awkward, monkeypatch):
    dataframe_cls = type(spark.range(1))
    shuffled_dtypes = []
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, *args):
        shuffled_dtypes.extend(
            dtype for column, dtype in df.dtypes if column == "order_ts"
        )
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    assert_matches_sql(
        retention.run_false_lapses(spark, awkward), "false_lapses", awkward
    )
    assert shuffled_dtypes == ["date"]


def test_order_date_comes_from_first_line_with_valid_date(spark, tmp_path):
    lines = [
        dict(shop="Quiet", visit_id=1, visit_date="5/4/2025"),
        dict(shop="Now", visit_date="1/8/2025"),
    ]
    order_times = [
        (1, "2025-04-05 09:00:00"),
        (2, "2025-04-05 23:59:59"),
        (2, "2025-04-20 10:00:00"),
        (3, None),
        (3, "junk"),
        (3, "2025-04-06 00:00:00"),
        (3, "2025-04-01 10:00:00"),
        (4, None),
        (None, "2025-04-20 10:00:00"),
    ]
    orders = [
        dict(visit_id=n, outlet_id=7, order_date=ts, net=5) for n, ts in order_times
    ]
    source = write_exports(tmp_path / "days", visit_lines=lines, order_lines=orders)
    false_lapses_df = retention.run_false_lapses(spark, source)
    assert table(
        false_lapses_df, "shop", "missed_orders", "missed_net", "latest_date"
    ) == [("Quiet", 1, 20, date(2025, 4, 6))]


def test_products_per_shop_are_counted_without_shuffling_by_product(
    spark, awkward, checkpointed_plans
):
    assert_matches_sql(retention.run_outlet_rfm(spark, awkward), "outlet_rfm", awkward)
    (plan,) = checkpointed_plans
    assert not [
        line for line in plan.splitlines() if "Exchange" in line and "product" in line
    ]


def test_false_lapses_handles_null_keys_blank_shops_and_duplicates(spark, tmp_path):
    shop_visits = [
        ("A", 1),
        ("A", 1),
        ("A", 2),
        ("A", None),
        ("B", 1),
        (None, 1),
        ("Unlinked", None),
    ]
    lines = [
        dict(shop=shop, visit_id=n, visit_date="1/4/2025") for shop, n in shop_visits
    ]
    lines += [dict(shop="Undated", visit_id=3), dict(shop="Now", visit_date="1/8/2025")]
    visits = [(1, 7), (2, None), (3, 7), (4, 7), (4, 7), (5, None), (None, 7)]
    orders = [
        dict(visit_id=n, outlet_id=outlet_id, order_date="2025-05-01", net=5)
        for n, outlet_id in visits
    ]
    orders.append(dict(visit_id=6, outlet_id=7, net=5))
    source = write_exports(tmp_path / "odd", visit_lines=lines, order_lines=orders)
    false_lapses_df = retention.run_false_lapses(spark, source)
    assert table(
        false_lapses_df, "shop", "outlet_id", "missed_orders", "missed_net"
    ) == [
        ("A", 7, 1, 10),
        ("B", 7, 1, 10),
    ]
    assert retention.run_false_lapses(
        spark, write_exports(tmp_path / "empty")
    ).isEmpty()


def test_kept_on_disk_persists_disk_only_and_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(RuntimeError), kept_on_disk(df):
        assert df.storageLevel.useDisk and not df.storageLevel.useMemory
        raise RuntimeError
    assert not df.storageLevel.useDisk
