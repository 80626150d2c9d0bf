"""Tests that visit rollup tasks stay bounded regardless of input split size or visit key skew."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from beatledger.jobs import activity, updates
from beatledger.operators import small_groups
from tests.support.frames import assert_matches_sql, plan_before_first_shuffle, table

TASK_ROWS = 100


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(small_groups, "SMALL_BYTES", -1)
    monkeypatch.setattr(small_groups, "TASK_ROWS", TASK_ROWS)


def make_order_lines(spark, num_rows, visit_id_expr):
    """Create order lines with a net value of 1 each, spread over ten input partitions."""
    return spark.range(0, num_rows, 1, 10).selectExpr(
        f"{visit_id_expr} AS visit_id",
        "'a.xlsx' AS src_file",
        "id AS src_row",
        "'April' AS period_name",
        "concat('rep ', id) AS rep",
        "'Tea' AS product",
        "1 AS net",
    )


def max_lines_per_partition(visits_df):
    return max(
        row[1] for row in table(visits_df.groupBy(spark_partition_id()).sum("net"))
    )


def test_visit_rollup_does_not_sort_before_first_shuffle(spark, awkward):
    assert "Sort" not in plan_before_first_shuffle(
        activity.run_visit_rollup(spark, awkward)
    )


@pytest.mark.parametrize("count", [1000, 4000])
def test_rollup_partition_size_stays_bounded_as_input_grows(spark, small_tasks, count):
    visits_df = activity.visit_rollup(
        make_order_lines(spark, count, "id DIV 2"), ["rep"]
    )
    assert max_lines_per_partition(visits_df) < 2 * TASK_ROWS


def test_skewed_visit_is_spread_across_tasks_and_fully_aggregated(spark, small_tasks):
    lines_df = make_order_lines(spark, 1000, "if(id % 2 = 0, 0, id)")
    assert table(activity.visit_rollup(lines_df, ["rep"])) == [
        (0, "rep 0", 500, 500, True),
        *((n, f"rep {n}", 1, 1, True) for n in range(1, 1000, 2)),
    ]

    def count_tasks_per_visit(df):
        with_task_df = df.withColumn("task", spark_partition_id())
        return with_task_df.groupBy("visit_id").agg(count_distinct("task"))

    assert table(
        small_groups.reduce_groups(lines_df, ["visit_id"], count_tasks_per_visit)
    )[0] == (0, 10)


def test_visit_rollup_matches_sql_with_size_based_partitioning(
    spark, awkward, small_tasks
):
    assert_matches_sql(
        activity.run_visit_rollup(spark, awkward), "visit_rollup", awkward
    )
    assert table(activity.visit_rollup(make_order_lines(spark, 0, "id"), ["rep"])) == []


def test_stored_visits_are_merged_in_bounded_tasks(spark, small_tasks):
    visits_df = updates.merge_visit_rows(
        make_order_lines(spark, 4000, "id DIV 2"), "rep"
    )
    assert "Sort" not in plan_before_first_shuffle(visits_df)
    assert max_lines_per_partition(visits_df) < 2 * TASK_ROWS


def test_monthly_metrics_match_sql_with_size_based_partitioning(
    spark, awkward, small_tasks
):
    metrics_df = updates.run_incremental_month_refresh(spark, awkward)
    assert_matches_sql(metrics_df, "incremental_month_refresh", awkward)
