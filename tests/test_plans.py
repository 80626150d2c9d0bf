"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest
from pyspark.sql.functions import arrow_udf

from beatledger.jobs import activity, distributors, loading, products
from beatledger.jobs.reporting import refresh_report
from beatledger.plans.sections import (
    CoreFigures,
    get_core_builders,
    get_optional_builders,
)
from beatledger.plans.tables import Tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_scans(df, capsys):
    """Return the column names and pushed filters of each file scan."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = [set(re.findall(r"(\w+):", schema)) for schema in schemas]
    return columns, re.findall(r"PushedFilters: (.*)", plan)


@pytest.fixture
def uncut_lineage(spark, monkeypatch):
    """Disable checkpointing, which truncates lineage and hides the upstream plan."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df: df)


def test_sections_avoid_cross_joins_and_python_udfs(spark, awkward, uncut_lineage):
    tables = Tables.read(spark, awkward)
    builder_groups = [
        get_core_builders(tables),
        *get_optional_builders(tables, CoreFigures.fresh(tables)).values(),
    ]
    for name, build in (
        section for builders in builder_groups for section in builders.items()
    ):
        assert not re.findall(
            "Cartesian|NestedLoop|Python|Pandas|Arrow", get_executed_plan(build())
        ), name


def test_scan_prunes_columns_and_pushes_down_month_filter(spark, awkward, capsys):
    columns, filters = get_file_scans(
        products.run_division_sales(spark, awkward), capsys
    )
    assert columns == [{"period_name", "product", "division", "net"}]
    assert "In(period_name" in filters[0]


def test_visit_aggregation_reads_only_requested_attributes(spark, awkward, capsys):
    result_df = activity.run_no_sale_by_zone(spark, awkward)
    columns, _ = get_file_scans(result_df, capsys)
    assert columns == [
        {"visit_id", "period_name", "zone_name", "net", "src_file", "src_row"}
    ]
    assert get_executed_plan(result_df).count("Exchange hashpartitioning") == 2


def test_skips_deduplication_when_duplicates_do_not_affect_result(
    spark, awkward, capsys
):
    columns, _ = get_file_scans(
        distributors.run_repeat_purchase(spark, awkward), capsys
    )
    assert columns == [{"visit_id", "shop"}]


def test_refresh_scans_order_lines_three_times(spark, awkward, tmp_path, monkeypatch):
    original_load = loading.load_order_lines
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def count_rows(batch):
        rows_read.add(len(batch))
        return batch.is_valid()

    def load_with_row_count(raw_df, **options):
        return original_load(
            raw_df.where(count_rows.asNondeterministic()("src_row")), **options
        )

    monkeypatch.setattr(loading, "load_order_lines", load_with_row_count)
    refresh_report(spark, awkward, tmp_path)
    assert rows_read.value == 3 * Tables.read(spark, awkward).raw["order_lines"].count()
