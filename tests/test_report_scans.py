"""Tests that sections reuse shared aggregates to avoid rescanning large tables (synthetic data)."""

from pathlib import Path

import pytest

from beatledger.jobs.reporting import refresh_report
from beatledger.plans.sections import (
    CoreFigures,
    get_core_builders,
    get_optional_builders,
)
from beatledger.plans.tables import Tables
from tests.support.exports import write_exports
from tests.support.frames import assert_matches_sql, table

EDGE_CASE_EXPORTS = dict(
    order_lines=[
        dict(visit_id=1),
        dict(visit_id=2),
        dict(visit_id=3, reason="Not recorded", zone_name="Idle", net=0),
        dict(visit_id=4, outlet_id=7, zone_name="West", product="Tea", net=5),
        dict(visit_id=4, outlet_id=7, zone_name="West", product="Tea", net=5),
        dict(visit_id=5, outlet_id=7, zone_name="West", product="Sample", net=0),
        dict(visit_id=6, outlet_id=8, zone_name="Fees", net=3),
        dict(visit_id=7, outlet_id=9, zone_name="Refunded", product="Tea", net=2),
        dict(visit_id=None, zone_name="Refunded", net=-2),
    ],
    outlets=[
        dict(outlet_id=outlet_id, zone_name=zone)
        for outlet_id, zone in [
            (None, "Idle"),
            (7, "West"),
            (8, "Fees"),
            (9, "Refunded"),
        ]
    ],
    roster=[
        dict(rep=rep, is_active=True, is_field=True) for rep in (None, "Idle", "Idle")
    ],
    upc_pivot=[dict(april_upc=1), dict(rep="R", product="Tea"), dict(may_upc=2)],
    visit_lines=[
        dict(shop="Undated", visit_id=4),
        dict(shop="Undated", visit_id=5),
        dict(),
    ],
)


def test_sections_read_shared_aggregates_instead_of_large_tables(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df: df)
    tables = Tables.read(spark, awkward, reuse=True)
    blocks = [
        get_core_builders(tables),
        *get_optional_builders(tables, CoreFigures.fresh(tables)).values(),
    ]
    inputs_by_section = {
        name: {
            Path(file).parent.name.partition("-")[0] for file in build().inputFiles()
        }
        for block in blocks
        for name, build in block.items()
    }

    def get_sections_reading(table_name):
        return {
            name for name in inputs_by_section if table_name in inputs_by_section[name]
        }

    assert get_sections_reading("reported_visits") == set()
    assert get_sections_reading("pivot") == {"assortment_by_month", "rep_assortment"}
    assert inputs_by_section["repeat_purchase"] == {"shops"}


def test_outlet_lines_exclude_rows_with_no_product_and_zero_net(spark, tmp_path):
    tables = Tables.read(
        spark, write_exports(tmp_path, **EDGE_CASE_EXPORTS), reuse=True
    )
    assert table(tables.outlet_lines, "product", "net") == [
        ("", -2),
        ("", 3),
        ("Sample", 0),
        ("Tea", 2),
        ("Tea", 5),
        ("Tea", 5),
    ]


@pytest.mark.parametrize("exports", [EDGE_CASE_EXPORTS, {}], ids=["odd", "empty"])
def test_shared_aggregates_preserve_null_keys_duplicates_and_undated_shops(
    spark, tmp_path, exports
):
    source = write_exports(tmp_path, **exports)
    for name, section_df in (
        refresh_report(spark, source, tmp_path / "report").sections().items()
    ):
        assert_matches_sql(section_df, name, source)
