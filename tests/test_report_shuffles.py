"""Tests that report sections shuffle partial sums and sets, not one row per distinct key pair."""

import pytest

from beatledger.jobs import assortment, products
from beatledger.plans.tables import Tables
from tests.support.exports import write_exports
from tests.support.frames import table
from tests.support.settings import spark_settings

NUM_OUTLETS = 2000
REPS, SKUS = 400, 10


def iter_shuffle_nodes(node):
    if node.nodeName() == "Exchange":
        yield node
    for index in range(node.children().size()):
        yield from iter_shuffle_nodes(node.children().apply(index))


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    shuffles = iter_shuffle_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


@pytest.fixture
def whole_plans(spark, monkeypatch):
    """Disable checkpointing and adaptive query execution, which hide upstream plan nodes."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df: df)
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def many_outlets(spark, tmp_path):
    """Return tables where every outlet buys tea in one zone, and tea and soap in another."""
    purchases = [
        ("Tea", "Drinks", "West"),
        ("Tea", "Drinks", "East"),
        ("Soap", "Care", "East"),
    ]
    lines = [
        dict(
            visit_id=n,
            outlet_id=n,
            product=product,
            category=category,
            zone_name=zone,
            net=1,
        )
        for n in range(NUM_OUTLETS)
        for product, category, zone in purchases
    ]
    return Tables.read(spark, write_exports(tmp_path, order_lines=lines), reuse=True)


def test_product_reach_is_exact_without_shuffling_a_row_per_outlet(
    many_outlets, whole_plans
):
    outlet_sales_df = many_outlets.sold_to_outlets
    product_sales_df = products.product_sales(
        outlet_sales_df, products.product_categories(outlet_sales_df)
    )
    assert count_shuffled_rows(product_sales_df) < NUM_OUTLETS / 4
    assert table(product_sales_df, "product", "net", "outlets") == [
        ("Soap", NUM_OUTLETS, NUM_OUTLETS),
        ("Tea", 2 * NUM_OUTLETS, NUM_OUTLETS),
    ]


def test_sales_cube_is_exact_without_shuffling_a_row_per_outlet(
    many_outlets, whole_plans
):
    cube_df = many_outlets.sales_cube
    assert count_shuffled_rows(cube_df) < NUM_OUTLETS / 4
    assert table(cube_df, "category", "zone_name", "net", "outlets") == [
        (None, "East", 2 * NUM_OUTLETS, NUM_OUTLETS),
        (None, "West", NUM_OUTLETS, NUM_OUTLETS),
        ("Care", None, NUM_OUTLETS, NUM_OUTLETS),
        ("Care", "East", NUM_OUTLETS, NUM_OUTLETS),
        ("Drinks", None, 2 * NUM_OUTLETS, NUM_OUTLETS),
        ("Drinks", "East", NUM_OUTLETS, NUM_OUTLETS),
        ("Drinks", "West", NUM_OUTLETS, NUM_OUTLETS),
    ]


def test_preaggregated_row_count_is_independent_of_outlet_count(many_outlets):
    assert table(
        products.preaggregate_order_lines(many_outlets.lines), "product", "line_count"
    ) == [
        ("Soap", NUM_OUTLETS),
        ("Tea", 2 * NUM_OUTLETS),
    ]


def test_assortment_is_exact_without_shuffling_a_row_per_rep_and_product(
    spark, tmp_path, whole_plans
):
    # Each rep's rows are split evenly between two managers, producing a tie.
    pivot_rows = [
        dict(manager="BA"[sku % 2], rep=f"Rep {rep}", product=f"SKU {sku}", april_upc=1)
        for rep in range(REPS)
        for sku in range(SKUS)
    ]
    tables = Tables.read(
        spark, write_exports(tmp_path, upc_pivot=pivot_rows), reuse=True
    )
    managers_df = assortment.rep_manager(tables.pivot)
    skus_df = assortment.sku_distribution(tables.pivot, tables.pivot_months)
    assert count_shuffled_rows(managers_df) < REPS * SKUS / 4
    assert count_shuffled_rows(skus_df) < REPS * SKUS / 4
    assert table(managers_df, "manager", "skus") == [("A", SKUS)] * REPS
    assert table(skus_df, "reps", "total_upc") == [(REPS, REPS)] * SKUS
