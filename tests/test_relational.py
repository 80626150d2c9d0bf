import random

import pytest
from pyspark.sql.functions import desc

from beatledger.operators import relational
from tests.support.frames import make_df, table
from tests.support.settings import CLUSTER_SETTINGS, spark_settings


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_forward_fill_matches_sequential_fill_per_file(spark, block_rows):
    rng = random.Random(3)
    rows = [
        (
            file,
            row_number,
            *(rng.choice([None] * 12 + ["", f"v{row_number}"]) for _ in "ab"),
        )
        for file in ("x", "y")
        for row_number in sorted(rng.sample(range(-20, 300), 120))
    ]
    expected, last_values = [], {}
    for file, row_number, *values in rows:
        previous = last_values.get(file, (None, None))
        last_values[file] = [
            old if new is None else new for old, new in zip(previous, values)
        ]
        expected.append((file, row_number, *last_values[file]))
    rng.shuffle(rows)
    input_df = make_df(
        spark, "src_file STRING, src_row BIGINT, a STRING, b STRING", rows
    )
    assert table(relational.forward_fill(input_df, ["a", "b"], block_rows)) == expected


@pytest.mark.parametrize("settings", [{}, CLUSTER_SETTINGS])
@pytest.mark.parametrize("count", [0, 1, 500])
def test_rank_all_numbers_rows_in_sort_order(spark, settings, count):
    rows = [(min(n * 7919 % 13, 6), f"k{n:03}") for n in range(count)]
    with spark_settings(spark, settings):
        ranked_df = relational.rank_all(
            make_df(spark, "v INT, k STRING", rows), desc("v"), "k"
        )
        result = table(ranked_df, "rank_no", "v", "k")
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert result == [(rank, *row) for rank, row in enumerate(sorted_rows, 1)]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_against_aggregate_allows_aqe_skew_join(spark, how):
    facts_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id < 27000, 0, id) AS k", "md5(string(id)) AS v"
    )
    counts_df = facts_df.groupBy("k").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with spark_settings(spark, CLUSTER_SETTINGS | low_skew_thresholds):
        joined_df = relational.lookup(facts_df, counts_df, "k", how=how)
        assert len(joined_df.collect()) == (0 if how == "left_anti" else 30_000)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_preserves_whole_rows_and_deduplicates_null_keys(spark):
    rows = [
        ("b", 1, 7, "late"),
        ("a", 9, 7, None),
        ("a", 10, 7, "x"),
        ("a", 3, None, "y"),
        ("B", 8, None, "z"),
    ]
    input_df = make_df(spark, "src_file STRING, src_row BIGINT, id INT, v STRING", rows)
    assert table(relational.keep_first(input_df, "id"), "id", "v") == [
        (None, "z"),
        (7, None),
    ]


@pytest.mark.parametrize("zones", [[], [(1, "East"), (2, "West")]])
def test_densify_repeats_rows_for_each_dimension_value(spark, zones):
    zones_df = make_df(spark, "zone_rank BIGINT, zone STRING", zones)
    dense_df = relational.densify(
        make_df(spark, "cat STRING", [("A",), ("B",)]), zones_df, "zone_rank"
    )
    assert table(dense_df, "cat", "zone") == [
        (cat, zone) for cat in "AB" for _, zone in zones
    ]


def test_outer_join_aggregates_matches_full_outer_join(spark):
    left_df = make_df(spark, "k STRING, a INT", [("x", 1), ("y", -2)])
    right_df = make_df(spark, "k STRING, b INT", [("y", 3), ("z", 4)])
    joined_df = relational.outer_join_aggregates(["k"], left_df, right_df)
    assert table(joined_df) == [("x", 1, None), ("y", -2, 3), ("z", None, 4)]
