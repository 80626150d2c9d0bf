"""Tests for skew-aware lookups and the jobs that use them, with tables too large to broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from beatledger.jobs import assortment, dates, predictions
from beatledger.operators import hot_keys
from beatledger.operators.hot_keys import skew_aware_lookup
from tests.support.frames import assert_matches_sql, make_df, table
from tests.support.settings import CLUSTER_SETTINGS, spark_settings

FACTS, TASKS = 6000, 16


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", -1)
    with spark_settings(spark, CLUSTER_SETTINGS):
        yield


def test_hot_and_null_keys_are_spread_across_partitions_without_aqe(
    spark, no_broadcast
):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    names = {None: "none", **{n: f"name {n}" for n in range(0, FACTS, 2)}}
    lookup_df = make_df(spark, "key BIGINT, name STRING", names.items())
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(TASKS),
    }
    with spark_settings(spark, settings):
        joined_df = skew_aware_lookup(
            spark.range(FACTS).selectExpr("id", key_expr), lookup_df, ["key"], "id"
        )
        rows = table(joined_df.withColumn("task", spark_partition_id()))
    keys = [(0, None, n)[n % 3] for n in range(FACTS)]
    assert [row[:3] for row in rows] == [
        (n, key, names.get(key)) for n, key in enumerate(keys)
    ]
    partition_ids = [row[3] for row in rows]
    assert max(map(partition_ids.count, range(TASKS))) < 2.5 * FACTS / TASKS


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (2000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(
    spark, monkeypatch, capsys, width, is_broadcast
):
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", 1000)
    lookup_df = make_df(spark, "id BIGINT, note STRING", [(1, "x" * width)])
    joined_df = skew_aware_lookup(spark.range(2), lookup_df, ["id"], "id")
    joined_df.explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast
    assert table(joined_df) == [(0, None), (1, "x" * width)]


def test_lookup_handles_empty_inputs_and_rejects_mismatched_key_types(
    spark, no_broadcast
):
    facts_df = spark.range(2)
    lookup_df = make_df(spark, "id BIGINT, name STRING", [(1, "one")])
    assert table(skew_aware_lookup(facts_df.limit(0), lookup_df, ["id"], "id")) == []
    assert table(skew_aware_lookup(facts_df, lookup_df.limit(0), ["id"], "id")) == [
        (0, None),
        (1, None),
    ]
    with pytest.raises(ValueError, match="same types"):
        skew_aware_lookup(facts_df.selectExpr("int(id) AS id"), lookup_df, ["id"], "id")


def test_filter_cube_with_salted_join_matches_reference_sql(
    spark, awkward, no_broadcast
):
    assert_matches_sql(
        assortment.run_filter_cube(spark, awkward), "filter_cube", awkward
    )


def test_salted_and_broadcast_joins_give_same_scores_and_timestamps(
    spark, awkward, tmp_path, request
):
    def run_jobs(output_name):
        times_df = dates.infer_date_formats(
            spark, awkward, str(tmp_path / output_name)
        ).read(dates.TIMES_TABLE)
        return table(predictions.run_visit_conversion_model(spark, awkward)), table(
            times_df
        )

    scores, times = run_jobs("broadcast")
    request.getfixturevalue("no_broadcast")
    salted_scores, salted_times = run_jobs("lanes")
    assert scores and salted_scores == [pytest.approx(row, abs=1e-5) for row in scores]
    assert times and salted_times == times
