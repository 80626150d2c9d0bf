"""Tests that compare operators with no reference SQL against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from beatledger.jobs import outlets, products, retention
from tests.support.exports import make_tables
from tests.support.frames import make_df, table
from tests.support.settings import CLUSTER_SETTINGS, spark_settings


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted((node, root) for node, root in labels.items() if node != root)


GRAPHS = {
    "rising chain": list(pairwise(range(300))),
    "shuffled chain": list(pairwise(random.Random(1).sample(range(-150, 150), 300))),
    "hub with the largest id": [(999, n) for n in range(200)],
    "scattered": [tuple(random.Random(n).sample(range(250), 2)) for n in range(150)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_reference(spark, shape):
    edges_df = make_df(
        spark, "high BIGINT, low BIGINT", [(max(e), min(e)) for e in GRAPHS[shape]]
    )
    assert table(
        outlets.connected_components(edges_df)
    ) == reference_connected_components(GRAPHS[shape])


def test_connected_components_converge_on_long_chain(spark):
    edges_df = spark.range(20_000).selectExpr("id + 1 AS high", "id AS low")
    assert table(outlets.connected_components(edges_df).groupBy("low").count()) == [
        (0, 20_000)
    ]


def test_shop_names_and_outlet_ids_sharing_a_visit_form_one_group(spark):
    tables = make_tables(
        spark,
        visit_lines=[
            dict(visit_id=v, shop=s)
            for v, s in ((1, "A"), (1, "B "), (2, ""), (None, "C"))
        ],
        order_lines=[
            dict(visit_id=v, outlet_id=o)
            for v, o in ((1, 5), (1, 4), (1, None), (2, 1), (None, 2))
        ],
    )
    groups_df = outlets.outlet_identity_groups(tables.visit_lines, tables.order_lines)
    assert table(groups_df) == [("A", 4, 2, 2), ("B", 4, 2, 2)]


@pytest.mark.parametrize(
    ("visits", "share"), [(0, 0.002), (4, 0.002), (90, 0.002), (100, 0.07)]
)
def test_frequent_itemsets_match_brute_force_counts(spark, visits, share):
    rng = random.Random(visits)
    baskets = [set(rng.choices("AaBCDÉFG", k=rng.randint(1, 7))) for _ in range(visits)]
    lines = [
        dict(visit_id=n, product=p, net=1)
        for n, items in enumerate(baskets)
        for p in items
    ] * 2
    lines += [dict(visit_id=n, product="sample", net=0) for n in range(visits + 5)]
    lines += [dict(visit_id=None, product=p, net=1) for p in "AB"]
    counts = Counter(
        subset
        for items in baskets
        for k in range(1, 9)
        for subset in combinations(sorted(items), k)
    )
    min_support = max(5, round(share * visits, 9))
    expected = [
        (
            list(subset),
            len(subset),
            n,
            n / visits / math.prod(counts[p,] / visits for p in subset),
        )
        for subset, n in sorted(counts.items())
        if len(subset) > 1 and n >= min_support
    ]
    sold_df = make_tables(spark, order_lines=lines).sold
    with spark_settings(spark, CLUSTER_SETTINGS):
        actual = table(products.mine_frequent_itemsets(sold_df, min_share=share))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_basket_containing_all_products_counts_towards_support(spark):
    # Each of 700 products is in six small baskets, but no pair is in more than one of those.
    baskets = [(n, (n + step) % 700) for n in range(700) for step in (1, 2, 3)]
    baskets += [range(700), *[(0, 699)] * 3]
    lines = [
        dict(visit_id=v, product=f"P{n:03}", net=1)
        for v, items in enumerate(baskets)
        for n in items
    ]
    itemsets_df = products.mine_frequent_itemsets(
        make_tables(spark, order_lines=lines).sold
    )
    assert table(itemsets_df, "products", "baskets") == [(["P000", "P699"], 5)]


def test_mining_passes_scale_with_itemset_size_not_count(spark, monkeypatch):
    calls, original_staged = [], products.staged
    monkeypatch.setattr(
        products, "staged", lambda *args: calls.append(args) or original_staged(*args)
    )
    lines = [
        dict(visit_id=v, product=f"P{n}", net=1) for v in range(10) for n in range(12)
    ]
    itemsets_df = products.mine_frequent_itemsets(
        make_tables(spark, order_lines=lines).sold
    )
    counts_by_size = table(itemsets_df.groupBy("set_size", "baskets", "lift").count())
    assert counts_by_size == [
        (size, 10, 1, math.comb(12, size)) for size in range(2, 13)
    ]
    assert len(calls) == 1 + 2 * 11


def test_estimated_reach_is_within_tolerance_and_ignores_duplicates(spark):
    outlet_ids = {"April": range(0, 9000), "May": range(6000, 12000)}
    lines = [
        dict(product="P", period_name=m, outlet_id=n)
        for m in outlet_ids
        for n in outlet_ids[m]
    ]
    sold_df = make_tables(spark, order_lines=[*lines, dict(product="Q")]).sold

    def estimate_reach(df):
        return table(products.estimate_product_reach(products.reach_sketches(df)))

    baseline = estimate_reach(sold_df)
    with_duplicates = estimate_reach(sold_df.union(sold_df).repartition(3))
    assert baseline == [
        ("P", "All", 15000, pytest.approx(12000, rel=0.03)),
        ("P", "April", 9000, pytest.approx(9000, rel=0.03)),
        ("P", "May", 6000, pytest.approx(6000, rel=0.03)),
        ("Q", "All", 1, 0),
        ("Q", "April", 1, 0),
    ]
    assert [row[3] for row in with_duplicates] == [row[3] for row in baseline]
    assert [row[3] for row in estimate_reach(sold_df.coalesce(1))] == [
        row[3] for row in baseline
    ]


def test_reorder_gap_quantiles_are_within_one_percent_rank_error(spark):
    rng = random.Random(2)
    visit_dates = defaultdict(set)
    lines = [dict(shop="undated", distributor="D")]
    for _ in range(1500):
        key = rng.choice(["D", "E"]), rng.choice(["", *map(str, range(120))])
        day = date(2025, 3, 1) + timedelta(rng.randrange(150))
        visit_dates[key].add(day)
        lines.append(
            dict(distributor=key[0], shop=key[1], visit_date=f"{day:%d/%m/%Y}")
        )
    rows = table(
        retention.compute_reorder_gaps(
            make_tables(spark, visit_lines=lines).visit_lines
        )
    )
    assert [row[0] for row in rows] == ["D", "E"]
    for distributor, gap_count, long_gap_count, *quantiles in rows:
        dates_per_shop = [
            sorted(dates)
            for (dist, shop), dates in visit_dates.items()
            if dist == distributor and shop
        ]
        gaps = [(b - a).days for dates in dates_per_shop for a, b in pairwise(dates)]
        assert (gap_count, long_gap_count) == (len(gaps), sum(gap > 30 for gap in gaps))
        for probability, value in zip((0.5, 0.9), quantiles):
            assert value in gaps
            assert sum(gap < value for gap in gaps) <= (probability + 0.01) * gap_count
            assert sum(gap <= value for gap in gaps) >= (probability - 0.01) * gap_count
