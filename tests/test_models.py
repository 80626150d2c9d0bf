"""Tests that the models beat their baselines on holdout data, without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest

from beatledger.jobs import predictions
from beatledger.jobs.products import filter_purchases
from beatledger.plans.tables import Tables
from tests.support.exports import generate_dirty_exports, make_tables
from tests.support.frames import collect_single_row, table

HOLDOUT_MONTHS = ("July", "August")


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.01")


def area_under_curve(labels_and_scores):
    pdf = pd.DataFrame(labels_and_scores, columns=["outcome", "score"])
    n_pos = pdf.outcome.sum()
    n_neg = (~pdf.outcome).sum()
    return (pdf.score.rank()[pdf.outcome].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def perturb_holdout_months(lines):
    overrides = dict(net=7, product="Changed", reason="Changed")
    return [
        line | overrides if line["period_name"] in HOLDOUT_MONTHS else line
        for line in lines
    ]


def purchases_by_outlet(lines_df, months):
    purchases = defaultdict(set)
    for outlet, product, month in table(
        filter_purchases(lines_df), "outlet_id", "product", "period_name"
    ):
        if month in months:
            purchases[outlet].add(product)
    return purchases


def test_lapse_risk_auc_exceeds_threshold(spark, sample):
    assert (
        area_under_curve(
            table(predictions.run_lapse_risk_model(spark, sample), "lapsed", "risk")
        )
        > 0.65
    )


def test_lapse_risk_ignores_lines_after_cutoff(spark):
    def make_line(shop, days_ago):
        return dict(
            shop=shop,
            visit_date=f"{date(2025, 8, 12) - timedelta(days_ago):%d/%m/%Y}",
            net=5,
        )

    def predict(*holdout_lines):
        lines_df = make_tables(
            spark, visit_lines=[*history, *holdout_lines]
        ).visit_lines
        return table(
            predictions.predict_lapse_risk(lines_df),
            "shop",
            "days_since",
            "risk",
            "lapsed",
        )

    rng = random.Random(6)
    history = [
        make_line(f"S{rng.randrange(40)}", rng.randint(30, 130)) for _ in range(120)
    ]
    history += [make_line("", 30), dict(shop="undated")]
    lapsed = predict(make_line("new", 0))
    retained = predict(make_line("new", 0), make_line("", 29))
    assert [row[:3] for row in lapsed] == [row[:3] for row in retained]
    assert (lapsed[0][:2], lapsed[0][3], retained[0][3]) == (("", 0), True, False)
    assert all(0 < row[2] < 1 for row in lapsed)


def test_visit_conversion_beats_base_rate(spark, sample):
    rows = table(
        predictions.run_visit_conversion_model(spark, sample),
        "productive",
        "probability",
    )
    visits_df = Tables.read(spark, sample).visits("period_name")
    base_rate = collect_single_row(
        visits_df.where(~visits_df.period_name.isin(*HOLDOUT_MONTHS)).selectExpr(
            "avg(int(productive))"
        )
    )[0]
    assert area_under_curve(rows) > 0.62
    assert sum((label - p) ** 2 for label, p in rows) < sum(
        (label - base_rate) ** 2 for label, _ in rows
    )


def test_visit_conversion_ignores_holdout_sales(spark):
    def predict(lines):
        predictions_df = predictions.visit_conversion(
            make_tables(spark, order_lines=lines).order_lines
        )
        return table(predictions_df, "visit_id", "probability")

    lines = generate_dirty_exports(seed=3)["order_lines"]
    visits_df = make_tables(spark, order_lines=lines).all_visits
    original_scores = predict(lines)
    assert original_scores == predict(perturb_holdout_months(lines))
    assert [row[:1] for row in original_scores] == table(
        visits_df.where(visits_df.period_name.isin(*HOLDOUT_MONTHS)), "visit_id"
    )
    assert all(0 < probability < 1 for _, probability in original_scores)


def test_recommendations_beat_popularity_baseline(spark, sample):
    lines_df = Tables.read(spark, sample).lines
    train, holdout = (
        purchases_by_outlet(lines_df, m)
        for m in (predictions.TRAINING_MONTHS, HOLDOUT_MONTHS)
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[outlet]
            & set([p for p in popular_products if p not in purchased][:5])
        )
        for outlet, purchased in train.items()
    )
    recommendations_df = predictions.run_sku_recommendations(spark, sample)
    assert recommendations_df.where("bought_later").count() > baseline_hits


def test_recommendations_rank_unpurchased_products_and_ignore_holdout_purchases(spark):
    def recommend(raw_lines, top_k):
        lines_df = make_tables(spark, order_lines=raw_lines).order_lines
        recommendations_df = predictions.recommend_skus(lines_df, top_k)
        return table(recommendations_df, "outlet_id", "rank_no", "product", "score")

    raw_lines = generate_dirty_exports(seed=4)["order_lines"]
    purchases = purchases_by_outlet(
        make_tables(spark, order_lines=raw_lines).lines, predictions.TRAINING_MONTHS
    )
    catalogue = set().union(*purchases.values())
    purchases[900] = set(sorted(catalogue)[2:])
    raw_lines += [
        dict(outlet_id=900, product=p, net=1, period_name="May") for p in purchases[900]
    ]
    full_ranking = recommend(raw_lines, top_k=len(catalogue))
    for outlet, purchased in purchases.items():
        ranked = [
            (-score, product) for o, _, product, score in full_ranking if o == outlet
        ]
        assert ranked == sorted(ranked)
        assert sorted(product for _, product in ranked) == sorted(catalogue - purchased)
    assert recommend(perturb_holdout_months(raw_lines), top_k=5) == [
        r for r in full_ranking if r[1] <= 5
    ]


def test_outlet_type_inference_beats_majority_class_baseline(spark, sample):
    tagged_df = predictions.run_outlet_type_inference(spark, sample).where(
        "outlet_type != 'Untagged'"
    )
    rows = table(tagged_df, "outlet_type", "predicted_type")
    majority_count = max(Counter(actual for actual, _ in rows).values())
    assert (
        sum(actual == predicted for actual, predicted in rows) >= 1.5 * majority_count
    )


def test_outlet_type_inference_matches_leave_one_out_naive_bayes(spark):
    rng = random.Random(7)
    types = {n: rng.choice(["A", "B", "C", "Untagged"]) for n in range(40)} | {
        40: "Only one"
    }
    assortments = {n: set(rng.choices("pqrstuvw", k=rng.randint(1, 5))) for n in types}
    tables = make_tables(
        spark,
        outlets=[dict(outlet_id=n, outlet_type=label) for n, label in types.items()]
        + [dict()],
        order_lines=[
            dict(outlet_id=n, product=p, net=1)
            for n in assortments
            for p in assortments[n]
        ]
        * 2,
    )

    def naive_bayes_score(outlet, label):
        peers = [assortments[n] for n in types if types[n] == label and n != outlet]
        total = sum(map(len, peers)) + predictions.SMOOTHING * 8
        likelihoods = [
            (sum(p in peer for peer in peers) + predictions.SMOOTHING) / total
            for p in assortments[outlet]
        ]
        return len(peers) * math.prod(likelihoods)

    rows = table(predictions.infer_outlet_types(tables.outlets, tables.lines))
    assert [row[:3] for row in rows] == [
        (n, types[n], len(assortments[n])) for n in types
    ]
    for outlet, _, _, predicted in rows:
        best_score = max(
            naive_bayes_score(outlet, label) for label in ("A", "B", "C", "Only one")
        )
        assert naive_bayes_score(outlet, predicted) == pytest.approx(
            best_score, rel=1e-4
        )


def test_models_handle_empty_training_data(spark):
    tables = make_tables(
        spark,
        order_lines=[
            dict(visit_id=1, period_name="July", outlet_id=1, product="P", net=1)
        ],
        outlets=[dict(outlet_id=1, outlet_type="Kiosk")],
        visit_lines=[
            dict(shop="S", visit_date=day) for day in ("1/7/2025", "12/8/2025")
        ],
    )
    assert (
        collect_single_row(predictions.predict_lapse_risk(tables.visit_lines)).risk
        == 0.5
    )
    assert (
        collect_single_row(predictions.visit_conversion(tables.order_lines)).probability
        == 0.5
    )
    assert predictions.recommend_skus(tables.order_lines).isEmpty()
    assert (
        collect_single_row(
            predictions.infer_outlet_types(tables.outlets, tables.lines)
        ).predicted_type
        is None
    )


def test_visit_conversion_learns_base_rate_from_single_month(spark):
    lines = [dict(visit_id=n, period_name="June", net=int(n < 2)) for n in range(8)]
    tables = make_tables(
        spark, order_lines=[*lines, dict(visit_id=9, period_name="July", rep="New")]
    )
    assert collect_single_row(
        predictions.visit_conversion(tables.order_lines)
    ).probability == pytest.approx(0.25, abs=0.06)
