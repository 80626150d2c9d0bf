import math
import random
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from beatledger.llm import language_model, queries
from beatledger.llm.language_model import SamplerConfig, score_documents
from beatledger.llm.restaurants import PitmanYor
from beatledger.llm.routing import Route
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_rows,
    tokenize_lowercase,
    write_documents,
)
from tests.support.frames import table

END_TOKEN = None


def tokenize_with_end(text):
    return [*tokenize_lowercase(text), END_TOKEN]


def exact_log_stirling(customers, discount):
    row = np.zeros(1)
    for n in range(1, customers):
        existing_table_terms = row + np.log(n - discount * np.arange(1, n + 1))
        row = np.logaddexp(
            np.append(existing_table_terms, -np.inf), np.insert(row, 0, -np.inf)
        )
    return row


@pytest.mark.parametrize("discount", [0.3, 0.9])
@pytest.mark.parametrize(
    ("customers", "parent"), [(2, 0.01), (30, 0.05), (400, 0.2), (3000, 0.3)]
)
def test_resampling_converges_to_table_count_posterior(customers, parent, discount):
    other_tables = 200
    strength = 2.0
    num_chains = 2000
    counts = np.arange(1, customers + 1)
    new_table_terms = np.log(
        (strength + discount * (other_tables + counts - 1)) * parent
    )
    log_weights = exact_log_stirling(customers, discount) + np.cumsum(new_table_terms)
    posterior = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = posterior @ counts
    std = math.sqrt(posterior @ (counts - mean) ** 2)

    process = PitmanYor(discount, strength)
    rng = np.random.default_rng(0)
    tables = np.ones(num_chains, np.int64)
    ones = np.ones(num_chains, np.int64)
    for _ in range(25):
        tables = process.reseat(
            customers * ones, tables, other_tables * ones, parent * ones, rng
        )
    assert abs(tables.mean() - mean) < 0.15 * std
    assert tables.std() == pytest.approx(std, rel=0.15)


@pytest.mark.parametrize("discount", [0.3, 0.75, 0.9])
@pytest.mark.parametrize("customers", [513, 4000])
def test_log_stirling_exact_and_approximate_modes_for_large_counts(customers, discount):
    counts = np.arange(1, customers + 1)
    customer_counts = np.full(customers, customers)
    exact, approx = (
        PitmanYor(discount, 10, flag).log_stirling(customer_counts, counts)
        for flag in (1, 0)
    )
    assert exact == pytest.approx(exact_log_stirling(customers, discount))
    for parent_prob in (1e-5, 1e-3, 0.1):
        new_table_terms = np.cumsum(
            np.log((10 + discount * (5000 + counts)) * parent_prob)
        )
        exact_probs, approx_probs = (
            np.exp(w - np.logaddexp.reduce(w))
            for w in [exact, approx] + new_table_terms
        )
        assert np.abs(exact_probs - approx_probs).sum() / 2 < 0.05


def test_parent_table_resampling_converges_to_exact_posterior():
    customers = 40
    other_tables = 3
    num_chains = 4000
    process = PitmanYor(0.6, 1.0)
    counts = np.arange(1, customers + 1)
    new_table_terms = np.cumsum(np.log((1 + 0.6 * (other_tables + counts - 1)) / 2))
    log_weights = exact_log_stirling(customers, 0.6) + new_table_terms
    prev_totals = language_model._ModelTotals(
        0, 1, np.array([0]), np.array([other_tables + 25])
    )
    customer_counts = np.full((2, num_chains), customers)
    prev_tables = np.full(num_chains, 25)
    tables = language_model._resample_parent_tables(
        customer_counts, prev_tables, process, prev_totals, np.random.default_rng(0)
    )
    mean = np.exp(log_weights - np.logaddexp.reduce(log_weights)) @ counts
    assert tables.mean() == pytest.approx(mean, rel=0.03)


def test_scores_match_closed_form_when_all_counts_are_one(cluster):
    # Every bigram and token of "a b c", including the end token, occurs once, so only one
    # seating arrangement is possible.
    texts = {1: "a B c", 2: "a c zzz", 3: None}
    sampler = SamplerConfig(discount=0.5, strength=1.0)
    results = collect_by_doc_id(
        score_documents(
            documents(cluster, texts), col("doc_id") == 1, sampler, cell_tokens=1
        )
    )
    p_unknown = (1 + 0.5 * 4) / 5 / (1 + 4)
    p_known = (1 - 0.5) / (1 + 4) + p_unknown
    p_seen = (0.5 + 1.5 * p_known) / 2
    p_unseen = 1.5 * p_known / 2
    expected = {
        1: p_seen**4,
        2: p_seen * p_unseen * (1.5 * p_unknown / 2) * p_known,
        3: p_unseen,
    }
    assert {n: 10**row.score for n, row in results.items()} == pytest.approx(
        expected, rel=1e-5
    )
    assert results[1].perplexity == pytest.approx(1 / p_seen, rel=1e-5)


def test_probabilities_sum_to_one_with_split_contexts_and_skewed_partitions(cluster):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(20)]
    train_texts = [
        " ".join(rng.choices(words[:1] * 9 + words, k=rng.randint(0, 9)))
        for _ in range(200)
    ]
    words.append("unknown")
    eval_texts = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    texts = dict(enumerate(train_texts + ["w0 w1 " * 3] * 200)) | {
        -n: t for n, t in enumerate(eval_texts, 1)
    }
    docs = documents(cluster, texts)
    results = collect_by_doc_id(
        score_documents(
            docs, col("doc_id") >= 0, SamplerConfig(samples=1), cell_tokens=200
        )
    )
    probs = {text: 10 ** results[n].score for n, text in texts.items() if n < 0}
    # Appending a word multiplies a text's probability by a factor determined by that word and
    # the previous one, so the total over texts of all lengths is a matrix geometric series.
    factors = np.array([[probs[f"{a} {b}"] / probs[a] for b in words] for a in words])
    series_sums = np.linalg.solve(np.eye(len(words)) - factors, np.ones(len(words)))
    assert probs[""] + [probs[word] for word in words] @ series_sums == pytest.approx(
        1, abs=1e-4
    )


def test_query_counts_are_exact_and_model_beats_unigram_baseline(
    spark, sample_data, tmp_path
):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 50_000),
            *load_sample_texts(sample_data, "sf0.01").values(),
        ]
    )
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 5 == 1}
    counts = Counter(
        token for n in texts.keys() - held_out for token in tokenize_with_end(texts[n])
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    results = collect_by_doc_id(
        queries.language_model_scores(spark, write_documents(tmp_path, texts))
    )
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        tokens = tokenize_with_end(texts[doc_id])
        known_count = sum(token in counts for token in tokens)
        base_score = sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens)
        assert row[1:5] == (doc_id in held_out, len(tokens), known_count, total)
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert -math.inf < row.score < 0
    assert sum(results[n].score - results[n].base_score for n in held_out) > 0


def test_scores_depend_on_word_order_but_not_partitioning_or_duplicate_and_null_rows(
    spark,
):
    phrase = generate_text(1, 30)
    texts = dict(enumerate([phrase] * 6 + [" ".join(reversed(phrase.split()))]))
    docs = documents(spark, texts)
    sampler = SamplerConfig(rounds=1)
    scores = table(score_documents(docs, col("doc_id") < 5, sampler), "doc_id", "score")
    assert scores[5][1] > scores[6][1] + 10
    dirty_scores_df = score_documents(
        with_duplicate_and_null_rows(docs), col("doc_id") < 5, sampler
    )
    assert table(dirty_scores_df, "doc_id", "score") == scores


def test_multi_hop_routing_does_not_change_scores(spark, monkeypatch):
    docs = documents(
        spark, {n: generate_text(n, 40) + " ka ti" * 20 for n in range(60)}
    )
    options = {"sampler": SamplerConfig(rounds=1), "cell_tokens": 250}
    single_hop_scores = table(score_documents(docs, **options))
    monkeypatch.setattr(language_model, "Route", partial(Route, fan_out=4))
    assert table(score_documents(docs, **options)) == single_hop_scores


def test_empty_training_set_treats_every_token_as_unknown(spark):
    docs = documents(spark, {1: "a a b", 2: None})
    scores_df = score_documents(docs, col("lang") == "xx", SamplerConfig(rounds=1))
    assert table(scores_df) == [
        (1, False, 4, 0, 0, 0, 0, 1),
        (2, False, 1, 0, 0, 0, 0, 1),
    ]
