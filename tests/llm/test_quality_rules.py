"""Tests for quality filtering. All texts, including the low-quality ones, are synthetic."""

import random
import string

import pyarrow.parquet as pq
import pytest

from beatledger.llm import queries
from beatledger.llm.quality_rules import (
    evaluate_quality,
    compute_text_metrics,
    compute_perplexity_bounds,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
    with_duplicate_and_null_rows,
)
from tests.llm.plain import text_measures
from tests.support.frames import make_df, table


def make_labelled_documents(spark, rows):
    docs = [(n, text, lang, None, None) for n, (lang, text) in enumerate(rows)]
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, docs))


def generate_markov_text(seed, num_words, branching_factor):
    """Generate text from a Markov chain in which each word has `branching_factor` successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(num_words):
        word_id = (31 * word_id + rng.randrange(branching_factor)) % 211
        words.append(f"w{word_id}")
    return " ".join(words)


def test_text_metrics_match_reference(spark, sample_data):
    rng = random.Random(2)
    fragments = [
        "a",
        "A",
        "é",
        "<b>",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "$%&|#*",
    ]
    random_texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(300)]
    boundary_texts = [
        "a b",
        "c a b",
        "c",
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx\r\nx",
        generate_text(1, 200_000),
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            *random_texts,
            *load_sample_texts(sample_data).values(),
        ]
    )
    metrics = collect_by_doc_id(compute_text_metrics(documents(spark, texts)))
    assert {n: tuple(row)[1:] for n, row in metrics.items()} == {
        n: text_measures(text) for n, text in texts.items()
    }


def test_rejects_documents_outside_per_language_perplexity_bounds(spark):
    rng = random.Random(0)
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(150)
    )
    clauses = [" ".join(f"clause{n}.{word}" for word in range(5)) for n in range(40)]
    boilerplate_texts = [" ".join(rng.sample(clauses, 15)) for _ in range(30)]
    cases = [
        *(("strict", generate_markov_text(n, 150, 6), None) for n in range(120)),
        *(("loose", generate_markov_text(n, 150, 100), None) for n in range(120)),
        ("strict", generate_markov_text(0, 150, 100), "high_perplexity"),
        ("loose", noise, "high_perplexity"),
        *(("loose", generate_markov_text(1, 150, 100), None) for _ in range(3)),
        *(("loose", text, "low_perplexity") for text in boilerplate_texts),
    ]
    quality_df = evaluate_quality(
        make_labelled_documents(spark, [case[:2] for case in cases])
    )
    actual = table(quality_df, "doc_id", "reason", "kept", "base_failed")
    assert actual == [
        (n, reason, not reason, False) for n, (*_, reason) in enumerate(cases)
    ]


def test_base_rules_at_thresholds_with_duplicate_and_null_rows(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    cases = {
        None: "too_short",
        "": "too_short",
        make_distinct_words(49): "too_short",
        make_distinct_words(50): None,
        make_distinct_words(50) + " x" * 50: None,
        make_distinct_words(50) + " x" * 51: "repetitive",
        make_distinct_words(100_000): None,
    }
    docs = with_duplicate_and_null_rows(
        make_labelled_documents(spark, [(None, text) for text in cases])
    )
    quality_df = evaluate_quality(docs, bands={"und": (1, 1e9)})
    assert table(
        quality_df, "doc_id", "reason", "base_failed", "kept", "lang", "band_high"
    ) == [
        (n, reason, bool(reason), not reason, "und", 1e9)
        for n, reason in enumerate(cases.values())
    ]


def test_perplexity_bounds_use_quartiles_and_ignore_duplicates(spark):
    rows = (
        [("aa", 10.0**n) for n in range(1, 6)] + [("aa", 10.0)] * 99 + [("one", 100.0)]
    )
    bounds = compute_perplexity_bounds(
        make_df(spark, "lang STRING, perplexity DOUBLE", rows), fence=0.5
    )
    assert bounds == {
        "aa": pytest.approx((10, 100_000)),
        "one": pytest.approx((50, 200)),
    }


def test_keeps_good_sample_documents_and_drops_most_bad_ones(spark, sample_data):
    results = collect_by_doc_id(queries.quality_verdicts(spark, sample_data / "sf0.01"))
    kept_by_label = {0: [], 1: []}
    for label in pq.read_table(sample_data / "sf0.01/labels.parquet").to_pylist():
        if results[label["doc_id"]].n_words >= 50:
            kept_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert sum(kept_by_label[1]) >= 0.97 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) <= 0.5 * len(kept_by_label[0])
