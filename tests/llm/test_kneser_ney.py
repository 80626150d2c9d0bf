"""Test the sharded Kneser-Ney model against a dict-based reference. All texts are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from beatledger.llm import kneser_ney
from beatledger.llm.gram_counts import NgramWindows
from beatledger.llm.kneser_ney import (
    PartitionConfig,
    estimate_discounts,
    fit,
    select_labelled_texts,
)
from beatledger.llm.parcels import unpack
from beatledger.workspace import get_shared_folder
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, generate_text
from tests.llm.plain import KneserNey
from tests.support.frames import make_df, table

CORPUS = [
    *(("aa", generate_text(n, 20 * n)) for n in range(20)),
    *(("cc", generate_text(n, 90, "cc")) for n in range(12)),
    *[("aa", "ka ti " * 30)] * 15,
    *(("und", text) for text in EDGE_CASE_TEXTS),
    ("lone", ""),
]
SHARDED_SIZING = PartitionConfig(shard_tokens=1500, waves=2, common_grams=2000)
FAN_OUT_SIZING = PartitionConfig(shard_tokens=1500, waves=2, common_grams=1, fan_out=3)


def make_labelled_texts(spark, corpus):
    rows = [
        (doc_id, *lang_and_text)
        for doc_id, lang_and_text in assign_doc_ids(corpus).items()
    ]
    return select_labelled_texts(
        make_df(spark, "doc_id BIGINT, lang STRING, text STRING", rows)
    )


def reference_scores(train_corpus, eval_corpus, order, min_uses):
    models = {
        language: KneserNey(
            [text for lang, text in train_corpus if lang == language], order, min_uses
        )
        for language in {lang for lang, _ in train_corpus}
    }
    return {
        doc_id: (len(models[lang].grams(text)), models[lang].log10_prob(text))
        for doc_id, (lang, text) in assign_doc_ids(eval_corpus).items()
        if lang in models
    }


def assert_scores(actual, expected):
    assert len(actual) == len(expected)
    for doc_id, n_tokens, log10_prob, perplexity in actual:
        assert n_tokens == expected[doc_id][0]
        assert log10_prob == pytest.approx(expected[doc_id][1], abs=1e-6 * n_tokens)
        assert perplexity == pytest.approx(10 ** (-log10_prob / n_tokens))


@pytest.mark.parametrize("min_uses", [1, 2])
def test_reference_model_probabilities_sum_to_one(min_uses):
    model = KneserNey([text for lang, text in CORPUS if lang == "aa"], 3, min_uses)
    tokens = [*(ngram[0] for ngram in model.uses if len(ngram) == 1), "unknown"]
    assert model.discounts(2) != [0.5, 1.0, 1.5]
    for context in (
        ("ka", "ti"),
        ("ti", "mo"),
        ("never", "ka"),
        ("<start> ", "<start> "),
    ):
        assert sum(
            model.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "min_uses", "sizing"),
    [
        (1, 3, PartitionConfig()),
        (2, 2, FAN_OUT_SIZING),
        (3, 1, SHARDED_SIZING),
        (4, 2, PartitionConfig()),
    ],
)
def test_scores_match_reference_for_seen_and_unseen_texts(
    spark, order, min_uses, sizing
):
    unseen = [
        ("aa", generate_text(77, 200)),
        ("cc", "ka да new"),
        ("lone", "word"),
        ("zz", "ka"),
    ]
    model = fit(make_labelled_texts(spark, CORPUS), order, min_uses, sizing)
    actual = table(model.score(make_labelled_texts(spark, CORPUS + unseen)).rows)
    assert_scores(actual, reference_scores(CORPUS, CORPUS + unseen, order, min_uses))


def test_cross_fitting_scores_out_of_fold_and_near_duplicates_mostly_share_a_fold(
    spark,
):
    def assign_folds(texts):
        batch = pa.record_batch({"text": texts, "choices": [[0, 1]] * len(texts)})
        return NgramWindows(batch, order=2).models

    texts = [generate_text(n, n) for n in range(200)]
    folds = assign_folds(texts)
    assert 0.4 < folds.mean() < 0.6
    assert (
        assign_folds([f"{text} mo" for text in texts[::-1]])[::-1] == folds
    ).mean() > 0.9

    corpus = [(str(fold), text) for fold, text in zip(folds, texts)]
    expected = reference_scores(
        corpus, [(str(1 - int(fold)), text) for fold, text in corpus], 2, 2
    )
    labelled_df = make_labelled_texts(spark, [("aa", text) for text in texts])
    assert_scores(
        table(fit(labelled_df, crossed=True).score(labelled_df).rows), expected
    )


def test_model_stores_repeated_ngrams_in_sorted_arrays_and_discard_cleans_up(spark):
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    model = fit(make_labelled_texts(spark, CORPUS[:20]), sizing=SHARDED_SIZING)
    arrays = model.arrays.toArrow()
    hashes = [unpack(arrays.slice(row, 1))[0] for row in range(len(arrays))]
    assert len(hashes) > 3 and all((np.diff(array) > 0).all() for array in hashes)
    ngram_counts = KneserNey([text for _, text in CORPUS[:20]], 2, 2).uses
    # The three extra entries are the empty n-gram and the n-grams of one and two start tokens.
    assert (
        sum(map(len, hashes)) == sum(count >= 2 for count in ngram_counts.values()) + 3
    )
    model.discard()
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    discounts = estimate_discounts(
        np.array([[60, 20, 10, 5], [9, 0, 0, 0], [1, 1, 50, 1]])
    )
    assert discounts == pytest.approx(
        np.array([[0, 0.6, 1.1, 1.8], *[[0, 0.5, 1, 1.5]] * 2])
    )


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit(make_labelled_texts(spark, CORPUS))
