"""Test spelling variant grouping against a brute-force reference, using synthetic words."""

import random
from collections import Counter

import pytest

from beatledger.llm import spelling_variants
from beatledger.llm.spelling_variants import (
    count_words,
    group_variants,
    find_single_edit_pairs,
    normalize_letters,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    load_sample_texts,
    with_duplicate_and_null_rows,
)
from tests.llm.plain import extract_alphabetic_tokens, find_spelling_groups
from tests.support.frames import make_df, table


def make_corpus(spark, word_counts):
    return documents(
        spark, assign_doc_ids([f"{word}, " * n for word, n in word_counts.items()])
    )


def test_count_words_counts_maximal_latin_letter_runs_in_every_row(spark):
    text = "ÉCOLES Écoles écoles l'AUTEUR1auteur ab×÷cd œuvres short"
    docs_df = with_duplicate_and_null_rows(documents(spark, {1: text}))
    assert table(count_words(docs_df, min_uses=1)) == [
        ("ab×÷cd", 3),
        ("auteur", 6),
        ("Écoles", 6),
        ("écoles", 3),
    ]


def test_normalize_letters_matches_reference_tokenizer_across_code_points():
    text = "x".join(map(chr, [*range(0x2200), 0xFEFF, 0xFFFD, 0x1F600]))
    assert normalize_letters(text).split() == extract_alphabetic_tokens(text)


def test_canonical_forms_require_five_times_the_frequency_and_resolve_to_root(spark):
    word_counts = {
        "market": 625,
        "markets": 125,
        "markeds": 25,
        "marceds": 5,
        "merket": 126,
        "marked": 4,
    }
    word_counts |= {"abcdeé": 25, "abcdez": 25, "abcdef": 5, "bacdef": 5}
    assert table(group_variants(make_corpus(spark, word_counts))) == [
        ("abcdef", "abcdez", "abcdez", 5, 2, 25),
        ("abcdez", None, "abcdez", 25, 2, None),
        ("abcdeé", None, "abcdeé", 25, 2, None),
        ("bacdef", None, "bacdef", 5, 0, None),
        ("marceds", "markeds", "market", 5, 1, 25),
        ("markeds", "markets", "market", 25, 2, 125),
        ("market", None, "market", 625, 2, None),
        ("markets", "market", "market", 125, 2, 625),
        ("merket", None, "merket", 126, 1, None),
    ]


@pytest.mark.parametrize("crowd", [1, 12, 10_000])
def test_dense_neighbourhoods_match_reference_for_any_split_threshold(cluster, crowd):
    rng = random.Random(crowd)
    words = ["".join(rng.choices("aaé", k=rng.randint(1, 11))) for _ in range(700)]
    word_counts = {word: rng.choice([1, 1, 5, 25]) for word in words}
    result_df = group_variants(
        make_corpus(cluster, word_counts), min_letters=1, min_uses=1, crowd=crowd
    )
    assert table(result_df) == find_spelling_groups(
        word_counts, min_letters=1, min_uses=1
    )


def test_matches_reference_on_sample_and_edge_case_texts(spark, sample_data):
    long_words = ["x" * 3000, "x" * 1500 + "y" + "x" * 1500]
    texts = [
        *load_sample_texts(sample_data).values(),
        *EDGE_CASE_TEXTS * 5,
        *long_words * 5,
    ]
    word_counts = Counter(
        word for text in texts for word in extract_alphabetic_tokens(text)
    )
    assert table(
        group_variants(documents(spark, assign_doc_ids(texts)))
    ) == find_spelling_groups(word_counts)


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    original_verify = spelling_variants._verified
    candidate_counts = []
    words = {"common" + "".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)}

    def verify_spy(chunks, grams):
        candidate_counts.append(
            chunks.select("signature")
            .join(grams.select("signature"), "signature")
            .count()
        )
        return original_verify(chunks, grams)

    monkeypatch.setattr(spelling_variants, "_verified", verify_spy)
    pairs_df = find_single_edit_pairs(
        make_df(spark, "word STRING, n BIGINT", [(word, 5) for word in words])
    ).rows
    assert 2 * pairs_df.count() == sum(
        row[4] for row in find_spelling_groups(dict.fromkeys(words, 5))
    )
    assert sum(candidate_counts) < len(words) ** 2 / 100


def test_empty_corpus_returns_no_rows_and_dominance_must_exceed_one(spark):
    docs_df = documents(spark, {1: None, 2: ""})
    assert (
        group_variants(docs_df).collect()
        == group_variants(docs_df.limit(0)).collect()
        == []
    )
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(docs_df, dominance=1)
