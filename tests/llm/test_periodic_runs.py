"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm.periodic_runs import iter_periodic_runs, find_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    with_duplicate_and_null_rows,
)
from tests.llm.plain import find_all_runs, collapsed, split_words


def assert_detects_runs(words):
    detected = list(iter_periodic_runs(words))
    assert len(set(detected)) == len(detected)
    assert (
        set(find_all_runs(words, 1, 3))
        <= set(detected)
        <= set(find_all_runs(words, 1, 2))
    )


def test_detects_runs_in_all_short_binary_sequences():
    for words in itertools.product("ab", repeat=12):
        assert_detects_runs(words)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=11), st.integers(1, 6)),
        max_size=5,
    )
)
def test_detects_nested_and_overlapping_runs(run_specs):
    text = "".join(unit * repeats for unit, repeats in run_specs)
    assert_detects_runs(text)
    assert_detects_runs(text[3:40] * 4 + text)


def test_detects_runs_in_fibonacci_word():
    previous, current = "a", "ab"
    while len(current) < 600:
        previous, current = current, current + previous
    assert_detects_runs(current)


def test_run_is_yielded_as_soon_as_it_ends():
    words = iter("xabababay" + "z" * 100)
    assert next(iter_periodic_runs(words)) == (1, 7, 2)
    assert len(list(words)) == 100


def test_long_text_with_small_vocabulary_avoids_quadratic_time():
    unit = "a" * 19_999 + "b"
    runs = sorted(iter_periodic_runs(unit * 4))
    assert runs == sorted(
        [(0, 80_000, 20_000), *((20_000 * n, 19_999, 1) for n in range(4))]
    )


def test_runs_and_collapsed_texts_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(
            f"{generate_text(n + k, rng.randint(1, 5))} " * rng.randint(1, 7)
            for k in range(4)
        )
        for n in range(40)
    ]
    boundary_texts = [
        "a " * 5,
        "a " * 6,
        "a b " * 3 + "a",
        "a b " * 4,
        "a A " * 3,
        ("x " * 6 + "y\n") * 4,
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *repetitive_texts, *boundary_texts, *boundary_texts]
    )
    results = collect_by_doc_id(find_runs(documents(spark, texts)))
    for doc_id, text in texts.items():
        words = split_words(text)
        runs = find_all_runs(words, 6, 4)
        assert tuple(results[doc_id])[1:] == (len(words), runs, collapsed(words, runs))


def test_detects_run_at_end_of_very_long_text(spark):
    prefix = " ".join(map(str, range(300_000)))
    (row,) = find_runs(documents(spark, {1: prefix + " to be" * 9})).collect()
    assert (row.runs, row.collapsed) == ([(300_000, 18, 2)], prefix + " to be")


def test_returns_one_row_per_input_row_and_handles_empty_input(spark):
    docs = documents(spark, {1: "a " * 6})
    results = find_runs(with_duplicate_and_null_rows(docs)).collect()
    assert sorted(row.collapsed for row in results) == ["", "a", "a", "a"]
    assert find_runs(docs.limit(0)).collect() == []


def test_thresholds_are_configurable_and_validated(spark):
    docs = documents(spark, {1: "a a a b"})
    assert find_runs(docs, min_words=3, min_repeats=3).first().collapsed == "a b"
    with pytest.raises(ValueError, match="three times"):
        find_runs(docs, min_repeats=2)
