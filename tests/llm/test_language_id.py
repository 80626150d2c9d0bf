"""Tests for language identification. The three test languages are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm import queries
from beatledger.llm.language_id import (
    CrossParser,
    identify_languages,
    build_language_samples,
)
from beatledger.llm.suffix_automata import SuffixAutomaton
from tests.llm.corpora import (
    OUTLIER_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    with_duplicate_and_null_rows,
    write_documents,
)
from tests.support.frames import make_df, table

SYMBOLS = st.lists(st.sampled_from([0, 1, 2, 3, 64, 200]), max_size=60).map(bytes)


def reference_phrases(text, sample):
    phrase_count, start = 0, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in sample or end == len(text):
            phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None)
@given(SYMBOLS, st.lists(SYMBOLS, min_size=1, max_size=4), st.sampled_from([1, 30]))
def test_automaton_phrase_counts_match_longest_match_reference(sample, texts, repeats):
    texts = [text * repeats for text in texts]
    automaton = SuffixAutomaton(list(sample))
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)))
    expected = [reference_phrases(text, sample) for text in texts]
    assert automaton.count_phrases(symbols, lengths).tolist() == expected
    assert automaton.states <= 2 * len(sample) + 1


@pytest.mark.parametrize("letters", [5, 3000])
def test_long_matches_count_as_one_phrase_for_any_alphabet_size(letters):
    rng = random.Random(letters)
    alphabet = [chr(0x4E00 + n) for n in range(letters)]
    words = ["".join(rng.choices(alphabet, k=3)) + " " for _ in range(900)]
    sample, unseen = ("".join(rng.choices(words, k=count)) for count in (2000, 500))
    texts = [sample[400:3400], unseen, sample[:2000] + unseen, words[0] * 700]
    _, _, phrase_lengths, _ = CrossParser({"made up": sample}).identify(texts)
    assert phrase_lengths[0] == 3000
    assert phrase_lengths.tolist() == [
        len(text) / reference_phrases(text, sample) for text in texts
    ]


def test_predicts_language_of_held_out_sample_documents(spark, sample_data):
    labels = pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist()
    predictions = collect_by_doc_id(
        queries.predicted_languages(spark, sample_data / "sf0.01")
    )
    held_out = [row for row in labels if predictions[row["doc_id"]].held_out]
    assert 150 < len(held_out) < 250
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts = {n: generate_text(n, 40) for n in range(30)}
    unlabelled = collect_by_doc_id(
        queries.predicted_languages(spark, write_documents(tmp_path, texts))
    )
    assert {(row.lang_pred, row.score) for row in unlabelled.values()} == {("und", 0)}
    langs = {n: "leak" if row.held_out else "aa" for n, row in unlabelled.items()}
    predictions_df = queries.predicted_languages(
        spark, write_documents(tmp_path, texts, langs)
    )
    assert table(predictions_df.select("lang_pred").distinct()) == [("aa",)]


def test_handles_edge_case_texts_and_imbalanced_samples(spark):
    rows = [(lang, generate_text(n, 50, lang)) for lang in SYLLABLES for n in range(20)]
    rows += [("aa", "copy " * 50)] * 500 + [
        ("zz", "q"),
        (None, "日本"),
        ("no", None),
        ("no", "1"),
    ]
    labelled_df = make_df(spark, "lang STRING, text STRING", rows)
    samples = build_language_samples(labelled_df, sample_docs=10, sample_chars=2000)
    assert samples == build_language_samples(
        labelled_df.repartition(5), sample_docs=10, sample_chars=2000
    )
    assert sorted(samples) == ["aa", "bb", "cc", "zz"]
    assert max(map(len, samples.values())) <= 2200

    expected = {
        None: "und",
        "": "und",
        "12 😀 ½ _": "und",
        generate_text(99, 8, "cc").upper(): "cc",
        generate_text(99, 8, "aa"): "aa",
        generate_text(98, 2000, "aa") + generate_text(99, 100_000, "bb"): "bb",
    }
    docs = documents(spark, dict(enumerate(expected)))
    predictions = table(identify_languages(docs, samples))
    assert [row[1] for row in predictions] == list(expected.values())
    assert [row[2] > 0.5 for row in predictions] == [
        lang != "und" for lang in expected.values()
    ]
    assert identify_languages(
        with_duplicate_and_null_rows(docs), samples
    ).count() == 4 * len(expected)


def test_samples_exclude_boilerplate_shared_across_languages(spark):
    boilerplate = generate_text(0, 12, "cc")
    rows = [
        (lang, generate_text(n, 20, lang)) for lang in ("aa", "bb") for n in range(5)
    ]
    rows += [("aa", f"ka {boilerplate}"), ("bb", f"{boilerplate} ein")]
    samples = build_language_samples(make_df(spark, "lang STRING, text STRING", rows))
    assert [boilerplate in sample for sample in samples.values()] == [False, False]


def test_ties_break_alphabetically_and_unknown_script_fits_no_language(spark):
    samples = {"second": generate_text(1, 99), "first": generate_text(1, 99)}
    docs = documents(spark, {1: generate_text(1, 99), 2: "日本語のテキスト"})
    tied_row, unknown_script_row = table(identify_languages(docs, samples))
    assert (*tied_row[1:3], tied_row[-1]) == ("first", pytest.approx(0.5), True)
    assert unknown_script_row == (2, "first", pytest.approx(0, abs=0.01), 1.0, False)


def test_fit_check_rejects_noise_and_unknown_languages_but_accepts_short_texts():
    parser = CrossParser({lang: generate_text(0, 3000, lang) for lang in ("aa", "bb")})
    _, scores, _, fits = parser.identify(OUTLIER_TEXTS)
    assert not fits.any() and scores.max() < 0.01
    assert parser.identify([generate_text(n, 1 + n % 9, "bb") for n in range(300)])[
        -1
    ].all()
