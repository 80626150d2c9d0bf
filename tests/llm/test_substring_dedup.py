import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm import queries
from beatledger.llm.substring_dedup import remove_repeats
from beatledger.llm.suffix_buckets import multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_rows,
    tokenize_lowercase,
    write_documents,
)
from tests.support.frames import table


def reference_window_dedup(texts, width):
    """Remove repeated ``width``-byte windows and yield ``(doc_id, spans, kept)`` in ID order."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}

    def sliding_windows(data):
        return (data[start : start + width] for start in range(len(data) - width + 1))

    counts = Counter(
        hash(window) for data in encoded.values() for window in sliding_windows(data)
    )
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data)):
            if counts[hash(window)] > 1:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def reference_duplicate_spans(texts, length):
    """Map each document ID to the word spans covered by repeated n-grams of ``length`` words."""
    tokens_by_doc = {
        doc_id: tuple(tokenize_lowercase(text)) for doc_id, text in texts.items()
    }

    def sliding_windows(tokens):
        return (
            tokens[start : start + length] for start in range(len(tokens) - length + 1)
        )

    counts = Counter(
        window
        for tokens in tokens_by_doc.values()
        for window in sliding_windows(tokens)
    )
    spans_by_doc = {}
    for doc_id, tokens in tokens_by_doc.items():
        duplicate_mask = bytearray(len(tokens))
        for start, window in enumerate(sliding_windows(tokens)):
            if counts[window] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans_by_doc[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ]
    return spans_by_doc


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3), min_size=1)
)
def test_multikey_quicksort_orders_rows(rows):
    assert [rows[n] for n in multikey_quicksort(np.array(rows, np.uint64))] == sorted(
        rows
    )


@pytest.mark.parametrize(
    ("width", "alphabet"), [(5, "abcd\0é"), (13, "a\0"), (30, "aaaaab")]
)
def test_byte_dedup_with_small_buckets_matches_reference(cluster, width, alphabet):
    rng = random.Random(width)

    def random_text(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    # Passages slightly shorter than a window put the same prefix into many buckets.
    passages = [
        "".join(rng.choices(alphabet, k=width + delta)) for delta in (-3, -1, 0, 9)
    ]
    generated_texts = [
        random_text(2 * width) + rng.choice(passages) + random_text(2 * width)
        for _ in range(150)
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *generated_texts])
    result_df = remove_repeats(
        documents(cluster, texts), width, bucket_bytes=150 * width
    )
    assert table(result_df) == list(reference_window_dedup(texts, width))


def test_query_matches_reference_on_sample_and_boundary_texts(
    spark, sample_data, tmp_path
):
    sizes = (399, 400, 600, 400)
    short, exact, split, inner = (
        generate_text(seed, 200)[:size] for seed, size in enumerate(sizes)
    )
    long = generate_text(9, 40_000)
    boundary_texts = [
        *(
            f"1{short}2",
            f"3{short}4",
            f"5{exact}6",
            f"7{exact}8",
            split,
            split[:300],
            split[300:],
        ),
        *(
            f"{inner}|{inner}",
            "y" * 400,
            "z" * 401,
            long,
            long[32_500:33_300],
            long[-400:],
        ),
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *boundary_texts, *load_sample_texts(sample_data).values()]
    )
    reference_rows = list(reference_window_dedup(texts, 400))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_rows
        for size in [len((texts[doc_id] or "").encode())]
    ]
    actual = table(queries.repeated_substrings(spark, write_documents(tmp_path, texts)))
    assert [row[:5] for row in actual] == expected
    passages = reference_duplicate_spans(texts, 51)
    assert [row[5:] for row in actual] == [
        (
            kept_bytes.decode(errors="replace"),
            spans,
            sum(end - start for start, end in word_spans),
            word_spans,
        )
        for doc_id, spans, kept_bytes in reference_rows
        for word_spans in [passages[doc_id]]
    ]


def test_duplicate_passage_over_50_words_is_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    passage = " ".join(f"p{i}" for i in range(51))
    short_passage = " ".join(f"s{i}" for i in range(50))
    texts = {
        1: f"one {passage} two",
        2: "three four\n" + passage.upper().replace(" ", " \t"),
        3: f"five {short_passage} six",
        4: f"seven {short_passage} eight",
        5: generate_text(5, 300),
    }
    result_df = queries.repeated_substrings(spark, write_documents(tmp_path, texts))
    assert table(
        result_df, "doc_id", "n_passage_words", "passages", "n_removed", "text"
    ) == [
        (1, 51, [(1, 52)], 0, texts[1]),
        (2, 51, [(2, 53)], 0, texts[2]),
        *((doc_id, 0, [], 0, texts[doc_id]) for doc_id in (3, 4, 5)),
    ]


@pytest.mark.parametrize("length", [2, 9])
def test_passage_detection_with_small_buckets_matches_reference(cluster, length):
    # Each passage has enough distinct neighbours that some fingerprints share a prefix or suffix.
    passages = [generate_text(-delta - 2, length + delta, "bb") for delta in (-1, 0, 4)]
    generated_texts = [
        f"{generate_text(n, n % 7)} {passages[n % 3]} {generate_text(n, n % 5, 'cc')}"
        for n in range(600)
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *generated_texts])
    result_df = remove_repeats(
        documents(cluster, texts), 60, 9000, passage_words=length
    )
    expected = reference_duplicate_spans(texts, length)
    assert table(result_df) == [
        (*row, expected[row[0]]) for row in reference_window_dedup(texts, 60)
    ]


def test_duplicate_and_null_rows_do_not_cause_self_matches(spark):
    docs_df = with_duplicate_and_null_rows(
        documents(spark, {1: "abcdefgh", 2: "xxcdefyy"})
    )
    assert table(remove_repeats(docs_df, width=4), "doc_id", "kept") == [
        (1, b"abgh"),
        (2, b"xxyy"),
    ]
