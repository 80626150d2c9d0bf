import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatledger.llm import packing, queries
from beatledger.llm.packing_plan import (
    SCHEDULES,
    solve_knapsack,
    plan_sequences,
    solve_relaxation,
)
from beatledger.llm.token_ids import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_rows,
    write_documents,
)
from tests.support.frames import table


def count_sequences(plan):
    return sum(layout.sequences for layout in plan)


def assert_no_gaps(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in table(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_knapsack_allows_repeated_lengths_and_unused_capacity():
    assert solve_knapsack(np.array([0, 0, 3, 5, 0, 7, 0, 0.0])).tolist() == [
        0,
        0,
        3,
        5,
        6,
        8,
        10,
        11,
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=16)
)
def test_plan_meets_demand_exactly_within_capacity(counts):
    demand = np.array([0, *counts])
    allocated = np.zeros(len(counts) + 1, np.int64)
    for num_sequences, contents in plan_sequences(demand):
        assert num_sequences > 0 and 0 < sum(
            n * copies for n, copies in contents
        ) <= len(counts)
        for length, copies in contents:
            allocated[length] += num_sequences * copies
    assert allocated.tolist() == demand.tolist()


@settings(deadline=None, derandomize=True, max_examples=60)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
def test_small_plan_is_within_one_sequence_of_brute_force_optimum(lengths):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*bins[:index], used + length, *bins[index + 1 :]]))
            for bins in packings
            for index, used in enumerate([*bins, 0])
            if used + length <= 12
        }
    optimum = min(map(len, packings))
    assert (
        optimum
        <= count_sequences(plan_sequences(np.bincount(lengths, minlength=13)))
        <= optimum + 1
    )


def test_linear_program_beats_greedy_packing():
    # First-fit decreasing uses 11 sequences for every 9 needed with 51+26+23 and 27+27+23+23.
    demand = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 1000
    )
    assert count_sequences(plan_sequences(demand)) <= 9090


def test_each_relaxation_covers_demand_and_plan_is_near_lower_bound():
    demand = np.bincount(
        np.random.default_rng(0).integers(40, 125, 50_000), minlength=257
    )
    for schedule in SCHEDULES:
        covered = np.zeros(257)
        for configuration, amount in solve_relaxation(demand, schedule).items():
            for length, copies in configuration:
                covered[length] += amount * copies
        assert covered == pytest.approx(demand)
    assert (
        count_sequences(plan_sequences(demand))
        <= 1.015 * (demand @ np.arange(257)) / 256
    )


def test_chunks_match_reference_tokenizer_and_pack_densely(
    cluster, sample_data, tmp_path
):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    boundary_texts = [" a" * count for count in (2046, 2047, 2048, 4095, 4096)]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "ends blank\n\n",
        generate_text(1, 30_000),
    ]
    texts = assign_doc_ids([*synthetic_texts, *load_sample_texts(sample_data).values()])
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *range(len(ids), 0, -2048)[::-1]]
        expected += [
            (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            for chunk_index, (start, end) in enumerate(pairwise(boundaries))
        ]
    packed_df = queries.packed_pieces(cluster, write_documents(tmp_path, texts))
    assert (
        table(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    sequence_lengths = assert_no_gaps(packed_df, 2048)
    assert len(sequence_lengths) <= sequence_lengths.total() / 2048 + 2


def test_pack_handles_skewed_chunk_lengths(cluster):
    chunks_df = cluster.range(3001).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "IF(id = 0, 1, 3) AS length",
        "'own' AS lane",
        "7 AS offset",
    )
    packed_df = packing.pack(chunks_df, capacity=10)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "lane",
        "sequence_id",
        "offset",
    ]
    assert len(assert_no_gaps(packed_df, 10)) == 1000
    with pytest.raises(ValueError, match="3000 pieces"):
        packing.pack(chunks_df, capacity=2)


def test_sequences_contain_each_document_once_despite_duplicate_and_null_rows(spark):
    docs = with_duplicate_and_null_rows(documents(spark, {1: "a b c", 2: None, 3: "d"}))
    chunks_df = packing.tokenize_and_chunk(
        docs, read_tokenizer(queries.BYTE_TOKENIZER), capacity=4, end_id=9
    )
    sequences = table(
        packing.sequences(packing.pack(chunks_df, capacity=4)),
        "doc_ids",
        "offsets",
        "ids",
    )
    assert [(*row[:2], np.frombuffer(row[2], "<u4").tolist()) for row in sequences] == [
        ([1], [0], [64, 275, 269, 9]),
        ([3, 2], [0, 2], [67, 9, 9]),
    ]
