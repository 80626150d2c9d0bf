import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from beatledger.llm.top_k import quantize, top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support.frames import make_df, table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def test_sharded_top_k_matches_brute_force(cluster):
    rng = random.Random(3)

    def random_vector():
        dense = [rng.choice([-0.3, 0, 0.5, 1e4]) for _ in range(3)]
        return dense + [
            rng.random() * (rng.random() < 0.1) for _ in range(rng.randint(0, 9))
        ]

    valid = {n: random_vector() for n in range(-60, 140)} | {
        200: [],
        210: [0.0],
        220: [-1e-9],
    }
    invalid = {
        300: None,
        310: [1.0, None],
        320: [math.nan],
        330: [-math.inf],
        None: [9.0],
    }
    input_df = with_conflicting_columns(
        make_df(cluster, VECTORS_SCHEMA, [*(valid | invalid).items()] * 2)
    )
    quantized = {n: [math.floor(1024 * x) for x in xs] for n, xs in valid.items()}

    def rank_candidates(query_id):
        candidate_ids = quantized.keys() - {query_id}
        return sorted(
            (-sum(map(math.prod, zip(quantized[query_id], quantized[n]))), n)
            for n in candidate_ids
        )

    expected = [
        (query_id, rank, candidate_id, -negated_score)
        for query_id in sorted(n for n in quantized if n % 10 == 0)
        for rank, (negated_score, candidate_id) in enumerate(
            rank_candidates(query_id)[:7], 1
        )
    ]
    vectors_df = quantize(input_df)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        7,
        shard_rows=50,
        query_block_rows=10,
    )
    assert table(result_df) == expected


def test_returns_all_candidates_when_fewer_than_k_and_raises_on_score_overflow(spark):
    vectors_df = quantize(
        make_df(
            spark, VECTORS_SCHEMA, [(0, [1e30, 1.0]), (1, [-1e30]), (2, [0.0, 2.0])]
        )
    )
    assert table(top_k(vectors_df.filter("vec_id = 2"), vectors_df)) == [
        (2, 1, 0, 2**21),
        (2, 2, 1, 0),
    ]
    assert table(top_k(vectors_df.filter("vec_id = 0"), vectors_df, k=1)) == [
        (0, 1, 2, 2**21)
    ]
    with pytest.raises(SparkRuntimeException, match="vectors 0 and 1 exceeds 64 bits"):
        top_k(vectors_df.filter("vec_id = 0"), vectors_df).collect()
    assert top_k(
        vectors_df.filter("vec_id = 0"), vectors_df.filter("vec_id = 0")
    ).isEmpty()
