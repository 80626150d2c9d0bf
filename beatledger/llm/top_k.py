"""Exact top-k inner product search using term-at-a-time scoring.

Candidates are hash-partitioned into shards, and each task builds an inverted index for its shard.
For each term, the query weights are multiplied by the posting list and accumulated into dense score
arrays. ``np.partition`` selects each query's top k within the shard, and Spark merges the results.
Queries are also partitioned into blocks, so nothing is broadcast and task memory is bounded.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from beatledger.llm.arrays import segment_ids, ranges, runs, stable_argsort
from beatledger.llm.corpus import compute_bucket_count, deduplicate_by_id

SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 16_384

# Number of score matrix cells per query batch, sized to fit in the CPU cache.
_MAX_SCORE_CELLS = 1 << 17
_INT64_INFO = np.iinfo(np.int64)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, weights)``, mapping each ``embedding`` component to ``floor(scale * x)``.

    Vectors that are null or contain a null, NaN or infinite component are dropped, as are rows with
    a null id. Rows are deduplicated by id. Other columns are ignored.
    """
    embeddings = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("embedding"),
    )
    return (
        deduplicate_by_id(embeddings, "vec_id", "embedding")
        .filter(
            forall("embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
        )
        .select(
            "vec_id",
            transform("embedding", lambda x: floor(scale * x)).alias("weights"),
        )
    )


def _build_postings(vectors: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the row indices and values of its nonzero weights."""
    lengths = pc.list_value_length(vectors["weights"]).to_numpy()
    weights = pc.list_flatten(vectors["weights"]).to_numpy()
    terms, nonzero = ranges(0, lengths), np.flatnonzero(weights)
    nonzero = nonzero[stable_argsort(terms[nonzero])]
    terms, rows, weights = (
        terms[nonzero],
        segment_ids(lengths)[nonzero],
        weights[nonzero],
    )
    return {int(terms[a]): (rows[a:b], weights[a:b]) for a, b in pairwise(runs(terms))}


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max()), -int(weights.min()))


def _build_inverted_index(
    candidates: pa.Table,
) -> dict[int, tuple[np.ndarray | None, np.ndarray, int]]:
    """Map terms to ``(rows, weights, max abs weight)``. Long lists are dense, with no ``rows``."""
    index = {}
    for term, (rows, weights) in _build_postings(candidates).items():
        if 4 * len(rows) >= len(candidates):
            dense = np.zeros(len(candidates), np.int64)
            dense[rows] = weights
            rows, weights = None, dense
        index[term] = rows, weights, _max_abs_weight(weights)
    return index


def _accumulate_scores(
    queries: pa.Table, index: dict, num_candidates: int
) -> np.ndarray:
    """Score every query against every candidate, saturating at the int64 limit on overflow."""
    terms = [
        (*postings, *index[term])
        for term, postings in _build_postings(queries).items()
        if term in index
    ]
    fits_int64 = (
        sum(
            _max_abs_weight(query_weights) * max_weight
            for _, query_weights, _, _, max_weight in terms
        )
        <= _INT64_INFO.max
    )
    scores = np.zeros(
        (len(queries), num_candidates), np.int64 if fits_int64 else object
    )
    for query_rows, query_weights, candidate_rows, candidate_weights, _ in terms:
        term_scores = np.multiply.outer(
            query_weights.astype(scores.dtype), candidate_weights
        )
        if candidate_rows is not None:
            scores[np.ix_(query_rows, candidate_rows)] += term_scores
        elif len(query_rows) < len(queries):
            scores[query_rows] += term_scores
        else:
            scores += term_scores
    return (
        scores
        if fits_int64
        else scores.clip(-_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
    )


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top k scores without sorting. Ties go to lower columns."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    num_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | (is_tied & (is_tied.cumsum(axis=1) <= num_remaining)))


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    index = _build_inverted_index(candidates)
    batch_size = max(1, _MAX_SCORE_CELLS // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        scores = _accumulate_scores(batch, index, len(ids))
        scores[query_ids[:, None] == ids] = _INT64_INFO.min
        rows, columns = _select_top_k(scores, min(k, len(ids)))
        hits = pa.record_batch(
            [query_ids[rows], ids[columns], scores[rows, columns]], _HIT_SCHEMA
        )
        yield hits.filter(query_ids[rows] != ids[columns])


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to k best candidates per query.

    Both inputs must be in the format produced by ``quantize``. Self-matches are excluded, and ties
    go to the smaller id. Shorter vectors are treated as zero-padded. If either input is empty, so
    is the result. If a top-k score overflows 64 bits, the job fails with an error naming both ids.
    """
    num_shards = compute_bucket_count(candidates, candidates.count(), shard_rows)
    num_blocks = queries.count() // query_block_rows + 1

    def bucket_and_replicate(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return vectors.select(
            pmod(xxhash64("vec_id"), num_buckets).alias(bucket_col),
            explode(sequence(lit(0).cast("long"), lit(num_replicas - 1))).alias(
                replica_col
            ),
            col("vec_id").alias("vec_id"),
            col("weights").alias("weights"),
        ).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search_shard(block, shard, k), _HIT_SCHEMA)

    hits = (
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            bucket_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    top_hits = hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)
    overflow_msg = format_string(
        "score of vectors %d and %d exceeds 64 bits", "query_id", "vec_id"
    )
    checked_score = when(F.abs("score") < _INT64_INFO.max, col("score")).otherwise(
        raise_error(overflow_msg)
    )
    return top_hits.withColumn("score", checked_score)
