"""Convert documents to sets of word shingles, globally ordered by ascending document frequency.

The sets are compressed without changing any intersection size. Shingles unique to one document are
only counted. Shingles that occur in exactly the same documents are merged into one *token*,
weighted by the number of shingles merged. Shingles and tokens are identified by 62-bit fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from beatledger.llm.arrays import (
    blocks,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    positions_in,
    ranges,
    runs,
    segment_sums,
    grouped_sums,
)
from beatledger.llm.corpus import compute_bucket_count, total_text_bytes
from beatledger.llm.parcels import MESSAGE_SCHEMA, document_bucket, unpack
from beatledger.llm.routing import Route
from beatledger.llm.words import BYTES_PER_WORD, fingerprint_words

# Maximum number of common shingles to salt across all buckets. The rest are counted as usual.
MAX_COMMON_SHINGLES = 1 << 20

# Set on every fingerprint to distinguish it from the set sizes sent in the same messages.
_FINGERPRINT_FLAG = 1 << 62
_SET_SCHEMA = """doc_id BIGINT, size BIGINT,
    tokens ARRAY<BIGINT>, frequencies ARRAY<BIGINT>, weights ARRAY<BIGINT>,
    prefix ARRAY<STRUCT<token BIGINT, remaining BIGINT>>"""


def _to_fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) & (_FINGERPRINT_FLAG - 1)) | _FINGERPRINT_FLAG


def _extract_shingles(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and fingerprints of each text's distinct shingles."""
    words, counts = fingerprint_words(texts)
    # Zero-pad each text so that one shorter than a full shingle still yields one shingle.
    starts = lengths_to_offsets(counts + words_per_shingle)
    padded = np.zeros(starts[-1] + words_per_shingle, np.int64)
    padded[ranges(starts[:-1], counts)] = words
    hashes = padded[: starts[-1]].copy()
    for shift in range(1, words_per_shingle):
        hashes *= 0x2545F4914F6CDD1D
        hashes += padded[shift : shift + len(hashes)]
    sizes = np.maximum(counts - words_per_shingle + 1, counts > 0)
    rows = segment_ids(sizes)
    shingles = _to_fingerprints(hashes[ranges(starts[:-1], sizes)])
    for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
        shingles[start:end].sort()
    distinct_idx = runs(rows, shingles)[:-1]
    return rows[distinct_idx], shingles[distinct_idx]


def _find_common_shingles(
    texts: DataFrame, words_per_shingle: int, crowd: int
) -> np.ndarray:
    """Find the shingles that occur in roughly ``crowd`` or more documents.

    Returns a two-row array of fingerprints and document frequencies, estimated from a sample. The
    estimates only affect partitioning and ordering, and the join is exact under any ordering.
    """
    sample_factor = max(1, crowd // 32)

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch(
                {"shingle": _extract_shingles(block["text"], words_per_shingle)[1]}
            )

    sample = texts.filter(pmod(xxhash64("doc_id"), sample_factor) == 0)
    counts = (
        sample.mapInArrow(explode_shingles, "shingle BIGINT").groupBy("shingle").count()
    )
    common = counts.filter(col("count") * sample_factor >= crowd).orderBy(
        "count", ascending=False
    )
    table = common.limit(MAX_COMMON_SHINGLES).toArrow()
    return np.stack(
        [table["shingle"].to_numpy(), table["count"].to_numpy() * sample_factor]
    )


def _assign_token_ids(messages: pa.Table, common: np.ndarray, route: Route) -> pa.Table:
    """Assign tokens and frequencies to a bucket's shared shingles and route them by document."""
    doc_ids, shingles = unpack(messages)
    sorted_shingles = np.sort(shingles[shingles >= _FINGERPRINT_FLAG])
    bounds = runs(sorted_shingles)
    shared_idx = positions_in(
        sorted_shingles[bounds[:-1][np.diff(bounds) > 1]], shingles
    )
    common_idx = positions_in(common[0], shingles)
    keep = np.flatnonzero(
        (shared_idx >= 0) | (common_idx >= 0) | (shingles < _FINGERPRINT_FLAG)
    )
    keep = keep[np.argsort(doc_ids[keep])]
    doc_ids = doc_ids[keep]
    tokens = shingles[keep]
    shared_idx = shared_idx[keep]
    common_idx = common_idx[keep]

    frequencies = np.zeros(len(keep), np.int64)
    frequencies[common_idx >= 0] = common[1][common_idx[common_idx >= 0]]
    count_mask = (shared_idx >= 0) & (common_idx < 0)
    group_ids = shared_idx[count_mask]
    doc_set_hashes = grouped_sums(
        group_ids, mix64(doc_ids[count_mask]), group_ids.max(initial=0) + 1
    )
    tokens[count_mask] = _to_fingerprints(doc_set_hashes)[group_ids]
    frequencies[count_mask] = np.bincount(group_ids)[group_ids]
    return route.pack(
        document_bucket(doc_ids, route.shards), doc_ids, frequencies, tokens
    )


def _assemble_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Group tokens by document. The set size is encoded as a frequency-0 token, so sorts first."""
    records = unpack(messages)
    records = records[:, np.lexsort(records[::-1])]
    bounds = runs(*records)
    (doc_ids, frequencies, tokens), weights = records[:, bounds[:-1]], np.diff(bounds)
    weights[frequencies == 0] = 0
    doc_bounds = runs(doc_ids)
    rows = segment_ids(np.diff(doc_bounds))
    sizes = tokens[doc_bounds[:-1]]
    cumulative_weights = lengths_to_offsets(weights)
    remaining = cumulative_weights[doc_bounds[1:]][rows] - cumulative_weights[:-1]
    can_match = remaining * threshold.denominator >= sizes[rows] * threshold.numerator
    keep = (weights > 0) & can_match[doc_bounds[:-1]][rows]
    in_prefix = (weights > 0) & can_match
    offsets = lengths_to_offsets(segment_sums(keep, doc_bounds))
    prefix = pa.StructArray.from_arrays(
        [tokens[in_prefix], remaining[in_prefix]], ["token", "remaining"]
    )
    return pa.table(
        {
            "doc_id": doc_ids[doc_bounds[:-1]],
            "size": sizes,
            "tokens": to_list_array(tokens[keep], offsets),
            "frequencies": to_list_array(frequencies[keep], offsets),
            "weights": to_list_array(weights[keep], offsets),
            "prefix": to_list_array(
                prefix, lengths_to_offsets(segment_sums(in_prefix, doc_bounds))
            ),
        }
    )


def build_ordered_sets(
    texts: DataFrame,
    words_per_shingle: int,
    threshold: Fraction,
    shingles_per_bucket: int,
) -> DataFrame:
    """Return each document's ``size`` and its shared ``tokens``, ``frequencies`` and ``weights``.

    ``prefix`` is used for prefix filtering. It lists the tokens that could be the first one shared
    with a similar set, each with the weight ``remaining`` from that token onwards. A set with too
    little overlap to reach the similarity threshold has no tokens.
    """
    route = Route(
        compute_bucket_count(
            texts, total_text_bytes(texts) // BYTES_PER_WORD, shingles_per_bucket
        )
    )
    common = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(
            texts, words_per_shingle, crowd=max(2, shingles_per_bucket // 16)
        )
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows, shingles = _extract_shingles(block["text"], words_per_shingle)
            sizes = np.bincount(rows, minlength=len(block))
            shingles = np.insert(shingles, lengths_to_offsets(sizes)[:-1], sizes)
            doc_ids = block["doc_id"].to_numpy().repeat(sizes + 1)
            salted = (shingles < _FINGERPRINT_FLAG) | (
                positions_in(common.value[0], shingles) >= 0
            )
            buckets = route.home(shingles + salted * doc_ids)
            yield from route.pack(buckets, doc_ids, shingles).to_batches()

    def assign_tokens(messages: pa.Table) -> pa.Table:
        return _assign_token_ids(messages, common.value, route)

    def assemble(messages: pa.Table) -> pa.Table:
        return _assemble_sets(messages, threshold)

    tokens_df = route.deliver(
        texts.mapInArrow(partition_shingles, MESSAGE_SCHEMA), assign_tokens
    )
    return route.deliver(tokens_df, assemble, _SET_SCHEMA)
