"""Incremental exact deduplication of a corpus ingested in batches.

Each ingested batch produces an immutable snapshot: the digests of its new texts, and static binary
fuse filters built over them. A later batch first groups its own duplicates by SHA-256. One digest
per group is then probed against the filters; only the hits are joined to a snapshot's buckets, and
only their texts are fetched and compared byte for byte.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from beatledger.llm.corpus import (
    compute_bucket_count,
    deduplicate_by_id,
    split_by_ids,
    select_texts,
)
from beatledger.llm.fuse_filter import FuseFilter, build_filter
from beatledger.llm.scratch import ScratchSpace, ScratchTable
from beatledger.operators.relational import salted_join

KEYS_PER_FILTER = 500_000

# Skip single spaces: they are by far the most common run and need no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"
_FILTER_SCHEMA = "shard BIGINT, seed BIGINT, segment_length BIGINT, slots BINARY"


@dataclass(frozen=True)
class Snapshot:
    """An index of the texts that one batch added to the corpus.

    ``buckets`` holds a ``(key, digest, doc_id)`` row per text. The keys are partitioned into
    ``shards`` shards, with one row in ``filters`` per shard. The texts stay in the batch's ``docs``.
    """

    docs: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int

    def write(self, path: str) -> None:
        """Save the snapshot for later runs. Filters are written last, as a completion marker."""
        self.buckets.write.parquet(f"{path}/buckets.parquet")
        filters = self.filters.withColumn("shards", lit(self.shards))
        filters.write.parquet(f"{path}/filters.parquet")

    @classmethod
    def read(cls, path: str, docs: DataFrame) -> "Snapshot":
        """Load a saved snapshot, given the documents of its batch."""
        buckets = docs.sparkSession.read.parquet(f"{path}/buckets.parquet")
        filters = docs.sparkSession.read.parquet(f"{path}/filters.parquet")
        num_shards = filters.select(coalesce(F.max("shards"), lit(1))).first()[0]
        return cls(
            deduplicate_by_id(select_texts(docs)),
            buckets,
            filters.drop("shards"),
            num_shards,
        )


def _build_shard_filter(shard: tuple, keys: pa.Table) -> pa.Table:
    fuse_filter = build_filter(keys["key"].to_numpy())
    row = {
        "shard": shard[0].as_py(),
        **fuse_filter._asdict(),
        "slots": fuse_filter.slots.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_shard_filter(groups: pa.Table, filters: pa.Table) -> pa.Table:
    hit_mask = np.zeros(len(groups), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["slots"], "<u2")
        )
        hit_mask |= fuse_filter.may_contain(groups["key"].to_numpy())
    return groups.select(["key", "digest", "doc_id"]).filter(hit_mask)


def _materialize(rows: DataFrame, purpose: str) -> DataFrame:
    return ScratchTable(rows, purpose).rows


def _freeze(
    texts: DataFrame,
    buckets: DataFrame,
    keys_per_filter: int,
    keep: Callable[[DataFrame, str], DataFrame],
) -> Snapshot:
    num_shards = compute_bucket_count(buckets, buckets.count(), keys_per_filter)
    keys = buckets.select(pmod("key", num_shards).alias("shard"), "key")
    filters = keys.groupBy("shard").applyInArrow(_build_shard_filter, _FILTER_SCHEMA)
    return Snapshot(texts, buckets, keep(filters, "fuse-filters"), num_shards)


def _find_filter_hits(
    groups: DataFrame, snapshot: Snapshot, keys_per_filter: int
) -> DataFrame:
    """Return the digest groups that match a snapshot's filters.

    If the batch is much larger than the snapshot, each shard is salted (the ``lane`` column) and
    its filter is replicated for every salt value.
    """
    num_salts = -(
        -compute_bucket_count(groups, groups.count(), keys_per_filter)
        // snapshot.shards
    )
    salted_groups = groups.select(
        pmod("key", snapshot.shards).alias("shard"),
        pmod(xxhash64("doc_id"), num_salts).alias("lane"),
        "key",
        "digest",
        "doc_id",
    )
    filters = snapshot.filters.withColumn(
        "lane", explode(sequence(lit(0).cast("long"), lit(num_salts - 1)))
    )
    cogrouped = salted_groups.groupBy("shard", "lane").cogroup(
        filters.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        _probe_shard_filter, "key BIGINT, digest BINARY, doc_id BIGINT"
    )


def _verify_filter_hits(
    texts: DataFrame, filter_hits: DataFrame, snapshot: Snapshot, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(doc_id, earlier_id)`` for the filter hits whose text exists in the snapshot."""
    snapshot_digests = snapshot.buckets.withColumnRenamed("doc_id", "earlier_id")
    pairs = filter_hits.join(snapshot_digests, ["key", "digest"]).select(
        "doc_id", "earlier_id"
    )
    pairs = scratch.keep(pairs, "digest-matches")
    normalized_text = regexp_replace("text", _WHITESPACE_PATTERN, " ")
    new_docs, _ = split_by_ids(texts, pairs)
    old_docs, _ = split_by_ids(
        snapshot.docs, pairs.select(col("earlier_id").alias("doc_id"))
    )
    return (
        pairs.join(
            new_docs.select("doc_id", normalized_text.alias("new_text")), "doc_id"
        )
        .join(
            old_docs.select(
                col("doc_id").alias("earlier_id"), normalized_text.alias("old_text")
            ),
            "earlier_id",
        )
        .filter(col("new_text").cast("binary") == col("old_text").cast("binary"))
        .select("doc_id", "earlier_id")
    )


def _resolve_duplicates(
    texts: DataFrame,
    snapshots: Sequence[Snapshot],
    keys_per_filter: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's ``keep_id`` assignments and the buckets for its new texts.

    Both DataFrames are valid only while ``scratch`` is open.
    """
    normalized_text = regexp_replace("text", _WHITESPACE_PATTERN, " ")
    digests = texts.select("doc_id", unhex(sha2(normalized_text, 256)).alias("digest"))
    digests = scratch.keep(digests, "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), xxhash64("digest").alias("key")
    )
    groups = scratch.keep(groups, "digest-groups")
    match_dfs = [
        _verify_filter_hits(
            texts,
            _find_filter_hits(groups, snapshot, keys_per_filter),
            snapshot,
            scratch,
        )
        for snapshot in snapshots
    ]
    if match_dfs:
        matches = reduce(DataFrame.union, match_dfs).groupBy("doc_id")
        matches = matches.agg(F.min("earlier_id").alias("earlier_id"))
        groups = scratch.keep(groups.join(matches, "doc_id", "left"), "screened-groups")
    else:
        groups = groups.withColumn("earlier_id", lit(None).cast("long"))
    canonical_ids = groups.select(
        "digest", coalesce("earlier_id", "doc_id").alias("keep_id")
    )
    assignments = salted_join(
        digests, canonical_ids, "digest", spread_by="doc_id"
    ).select("doc_id", "keep_id", "digest")
    return assignments, groups.filter(col("earlier_id").isNull()).select(
        "key", "digest", "doc_id"
    )


def deduplicate_batch(
    batch: DataFrame,
    snapshots: Sequence[Snapshot] = (),
    keys_per_filter: int = KEYS_PER_FILTER,
) -> tuple[DataFrame, Snapshot]:
    """Deduplicate a batch within itself and against earlier snapshots.

    Returns ``(doc_id, keep_id, digest)`` for each document, and the batch's snapshot. ``keep_id``
    is the earlier document for a previously seen text, or else the text's smallest id in the batch.
    """
    texts = deduplicate_by_id(select_texts(batch))
    with ScratchSpace() as scratch:
        assignments, buckets = _resolve_duplicates(
            texts, snapshots, keys_per_filter, scratch
        )
        assignments, buckets = _materialize(assignments, "copies"), _materialize(
            buckets, "digest-buckets"
        )
    return assignments, _freeze(texts, buckets, keys_per_filter, _materialize)


def _split_by_id_range(texts: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield similarly sized batches in ascending id order. The boundaries do not affect results."""
    probabilities = [i / batches for i in range(batches)]
    boundaries = sorted(
        {int(q) for q in texts.approxQuantile("doc_id", probabilities, 0.01)[1:]}
    )
    for low, high in pairwise([None, *boundaries, None]):
        batch = texts if low is None else texts.filter(col("doc_id") > low)
        yield batch if high is None else batch.filter(col("doc_id") <= high)


def deduplicate(
    docs: DataFrame, batches: int = 2, keys_per_filter: int = KEYS_PER_FILTER
) -> DataFrame:
    """Deduplicate a table, returning ``(doc_id, keep_id, group_size, kept, digest)`` per document.

    The table is processed as ``batches`` batches in ascending id order, so the smallest id in each
    duplicate group is kept. Null text equals empty text, and whitespace-only text equals a single
    space. Rows with the same id count once, null ids are dropped, and other columns are ignored.
    """
    assignment_dfs, snapshots = [], []
    *earlier_batches, last_batch = _split_by_id_range(
        deduplicate_by_id(select_texts(docs)), batches
    )
    with ScratchSpace() as scratch:
        for texts in earlier_batches:
            assignments, buckets = _resolve_duplicates(
                texts, snapshots, keys_per_filter, scratch
            )
            assignment_dfs.append(assignments)
            snapshots.append(_freeze(texts, buckets, keys_per_filter, scratch.keep))
        # No later batch is checked against the last one, so it needs no snapshot.
        assignment_dfs.append(
            _resolve_duplicates(last_batch, snapshots, keys_per_filter, scratch)[0]
        )
        assignments = _materialize(reduce(DataFrame.union, assignment_dfs), "copies")
    group_sizes = assignments.groupBy("keep_id").agg(count("*").alias("group_size"))
    return salted_join(assignments, group_sizes, "keep_id", spread_by="doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "digest",
    )
