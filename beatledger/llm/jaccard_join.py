"""Cluster documents by exact Jaccard similarity of their word shingles, using a prefix-tree join.

Two similar sets share a token in their prefixes, so only sets that do are candidate pairs. The trie
join (``prefix_tree``) runs in two passes, which avoids comparing all pairs in a large cluster of
near-duplicates:

1. Each set is indexed under the most central set that shares such a token, and that set probes the
   index. This connects most of every cluster in linear time.
2. Every token whose sets still span several components is joined in full, so no edge is missed. Its
   largest component, the ``host``, is only indexed; the other sets are indexed and also probe.

A large join group is split into tiles of bounded size, and each tile emits only a spanning forest.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from beatledger.llm.arrays import lengths_to_offsets
from beatledger.llm.corpus import deduplicate_by_id, select_texts
from beatledger.llm.prefix_tree import OrderedSet, join_sets
from beatledger.llm.scratch import ScratchSpace, ScratchTable
from beatledger.llm.shingle_sets import build_ordered_sets
from beatledger.operators.components import connected_components
from beatledger.operators.relational import salted_join

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.75
BUCKET_SHINGLES = 500_000
TILE_TOKENS = 1 << 18

# Fixed per-set overhead, added to the token count when sizing tiles.
_SET_OVERHEAD = 64
_TILE_KEYS = ("host", "stored_tile", "probe_tile")
_EDGE_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})


def _iter_tiled_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, OrderedSet]]:
    for batch in batches:
        offsets = lengths_to_offsets(pc.list_value_length(batch["tokens"]).to_numpy())
        columns = [batch[name].flatten().to_numpy() for name in OrderedSet._fields[2:]]
        rows = zip(
            *(
                batch[name].to_pylist()
                for name in ("probes", "label", "size", *_TILE_KEYS)
            )
        )
        for (is_probe, label, size, *tile_key), (start, end) in zip(
            rows, pairwise(offsets)
        ):
            yield tile_key, is_probe, OrderedSet(
                label, size, *(column[start:end] for column in columns)
            )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for _, tile_rows in groupby(_iter_tiled_sets(batches), itemgetter(0)):
        sides: tuple[list[OrderedSet], list[OrderedSet]] = [], []
        for _, is_probe, ordered_set in tile_rows:
            sides[is_probe].append(ordered_set)
        if edges := sorted(join_sets(*sides, threshold)):
            yield pa.record_batch(list(zip(*edges)), _EDGE_SCHEMA)


def _find_similarity_edges(
    roles: DataFrame, sets: DataFrame, threshold: Fraction, tile_tokens: int
) -> DataFrame:
    """Return edges between labels by joining the build (stored) and probe sides of each ``host``.

    ``roles`` has the columns ``(host, doc_id, label, probes, load)``.
    """
    roles = ScratchTable(roles, "roles").rows
    is_probe, load = col("probes"), col("load")
    build_load = F.sum(when(is_probe, 0).otherwise(load))
    probe_load = F.sum(when(is_probe, load).otherwise(0))
    tile_counts = roles.groupBy("host").agg(
        (floor(build_load / tile_tokens) + 1).alias("stored_tiles"),
        (floor(probe_load / tile_tokens) + 1).alias("probe_tiles"),
        (bool_or(is_probe) & ~bool_and(is_probe)).alias("two_sided"),
    )

    # Hash each set to one tile on its own side and replicate it across all tiles of the other side.
    own_tiles = when(is_probe, col("probe_tiles")).otherwise(col("stored_tiles"))
    other_tiles = when(is_probe, col("stored_tiles")).otherwise(col("probe_tiles"))
    replicated = (
        salted_join(
            roles, tile_counts.filter(col("two_sided")), "host", spread_by="doc_id"
        )
        .join(sets.filter(F.size("tokens") > 0).drop("prefix"), "doc_id")
        .withColumn("own", pmod(xxhash64("doc_id", "host"), own_tiles))
        .withColumn("other", explode(sequence(lit(0).cast("long"), other_tiles - 1)))
        .select(
            "host",
            "probes",
            *OrderedSet._fields,
            when(is_probe, col("other")).otherwise(col("own")).alias("stored_tile"),
            when(is_probe, col("own")).otherwise(col("other")).alias("probe_tile"),
        )
    )
    tiled = replicated.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    edges = tiled.mapInArrow(
        partial(_join_tiles, threshold=threshold), "high BIGINT, low BIGINT"
    )
    return ScratchTable(edges, "links").rows


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a posting for each prefix token at which a set could match another set.

    ``credit`` is the size of the largest set with which the tokens remaining at that position can
    still reach the threshold. A token's ``centre`` is the set with the highest ``credit``.
    """
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator
    postings = (
        sets.select(
            "doc_id", "size", (F.size("tokens") + _SET_OVERHEAD).alias("load"), "prefix"
        )
        .select("doc_id", "size", "load", inline("prefix"))
        .withColumn(
            "credit",
            floor(
                (overlap_weight * col("remaining") - size_weight * col("size"))
                / size_weight
            ),
        )
        .drop("remaining")
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.min(struct((-col("credit")).alias("debit"), "doc_id", "size")).alias(
            "centre"
        ),
    )
    postings = salted_join(
        postings, token_stats.filter(col("holders") > 1), "token", spread_by="doc_id"
    )
    return postings.filter(col("credit") >= col("smallest")).drop("holders", "smallest")


def _center_join_roles(postings: DataFrame) -> DataFrame:
    host_assignments = (
        postings.filter(
            (col("centre.doc_id") != col("doc_id"))
            & (col("centre.size") <= col("credit"))
        )
        .groupBy("doc_id", "load")
        .agg(F.min("centre")["doc_id"].alias("host"))
    )
    # Each host has a single probe set, so the probe side needs no tiling regardless of its size.
    build_role = struct("doc_id", lit(False).alias("probes"), "load")
    probe_role = struct(
        col("host").alias("doc_id"), lit(True).alias("probes"), lit(0).alias("load")
    )
    both_roles = inline(array(build_role, probe_role))
    return (
        host_assignments.select("host", both_roles)
        .distinct()
        .withColumn("label", col("doc_id"))
    )


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    df = df.join(roots.withColumnRenamed("high", "doc_id"), "doc_id", "left")
    return df.withColumn("label", coalesce("low", "doc_id")).drop("low")


def _cross_component_roles(postings: DataFrame) -> DataFrame:
    """Assign build and probe roles for tokens whose sets span several components.

    Tokens with the same host share their join groups, so a set is shuffled to each group only once.
    The smaller set of a similar pair is always ``strong``: its ``credit`` is at least its own size.
    Strong non-host sets therefore probe all sets in one join group, while the remaining non-host
    sets probe only the host's strong sets in another.
    """
    hosts = (
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            count("*").alias("components"),
            F.min(struct(-col("count"), "label"))["label"].alias("host"),
        )
        .filter(col("components") > 1)
    )
    is_non_host = col("label") != col("host")
    is_strong = col("strong")
    role_rules = [
        (1, False, lit(True)),
        (1, True, is_non_host & is_strong),
        (2, False, ~is_non_host & is_strong),
        (2, True, is_non_host & ~is_strong),
    ]
    role_structs = [
        struct(
            lit(join_group).alias("meeting"),
            lit(is_probe).alias("probes"),
            condition.alias("takes_part"),
        )
        for join_group, is_probe, condition in role_rules
    ]
    return (
        salted_join(postings, hosts, "token", spread_by="doc_id")
        .groupBy("host", "doc_id", "label", "load")
        .agg(bool_or(col("credit") >= col("size")).alias("strong"))
        .select("*", inline(array(*role_structs)))
        .filter(col("takes_part"))
        .select(
            struct("host", "meeting").alias("host"), "doc_id", "label", "probes", "load"
        )
    )


def similar_groups(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
    bucket_shingles: int = BUCKET_SHINGLES,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id)`` for each document.

    Two documents are linked if the Jaccard similarity of their distinct shingles is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. Text is split
    on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle; a null or blank text has no shingles and is never linked. Rows are deduplicated by id;
    rows with a null id and any other columns are ignored.
    """
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < threshold_ratio <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = deduplicate_by_id(select_texts(docs))
    with ScratchSpace() as scratch:
        sets = build_ordered_sets(
            texts, words_per_shingle, threshold_ratio, bucket_shingles
        )
        sets = scratch.keep(sets, "shingle-sets")
        postings = scratch.keep(
            _build_prefix_postings(sets, threshold_ratio), "prefixes"
        )

        # With a single probe set per host, smaller tiles add no replication on the build side.
        edges = _find_similarity_edges(
            _center_join_roles(postings),
            sets,
            threshold_ratio,
            max(1, tile_tokens // 16),
        )
        roots = connected_components(edges)
        postings = scratch.keep(
            _with_component_labels(postings.drop("centre"), roots), "labelled-prefixes"
        )
        edges = _find_similarity_edges(
            _cross_component_roles(postings), sets, threshold_ratio, tile_tokens
        )
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))
        shingle_counts = sets.select("doc_id", col("size").alias("n_shingles"))
        groups = _with_component_labels(shingle_counts, roots).withColumnRenamed(
            "label", "component_id"
        )
        return ScratchTable(groups, "similar-groups").rows
