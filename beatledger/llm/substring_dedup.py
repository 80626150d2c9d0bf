"""Remove all occurrences of long repeated substrings using a sparse suffix array.

Sorting every suffix would shuffle hundreds of times the corpus size. Identical windows share an
anchor (see ``suffix_buckets``), so only suffixes at anchors are needed, and only those whose prefix
key (``lead``) is not unique. Both filters are lossless, and every repeat is verified byte for byte.

1. Suffixes are range-partitioned by their leading bytes using sampled splitters. Ties are broken
   by position, so even a passage found in a third of the documents spreads over many buckets.
2. Each bucket is sorted with multikey quicksort, and adjacent suffixes are compared.
3. Windows on a bucket boundary go through the same steps reversed, which separates those that only
   match after the anchor. The few that are on a boundary in both passes are compared with a join.

A repeated passage of many short words can still have too few bytes to be removed. The same steps
detect such passages by replacing each word with its fixed-width fingerprint.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    substr,
    substring,
    transform,
)

from beatledger.llm.arrays import blocks, bytes_of, to_list_array, lengths_to_offsets
from beatledger.llm.corpus import (
    compute_bucket_count,
    deduplicate_by_id,
    split_by_ids,
    select_texts,
)
from beatledger.llm.scratch import ScratchSpace, ScratchTable
from beatledger.llm.suffix_buckets import (
    Segments,
    compare_bucket,
    find_segments,
    find_duplicate_segments,
    anchor_prefix_length,
    merge_spans,
)
from beatledger.llm.words import fingerprint_words
from beatledger.operators.relational import salted_join

WINDOW_BYTES = 400
PASSAGE_WORDS = 51
BUCKET_BYTES = 12 << 20

_FINGERPRINT_BYTES = 8

# Spark picks range splitters from a sample collected on the driver. Suffixes are long, so sample 20
# per bucket instead of the default 100, and about this many in total when there are many buckets.
_SPLITTER_SAMPLE_SIZE = 20_000
_RANGE_SAMPLE_SIZE_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition"

_SPANS_TYPE = "ARRAY<STRUCT<start BIGINT, end BIGINT>>"
_SEGMENT_INDEX_SCHEMA = f"""doc_id BIGINT, twins {_SPANS_TYPE},
    stretches ARRAY<STRUCT<start BIGINT, anchor BIGINT, end BIGINT, lead BIGINT>>"""
_SEGMENT_SCHEMA = "doc_id BIGINT, start BIGINT, anchor BIGINT, end BIGINT, bytes BINARY"

Batches = Iterator[pa.RecordBatch]
# Returns the concatenated bytes to search for repeats, and each text's offset within them.
TextReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _fingerprint_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    fingerprints, counts = fingerprint_words(texts)
    return fingerprints.view(np.uint8), lengths_to_offsets(counts) * _FINGERPRINT_BYTES


def _group_by_text(rows: np.ndarray, texts: int, **fields: np.ndarray) -> pa.Array:
    """Group records into one list per text. The records must already be sorted by row index."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        records, lengths_to_offsets(np.bincount(rows, minlength=texts))
    )


def _merge_spans_by_text(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: int
) -> pa.Array:
    """Merge each text's spans into maximal contiguous ranges."""
    starts, ends = merge_spans((rows << 32) + starts, (rows << 32) + ends)
    return _group_by_text(
        starts >> 32, texts, start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF
    )


def _fields(list_array: pa.Array, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices followed by the named fields."""
    rows = pc.list_parent_indices(list_array)
    records = list_array.flatten()
    return [rows.to_numpy(), *(records.field(name).to_numpy() for name in names)]


def _slice_segment_bytes(
    data: np.ndarray, segments: Segments, step: int = 1
) -> pa.Array:
    text = data.tobytes()
    bounds = zip(segments.starts.tolist(), segments.ends.tolist())
    return pa.array([text[start:end][::step] for start, end in bounds], pa.binary())


def _to_segment_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["doc_id", "start", "anchor", "end", "bytes"])


def _index_segments(batches: Batches, read: TextReader, width: int) -> Batches:
    """Index each text's segments, deduplicating them within each block.

    Duplicates are recorded in ``twins`` immediately, and only one copy is passed downstream.
    """
    for block in blocks(batches):
        data, offsets = read(block["text"])
        segments, prefix_keys = find_segments(data, offsets, width)
        rows = np.searchsorted(offsets, segments.starts, "right") - 1
        starts, anchors, ends = (column - offsets[rows] for column in segments)
        earlier, later = find_duplicate_segments(data, segments, prefix_keys)
        dupes, keep = np.concatenate([earlier, later]), np.delete(
            np.arange(len(rows)), later
        )
        fields = {"start": starts, "anchor": anchors, "end": ends, "lead": prefix_keys}
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "twins": _merge_spans_by_text(
                    rows[dupes], starts[dupes], ends[dupes], len(block)
                ),
                "stretches": _group_by_text(
                    rows[keep],
                    len(block),
                    **{name: field[keep] for name, field in fields.items()},
                ),
            }
        )


def _extract_segments(batches: Batches, read: TextReader) -> Batches:
    for block in blocks(batches):
        data, offsets = read(block["text"])
        rows, *positions = _fields(block["stretches"], "start", "anchor", "end")
        segments = Segments(*(position + offsets[rows] for position in positions))
        yield _to_segment_batch(
            block["doc_id"].take(rows), *positions, _slice_segment_bytes(data, segments)
        )


def _find_candidate_segments(
    texts: DataFrame, read: TextReader, index_df: DataFrame
) -> DataFrame:
    """Return the segments whose prefix key (``lead``) is not unique, along with their bytes.

    The unique keys are found by aggregation and then excluded, which avoids joining on a hot
    key.
    """
    unique_df = (
        index_df.select("doc_id", posexplode("stretches.lead").alias("number", "lead"))
        .groupBy("lead")
        .agg(
            count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("number").alias("number"),
        )
        .filter(col("uses") == 1)
        .groupBy("doc_id")
        .agg(collect_list("number").alias("unique_ones"))
    )
    candidate_indices = array_except(
        sequence(lit(0), size("stretches") - 1), coalesce("unique_ones", array())
    )
    candidates = (
        index_df.filter(size("stretches") > 0)
        .join(unique_df, "doc_id", "left")
        .filter(col("unique_ones").isNull() | (size("unique_ones") < size("stretches")))
        .select(
            "doc_id",
            transform(candidate_indices, lambda i: col("stretches")[i]).alias(
                "stretches"
            ),
        )
    )
    candidates = ScratchTable(candidates, "shared-stretches").rows
    matched, _ = split_by_ids(texts, candidates)
    return matched.join(candidates, "doc_id").mapInArrow(
        partial(_extract_segments, read=read), _SEGMENT_SCHEMA
    )


def _sort_bucket(batches: Batches, width: int) -> Batches:
    """Sort one bucket, yielding repeated spans with null bytes and boundary segments with bytes.

    Boundary segments are mirrored: their bytes are reversed and their positions negated.
    """
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    bucket = pa.Table.from_batches(batches)
    data, offsets = bytes_of(bucket["bytes"])
    doc_ids = bucket["doc_id"].to_numpy()
    shifts = offsets[:-1] - bucket["start"].to_numpy()
    segments = Segments(offsets[:-1], bucket["anchor"].to_numpy() + shifts, offsets[1:])

    def to_doc_positions(bucket_segments: Segments) -> list[np.ndarray]:
        rows = np.searchsorted(offsets, bucket_segments.starts, "right") - 1
        return [doc_ids[rows], *(column - shifts[rows] for column in bucket_segments)]

    repeated, boundary = compare_bucket(data, segments, width)
    yield _to_segment_batch(
        *to_doc_positions(repeated), pa.nulls(len(repeated.starts), pa.binary())
    )
    ids, starts, anchors, ends = to_doc_positions(boundary)
    mirrored = -ends, -anchors - anchor_prefix_length(width), -starts
    yield _to_segment_batch(
        ids, *mirrored, _slice_segment_bytes(data, boundary, step=-1)
    )


def _range_sort_and_compare(
    segments: DataFrame, width: int, bucket_bytes: int
) -> ScratchTable:
    num_buckets = compute_bucket_count(
        segments, segments.count(), max(1, bucket_bytes // (2 * width))
    )
    suffix = substr("bytes", col("anchor") - col("start") + 1)
    partitioned = segments.repartitionByRange(num_buckets, suffix, "doc_id", "start")
    compared = partitioned.mapInArrow(
        partial(_sort_bucket, width=width), _SEGMENT_SCHEMA
    )
    samples_per_bucket = min(max(_SPLITTER_SAMPLE_SIZE // num_buckets, 3), 20)
    return ScratchTable(
        compared, "suffixes", {_RANGE_SAMPLE_SIZE_CONF: str(samples_per_bucket)}
    )


def _find_boundary_repeats(segments: DataFrame, width: int) -> DataFrame:
    windows = segments.withColumn(
        "place", explode(sequence("start", col("end") - width))
    )
    windows = windows.select(
        "doc_id",
        "place",
        substring("bytes", col("place") - col("start") + 1, width).alias("content"),
    )
    repeated = windows.groupBy("content").count().filter(col("count") > 1)
    return salted_join(windows, repeated, "content", spread_by="doc_id").select(
        "doc_id", col("place").alias("start"), (col("place") + width).alias("end")
    )


def _find_repeated_spans(
    texts: DataFrame,
    read: TextReader,
    width: int,
    bucket_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(doc_id, start, end)`` for each repeated span. Spans may overlap."""
    index_df = texts.mapInArrow(
        partial(_index_segments, read=read, width=width), _SEGMENT_INDEX_SCHEMA
    )
    index_df = scratch.keep(index_df, "outlines")
    candidates = ScratchTable(
        _find_candidate_segments(texts, read, index_df), "stretches"
    )
    forward_df = scratch.adopt(
        _range_sort_and_compare(candidates.rows, width, bucket_bytes)
    )
    candidates.discard()
    boundary_df = forward_df.filter(col("bytes").isNotNull())
    backward_df = scratch.adopt(
        _range_sort_and_compare(boundary_df, width, bucket_bytes)
    )
    span_dfs = [
        index_df.select("doc_id", inline("twins")),
        forward_df.filter(col("bytes").isNull()).select("doc_id", "start", "end"),
        backward_df.filter(col("bytes").isNull()).select(
            "doc_id", (-col("end")).alias("start"), (-col("start")).alias("end")
        ),
        _find_boundary_repeats(backward_df.filter(col("bytes").isNotNull()), width),
    ]
    return reduce(DataFrame.union, span_dfs)


def _find_repeated_passages(
    texts: DataFrame, min_words: int, bucket_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(doc_id, start, end)`` in word offsets for repeated passages. Spans may overlap.

    Bounds are rounded inwards because different words' fingerprints may share a prefix or suffix.
    """
    word_size = _FINGERPRINT_BYTES
    spans = _find_repeated_spans(
        texts, _fingerprint_bytes, min_words * word_size, bucket_bytes, scratch
    )
    start = ceil(col("start") / word_size)
    end = floor(col("end") / word_size)
    return spans.select("doc_id", start.alias("start"), end.alias("end"))


def _group_spans_by_document(spans_by_name: dict[str, DataFrame]) -> DataFrame:
    """Return one row per document that has spans, with an array column for each name."""
    span_dfs = [
        spans.select("doc_id", struct("start", "end").alias(name))
        for name, spans in spans_by_name.items()
    ]
    spans = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), span_dfs)
    return spans.groupBy("doc_id").agg(
        *(collect_list(name).alias(name) for name in spans_by_name)
    )


def _remove_spans(batches: Batches, reported: list[str]) -> Batches:
    """Remove ``spans`` from the texts. Spans in the ``reported`` columns are only merged."""
    for block in blocks(batches):
        spans, *reported_spans = (
            _merge_spans_by_text(*_fields(block[name], "start", "end"), len(block))
            for name in ("spans", *reported)
        )
        deduplicated = []
        for text, text_spans in zip(
            block["text"].cast(pa.binary()).to_pylist(), spans.to_pylist()
        ):
            bounds = [
                0,
                *(bound for span in text_spans for bound in span.values()),
                len(text),
            ]
            deduplicated.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        columns = {"doc_id": block["doc_id"], "spans": spans, "kept": deduplicated}
        yield pa.record_batch(columns | dict(zip(reported, reported_spans)))


def remove_repeats(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, spans, kept)`` per document: the removed spans and remaining UTF-8 bytes.

    A byte is removed if it is part of a ``width``-byte substring that also occurs at another
    position, in the same or another document, overlapping or not. All occurrences are removed, so
    no tie-breaking is needed, and a span may split a multi-byte character. Nothing is removed from
    null, empty or short texts. Rows with the same id are treated as one document and do not count
    as repeats of each other. Rows without an id and other columns are ignored.

    Setting ``passage_words`` appends a ``passages`` column, at the cost of a second search. It
    holds the maximal word ranges covered by repeated sequences of that many words, ignoring
    spacing and ASCII case. Ranges are zero-based word offsets into the input text with exclusive
    ends. They do not affect what is removed.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with ScratchSpace() as scratch:
        repeats = {
            "spans": _find_repeated_spans(texts, bytes_of, width, bucket_bytes, scratch)
        }
        if passage_words:
            repeats["passages"] = _find_repeated_passages(
                texts, passage_words, bucket_bytes, scratch
            )
        spans = ScratchTable(_group_spans_by_document(repeats), "repeats").rows
    _, *reported = repeats
    matched, unmatched = split_by_ids(texts, spans)
    schema = f"doc_id BIGINT, spans {_SPANS_TYPE}, kept BINARY"
    schema += "".join(f", {name} {_SPANS_TYPE}" for name in reported)
    remove_spans = partial(_remove_spans, reported=reported)
    deduplicated = matched.join(spans, "doc_id").mapInArrow(remove_spans, schema)
    return deduplicated.union(
        unmatched.select(
            "doc_id",
            array().alias("spans"),
            col("text").cast("binary").alias("kept"),
            *(array().alias(name) for name in reported),
        )
    )
