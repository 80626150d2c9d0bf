"""Pack tokenized documents into as few training sequences as possible, splitting only long ones.

Only the histogram of chunk lengths is collected to the driver. The plan built from it (see
``packing_plan``) assigns a sequence and offset to the n-th chunk of each length, so the executors
only need to number the chunks within each length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from beatledger.llm.arrays import (
    to_binary_array,
    blocks,
    lengths_to_offsets,
    segment_ids,
    ranges,
)
from beatledger.llm.corpus import WorkerCachedModel, deduplicate_by_id, select_texts
from beatledger.llm.packing_plan import SequenceLayout, plan_sequences
from beatledger.llm.scratch import ScratchTable
from beatledger.llm.token_ids import WordwiseEncoder

CAPACITY = 2048
END_ID = 0

_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first", "count", "copies", "first_sequence", "first_offset"],
        "int64",
    )
)


def _build_library_encoder(tokenizer_json: str) -> WordwiseEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return WordwiseEncoder(encode, special_tokens)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``piece`` is the chunk index and ``ids``
    holds little-endian uint32 token ids. ``end_id`` is appended to every document, so a null or
    empty text yields only that id. When a document is split, only its first chunk may be shorter
    than the capacity. Rows are deduplicated by id; rows with a null id and other columns are
    ignored.
    """
    encoder = WorkerCachedModel(
        docs.sparkSession, _build_library_encoder, tokenizer_json
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, offsets = encoder.get().encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            rows = segment_ids(chunk_counts)
            chunk_indices = ranges(0, chunk_counts)
            ends = (
                doc_lengths[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return deduplicate_by_id(select_texts(docs)).mapInArrow(chunk_batches, schema)


def _slots(plan: Sequence[SequenceLayout], capacity: int) -> pa.Table:
    """Build a lookup table of each plan entry's chunk number range, first sequence and offset."""
    slots = []
    assigned = [0] * (capacity + 1)
    sequence_id = 0
    for n_sequences, contents in plan:
        offset = 0
        for length, copies in contents:
            slots.append(
                (
                    length,
                    assigned[length],
                    n_sequences * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += n_sequences * copies
            offset += length * copies
        sequence_id += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_SCHEMA)).T), _SLOT_SCHEMA
    )


def _number_chunks_by_length(chunks: DataFrame) -> DataFrame:
    """Number the chunks of each length from 0, salting the window since lengths can be skewed."""
    n_salts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = chunks.select(
        struct("*").alias("piece"),
        "length",
        pmod(xxhash64("doc_id", "piece"), n_salts).alias("lane"),
    )
    length_window = Window.partitionBy("length").orderBy("lane")
    preceding_count = F.sum("count").over(length_window) - col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    salt_window = Window.partitionBy("length", "lane").orderBy(
        "piece.doc_id", "piece.piece"
    )
    return salted.join(salt_offsets, ["length", "lane"]).select(
        "piece",
        "length",
        (col("before") + row_number().over(salt_window) - 1).alias("number"),
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns are
    preserved, but any existing ``sequence_id`` or ``offset`` is replaced. Chunks of equal length
    are placed based on their ids, so packing is deterministic for the same input and settings.
    """
    chunks = ScratchTable(chunks.drop("sequence_id", "offset"), "pieces").rows
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(
            f"{demand[0]} pieces do not have a length from 1 to {capacity}"
        )
    slots = chunks.sparkSession.createDataFrame(
        _slots(plan_sequences(demand), capacity)
    )
    index_in_slot = col("number") - col("first")
    copies = col("copies")
    return (
        _number_chunks_by_length(chunks)
        .join(broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (index_in_slot < col("count")))
        .select(
            "piece.*",
            (col("first_sequence") + floor(index_in_slot / copies)).alias(
                "sequence_id"
            ),
            (col("first_offset") + index_in_slot % copies * col("length")).alias(
                "offset"
            ),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
