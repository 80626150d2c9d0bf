"""Pack many small integer records into one Spark row, for shuffles with a record per corpus word.

A Spark row of three longs takes 36 bytes, six times the size of the word it describes. To reduce
shuffle size, each task varint-encodes all its records for one ``address`` into a single row, called
a *message*, and Spark groups the messages by address. ``sender`` distinguishes the record types
sent to the same address.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from beatledger.llm.arrays import (
    to_binary_array,
    blocks,
    hash_bucket,
    bytes_of,
    lengths_to_offsets,
    runs,
    stable_argsort,
)

MESSAGE_SCHEMA = "address BIGINT, sender BIGINT, records BIGINT, content BINARY"
MESSAGE_COLUMNS = [column.split()[0] for column in MESSAGE_SCHEMA.split(",")]

_ADDRESSES_PER_TASK = 8


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, returning the bytes and their offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= np.uint64(1 << bits)
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        if not has_more.all():
            pending = np.flatnonzero(has_more)
            values = values[pending]
            positions = positions[pending]
        values = values >> np.uint64(7)
        positions = positions + 1
    return data, offsets


def _decode(data: np.ndarray) -> np.ndarray:
    end_positions = np.flatnonzero(data <= 0x7F)
    values = data[end_positions].astype(np.int64)
    sizes = np.diff(end_positions, prepend=-1).astype(np.uint8)
    for size in range(2, int(sizes.max(initial=0)) + 1):
        indices = np.flatnonzero(sizes == size)
        positions = end_positions[indices]
        decoded = values[indices]
        for _ in range(size - 1):
            positions -= 1
            decoded <<= 7
            decoded |= data[positions] & 0x7F
        values[indices] = decoded
    return values


def pack(addresses: np.ndarray | int, *fields: np.ndarray, sender: int = 0) -> pa.Table:
    """Pack records into one message per address, preserving their order.

    Any 64-bit integers are supported, but small positive values are the most compact. The first
    field is delta- and zigzag-encoded, so it should be one that changes slowly.
    """
    addresses = np.broadcast_to(np.int64(addresses), len(fields[0]))
    order = stable_argsort(addresses)
    bounds = runs(addresses[order])
    first_rows = order[bounds[:-1]]
    records = np.empty((len(order), len(fields)), np.int64)
    deltas = np.diff(fields[0][order], prepend=0)
    deltas[bounds[:-1]] = fields[0][first_rows]
    records[:, 0] = (deltas << 1) ^ (deltas >> 63)
    for index, field in enumerate(fields[1:], 1):
        records[:, index] = field[order]
    data, offsets = _encode(records.ravel().view(np.uint64))
    return pa.table(
        {
            "address": addresses[first_rows],
            "sender": np.full(len(first_rows), sender, np.int64),
            "records": np.diff(bounds),
            "content": to_binary_array(data, offsets[bounds * len(fields)]),
        }
    )


def unpack(messages: pa.Table) -> np.ndarray:
    """Decode one or more messages, in row order, into an array of shape ``(fields, records)``."""
    counts = messages["records"].to_numpy()
    fields = (
        _decode(bytes_of(messages["content"])[0]).reshape(counts.sum(), -1).T.copy()
    )
    prefix_sums = lengths_to_offsets(
        ((fields[0] >> 1) & (2**63 - 1)) ^ -(fields[0] & 1)
    )
    fields[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(counts)[:-1]], counts
    )
    return fields


def filter_by_sender(messages: pa.Table, sender: int) -> pa.Table:
    return messages.select(MESSAGE_COLUMNS).filter(
        messages["sender"].to_numpy() == sender
    )


def unpack_to_rows(messages: DataFrame, *column_names: str) -> DataFrame:
    """Explode messages into one Spark row per record, with the given column names."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "content"):
            yield pa.record_batch(list(unpack(block)), column_names)

    return messages.mapInArrow(
        unpack_batches, ", ".join(f"{name} BIGINT" for name in column_names)
    )


def compute_task_count(spark: SparkSession, n_addresses: int) -> int:
    """Return a task count that caps the addresses per task and avoids leaving cores idle."""
    cores = spark.sparkContext.defaultParallelism
    return max(-(-n_addresses // _ADDRESSES_PER_TASK), min(n_addresses, cores))


def group_by_address(messages: DataFrame, n_addresses: int) -> GroupedData:
    """Group messages by address.

    Addresses are assigned to tasks round-robin, because hash partitioning would balance them
    unevenly. Each task gets only a few addresses, regardless of corpus size.
    """
    n_tasks = compute_task_count(messages.sparkSession, n_addresses)
    with_task_id = messages.withColumn("task", (col("address") % n_tasks).cast("int"))
    return with_task_id.repartitionById(n_tasks, "task").groupBy("task", "address")


def document_bucket(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash document ids to addresses, keeping adjacent ids together for compact delta encoding."""
    return hash_bucket(doc_ids >> 3, n_buckets)
