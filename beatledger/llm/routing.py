"""Route messages to any number of shards at a nearly constant cost per record.

A task packs a few megabytes at a time. Partitioning that directly across millions of shards would
produce single-record messages. Instead, each message goes to one of at most ``fan_out`` shard
ranges, where a relay stage merges the messages from many tasks and repacks them for narrower
ranges, until each range is a single shard. Up to ``fan_out`` shards need no relay, and each relay
stage multiplies that limit by ``fan_out``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from beatledger.llm.arrays import blocks, hash_bucket, runs
from beatledger.llm.parcels import (
    MESSAGE_SCHEMA,
    group_by_address,
    pack,
    compute_task_count,
    unpack,
)

# At this fan-out a message holds about five records, and its row overhead costs as much as a relay.
FAN_OUT = 1 << 16

Batches = Iterator[pa.RecordBatch]


def _pack_shard_ranges(
    width: int, shard_ids: np.ndarray, fields: list[np.ndarray], sender: int
) -> pa.Table:
    """Pack messages for ranges of ``width`` shards, adding each record's offset if ``width > 1``."""
    if width == 1:
        return pack(shard_ids, *fields, sender=sender)
    return pack(shard_ids // width, *fields, shard_ids % width, sender=sender)


def _forward_messages(batches: Batches, width: int, next_width: int) -> Batches:
    for block in blocks(batches, "content"):
        addresses = block["address"].to_numpy()
        senders = block["sender"].to_numpy()
        for start, end in pairwise(runs(addresses, senders)):
            messages = block.slice(start, end - start)
            if senders[start] < 0:
                yield messages
                continue
            *fields, shard_offsets = unpack(messages)
            shard_ids = addresses[start] * width + shard_offsets
            yield from _pack_shard_ranges(
                next_width, shard_ids, fields, senders[start]
            ).to_batches()


@dataclass(frozen=True)
class Route:
    """A multi-hop routing plan for ``shards`` shards, each small enough to fit in a task's memory."""

    shards: int
    fan_out: int = FAN_OUT

    @property
    def _widths(self) -> list[int]:
        """The number of shards per address at each hop, ending with 1."""
        n_hops = 1
        while self.fan_out**n_hops < self.shards:
            n_hops += 1
        branching_factor = next(
            n for n in range(1, self.fan_out + 1) if n**n_hops >= self.shards
        )
        return [branching_factor**hop for hop in reversed(range(n_hops))]

    def home(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to its shard id."""
        return hash_bucket(keys, self.shards)

    def pack(
        self, shard_ids: np.ndarray, *fields: np.ndarray, sender: int = 0
    ) -> pa.Table:
        """Pack first-hop messages. All records from one ``sender`` must have the same fields."""
        return _pack_shard_ranges(self._widths[0], shard_ids, list(fields), sender)

    def waves(self, max_waves: int) -> list[range]:
        """Split the shards into at most ``max_waves`` ranges, run in sequence to limit disk use."""
        width = self._widths[0]
        wave_size = width * -(-self.shards // (width * max_waves))
        return [
            range(start, start + wave_size)
            for start in range(0, self.shards, wave_size)
        ]

    def bound_for(self, wave: range) -> Column:
        """Return a predicate for first-hop messages addressed to the shards in ``wave``."""
        return (col("address") * self._widths[0]).between(wave.start, wave.stop - 1)

    def relayed(self, messages_df: DataFrame) -> DataFrame:
        """Relay first-hop messages until each targets a single shard. Output order is undefined.

        Messages with a negative sender already have their final address and pass through unchanged.
        """
        n_tasks = compute_task_count(messages_df.sparkSession, self.shards)
        for width, next_width in pairwise(self._widths):
            # A retried task may pack its records differently, but routes them to the same partitions.
            salt = spark_partition_id() % max(1, n_tasks * width // self.shards)
            shuffled_df = messages_df.repartition(n_tasks, "address", salt)
            repack = partial(_forward_messages, width=width, next_width=next_width)
            messages_df = shuffled_df.sortWithinPartitions(
                "address", "sender"
            ).mapInArrow(repack, MESSAGE_SCHEMA)
        return messages_df

    def deliver(
        self,
        messages_df: DataFrame,
        handler: Callable[[pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
        resident: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``handler`` once per shard on its incoming and ``resident`` messages."""
        messages_df = self.relayed(messages_df)
        if resident is not None:
            messages_df = messages_df.union(resident)
        return group_by_address(messages_df, self.shards).applyInArrow(
            lambda rows: handler(rows), schema
        )
