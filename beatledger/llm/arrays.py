"""NumPy and Arrow helpers shared by the task functions."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time, which bounds its memory use.
BLOCK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, modulo 2**64."""
    return np.diff(lengths_to_offsets(values)[offsets])


def grouped_sums(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Return the exact integer sum of each of ``size`` groups."""
    totals = np.zeros(size, np.int64)
    np.add.at(totals, group_ids, values.astype(np.int64, copy=False))
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def hash_bucket(keys: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Hash keys uniformly into ``0 .. num_buckets - 1``, for up to 2**31 buckets."""
    return ((mix64(keys) & 0xFFFFFFFF) * num_buckets) >> 32


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    encoded = pc.dictionary_encode(pa.array(values))
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]


def positions_in(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``known``, or -1 if it is absent."""
    indices = pc.index_in(pa.array(values), value_set=pa.array(known))
    return indices.fill_null(-1).to_numpy().astype(np.int64)


class Directory:
    """Index for repeated lookups of distinct, uniform 64-bit keys, bucketed by their high bits."""

    def __init__(self, known: np.ndarray):
        order = np.argsort(known)
        self._keys = np.append(known[order], np.iinfo(np.int64).max)
        self._places = np.append(order, -1)
        self._bits = len(known).bit_length()
        bucket_sizes = np.bincount(self._slots(known), minlength=2 << self._bits)
        self._firsts = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (63 - self._bits)) + (1 << self._bits)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the original ``known`` array, or -1 if it is absent."""
        cursors = self._firsts[self._slots(keys)].astype(np.int64)
        pending = np.flatnonzero(self._keys[cursors] < keys)
        while len(pending):
            cursors[pending] += 1
            pending = pending[self._keys[cursors[pending]] < keys[pending]]
        return np.where(self._keys[cursors] == keys, self._places[cursors], -1)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort integers in the range 0 to 2**31."""
    if values.max(initial=0) < 1 << 16:
        return np.argsort(values.astype(np.uint16), kind="stable")
    return np.sort((values << 32) | np.arange(len(values))) & 0xFFFFFFFF


def bytes_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment."""
    buffers = [None, pa.py_buffer((offsets * values.itemsize).astype(np.int32))]
    buffers.append(pa.py_buffer(np.ascontiguousarray(values)))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows that exceed ``size`` bytes by at most one row."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise(runs(starts // size)):
            yield batch.slice(start, end - start)
