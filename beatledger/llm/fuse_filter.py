"""Static membership filter for 64-bit keys: about 18 bits per key, 1/65,536 false positive rate.

Implements the 3-wise binary fuse filter (Graf and Lemire, "Binary Fuse Filters: Fast and Smaller
Than Xor Filters", 2022). Each key hashes to one slot in each of three consecutive segments, and
the XOR of those slots equals the key's fingerprint.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

from beatledger.llm.arrays import hash_bucket, mix64


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    slots: np.ndarray

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slot indices and the fingerprint of each key."""
        hashes = mix64(mix64(keys) + self.seed)
        first_segment = hash_bucket(hashes, len(self.slots) // self.segment_length - 2)
        offsets = (hashes[:, None] >> np.array([16, 32, 48])) & (
            self.segment_length - 1
        )
        slot_indices = (
            first_segment[:, None] + np.arange(3)
        ) * self.segment_length + offsets
        return slot_indices, hashes.astype(np.uint16)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with no false negatives and rare false positives."""
        slot_indices, fingerprints = self.locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints


def _peel(
    slot_indices: np.ndarray, num_slots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively peel keys from singleton slots, returning each round's key and slot indices."""
    slot_counts = np.bincount(slot_indices.ravel(), minlength=num_slots)
    key_index_sums = np.zeros(num_slots, np.int64)
    np.add.at(
        key_index_sums, slot_indices.ravel(), np.arange(len(slot_indices)).repeat(3)
    )
    rounds = []
    singletons = np.flatnonzero(slot_counts == 1)
    while len(singletons):
        key_indices, first_indices = np.unique(
            key_index_sums[singletons], return_index=True
        )
        rounds.append((key_indices, singletons[first_indices]))
        affected_slots = slot_indices[key_indices].ravel()
        np.subtract.at(slot_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, key_indices.repeat(3))
        singletons = affected_slots[slot_counts[affected_slots] == 1]
    return rounds


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from a set of keys. Key order and duplicates do not affect the result."""
    keys = np.unique(keys)
    num_keys = max(len(keys), 2)
    # The segment length and space overhead follow the paper's recommendations.
    segment_length = 1 << min(16, int(math.log(num_keys, 3.33) + 2.25))
    capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
    num_slots = max(3, math.ceil(capacity / segment_length)) * segment_length
    for seed in itertools.count():
        fuse_filter = FuseFilter(seed, segment_length, np.zeros(num_slots, "<u2"))
        slot_indices, fingerprints = fuse_filter.locate(keys)
        rounds = _peel(slot_indices, num_slots)
        if sum(len(peeled) for peeled, _ in rounds) == len(keys):
            break
    for peeled, assigned_slots in reversed(rounds):
        other_slots_xor = np.bitwise_xor.reduce(
            fuse_filter.slots[slot_indices[peeled]], axis=1
        )
        fuse_filter.slots[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
    return fuse_filter
