"""64-bit word fingerprints for operators that count or compare words."""

import numpy as np
import pyarrow as pa

from beatledger.llm.arrays import (
    bytes_of,
    mix64,
    lengths_to_offsets,
    ranges,
    segment_sums,
)

# Approximate size of a word plus its separator. Only used to choose a corpus's bucket count.
BYTES_PER_WORD = 6

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def fingerprint_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all words in order, and the word count of each text.

    Words are split on ASCII whitespace. Only the letters A to Z are lowercased.
    """
    data, offsets = bytes_of(texts)
    in_word = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts

    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    int64_view = np.ndarray(len(data) + 1, "<i8", lowercased, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes together with their distance from the end of the word."""
        return mix64(
            (int64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            ^ mix64(remaining)
        )

    fingerprints = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_tail_chunks)
    chunk_offsets = 8 * ranges(1, num_tail_chunks)
    tail_hashes = hash_chunks(
        starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
    )
    fingerprints[long_words] += segment_sums(
        tail_hashes, lengths_to_offsets(num_tail_chunks)
    )
    return fingerprints, np.diff(np.searchsorted(starts, offsets))
