"""Task-level substring deduplication: select, sort and compare suffixes.

A *window* is a substring of length ``width``, the duplicate length being searched for. Its *anchor*
(minimizer) is the position whose short *prefix* has the lowest hash, so equal windows have the same
prefix at the same offset. A *segment* is the text spanned by consecutive windows sharing an anchor.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from beatledger.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    ranges,
    runs,
    stable_argsort,
)

# Number of windows per chunk during anchor selection, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Start, anchor and exclusive end positions of segments in a byte array."""

    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


def anchor_prefix_length(width: int) -> int:
    """Return a prefix length that is rare in typical text but leaves many windows per anchor."""
    return max(1, width // 6)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_changes(data: np.ndarray, width: int) -> np.ndarray:
    """Return three rows: the windows where the anchor changes, the anchors and prefix hashes."""
    prefix_len = anchor_prefix_length(width)
    size = _CHUNK_SIZE + width
    powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))[1:].view(np.int64)
    inverses = np.cumprod(np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)).view(
        np.int64
    )
    positions = np.arange(size)
    pos_mask = (1 << size.bit_length()) - 1
    chunk_changes = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(data) - width + 1, _CHUNK_SIZE):
        chunk = data[start : start + size - 1]
        cum_sums = lengths_to_offsets(chunk * powers[: len(chunk)])
        hashes = (cum_sums[prefix_len:] - cum_sums[:-prefix_len]) * inverses[
            : len(cum_sums) - prefix_len
        ]
        minima = _sliding_minimum(
            (hashes & ~pos_mask) | positions[: len(hashes)], width - prefix_len + 1
        )
        windows = runs(minima)[:-1]
        anchors = minima[windows] & pos_mask
        chunk_changes.append(
            np.stack([start + windows, start + anchors, hashes[anchors]])
        )
    changes = np.concatenate(chunk_changes, axis=1)
    return changes[:, runs(changes[1])[:-1]]


def find_segments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[Segments, np.ndarray]:
    """Return segments covering each window of each text exactly once, and their prefix hashes."""
    windows, anchors, prefix_hashes = _find_anchor_changes(data, width)
    past_last_window = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([windows, offsets, past_last_window]))
    bounds = bounds[runs(bounds)[:-1]]
    is_valid = (
        bounds[:-1]
        < past_last_window[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid] + width - 1
    anchor_idx = np.searchsorted(windows, starts, "right") - 1
    return Segments(starts, anchors[anchor_idx], ends), prefix_hashes[anchor_idx]


def find_duplicate_segments(
    data: np.ndarray, segments: Segments, prefix_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (earlier, later) index pairs of identical segments, as in copied or periodic text."""
    sizes = segments.ends - segments.starts
    order = np.lexsort((sizes, prefix_hashes))
    earlier, later = order[:-1], order[1:]
    is_candidate = (prefix_hashes[earlier] == prefix_hashes[later]) & (
        sizes[earlier] == sizes[later]
    )
    earlier = earlier[is_candidate]
    later = later[is_candidate]
    text = data.tobytes()
    pairs = zip(segments.starts[earlier], segments.starts[later], sizes[later])
    is_equal = np.fromiter(
        (text[a : a + size] == text[b : b + size] for a, b, size in pairs), bool
    )
    return earlier[is_equal], later[is_equal]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort matrix rows lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot in one column, and only the rows equal to the
    pivot advance to the next column. All active partitions are split in one vectorized step.
    """
    order = np.arange(len(rows))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(rows)], [0]])
    while (is_active := (sizes > 1) & (depths < rows.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = ranges(starts, sizes)
        partition_ids = segment_ids(sizes)
        row_ids = order[positions]
        keys = rows[row_ids, depths[partition_ids]]
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][
            partition_ids
        ]
        subpartition_ids = 3 * partition_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = row_ids[stable_argsort(subpartition_ids)]
        counts = np.bincount(subpartition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def _build_suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank, truncated at its end, and the longest common prefix (LCP) array."""
    padded_len = -(-width // 8) * 8
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(padded_len, np.uint8)]), padded_len
    )[starts]
    rows *= np.arange(padded_len) < (ends - starts)[:, None]
    order = multikey_quicksort(rows.view(">u8").astype(np.uint64))
    differs = rows[order[1:]] != rows[order[:-1]]
    return np.argsort(order), np.where(
        differs.any(axis=1), differs.argmax(axis=1), padded_len
    )


def _flagged_windows(flags: np.ndarray, anchors: np.ndarray, width: int) -> Segments:
    """Return the runs of flagged windows, given a mask indexed by (anchor offset, segment)."""
    segment_idx, edges = np.nonzero(
        np.diff(flags, axis=0, prepend=False, append=False).T
    )
    anchors = anchors[segment_idx[::2]]
    return Segments(anchors - edges[1::2] + 1, anchors, anchors - edges[::2] + width)


def compare_bucket(
    data: np.ndarray, segments: Segments, width: int
) -> tuple[Segments, Segments]:
    """Return the duplicate windows and the boundary windows in one bucket of sorted suffixes.

    Two windows are equal if their texts match far enough after and before the anchor, which is
    checked with a forward and a reverse suffix array. A window can have a duplicate in another
    bucket only if it matches this bucket's first or last suffix after the anchor. One
    representative of each distinct boundary window is returned.
    """
    starts, anchors, ends = segments
    rank_after, lcp_after = _build_suffix_array(data, anchors, ends, width)
    rank_before, lcp_before = _build_suffix_array(
        data[::-1], len(data) - anchors, len(data) - starts, width
    )
    min_offsets = width - (ends - anchors)
    max_offsets = anchors - starts
    is_duplicate, is_boundary = np.zeros((2, max_offsets.max() + 1, len(anchors)), bool)
    for offset in range(max_offsets.max() + 1):
        active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        classes = lengths_to_offsets(lcp_after < width - offset)
        class_after = classes[rank_after[active]]
        class_before = lengths_to_offsets(lcp_before < offset)[rank_before[active]]
        order = stable_argsort(class_before)
        order = order[stable_argsort(class_after[order])]
        bounds = runs(class_after[order], class_before[order])
        sizes, heads = np.diff(bounds), order[bounds[:-1]]
        is_duplicate[offset, active[order]] = np.repeat(sizes > 1, sizes)
        is_boundary[offset, active[heads]] = (class_after[heads] == 0) | (
            class_after[heads] == classes[-1]
        )
    return _flagged_windows(is_duplicate, anchors, width), _flagged_windows(
        is_boundary, anchors, width
    )
