"""Trie-based Jaccard similarity join of two lists of sets with a global token order.

Sets with a common prefix share a path, so that prefix's overlap with a probe is computed only once.
A subtree is pruned for a probe that could not reach the threshold even if all remaining tokens of
the probe, or of the subtree's sets, matched.

With a threshold of p/q, sets of sizes m and n are similar when (p + q) * overlap >= p * (m + n).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from beatledger.llm.arrays import factorize, segment_ids

# Probes traverse the trie in batches sized to fit a token-by-probe matrix of this many cells.
_MAX_TABLE_CELLS = 1 << 22


class OrderedSet(NamedTuple):
    """A set produced by ``shingle_sets``. Sets that share a ``label`` are already connected."""

    label: int
    size: int
    tokens: np.ndarray
    frequencies: np.ndarray
    weights: np.ndarray


class _Node:
    """A trie node for sorted sets ``first`` to ``last - 1``, whose shared prefix ends in ``edge``."""

    def __init__(self, tree: "PrefixTree", first: int, last: int, parent_depth: int):
        self._tree = tree
        self.first = first
        self.last = last
        path = tree.paths[first]
        self.depth = int(tree.common[first : last - 1].min(initial=len(path)))
        self.edge = path[parent_depth : self.depth]
        self.smallest = tree.sizes[first:last].min()
        # Upper bound on what a subtree set's suffix adds to a probe's score, net of its size cost.
        prefix_weight = tree.weights[path[:parent_depth]].sum()
        self.credit = tree.credits[first:last].max() - tree.gain * prefix_weight
        self.ending = first + np.flatnonzero(tree.lengths[first:last] == self.depth)

    def children(self) -> Iterator["_Node"]:
        first = self.first + len(self.ending)
        if first < self.last:
            diverges = self._tree.common[first : self.last - 1] == self.depth
            split_points = first + 1 + np.flatnonzero(diverges)
            for start, end in pairwise([first, *split_points.tolist(), self.last]):
                yield _Node(self._tree, start, end, self.depth)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length


class PrefixTree:
    """A compressed trie over paths of token ranks. Nodes are created lazily during traversal."""

    def __init__(
        self,
        paths: list[np.ndarray],
        sizes: np.ndarray,
        weights: np.ndarray,
        threshold: Fraction,
    ):
        sort_keys = [path.astype(">u4").tobytes() for path in paths]
        self.order = np.array(sorted(range(len(paths)), key=sort_keys.__getitem__))
        self.paths, self.sizes = [paths[i] for i in self.order], sizes[self.order]
        self.weights = weights
        self.cost = threshold.numerator
        self.gain = threshold.numerator + threshold.denominator
        self.lengths = np.array([len(path) for path in self.paths])
        self.common = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self.paths)], np.int64
        )
        path_weights = np.array([weights[path].sum() for path in self.paths])
        self.credits = self.gain * path_weights - self.cost * self.sizes

    def connect(
        self,
        paths: list[np.ndarray],
        sizes: np.ndarray,
        labels: np.ndarray,
        first_probe: int,
    ) -> None:
        """Relabel each probe and all stored sets similar to it with their minimum label.

        ``labels`` is updated in place. It holds the stored sets' labels first, and the labels of
        this batch of probes from index ``first_probe``.
        """
        probe_weights = np.zeros((len(self.weights), len(paths)), np.int32)
        ranks = np.concatenate(paths)
        probe_weights[ranks, segment_ids(np.array([len(path) for path in paths]))] = (
            self.weights[ranks]
        )
        suffix_weights = probe_weights[::-1].cumsum(axis=0, dtype=np.int32)[::-1]

        # A probe's score is gain * overlap so far - cost * probe size.
        stack = [
            (
                _Node(self, 0, len(self.paths), 0),
                np.arange(len(paths)),
                -self.cost * sizes,
            )
        ]
        while stack:
            node, probes, scores = stack.pop()
            is_candidate = scores + node.credit >= 0
            if len(node.edge):
                max_gain = self.gain * suffix_weights[node.edge[0], probes].astype(
                    np.int64
                )
                is_candidate &= scores + max_gain >= self.cost * node.smallest
            subtree_labels = labels[self.order[node.first : node.last]]
            if subtree_labels.min() == subtree_labels.max():
                is_candidate &= labels[first_probe + probes] != subtree_labels[0]
            if not is_candidate.any():
                continue
            probes = probes[is_candidate]
            scores = scores[is_candidate] + self.gain * probe_weights[
                node.edge[:, None], probes
            ].sum(axis=0)
            # Sets ending at this node differ only in size, so all matches here form one component.
            matched_sets = node.ending[
                self.cost * self.sizes[node.ending] <= scores.max()
            ]
            if len(matched_sets):
                matched_probes = probes[
                    scores >= self.cost * self.sizes[matched_sets].min()
                ]
                merged_labels = labels[
                    np.concatenate(
                        [self.order[matched_sets], first_probe + matched_probes]
                    )
                ]
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
            stack += [(child, probes, scores) for child in node.children()]


def join_sets(
    stored: Sequence[OrderedSet], probes: Sequence[OrderedSet], threshold: Fraction
) -> set[tuple[int, int]]:
    """Return ``(label, smaller label)`` edges with the same connectivity as all similar pairs."""
    if not stored or not probes:
        return set()
    input_labels, sizes, tokens, frequencies, weights = zip(*stored, *probes)
    vocabulary, codes = factorize(np.concatenate(tokens))
    token_frequencies, token_weights = np.zeros((2, len(vocabulary)), np.int64)
    token_frequencies[codes], token_weights[codes] = np.concatenate(
        frequencies
    ), np.concatenate(weights)
    order = np.argsort(token_frequencies, kind="stable")
    paths = np.split(np.argsort(order)[codes], np.cumsum(list(map(len, tokens)))[:-1])
    labels = np.array(input_labels)
    sizes = np.array(sizes)

    tree = PrefixTree(
        paths[: len(stored)], sizes[: len(stored)], token_weights[order], threshold
    )
    batch_size = max(1, _MAX_TABLE_CELLS // len(vocabulary))
    for start in range(len(stored), len(paths), batch_size):
        tree.connect(
            paths[start : start + batch_size],
            sizes[start : start + batch_size],
            labels,
            start,
        )
    return {(old, new) for old, new in zip(input_labels, labels.tolist()) if old != new}
