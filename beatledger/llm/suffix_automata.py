"""Suffix automata over arbitrary alphabets, with vectorized greedy parsing of many texts."""

from bisect import bisect_left

import numpy as np

from beatledger.llm.arrays import lengths_to_offsets, segment_ids, ranges, segment_sums

# Transitions on symbols below this value use a dense table; the rest use a sparse sorted array.
_DENSE_ALPHABET_SIZE = 64
# Texts are first split into segments of this length and parsed in lockstep. Results are unaffected.
_SEGMENT_LENGTH = 512


def _build_transitions(symbols: list[int]) -> list[dict[int, int]]:
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        max_length.append(max_length[state] + 1)
        suffix_link.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            max_length.append(max_length[state] + 1)
            suffix_link.append(suffix_link[target])
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


class SuffixAutomaton:
    """Minimal automaton that recognizes every substring of a symbol sequence.

    Lookups are fastest for small symbol values. State 0 is the initial state. No valid transition
    leads to it, so 0 also serves as the sentinel for the end of a match.
    """

    def __init__(self, symbols: list[int]):
        transitions = _build_transitions(symbols)
        self.states = len(transitions)
        self._table = np.zeros(
            self.states * _DENSE_ALPHABET_SIZE, np.min_scalar_type(self.states)
        )
        sparse = {2**63 - 1: 0}
        for state, targets in enumerate(transitions):
            for symbol, target in targets.items():
                if symbol < _DENSE_ALPHABET_SIZE:
                    self._table[state * _DENSE_ALPHABET_SIZE + symbol] = target
                else:
                    sparse[state << 32 | symbol] = target
        self._rare_moves, self._rare_targets = np.array(sorted(sparse.items())).T.copy()

    def _move_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._table.take(
            states * _DENSE_ALPHABET_SIZE + symbols, mode="clip"
        )
        if len(sparse_idx := np.flatnonzero(symbols >= _DENSE_ALPHABET_SIZE)):
            keys = states[sparse_idx] << 32 | symbols[sparse_idx]
            idx = np.searchsorted(self._rare_moves, keys)
            next_states[sparse_idx] = self._rare_targets[idx] * (
                self._rare_moves[idx] == keys
            )
        return next_states

    def _walk_stretches(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the state after each symbol, assuming every segment starts a new phrase."""
        order = np.argsort(-sizes)
        steps = np.arange(sizes.max(initial=0))
        starts = starts[order]
        states = np.zeros(len(order), np.int64)
        path = np.zeros(len(symbols), self._table.dtype)
        for step, num_active in enumerate(
            np.searchsorted(-sizes[order], -steps).tolist()
        ):
            idx = starts[:num_active] + step
            path[idx] = states[:num_active] = self._move_all(
                states[:num_active], symbols.take(idx)
            )
        return path

    def _carry_over(
        self,
        symbols: np.ndarray,
        path: np.ndarray,
        boundaries: np.ndarray,
        text_ends: np.ndarray,
    ) -> None:
        """Propagate the actual state across each segment boundary, correcting ``path`` in place.

        Each correction stops once it converges with the path computed from the initial state.
        """
        arrays = symbols, path, self._table, self._rare_moves, self._rare_targets
        symbols, path, table, sparse_keys, sparse_targets = map(memoryview, arrays)
        for boundary, end in zip(boundaries.tolist(), text_ends.tolist()):
            state = path[boundary - 1]
            for pos in range(boundary, end):
                if (symbol := symbols[pos]) < _DENSE_ALPHABET_SIZE:
                    state = table[state * _DENSE_ALPHABET_SIZE + symbol]
                else:
                    idx = bisect_left(sparse_keys, key := state << 32 | symbol)
                    state = sparse_targets[idx] if sparse_keys[idx] == key else 0
                if state == path[pos]:
                    break
                path[pos] = state

    def count_phrases(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy parse of each of several concatenated texts.

        A phrase is the longest matching substring, with no length limit, plus the first
        mismatching symbol.
        """
        bounds = lengths_to_offsets(lengths)
        segment_counts = -(-lengths // _SEGMENT_LENGTH)
        text_idx = segment_ids(segment_counts)
        offsets = _SEGMENT_LENGTH * ranges(0, segment_counts)
        starts = bounds[text_idx] + offsets
        ends = bounds[text_idx + 1]
        path = self._walk_stretches(
            symbols, starts, np.minimum(ends - starts, _SEGMENT_LENGTH)
        )
        self._carry_over(symbols, path, starts[offsets > 0], ends[offsets > 0])
        path[bounds[1:][lengths > 0] - 1] = 0
        return segment_sums(path == 0, bounds)
