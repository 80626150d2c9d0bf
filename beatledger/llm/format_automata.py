"""Learn a string format as a probabilistic automaton by merging prefix-tree states.

Implements ALERGIA (Carrasco and Oncina, 1994). States transition on character classes but emit
individual characters, so a few hundred examples can capture both a fixed prefix and a random body.
"""

import math
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

_CHAR_CLASSES = (digits, "abcdef", ascii_lowercase[6:], "ABCDEF", ascii_uppercase[6:])
_CHAR_TO_CLASS = {
    char: char_class
    for char_class in (*_CHAR_CLASSES, *"+/_.=-")
    for char in char_class
}
_END_SYMBOL = ""
# Total pseudocount that each state assigns to a uniform prior over all characters.
_SMOOTHING = 0.5

ALPHABET = "".join(_CHAR_TO_CLASS)


class _State:
    def __init__(self):
        self.visits = 0
        self.emitted: Counter[str] = Counter()
        self.children: dict[str, _State] = {}

    def by_class(self) -> Counter:
        counts: Counter[str] = Counter()
        for char, count in self.emitted.items():
            counts[_CHAR_TO_CLASS.get(char, _END_SYMBOL)] += count
        return counts


class Automaton(NamedTuple):
    """Transition table mapping (state, character) to (log probability, next state). Starts at 0."""

    steps: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, text: str) -> float:
        """Return the log-likelihood of a string over ``ALPHABET``, including the end symbol."""
        total, state, transitions = 0.0, 0, self.steps
        for char in text:
            log_prob, state = transitions[state][char]
            total += log_prob
        return total + transitions[state][_END_SYMBOL][0]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in [*example, _END_SYMBOL]:
            state.visits += 1
            state.emitted[char] += 1
            if char != _END_SYMBOL:
                if _CHAR_TO_CLASS[char] not in state.children:
                    state.children[_CHAR_TO_CLASS[char]] = _State()
                state = state.children[_CHAR_TO_CLASS[char]]
    return root


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Check that two states and their successors have emission rates within the Hoeffding bound."""
    bound_scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        bound = bound_scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        for left_counts, right_counts in (
            (left.emitted, right.emitted),
            (left.by_class(), right.by_class()),
        ):
            for event in left_counts.keys() | right_counts.keys():
                if (
                    abs(
                        left_counts[event] / left.visits
                        - right_counts[event] / right.visits
                    )
                    > bound
                ):
                    return False
        shared_labels = left.children.keys() & right.children.keys()
        stack += [
            (left.children[label], right.children[label]) for label in shared_labels
        ]
    return True


def _merge_subtree(target: _State, subtree: _State) -> None:
    """Merge a subtree's counts into ``target`` and its corresponding successor states."""
    stack = [(target, subtree)]
    while stack:
        dest, source = stack.pop()
        dest.visits += source.visits
        dest.emitted.update(source.emitted)
        for label, child in source.children.items():
            if label in dest.children:
                stack.append((dest.children[label], child))
            else:
                dest.children[label] = child


def _emission_probabilities(state: _State) -> dict[str, float]:
    """Distribute each class's probability over its characters using Witten-Bell smoothing."""
    class_counts, probs = state.by_class(), {}
    for char in [*ALPHABET, _END_SYMBOL]:
        char_class = _CHAR_TO_CLASS.get(char, _END_SYMBOL)
        class_size = max(len(char_class), 1)
        class_count = class_counts[char_class]
        num_distinct = sum(member in state.emitted for member in char_class)
        prob_in_class = (
            (state.emitted[char] + num_distinct / class_size)
            / (class_count + num_distinct)
            if class_count
            else 0
        )
        pseudocount = _SMOOTHING / (len(ALPHABET) + 1)
        probs[char] = (class_count * prob_in_class + pseudocount) / (
            state.visits + _SMOOTHING
        )
    return probs


def _log_likelihood(target: _State, subtree: _State) -> float:
    probs = _emission_probabilities(target)
    return sum(count * math.log(probs[char]) for char, count in subtree.emitted.items())


def learn_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Learn an automaton from strings over ``ALPHABET``. Lower significance merges more states.

    The most visited frontier state is merged into the compatible retained state that gives it the
    highest likelihood, or is itself retained if none is compatible. Characters from a class that a
    state has never seen produce a self-loop.
    """
    retained = [_build_prefix_tree(sorted(examples))]
    while frontier := [
        (parent, label, child)
        for parent in retained
        for label, child in parent.children.items()
        if child not in retained
    ]:
        parent, label, state = max(frontier, key=lambda edge: edge[2].visits)
        compatible = [
            target
            for target in retained
            if _are_compatible(target, state, significance)
        ]
        if compatible:
            parent.children[label] = max(
                compatible, key=lambda target: _log_likelihood(target, state)
            )
            _merge_subtree(parent.children[label], state)
        else:
            retained.append(state)
    return Automaton(
        [
            {
                char: (
                    math.log(prob),
                    retained.index(state.children.get(_CHAR_TO_CLASS.get(char), state)),
                )
                for char, prob in _emission_probabilities(state).items()
            }
            for state in retained
        ]
    )
