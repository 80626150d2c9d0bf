"""Naive pure-Python reference implementations used to verify operator output."""

import math
import re
from collections import Counter, defaultdict

from tests.llm.corpora import tokenize_lowercase


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_all_runs(words, min_words, min_repeats):
    """Return ``(start, length, period)`` for every repeating run, sorted by start and period."""
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    min_periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def collapsed(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def extract_alphabetic_tokens(text):
    return re.findall("[a-zÀ-ÿ]+", " ".join(tokenize_lowercase(text)))


def find_spelling_groups(counts, min_letters=6, min_uses=5):
    """Return ``(word, form, root, n, n_near, form_n)`` by enumerating all one-character edits."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_letters and n >= min_uses
    }
    letters = ["", *set("".join(counts))]
    neighbors = {}
    forms = {}
    for word in counts:
        edits = {
            word[:position] + letter + word[position + num_replaced :]
            for position in range(len(word) + 1)
            for letter in letters
            for num_replaced in (0, 1)
        }
        neighbors[word] = sorted(
            (edits & counts.keys()) - {word}, key=lambda w: (-counts[w], w)
        )
        if neighbors[word] and counts[neighbors[word][0]] >= 5 * counts[word]:
            forms[word] = neighbors[word][0]

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


class KneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, min_uses):
        self.order, self.min_uses = order, min_uses
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.uses = Counter(ngram[start:] for ngram in ngrams for start in range(order))
        adjusted_counts = Counter(ngrams) + Counter(ngram[1:] for ngram in self.uses)
        self.tokens = adjusted_counts.pop(())
        self.after = defaultdict(dict)
        for ngram, count in adjusted_counts.items():
            self.after[ngram[:-1]][ngram] = count
        self.spectrum = Counter(
            (len(ngram), count) for ngram, count in adjusted_counts.items()
        )
        self.shares = {}

    def grams(self, text):
        tokens = [*["<start> "] * (self.order - 1), *tokenize_lowercase(text), "<end> "]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discounts(self, length):
        n = [self.spectrum[length, count] for count in range(5)]
        if all(n[1:]):
            estimates = [
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return estimates
        return [0.5, 1.0, 1.5]

    def chance(self, ngram):
        if not ngram:
            return 1 / (self.tokens + 1)
        if ngram[:-1] not in self.shares:
            counts = self.after[ngram[:-1]]
            discounts = self.discounts(len(ngram))
            total = sum(counts.values())
            discounted_probs = {
                candidate: (count - discounts[min(count, 3) - 1]) / total
                for candidate, count in counts.items()
                if self.uses[candidate] >= self.min_uses
            }
            self.shares[ngram[:-1]] = discounted_probs, 1 - sum(
                discounted_probs.values()
            )
        discounted_probs, backoff = self.shares[ngram[:-1]]
        return discounted_probs.get(ngram, 0) + backoff * self.chance(ngram[1:])

    def log10_prob(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


def text_measures(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
