"""Language identification by cross-parsing (after Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton built from labelled text. A document is parsed
greedily into phrases: the longest substring the automaton matches, plus the symbol that ends the
match. The encoding cost of a phrase is logarithmic in the length of the training text, which makes
phrase counts comparable across languages with different amounts of training data. The language with
the lowest total cost is predicted.

Only the training text is sampled. Every document is parsed in full, without a shuffle.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from beatledger.llm.arrays import blocks, lengths_to_offsets, segment_sums
from beatledger.llm.corpus import WorkerCachedModel, select_texts
from beatledger.llm.suffix_automata import SuffixAutomaton

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# A lower mean phrase length indicates a text with no letters, or mostly letters no language uses.
# A low score alone is no reason to reject: it indicates a short text or two competing languages.
MIN_PHRASE_LENGTH = 1.5

# Training sample limits: documents per language, characters per language and total characters.
SAMPLE_DOCS = 512
SAMPLE_CHARS = 32_000
MODEL_CHARS = 512_000

_PASSAGE_CHARS = 200
_OVERSAMPLING_FACTOR = 8
# Tolerance on a phrase count, as a multiple of its square root.
_SLACK = 2
# Symbol ids within a language: non-letter, out-of-alphabet letter, then the language's own letters.
_GAP, _FOREIGN, _FIRST_LETTER = 0, 1, 2


def _select_passages(
    candidates: list[tuple[str, str]], char_budget: int
) -> dict[str, str]:
    """Fill each language's budget, excluding passages that share a shingle with another language.

    Boilerplate in a sample would produce long matches and decide the prediction for every document
    that contains it.
    """

    def extract_shingles(passage: str) -> list[str]:
        words = passage.lower().split()
        return [" ".join(words[i : i + 6]) for i in range(len(words) - 5)]

    langs_by_shingle = defaultdict(set)
    for language, passage in candidates:
        for shingle in extract_shingles(passage):
            langs_by_shingle[shingle].add(language)
    samples = {}
    for language, group in groupby(candidates, itemgetter(0)):
        passages = [passage for _, passage in group]
        distinctive = [
            p
            for p in passages
            if all(len(langs_by_shingle[s]) == 1 for s in extract_shingles(p))
        ]
        samples[language] = " ".join(distinctive or passages)[
            : max(char_budget, _PASSAGE_CHARS)
        ]
    return samples


def build_language_samples(
    labelled: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_chars: int = SAMPLE_CHARS,
    model_chars: int = MODEL_CHARS,
) -> dict[str, str]:
    """Build a size-bounded training sample for each ``lang``, independent of input partitioning.

    Texts are hashed into ``sample_docs`` buckets per language, and one is sampled from each bucket.
    Their passages are then taken round-robin, so that neither duplicates nor one long text can
    dominate the sample. With many languages, ``model_chars`` is split evenly between them. Rows
    with a null label or no letters are ignored.
    """
    labelled = (
        labelled.select(
            col("lang").cast("string").alias("lang"),
            col("text").cast("string").alias("text"),
        )
        .filter(col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN))
        .withColumn("lot", xxhash64("text", "lang"))
    )
    buckets = labelled.groupBy("lang", pmod("lot", sample_docs).alias("urn"))
    sampled = (
        buckets.agg(F.min("lot").alias("lot"))
        .orderBy("lot")
        .limit(model_chars // 4)
        .toArrow()
    )
    if not len(sampled):
        return {}
    char_budget = max(
        1, min(sample_chars, model_chars // len(sampled["lang"].unique()))
    )
    sampled_hashes = labelled.sparkSession.createDataFrame(sampled.select(["lot"]))
    texts = labelled.join(broadcast(sampled_hashes), "lot", "left_semi").distinct()
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    usable_chunks = F.slice(
        F.filter(chunks, lambda text: text.rlike(LETTER_PATTERN)),
        1,
        char_budget // _PASSAGE_CHARS + 1,
    )
    passages = (
        texts.select("lang", posexplode(usable_chunks).alias("turn", "passage"))
        .groupBy("lang", "passage")
        .agg(F.min("turn").alias("turn"))
    )
    round_robin_window = (
        Window.partitionBy("lang")
        .orderBy("turn", xxhash64("passage"), "passage")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    passage_length = length("passage") + 1
    char_offset = F.sum(passage_length).over(round_robin_window) - passage_length
    ordered = passages.select("lang", char_offset.alias("filled"), "passage")
    candidates = sorted(
        ordered.filter(col("filled") < _OVERSAMPLING_FACTOR * char_budget).collect()
    )
    return _select_passages(
        [(row.lang, row.passage) for row in candidates], char_budget
    )


class _LanguageProfile(NamedTuple):
    symbols: np.ndarray
    automaton: SuffixAutomaton
    phrase_bits: float
    # Rejection threshold in phrases per symbol, midway between held-out and randomly permuted text.
    doubtful_rate: float


def _estimate_rejection_rate(sample: np.ndarray) -> float:
    """Estimate the phrases-per-symbol rejection threshold from a held-out half of the sample.

    That half is parsed against the rest, as is and permuted. Smaller samples get a wider margin.
    """
    train, held_out = np.array_split(sample, 2)
    texts = np.concatenate([held_out, np.random.default_rng(0).permutation(held_out)])
    mean_phrases = (
        SuffixAutomaton(train.tolist())
        .count_phrases(texts, np.full(2, len(held_out)))
        .mean()
    )
    return (mean_phrases + _SLACK * np.sqrt(mean_phrases)) / max(len(held_out), 1)


class CrossParser:
    """Language classifier with one suffix automaton per language, built from its sample text."""

    def __init__(self, samples: Mapping[str, str]):
        self.languages = sorted(samples)
        letters = sorted(filter(str.isalpha, set("".join(samples.values()).lower())))
        unicode_chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        self._numbers = np.where(np.char.isalpha(unicode_chars), _FOREIGN, _GAP).astype(
            np.int32
        )
        self._numbers[list(map(ord, letters))] = np.arange(len(letters)) + _FIRST_LETTER
        self._models = [
            self._learn(samples[language], len(letters)) for language in self.languages
        ]

    def _read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as letter ids, one separator after each word; return the ids and lengths."""
        lowered = [text.lower() + " " for text in texts]
        char_ids = self._numbers.take(
            np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
        )
        keep_mask = char_ids != _GAP
        keep_mask[1:] |= char_ids[:-1] != _GAP
        return char_ids[keep_mask], segment_sums(
            keep_mask, lengths_to_offsets(np.array(list(map(len, lowered))))
        )

    def _learn(self, sample: str, num_letters: int) -> _LanguageProfile:
        """Map a language's letters to symbols by descending frequency and build its automaton."""
        char_ids, _ = self._read([sample])
        letter_ids = [
            char_id
            for char_id, _ in Counter(char_ids[char_ids != _GAP].tolist()).most_common()
        ]
        alphabet_size = _FIRST_LETTER + num_letters
        symbols = np.full(
            alphabet_size, _FOREIGN, np.min_scalar_type(_FIRST_LETTER + len(letter_ids))
        )
        symbols[_GAP] = _GAP
        symbols[letter_ids] = _FIRST_LETTER + np.arange(len(letter_ids))
        encoded = symbols[char_ids]
        phrase_bits = np.log2((len(char_ids) + 1) * alphabet_size)
        return _LanguageProfile(
            symbols,
            SuffixAutomaton(encoded.tolist()),
            phrase_bits,
            _estimate_rejection_rate(encoded),
        )

    def identify(
        self, texts: list[str]
    ) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, confidence, mean phrase length and fit flag."""
        if not self.languages:
            zeros = np.zeros(len(texts))
            return [UNDETERMINED] * len(texts), zeros, zeros, zeros > 0
        char_ids, lengths = self._read(texts)
        phrase_counts = np.array(
            [
                m.automaton.count_phrases(m.symbols.take(char_ids), lengths)
                for m in self._models
            ]
        )
        phrase_bits = np.array([model.phrase_bits for model in self._models])
        costs = phrase_counts * phrase_bits[:, None]
        best = costs.argmin(axis=0)
        has_letters = lengths > 0
        best_counts = np.maximum(phrase_counts[best, np.arange(len(texts))], 1)
        rejection_counts = (
            lengths * np.array([model.doubtful_rate for model in self._models])[best]
        )
        # Treat "unknown language" as an extra class, scored at the rejection threshold.
        margins = costs.min(axis=0) - np.vstack(
            [costs, rejection_counts * phrase_bits[best]]
        )
        # The noise in a phrase count grows with its square root, so normalize the margins by that.
        confidence = np.exp2(-np.logaddexp2.reduce(margins / np.sqrt(4 * best_counts)))
        max_phrases = np.minimum(
            rejection_counts + _SLACK * np.sqrt(rejection_counts),
            lengths / MIN_PHRASE_LENGTH,
        )
        labels = [
            self.languages[i] if is_valid else UNDETERMINED
            for i, is_valid in zip(best, has_letters)
        ]
        return (
            labels,
            has_letters * confidence,
            lengths / best_counts,
            best_counts <= max_phrases,
        )


def identify_languages(docs: DataFrame, samples: Mapping[str, str]) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, phrase_length, fits)`` for each row, using only its text.

    ``score``, from 0 to 1, is the confidence in the prediction relative to the other languages and
    to random noise; ties are broken by language name. ``phrase_length`` is 1 for a script that the
    language does not use. ``fits`` is true unless the text is clearly closer to noise than to the
    predicted language, so short texts tend to pass. A null text or one without letters is labelled
    ``und``, scores 0 and does not fit, as does every text if ``samples`` is empty. Rows are not
    deduplicated, and other columns are ignored.
    """
    parser = WorkerCachedModel(docs.sparkSession, CrossParser, dict(samples))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            predictions = parser.get().identify(block["text"].to_pylist())
            column_names = ["doc_id", "lang_pred", "score", "phrase_length", "fits"]
            yield pa.record_batch([block["doc_id"], *predictions], column_names)

    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE, phrase_length DOUBLE, fits BOOLEAN"
    return select_texts(docs).mapInArrow(predict_batches, schema)
