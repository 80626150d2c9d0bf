"""Compute corpus-wide word n-gram counts for Kneser-Ney smoothing, for several models at once.

A text's *tokens* are its words plus an end marker, left-padded with start markers for context. An
*n-gram* is a column of integers: a model id followed by n token fingerprints. N-grams are
hash-partitioned into shards and aggregated one length at a time, longest first. Each shard then
sends its counts to the (n-1)-grams as their left and right extensions. Every task pre-aggregates
its records before the shuffle, so frequent n-grams do not become hot keys.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from beatledger.llm.arrays import (
    Directory,
    blocks,
    mix64,
    lengths_to_offsets,
    runs,
    grouped_sums,
)
from beatledger.llm.corpus import WorkerCachedModel
from beatledger.llm.parcels import (
    MESSAGE_SCHEMA,
    unpack_to_rows,
    pack,
    filter_by_sender,
    unpack,
)
from beatledger.llm.routing import Route
from beatledger.llm.scratch import ScratchSpace, ScratchTable
from beatledger.llm.words import fingerprint_words

# Flag bit set in every token fingerprint to distinguish it from a short code.
_WORD_FLAG = 1 << 62
START, END = ((mix64(np.arange(2)) & (_WORD_FLAG - 1)) | _WORD_FLAG).tolist()
_HASH_MULTIPLIER = 0x2545F4914F6CDD1B
# Words with a relative frequency above 1 / ``_MAX_CODEBOOK_WORDS`` are dictionary-encoded, which
# also bounds the codebook size. Frequencies are estimated from one in ``_CODEBOOK_SAMPLE_FACTOR``
# documents. The encoding only reduces shuffle size and does not affect the counts.
_MAX_CODEBOOK_WORDS = 1 << 21
_CODEBOOK_SAMPLE_FACTOR = 4
# Message types: n-gram counts, extension counts for contexts, retained n-grams, counts of counts.
_USES, _EXTENSIONS, _KEPT, _SPECTRUM = range(4)

Batches = Iterator[pa.RecordBatch]


class NgramCounts(NamedTuple):
    """Per-n-gram statistics. The highest-order n-grams populate only the first two fields."""

    uses: np.ndarray
    # Kneser-Ney adjusted count: distinct preceding tokens, or the raw count at the highest order.
    adjusted: np.ndarray
    # Aggregates over right extensions: raw minus adjusted counts, the adjusted counts of retained
    # extensions, and how many retained extensions have an adjusted count of 1, 2, and 3 or more.
    excess: np.ndarray | int = 0
    kept: np.ndarray | int = 0
    once: np.ndarray | int = 0
    twice: np.ndarray | int = 0
    more: np.ndarray | int = 0

    @property
    def total(self) -> np.ndarray:
        """The sum of all extensions' adjusted counts, derived without shuffling singletons."""
        return self.uses - self.excess


class NgramLevel(NamedTuple):
    """N-grams of one length: a message per shard, and counts of counts for adjusted counts 1-4."""

    kept: DataFrame
    spectrum: np.ndarray


def suffix_hashes(ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Hash each n-gram's suffixes of length 0, 1, 2 and so on, seeded by its model id."""
    hashes = [mix64(~np.arange(ngrams[0].max(initial=0) + 1)).take(ngrams[0])]
    for tokens in ngrams[:0:-1]:
        hashes.append((hashes[-1] + tokens) * _HASH_MULTIPLIER)
    return hashes


def assign_shards(hashes: np.ndarray, route: Route) -> np.ndarray:
    """Assign each n-gram to a shard using the upper 32 bits of its hash."""
    shard_ids = (hashes.view(np.uint64) >> 32).view(np.int64)
    shard_ids *= route.shards
    shard_ids >>= 32
    return shard_ids


def _assign_folds(words: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Assign each text to fold 0 or 1 by its 3-word MinHash, which most near-duplicates share."""
    shingles = np.zeros(len(words) + 1, np.int64)
    for shift in range(3):
        shingles[: max(len(words) - shift, 0)] += words[shift:]
        shingles *= _HASH_MULTIPLIER
    starts = lengths_to_offsets(word_counts)[:-1]
    spans = np.column_stack([starts, starts + np.maximum(word_counts - 2, 0)])
    return mix64(np.minimum.reduceat(shingles, spans.ravel())[::2]) & (word_counts > 2)


class NgramWindows:
    """Sliding windows of ``order`` tokens over a block's padded and concatenated texts.

    ``real`` masks the ``grams`` that lie within a single text: one window of only start markers,
    plus one per token. Each text lists two models in ``choices``, and its fold selects one.
    """

    def __init__(self, block: pa.RecordBatch, order: int):
        words, word_counts = fingerprint_words(block["text"])
        padded_lengths = word_counts + order + 1
        self.tokens = word_counts + 1
        offsets = lengths_to_offsets(padded_lengths)
        tokens = np.full(offsets[-1] + order, START)
        is_word = np.ones(len(tokens), bool)
        is_word[offsets[:, None] + np.arange(-1, order)] = False
        tokens[is_word] = (words & (_WORD_FLAG - 1)) | _WORD_FLAG
        tokens[offsets[1:] - 1] = END
        candidate_models = block["choices"].flatten().to_numpy().reshape(-1, 2)
        self.models = candidate_models[
            np.arange(len(block)), _assign_folds(words, word_counts)
        ]
        shifted = (tokens[shift:][: offsets[-1]] for shift in range(order))
        self.grams = [self.models.repeat(padded_lengths), *shifted]
        self.bounds = offsets
        self.real = np.ones(offsets[-1], bool)
        self.real[offsets[1:, None] - np.arange(1, order)] = False

    def due_in(self, wave: range, shard_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the valid n-grams whose shard is in the ``wave`` shard range."""
        return np.flatnonzero(
            self.real & (shard_ids >= wave.start) & (shard_ids < wave.stop)
        )


class Codebook:
    """Dictionary-encodes n-grams by replacing frequent words with short codes."""

    def __init__(self, frequent_words: np.ndarray):
        self._tokens = np.concatenate([[START, END], frequent_words])
        self._codes = Directory(self._tokens << 2)

    def shortened(self, ngrams: np.ndarray) -> list[np.ndarray]:
        codes = (self._codes.positions(tokens << 2) for tokens in ngrams[1:])
        return [
            ngrams[0],
            *(np.where(c < 0, tokens, c) for c, tokens in zip(codes, ngrams[1:])),
        ]

    def unpack(self, parcels: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Decode messages into n-grams of ``length`` tokens and their statistics."""
        ngrams, stats = np.split(unpack(parcels), [length + 1])
        codes = ngrams[1:]
        ngrams[1:] = np.where(
            codes < _WORD_FLAG, self._tokens.take(codes, mode="clip"), codes
        )
        return ngrams, stats


def build_codebook(texts: DataFrame) -> WorkerCachedModel:
    def count_words(batches: Batches) -> Batches:
        for block in blocks(batches):
            words = (
                np.sort(fingerprint_words(block["text"])[0] & (_WORD_FLAG - 1))
                | _WORD_FLAG
            )
            run_offsets = runs(words)
            yield pa.record_batch(
                {"word": words[run_offsets[:-1]], "uses": np.diff(run_offsets)}
            )

    sample = texts.filter(pmod(xxhash64("doc_id"), _CODEBOOK_SAMPLE_FACTOR) == 0)
    grouped_counts = sample.mapInArrow(count_words, "word BIGINT, uses BIGINT").groupBy(
        "word"
    )
    with ScratchSpace() as scratch:
        repeated_words = grouped_counts.agg(F.sum("uses").alias("uses")).filter(
            col("uses") > 1
        )
        word_counts = scratch.keep(repeated_words, "words")
        num_tokens = word_counts.agg(F.sum("uses")).first()[0] or 0
        frequent_words = word_counts.filter(
            col("uses") > num_tokens // _MAX_CODEBOOK_WORDS
        ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("uses", "descending"), ("word", "ascending")]
    )
    return WorkerCachedModel(
        texts.sparkSession, Codebook, frequent_words["word"].to_numpy()
    )


def _aggregate_ngrams(
    ngrams: np.ndarray, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group n-grams by hash, returning hashes, n-grams and summed statistics in hash order."""
    hashes = suffix_hashes(ngrams)[-1]
    sort_indices = np.argsort(hashes)
    group_starts = runs(hashes[sort_indices])[:-1]
    first_indices = sort_indices[group_starts]
    sums = np.add.reduceat(stats.take(sort_indices, axis=1), group_starts, axis=1)
    return hashes[first_indices], ngrams.take(first_indices, axis=1), sums


def _pack_ngrams_by_shard(
    route: Route, codec: Codebook, ngrams: np.ndarray, stats: np.ndarray
) -> pa.Table:
    hashes, ngrams, stats = _aggregate_ngrams(ngrams, stats)
    return route.pack(
        assign_shards(hashes, route), *codec.shortened(ngrams), *stats, sender=_USES
    )


def _partition_ngrams(
    batches: Batches, order: int, route: Route, codebook: WorkerCachedModel, wave: range
) -> Batches:
    for block in blocks(batches):
        windows = NgramWindows(block, order)
        indices = windows.due_in(
            wave, assign_shards(suffix_hashes(windows.grams)[-1], route)
        )
        ngrams = np.stack([tokens.take(indices) for tokens in windows.grams])
        yield from _pack_ngrams_by_shard(
            route, codebook.get(), ngrams, np.ones_like(ngrams[:1])
        ).to_batches()


def _pack_context_counts(
    route: Route, ngrams: np.ndarray, counts: NgramCounts, keep_mask: np.ndarray
) -> pa.Table:
    """Pack the n-grams' contributions to their contexts' statistics, keyed by context hash."""
    contributing = np.flatnonzero(
        (counts.adjusted > 0) & (keep_mask | (counts.uses > counts.adjusted))
    )
    raw, adjusted, keep_mask = (
        counts.uses[contributing],
        counts.adjusted[contributing],
        keep_mask[contributing],
    )
    count_masks = (
        keep_mask & (np.minimum(adjusted, 3) == count) for count in (1, 2, 3)
    )
    stats = np.stack([raw - adjusted, adjusted * keep_mask, *count_masks])
    hashes, _, stats = _aggregate_ngrams(ngrams[:-1].take(contributing, axis=1), stats)
    return route.pack(assign_shards(hashes, route), hashes, *stats, sender=_EXTENSIONS)


def _sum_extension_counts(parcels: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Compute the last five ``NgramCounts`` fields for a shard's n-grams, in hash order."""
    context_hashes, *stats = (
        unpack(parcels) if len(parcels) else np.zeros((6, 0), np.int64)
    )
    indices = np.searchsorted(hashes, context_hashes)
    return np.stack([grouped_sums(indices, values, len(hashes)) for values in stats])


def _reduce_shard_counts(
    parcels: pa.Table,
    length: int,
    min_uses: int,
    route: Route,
    codebook: WorkerCachedModel,
) -> pa.Table:
    shard = parcels["address"][0].as_py()
    codec = codebook.get()
    hashes, ngrams, stats = _aggregate_ngrams(
        *codec.unpack(filter_by_sender(parcels, _USES), length)
    )
    if len(stats) == 1:
        # Highest-order n-grams. A window of only start markers is a context but is never predicted.
        stats = np.stack([stats[0], stats[0] * (ngrams[-1] != START)])
    else:
        stats = np.vstack(
            [
                stats,
                _sum_extension_counts(filter_by_sender(parcels, _EXTENSIONS), hashes),
            ]
        )
    counts = NgramCounts(*stats)
    keep_mask = (counts.uses >= min_uses) | (length == 0)
    retained_columns = *codec.shortened(ngrams.compress(keep_mask, 1)), *stats.compress(
        keep_mask, 1
    )
    messages = [pack(shard, *retained_columns, sender=_KEPT)]
    if length:
        is_low_count = (counts.adjusted >= 1) & (counts.adjusted <= 4)
        histogram = np.bincount((4 * ngrams[0] + counts.adjusted - 1)[is_low_count])
        # The empty n-gram is counted once per token, so exclude windows of only start markers.
        is_token = counts.adjusted > 0
        suffix_stats = np.stack([counts.uses * (is_token | (length > 1)), is_token])
        messages += [
            pack(
                shard,
                np.flatnonzero(histogram),
                histogram[histogram > 0],
                sender=_SPECTRUM,
            ),
            _pack_ngrams_by_shard(
                route, codec, np.delete(ngrams, 1, axis=0), suffix_stats
            ),
            _pack_context_counts(route, ngrams, counts, keep_mask),
        ]
    return pa.concat_tables(messages)


def _counts_of_counts(parcels: DataFrame, num_models: int) -> np.ndarray:
    bin_totals = (
        unpack_to_rows(parcels, "cell", "grams").groupBy("cell").sum("grams").toArrow()
    )
    histogram = np.zeros(4 * num_models, np.int64)
    histogram[bin_totals[0].to_numpy()] = bin_totals[1].to_numpy()
    return histogram.reshape(num_models, 4)


def count_ngrams(
    texts: DataFrame,
    num_models: int,
    order: int,
    min_uses: int,
    route: Route,
    codebook: WorkerCachedModel,
    num_waves: int,
    scratch: ScratchSpace,
) -> list[NgramLevel]:
    """Count n-grams of lengths 0 to ``order``, returning one level per length.

    ``texts`` must have the columns that ``NgramWindows`` expects. Every n-gram is counted. Those
    occurring fewer than ``min_uses`` times are *pruned*: they are not stored, but still contribute
    to the lower-order statistics and the counts of counts.
    """
    levels = []
    pending_messages = None
    previous_tables = []
    for length in reversed(range(order + 1)):
        reduce_shard = partial(
            _reduce_shard_counts,
            length=length,
            min_uses=min_uses,
            route=route,
            codebook=codebook,
        )
        tables = []
        for wave in route.waves(num_waves if length else 1):
            if pending_messages is None:
                partition_fn = partial(
                    _partition_ngrams,
                    order=order,
                    route=route,
                    codebook=codebook,
                    wave=wave,
                )
                input_df = texts.select("choices", "text").mapInArrow(
                    partition_fn, MESSAGE_SCHEMA
                )
            else:
                input_df = pending_messages.filter(route.bound_for(wave))
            tables.append(
                ScratchTable(route.deliver(input_df, reduce_shard), "gram-counts")
            )
        for table in previous_tables:
            table.discard()
        output_df = reduce(DataFrame.union, (table.rows for table in tables))
        previous_tables = tables
        pending_messages = output_df.filter(col("sender").isin(_USES, _EXTENSIONS))
        retained_df = scratch.keep(
            output_df.filter(col("sender") == _KEPT), "kept-grams"
        )
        levels.append(
            NgramLevel(
                retained_df,
                _counts_of_counts(
                    output_df.filter(col("sender") == _SPECTRUM), num_models
                ),
            )
        )
    for table in previous_tables:
        table.discard()
    return levels[::-1]
