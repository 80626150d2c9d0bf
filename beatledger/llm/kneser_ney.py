"""A word n-gram model per language, with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

    p(w | h) = (adjusted count of hw - its discount) / total of h + backoff of h * p(w | shorter h)

There are three discounts per language and n-gram length, for adjusted counts of 1, 2 and 3+. A
context's backoff weight is the probability mass freed by discounting and pruning. Unigrams back off
to a uniform distribution over the language's vocabulary plus one unknown token.

The model is stored as sorted arrays of n-gram hashes, one per shard and length, and grows with the
corpus. Each hash is stored with the n-gram's *gain*, the log ratio of its probability to its
backed-off probability, and its backoff weight. A text's log probability is then a plain sum over
its n-grams (Heafield et al., "Language Model Rest Costs and Space-Efficient Storage", 2012), so
each can be looked up independently. The most frequent n-grams are broadcast and looked up map-side;
the rest are looked up in their shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    octet_length,
)

from beatledger.llm.arrays import (
    Directory,
    blocks,
    hash_bucket,
    factorize,
    runs,
    segment_sums,
    grouped_sums,
)
from beatledger.llm.corpus import WorkerCachedModel, deduplicate_by_id
from beatledger.llm.gram_counts import (
    NgramCounts,
    NgramLevel,
    NgramWindows,
    build_codebook,
    count_ngrams,
    assign_shards,
    suffix_hashes,
)
from beatledger.llm.language_id import UNDETERMINED
from beatledger.llm.parcels import (
    MESSAGE_SCHEMA,
    unpack_to_rows,
    document_bucket,
    pack,
    filter_by_sender,
    unpack,
)
from beatledger.llm.routing import FAN_OUT, Route
from beatledger.llm.scratch import ScratchSpace, ScratchTable
from beatledger.llm.words import BYTES_PER_WORD

ORDER = 2
# Most distinct n-grams occur once, and discounting leaves them almost no probability mass.
MIN_USES = 2
MAX_LANGUAGES = 10_000

# Used when a language's counts are too sparse or too skewed to estimate discounts from.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Among 10**12 n-grams a few hashes collide, so an n-gram's count may exceed that of its context.
_MIN_BACKOFF = 1e-15
# Log10 values are fixed-point integers in this unit, so sums do not depend on aggregation order.
_LOG_SCALE_UNIT = 2**-24
# The hash bits stored within a shard. Shard size is constant, so at any corpus size about one
# lookup in 10**10 collides with another n-gram's entry.
_IN_SHARD_MASK = 2**49 - 1
# Message types: a shard's sorted array, its frequent entries, its estimates for longer n-grams,
# requests and responses for those estimates, counts, scoring lookups and pass-through partial sums.
_ARRAY, _COMMON, _ESTIMATES, _QUESTION, _ANSWER, _COUNTS, _LOOKUP, _SUMS = range(8)
_WEIGHT_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, weight BIGINT"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and broadcast settings. None of them affects the results."""

    shard_tokens: int = 600_000
    # Number of shuffle passes over the n-grams; each needs only a fraction of the scratch space.
    waves: int = 3
    # Max n-grams broadcast per length: those with a relative frequency above 1 / common_grams.
    common_grams: int = 1 << 21
    fan_out: int = FAN_OUT


def _quantize_log10(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) / _LOG_SCALE_UNIT).astype(np.int64)


def estimate_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate each model's discounts for adjusted counts 0, 1, 2 and 3+ from counts of counts."""
    with np.errstate(all="ignore"):
        scale = count_freqs[:, :1] / (count_freqs[:, :1] + 2 * count_freqs[:, 1:2])
        estimates = (
            np.arange(1, 4)
            - np.arange(2, 5) * scale * count_freqs[:, 1:] / count_freqs[:, :-1]
        )
    is_valid = ((estimates > 0) & (estimates < np.arange(1, 4))).all(
        axis=1, keepdims=True
    )
    return np.pad(np.where(is_valid, estimates, _FALLBACK_DISCOUNTS), ((0, 0), (1, 0)))


def _lookup_by_hash(parcels: pa.Table, hashes: np.ndarray, fields: int) -> np.ndarray:
    """Binary-search the messages for each hash and return its ``fields`` values, or 0 if absent."""
    if not len(parcels):
        return np.zeros((fields, len(hashes)), np.int64)
    entries = unpack(parcels)
    entries = entries.take(np.argsort(entries[0], kind="stable"), axis=1)
    candidates = entries.take(np.searchsorted(entries[0], hashes), axis=1, mode="clip")
    return candidates[1:] * (candidates[0] == hashes)


def _prefix_and_suffix_hashes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams without their last token, and without their first."""
    return suffix_hashes(ngrams[:-1])[-1], suffix_hashes(ngrams)[-2]


@dataclass(frozen=True)
class _Estimator:
    """Task functions that convert the counts for one n-gram length into sorted model arrays."""

    length: int
    discounts: Sequence[np.ndarray]
    common_uses: int
    route: Route
    codebook: WorkerCachedModel

    def ask(self, batches: Batches) -> Batches:
        for message in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams, _ = self.codebook.get().unpack(message, self.length)
            lookup_keys = np.sort(np.concatenate(_prefix_and_suffix_hashes(ngrams)))
            lookup_keys = lookup_keys[runs(lookup_keys)[:-1]]
            source_shards = np.full(len(lookup_keys), message["address"][0].as_py())
            target_shards = assign_shards(lookup_keys, self.route)
            yield from self.route.pack(
                target_shards, lookup_keys, source_shards, sender=_QUESTION
            ).to_batches()

    def answer(self, parcels: pa.Table) -> pa.Table:
        requests = filter_by_sender(parcels, _QUESTION)
        if not len(requests):
            return requests
        lookup_keys, source_shards = unpack(requests)
        estimates = _lookup_by_hash(
            filter_by_sender(parcels, _ESTIMATES), lookup_keys, fields=3
        )
        return self.route.pack(source_shards, lookup_keys, *estimates, sender=_ANSWER)

    def _backoffs(self, model_ids: np.ndarray, counts: NgramCounts) -> np.ndarray:
        if self.length + 1 == len(self.discounts):
            return np.ones(len(model_ids))
        _, d1, d2, d3_plus = self.discounts[self.length + 1][model_ids].T
        discounted = (
            counts.kept - d1 * counts.once - d2 * counts.twice - d3_plus * counts.more
        )
        return np.maximum(1 - discounted / counts.total, _MIN_BACKOFF)

    def estimate(self, parcels: pa.Table) -> pa.Table:
        ngrams, count_columns = self.codebook.get().unpack(
            filter_by_sender(parcels, _COUNTS), self.length
        )
        counts = NgramCounts(*count_columns)
        hashes = suffix_hashes(ngrams)[-1]
        if self.length:
            lookup_keys = np.concatenate(_prefix_and_suffix_hashes(ngrams))
            responses = _lookup_by_hash(
                filter_by_sender(parcels, _ANSWER), lookup_keys, fields=3
            )
            (_, backoff, context_total), (lower_order_cost, _, _) = np.hsplit(
                responses, 2
            )
            backoff_prob = 10 ** (-_LOG_SCALE_UNIT * (backoff + lower_order_cost))
            discount = self.discounts[self.length][
                ngrams[0], np.minimum(counts.adjusted, 3)
            ]
            prob = (counts.adjusted - discount) / np.maximum(
                context_total, 1
            ) + backoff_prob
        else:
            backoff_prob, prob = 1, 1 / (counts.adjusted + 1)
        shard = parcels["address"][0].as_py()
        backoff = self._backoffs(ngrams[0], counts)
        entries = np.stack(
            [hashes, _quantize_log10(prob / backoff_prob), -_quantize_log10(backoff)]
        )
        sorted_hashes, *values = entries.take(
            np.argsort(hashes & _IN_SHARD_MASK), axis=1
        )
        is_common = (counts.uses >= self.common_uses) | (self.length == 0)
        messages = [
            pack(shard, sorted_hashes & _IN_SHARD_MASK, *values, sender=_ARRAY),
            pack(shard, *entries[:, is_common], sender=_COMMON),
        ]
        if self.length + 1 < len(self.discounts):
            estimates = hashes, -_quantize_log10(prob), entries[2], counts.total
            messages.append(pack(shard, *estimates, sender=_ESTIMATES))
        return pa.concat_tables(messages)

    def run(self, level: NgramLevel, lower_order: DataFrame | None) -> DataFrame:
        counts = level.kept.withColumn("sender", lit(_COUNTS).cast("long"))
        responses = counts.limit(0)
        if lower_order is not None:
            estimates = lower_order.filter(col("sender") == _ESTIMATES)
            requests = counts.mapInArrow(self.ask, MESSAGE_SCHEMA)
            responses = self.route.deliver(requests, self.answer, resident=estimates)
        return self.route.deliver(responses, self.estimate, resident=counts)


class _BroadcastNgrams:
    """Frequent n-grams broadcast to every task, so that most lookups avoid a shuffle."""

    def __init__(
        self, hashes: np.ndarray, gains: np.ndarray, backoff_costs: np.ndarray
    ):
        self._hashes = Directory(hashes)
        self._weights = np.append(gains - backoff_costs, 0)

    def weights(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's log-probability contribution and whether it was found."""
        indices = self._hashes.positions(hashes)
        return self._weights[indices], indices >= 0


def _emit_ngram_lookups(
    batches: Batches, order: int, route: Route, common: WorkerCachedModel, wave: range
) -> Batches:
    for block in blocks(batches):
        doc_ids = block["doc_id"].to_numpy()
        windows = NgramWindows(block, order)
        # Each token adds its model's 0-gram, which is always broadcast. Count it in one wave only.
        token_counts = windows.tokens * (wave.start == 0)
        weights = (
            token_counts * common.get().weights(*suffix_hashes([windows.models]))[0]
        )
        lookups = []
        for hashes in suffix_hashes(windows.grams)[1:]:
            shards = assign_shards(hashes, route)
            wave_indices = windows.due_in(wave, shards)
            common_weights, is_common = common.get().weights(hashes.take(wave_indices))
            weights += segment_sums(
                common_weights, np.searchsorted(wave_indices, windows.bounds)
            )
            rare_indices = wave_indices.compress(~is_common)
            lookup_doc_ids = doc_ids.repeat(
                np.diff(np.searchsorted(rare_indices, windows.bounds))
            )
            lookups.append(
                [
                    shards.take(rare_indices),
                    lookup_doc_ids,
                    hashes.take(rare_indices) & _IN_SHARD_MASK,
                ]
            )
        yield from route.pack(
            *map(np.concatenate, zip(*lookups)), sender=_LOOKUP
        ).to_batches()
        relay_shards = np.minimum(
            wave.start + hash_bucket(doc_ids >> 8, len(wave)), route.shards - 1
        )
        yield from route.pack(
            relay_shards, doc_ids, token_counts, weights, sender=_SUMS
        ).to_batches()


def _look_up(parcels: pa.Table, documents: Route) -> pa.Table:
    """Resolve a shard's n-gram lookups and emit partial sums for each requesting document."""
    partial_sums = [np.zeros((3, 0), np.int64)]
    if len(relayed_sums := filter_by_sender(parcels, _SUMS)):
        partial_sums.append(unpack(relayed_sums))
    if len(lookups := filter_by_sender(parcels, _LOOKUP)):
        doc_ids, hashes = unpack(lookups)
        gains, backoff_costs = _lookup_by_hash(
            filter_by_sender(parcels, _ARRAY), hashes, fields=2
        )
        bounds = runs(doc_ids)
        sums = segment_sums(gains - backoff_costs, bounds)
        partial_sums.append(
            np.stack([doc_ids[bounds[:-1]], np.zeros_like(sums), sums])[:, sums != 0]
        )
    doc_ids, *sums = np.hstack(partial_sums)
    return documents.pack(document_bucket(doc_ids, documents.shards), doc_ids, *sums)


def _sum_document_weights(parcels: pa.Table) -> pa.Table:
    doc_ids, *partial_sums = unpack(parcels)
    doc_ids, group_ids = factorize(doc_ids)
    totals = [grouped_sums(group_ids, values, len(doc_ids)) for values in partial_sums]
    return pa.table([doc_ids, *totals], ["doc_id", "n_tokens", "weight"])


def select_labelled_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, lang, text)`` per document. A null ``lang`` defaults to ``und``."""
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def _with_model_ids(
    texts: DataFrame, languages: Sequence[str], fold_offsets: Sequence[bool]
) -> DataFrame:
    """Filter to the given languages and add the model id to use for each of the two folds."""
    lang_position = array_position(
        lit(list(languages)).cast("array<string>"), col("lang")
    )
    model_ids = array(
        *(2 * (lang_position - 1) + int(offset) for offset in fold_offsets)
    ).alias("choices")
    return texts.filter(lang_position > 0).select("doc_id", model_ids, "text")


@dataclass(frozen=True)
class KneserNeyModel:
    """Fitted models for all languages, stored in scratch tables until ``discard`` is called."""

    order: int
    languages: Sequence[str]
    crossed: bool
    tables: Sequence[ScratchTable]
    common: WorkerCachedModel
    route: Route
    waves: int

    @property
    def arrays(self) -> DataFrame:
        """One message per shard and length with ``(hash, gain, backoff cost)``, sorted by hash."""
        messages = reduce(DataFrame.union, (table.rows for table in self.tables))
        return messages.filter(col("sender") == _ARRAY)

    def score(self, texts: DataFrame) -> ScratchTable:
        """Return ``(doc_id, n_tokens, log10_prob, perplexity)`` for each text.

        ``texts`` is the output of ``select_labelled_texts``. The token count includes an
        end-of-text token, so an empty text has one. Texts in a language without a model are dropped.
        """
        texts = _with_model_ids(texts, self.languages, (self.crossed, False))
        emit_lookups = partial(
            _emit_ngram_lookups, order=self.order, route=self.route, common=self.common
        )
        doc_route = Route(self.route.shards // (4 * self.waves) + 1, self.route.fan_out)
        resolve_lookups = partial(_look_up, documents=doc_route)
        with ScratchSpace() as scratch:
            wave_weights = []
            for wave in self.route.waves(self.waves):
                lookups = texts.mapInArrow(
                    partial(emit_lookups, wave=wave), MESSAGE_SCHEMA
                )
                arrays = self.arrays.filter(
                    col("address").between(wave.start, wave.stop - 1)
                )
                partial_sums = self.route.deliver(
                    lookups, resolve_lookups, resident=arrays
                )
                weights = doc_route.deliver(
                    partial_sums, _sum_document_weights, _WEIGHT_SCHEMA
                )
                wave_weights.append(scratch.keep(weights, "gram-weights"))
            n_tokens = F.sum("n_tokens")
            log10_prob = _LOG_SCALE_UNIT * F.sum("weight")
            scores = (
                reduce(DataFrame.union, wave_weights)
                .groupBy("doc_id")
                .agg(
                    n_tokens.alias("n_tokens"),
                    log10_prob.alias("log10_prob"),
                    F.pow(10, -log10_prob / n_tokens).alias("perplexity"),
                )
            )
            return ScratchTable(scores, "perplexities")

    def discard(self) -> None:
        for table in self.tables:
            table.discard()


def fit(
    texts: DataFrame,
    order: int = ORDER,
    min_uses: int = MIN_USES,
    sizing: PartitionConfig = PartitionConfig(),
    crossed: bool = False,
) -> KneserNeyModel:
    """Count all n-grams of up to ``order`` tokens and estimate a model for each language.

    ``texts`` is the output of ``select_labelled_texts``. Text is split on ASCII whitespace, and
    only A to Z are lowercased. An n-gram with fewer than ``min_uses`` occurrences is pruned, and
    its whole count goes to its context's backoff weight.

    With ``crossed``, each language is cross-fitted: its texts are split into two folds with a model
    each, and are scored by the other fold's model. Duplicates fall in the same fold, so a text is
    never scored by a model trained on it or on its duplicates.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    byte_count = F.sum(octet_length("text").cast("long") + 1)
    bytes_by_lang = dict(texts.groupBy("lang").agg(byte_count).take(MAX_LANGUAGES + 1))
    if len(bytes_by_lang) > MAX_LANGUAGES:
        raise ValueError(
            f"the texts are labelled with more than {MAX_LANGUAGES} languages"
        )
    languages = sorted(bytes_by_lang)
    total_bytes = sum(bytes_by_lang.values())
    route = Route(
        total_bytes // (BYTES_PER_WORD * sizing.shard_tokens) + 1, sizing.fan_out
    )
    texts = _with_model_ids(texts, languages, (False, crossed))
    tables = []
    codebook = build_codebook(texts)
    with ScratchSpace() as scratch:
        levels = count_ngrams(
            texts,
            2 * len(languages),
            order,
            min_uses,
            route,
            codebook,
            sizing.waves,
            scratch,
        )
        discounts = [estimate_discounts(level.spectrum) for level in levels]
        total_tokens = (
            unpack_to_rows(levels[0].kept, "model", *NgramCounts._fields)
            .agg(F.sum("uses"))
            .first()[0]
        )
        min_broadcast_count = (total_tokens or 0) // sizing.common_grams + 1
        for length, level in enumerate(levels):
            estimator = _Estimator(
                length, discounts, min_broadcast_count, route, codebook
            )
            estimated = estimator.run(level, tables[-1].rows if tables else None)
            tables.append(ScratchTable(estimated, "gram-model"))
    messages = reduce(DataFrame.union, (table.rows for table in tables))
    entries = unpack_to_rows(
        messages.filter(col("sender") == _COMMON), "hash", "gain", "cost"
    ).toArrow()
    common = WorkerCachedModel(
        texts.sparkSession, _BroadcastNgrams, *(column.to_numpy() for column in entries)
    )
    return KneserNeyModel(
        order, languages, crossed, tables, common, route, sizing.waves
    )
