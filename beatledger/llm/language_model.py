"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus itself.

In Chinese restaurant process terms, each context word is a restaurant, the tokens that follow it
are its customers, and their word types are its dishes. Each table adds one customer to a parent
restaurant shared by all contexts, whose base distribution is uniform over the vocabulary plus one
unknown word. No words or bigrams are pruned.

The model is partitioned into *cells*, each holding a bounded share of the bigrams. In each round,
every cell runs Gibbs sweeps over its restaurants, resampling all their dishes in parallel with the
parent and the other cells held fixed. Word *shards* then aggregate the table counts, resample the
parent and send the results back to the cells. A token's probability is averaged over the last few
samples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from beatledger.llm.arrays import (
    Directory,
    blocks,
    hash_bucket,
    factorize,
    mix64,
    lengths_to_offsets,
    segment_ids,
    positions_in,
    runs,
    stable_argsort,
    segment_sums,
    grouped_sums,
)
from beatledger.llm.corpus import WorkerCachedModel, deduplicate_by_id, total_text_bytes
from beatledger.llm.parcels import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    document_bucket,
    pack,
    filter_by_sender,
    unpack,
)
from beatledger.llm.restaurants import PitmanYor
from beatledger.llm.routing import Route
from beatledger.llm.scratch import ScratchTable
from beatledger.llm.words import BYTES_PER_WORD, fingerprint_words

# Words with a relative frequency above 1/N get a short code, so there are at most N such words.
_MAX_FREQUENT_WORDS = 1 << 22
# Sample 1 in N documents to find frequent words. This affects the layout, not the model's counts.
_LAYOUT_SAMPLE_FACTOR = 8
# Maximum number of skewed cells to replicate for scoring. Any others are scored without salting.
_MAX_HOT_CELLS = 1 << 16
# Fingerprint of the end-of-text token, which is also the context of a text's first word.
_END_CODE = 0
_RARE_WORD_FLAG = 1 << 60
# Negative message types hold unsplit state: a cell's bigrams, contexts and latest table counts, and
# a shard's parent table counts. The others are split by destination: cell reports, shard responses
# and tokens to score.
_PAIRS = -1
_CONTEXTS = -2
_SEATINGS = -3
_PARENT = -4
_REPORT, _ANSWER, _TOKENS = range(3)
# Log probabilities are summed as fixed-point integers in these units, so sums are order-independent.
_BASE_UNIT, _SCORE_UNIT = 2**-32, 2**-20
_SUM_COLUMNS = ("n_tokens", "n_known", "base_cost", "cost")

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. If ``discount`` is None, it is estimated from the bigram counts.

    Unless ``exact`` is set, seating weights for dishes with more than 512 customers use a
    saddle-point approximation.
    """

    discount: float | None = None
    strength: float = 10.0
    rounds: int = 2
    sweeps: int = 3
    samples: int = 3
    seed: int = 0
    exact: bool = False

    def __post_init__(self):
        if self.strength <= 0 or not (self.discount is None or 0 < self.discount < 1):
            raise ValueError(
                "the strength must be positive and the discount between 0 and 1"
            )
        if self.rounds < 1 or not 1 <= self.samples <= self.sweeps:
            raise ValueError(
                "there must be a round, and between one sample and one per sweep"
            )


class _WordEncoder:
    """Encodes frequent words by rank and rare words by fingerprint, and maps bigrams to cells."""

    def __init__(self, frequent_words: np.ndarray, spans: np.ndarray, cells: int):
        self._ranks = Directory(frequent_words)
        self._spans = np.append(spans, 1)
        self._cells = cells

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's context code and word code, and the token count of each text."""
        tokens, counts = _tokens(texts)
        ranks = self._ranks.positions(tokens)
        dishes = np.where(
            ranks < 0, (tokens & (_RARE_WORD_FLAG - 1)) | _RARE_WORD_FLAG, ranks
        )
        return np.roll(dishes, 1), dishes, counts

    def cell_of(self, contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
        """Return each bigram's cell, partitioning by context and salting large contexts by dish."""
        salt = hash_bucket(dishes, self._spans.take(contexts, mode="clip"))
        return hash_bucket(contexts + (salt << 32), self._cells)


class _CellLayout(NamedTuple):
    cells: Route
    shards: Route
    codes: WorkerCachedModel


class _ModelTotals(NamedTuple):
    """Training token count, vocabulary size, and parent customer and table counts per sample."""

    tokens: int
    words: int
    customers: np.ndarray
    tables: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, counts = fingerprint_words(texts)
    return np.insert(words, lengths_to_offsets(counts)[1:], _END_CODE), counts + 1


class _Cell:
    """One model partition: bigrams, their table counts and the latest word totals from the shards."""

    def __init__(self, messages: pa.Table):
        dishes, self.context, self.customers = unpack(
            filter_by_sender(messages, _PAIRS)
        )
        (self.context_codes,) = unpack(filter_by_sender(messages, _CONTEXTS))
        bounds = runs(dishes)
        self.dish_codes = dishes[bounds[:-1]]
        self.dish = segment_ids(np.diff(bounds))
        self._keys = np.concatenate([2 * self.dish_codes, 2 * self.context_codes + 1])
        # A bigram with one customer always has exactly one table, so it needs no resampling.
        self._movable = np.flatnonzero(self.customers > 1)
        self.tables = np.minimum(self.customers, 1)[None]

        if len(responses := filter_by_sender(messages, _ANSWER)):
            responses = unpack(responses)
            aggregates = responses[1:].take(stable_argsort(responses[0]), axis=1)
            n_samples = len(aggregates) // 2
            n_words = len(self.dish_codes)
            self.word_counts, self._context_customers = np.split(
                aggregates[-1], [n_words]
            )
            self._parent_tables = aggregates[:n_samples, :n_words]
            self._parent_customers, self._context_tables = np.hsplit(
                aggregates[n_samples:-1], [n_words]
            )
            self.tables = self.tables.repeat(n_samples, axis=0)
            if len(self._movable):
                self.tables[:, self._movable] = unpack(
                    filter_by_sender(messages, _SEATINGS)
                )

    def _parent(self, process: PitmanYor, totals: _ModelTotals) -> np.ndarray:
        dish_counts = self._parent_customers, self._parent_tables
        parent_totals = totals.customers[:, None], totals.tables[:, None]
        return process.predict(*dish_counts, *parent_totals, 1 / (totals.words + 1))

    def sweep(
        self,
        process: PitmanYor,
        totals: _ModelTotals,
        sampler: SamplerConfig,
        rng: np.random.Generator,
    ) -> None:
        """Run Gibbs sweeps from the latest sample and keep the last ``sampler.samples`` states."""
        customers = self.customers[self._movable]
        context = self.context[self._movable]
        parent_probs = self._parent(process, totals)[-1, self.dish[self._movable]]
        chain = [self.tables[-1, self._movable]]
        context_tables = self._context_tables[-1].copy()
        for _ in range(sampler.sweeps):
            other_tables = context_tables[context] - chain[-1]
            chain.append(
                process.reseat(customers, chain[-1], other_tables, parent_probs, rng)
            )
            np.add.at(context_tables, context, chain[-1] - chain[-2])
        self.tables = self.tables[-1:].repeat(sampler.samples, axis=0)
        self.tables[:, self._movable] = chain[-sampler.samples :]

    def report(self, cell_id: int, shards: Route) -> pa.Table:
        """Pack per-word table and customer counts for the shards, plus this cell's sampler state."""
        counts = [
            np.concatenate(
                [
                    grouped_sums(self.dish, values, len(self.dish_codes)),
                    grouped_sums(self.context, values, len(self.context_codes)),
                ]
            )
            for values in (*self.tables, self.customers)
        ]
        cell_state = pack(cell_id, *self.tables[:, self._movable], sender=_SEATINGS)
        reply_to = np.full(len(self._keys), cell_id), np.arange(len(self._keys))
        fields = self._keys, *reply_to, *counts
        reports = shards.pack(shards.home(self._keys), *fields, sender=_REPORT)
        return pa.concat_tables([reports, cell_state])

    def probabilities(self, process: PitmanYor, totals: _ModelTotals) -> np.ndarray:
        """Return P(word | context) for each bigram, averaged over the samples."""
        context_totals = self._context_customers[
            self.context
        ], self._context_tables.take(self.context, 1)
        parent_probs = self._parent(process, totals).take(self.dish, axis=1)
        return process.predict(
            self.customers, self.tables, *context_totals, parent_probs
        ).mean(axis=0)

    def find(self, contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
        bigram_keys = (
            mix64(self.context_codes)[self.context] + self.dish_codes[self.dish]
        )
        return positions_in(bigram_keys, mix64(contexts) + dishes)


def _plan_cell_layout(texts: DataFrame, cell_tokens: int) -> _CellLayout:
    """Assign short codes to frequent words and choose how many cells each context spans."""
    n_cells = total_text_bytes(texts) // (BYTES_PER_WORD * cell_tokens) + 1

    def count_words(batches: Batches) -> Batches:
        for block in blocks(batches):
            tokens = np.sort(_tokens(block["text"])[0])
            bounds = runs(tokens)
            yield pa.record_batch(
                {"word": tokens[bounds[:-1]], "uses": np.diff(bounds)}
            )

    sample = texts.filter(pmod(xxhash64("doc_id"), _LAYOUT_SAMPLE_FACTOR) == 0)
    by_word = sample.mapInArrow(count_words, "word BIGINT, uses BIGINT").groupBy("word")
    repeated_words = by_word.agg(F.sum("uses").alias("uses")).filter(col("uses") > 1)
    vocabulary = ScratchTable(repeated_words, "words").rows
    n_tokens = vocabulary.select(coalesce(F.sum("uses"), lit(0))).first()[0]
    frequent = vocabulary.filter(
        col("uses") > n_tokens // _MAX_FREQUENT_WORDS
    ).toArrow()
    frequent = frequent.sort_by([("uses", "descending"), ("word", "ascending")])
    # Limit each context to one eighth of a cell to keep the cells balanced.
    spans = 8 * _LAYOUT_SAMPLE_FACTOR * frequent["uses"].to_numpy() // cell_tokens + 1
    encoder = WorkerCachedModel(
        texts.sparkSession, _WordEncoder, frequent["word"].to_numpy(), spans, n_cells
    )
    return _CellLayout(Route(n_cells), Route(-(-n_cells // 3)), encoder)


def _count_bigrams(texts: DataFrame, layout: _CellLayout) -> DataFrame:
    """Return each cell's bigram counts as messages. Held-out-only bigrams have zero customers.

    During the shuffle, each count is encoded as ``2 * count + is_training``.
    """

    def emit_partial_counts(batches: Batches) -> Batches:
        encoder = layout.codes.get()
        for block in blocks(batches):
            contexts, dishes, counts = encoder.read(block["text"])
            is_training = block["trains"].to_numpy(zero_copy_only=False).repeat(counts)
            # Only bigrams of two frequent words can be hot keys, so only those are pre-aggregated.
            rare = (contexts | dishes) >= _RARE_WORD_FLAG
            keys = np.sort(((contexts << 32) | (dishes << 1) | is_training)[~rare])
            bounds, rare = runs(keys), np.flatnonzero(rare)
            distinct = keys[bounds[:-1]]
            contexts = np.concatenate([distinct >> 32, contexts[rare]])
            dishes = np.concatenate([(distinct & 0xFFFFFFFF) >> 1, dishes[rare]])
            tagged_counts = np.concatenate(
                [2 * np.diff(bounds) + (distinct & 1), 2 + is_training[rare]]
            )
            cell_ids = encoder.cell_of(contexts, dishes)
            yield from layout.cells.pack(
                cell_ids, tagged_counts, contexts, dishes
            ).to_batches()

    def merge_counts(messages: pa.Table) -> pa.Table:
        tagged_counts, contexts, dishes = unpack(messages)
        (context_codes, context), (dish_codes, dish) = factorize(contexts), factorize(
            dishes
        )
        order = stable_argsort(context)
        order = order[stable_argsort(dish[order])]
        bounds = runs(dish[order], context[order])
        customers = segment_sums(
            ((tagged_counts >> 1) * (tagged_counts & 1))[order], bounds
        )
        cell_id = messages["address"][0].as_py()
        first_rows = order[bounds[:-1]]
        bigrams = pack(
            cell_id,
            dish_codes[dish[first_rows]],
            context[first_rows],
            customers,
            sender=_PAIRS,
        )
        rows = pa.concat_tables(
            [bigrams, pack(cell_id, context_codes, sender=_CONTEXTS)]
        )
        stats = {
            "load": tagged_counts >> 1,
            "once": customers == 1,
            "twice": customers == 2,
        }
        for name, counts in stats.items():
            rows = rows.append_column(name, pa.array([counts.sum(), 0]))
        return rows

    schema = f"{MESSAGE_SCHEMA}, load BIGINT, once BIGINT, twice BIGINT"
    return layout.cells.deliver(
        texts.mapInArrow(emit_partial_counts, MESSAGE_SCHEMA), merge_counts, schema
    )


def _resample_parent_tables(
    customers: np.ndarray,
    last: np.ndarray,
    process: PitmanYor,
    prev_totals: _ModelTotals,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resample parent table counts starting from ``last``, one step per row of ``customers``."""
    other_tables = prev_totals.tables[-1] - last
    chain = [last]
    for step_customers in customers:
        tables = np.minimum(chain[-1], step_customers)
        movable = np.flatnonzero(step_customers > 1)
        uniform_probs = np.full(len(movable), 1 / (prev_totals.words + 1))
        state = step_customers[movable], tables[movable], other_tables[movable]
        tables[movable] = process.reseat(*state, uniform_probs, rng)
        chain.append(tables)
    return np.array(chain[1:])


def _with_null_totals(messages: pa.Table) -> pa.Table:
    return messages.append_column(
        "totals", pa.nulls(len(messages), pa.list_(pa.int64()))
    )


def _reduce_word_shard(
    messages: pa.Table,
    cells: Route,
    process: PitmanYor,
    prev_totals: _ModelTotals | None,
    rng: np.random.Generator,
) -> pa.Table:
    """Aggregate a shard's word counts across cells, resample the parent and respond to each cell.

    Cell sampler state passes through unchanged. The first response also carries the shard's totals.
    """
    passthrough = _with_null_totals(filter_by_sender(messages, _SEATINGS))
    reports = filter_by_sender(messages, _REPORT)
    if not len(reports):
        return passthrough
    keys, reply_cells, reply_indices, *counts = unpack(reports)
    keys, group_ids = factorize(keys)
    aggregates = np.array(
        [grouped_sums(group_ids, values, len(keys)) for values in counts]
    )
    customers = aggregates[:-1] * (keys % 2 == 0)
    word_counts = aggregates[-1] * (keys % 2 == 0)
    tables = np.minimum(customers, 1)
    if prev_totals is not None:
        (prev_tables,) = unpack(filter_by_sender(messages, _PARENT))
        tables = _resample_parent_tables(
            customers, prev_tables, process, prev_totals, rng
        )
    shard_id = messages["address"][0].as_py()
    fields = (row[group_ids] for row in (*tables, *aggregates))
    responses = cells.pack(reply_cells, reply_indices, *fields, sender=_ANSWER)
    totals = [
        word_counts.sum(),
        np.count_nonzero(word_counts),
        *customers.sum(axis=1),
        *tables.sum(axis=1),
    ]
    totals = pa.array([totals, *[None] * (len(responses) - 1)], pa.list_(pa.int64()))
    shard_state = _with_null_totals(pack(shard_id, tables[-1], sender=_PARENT))
    return pa.concat_tables(
        [responses.append_column("totals", totals), shard_state, passthrough]
    )


class _FitState(NamedTuple):
    """Sampler state after a round: the input messages for the next round and the model totals."""

    answers: ScratchTable
    totals: _ModelTotals

    @property
    def for_cells(self) -> DataFrame:
        return self.answers.rows.drop("totals").filter(col("sender") != _PARENT)

    @property
    def for_shards(self) -> DataFrame:
        return self.answers.rows.drop("totals").filter(col("sender") == _PARENT)


def _run_sampling_round(
    bigrams: DataFrame,
    state: _FitState | None,
    layout: _CellLayout,
    process: WorkerCachedModel,
    sampler: SamplerConfig,
    round_index: int,
) -> _FitState:
    """Sweep the cells and aggregate by shard. If ``state`` is None, start with one table per dish.

    Random numbers depend only on the seed, the round and the cell or shard, so task retries are
    deterministic.
    """
    prev_totals = state and state.totals

    def sweep_cell(messages: pa.Table) -> pa.Table:
        address = messages["address"][0].as_py()
        cell = _Cell(messages)
        if prev_totals is not None:
            rng = np.random.default_rng([sampler.seed, round_index, 0, address])
            cell.sweep(process.get(), prev_totals, sampler, rng)
        return cell.report(address, layout.shards)

    def reduce_shard(messages: pa.Table) -> pa.Table:
        rng = np.random.default_rng(
            [sampler.seed, round_index, 1, messages["address"][0].as_py()]
        )
        return _reduce_word_shard(
            messages, layout.cells, process.get(), prev_totals, rng
        )

    prev_responses = state.for_cells if state else bigrams.limit(0)
    reports = layout.cells.deliver(prev_responses, sweep_cell, resident=bigrams)
    schema = f"{MESSAGE_SCHEMA}, totals ARRAY<BIGINT>"
    reduced = layout.shards.deliver(
        reports, reduce_shard, schema, resident=state and state.for_shards
    )
    responses = ScratchTable(reduced, "tables")
    if state:
        state.answers.discard()
    total_rows = (
        responses.rows.select(posexplode("totals")).groupBy("pos").sum("col").collect()
    )
    n_tokens, n_words, *parent_totals = [total for _, total in sorted(total_rows)] or [
        0,
        0,
        0,
        0,
    ]
    return _FitState(
        responses, _ModelTotals(n_tokens, n_words, *np.reshape(parent_totals, (2, -1)))
    )


def _score_cell(
    messages: pa.Table, layout: _CellLayout, process: PitmanYor, totals: _ModelTotals
) -> pa.Table:
    """Score the tokens routed to a cell and return per-document partial sums."""
    tokens = filter_by_sender(messages, _TOKENS)
    if not len(tokens):
        return tokens
    cell, (doc_ids, contexts, dishes) = _Cell(messages), unpack(tokens)
    bigram_indices = cell.find(contexts, dishes)
    word_indices = cell.dish[bigram_indices]
    unigram_probs = (cell.word_counts + 0.5) / (
        totals.tokens + 0.5 * (totals.words + 1)
    )
    bigram_probs = cell.probabilities(process, totals)
    per_token = [
        (cell.word_counts > 0)[word_indices],
        np.rint(-np.log10(unigram_probs) / _BASE_UNIT).astype(np.int64)[word_indices],
        np.rint(-np.log10(bigram_probs) / _SCORE_UNIT).astype(np.int64)[bigram_indices],
    ]
    bounds = runs(doc_ids)
    doc_ids = doc_ids[bounds[:-1]]
    partial_sums = (segment_sums(values, bounds) for values in per_token)
    shard_ids = document_bucket(doc_ids, layout.shards.shards)
    return layout.shards.pack(shard_ids, doc_ids, np.diff(bounds), *partial_sums)


def _score_wave(
    texts: DataFrame,
    model: DataFrame,
    hot_cells: pa.Table,
    layout: _CellLayout,
    process: WorkerCachedModel,
    totals: _ModelTotals,
    wave: range,
) -> DataFrame:
    """Return per-document sums over the tokens whose cells are in ``wave``.

    To mitigate skew, each hot cell is replicated (``lanes`` times) and its tokens are salted across
    the replicas by document id. Replica addresses start after the regular cell addresses.
    """
    hot_addresses = hot_cells["address"].to_numpy()
    n_replicas = hot_cells["lanes"].to_numpy()
    replica_starts = layout.cells.shards + lengths_to_offsets(n_replicas)
    route = replace(layout.cells, shards=int(replica_starts[-1]))

    def route_tokens(batches: Batches) -> Batches:
        encoder = layout.codes.get()
        for block in blocks(batches):
            contexts, dishes, counts = encoder.read(block["text"])
            cell_ids = encoder.cell_of(contexts, dishes)
            in_wave = np.flatnonzero((cell_ids >= wave.start) & (cell_ids < wave.stop))
            doc_ids = block["doc_id"].to_numpy().repeat(counts)[in_wave]
            addresses = cell_ids[in_wave]
            hot_indices = positions_in(hot_addresses, addresses)
            salted = np.flatnonzero(hot_indices >= 0)
            hot_indices = hot_indices[hot_indices >= 0]
            addresses[salted] = replica_starts[hot_indices] + hash_bucket(
                doc_ids[salted], n_replicas[hot_indices]
            )
            tokens = doc_ids, contexts[in_wave], dishes[in_wave]
            yield from route.pack(addresses, *tokens, sender=_TOKENS).to_batches()

    def score_tokens(messages: pa.Table) -> pa.Table:
        return _score_cell(messages, layout, process.get(), totals)

    def sum_by_document(messages: pa.Table) -> pa.Table:
        doc_ids, *partial_sums = unpack(messages)
        doc_ids, group_ids = factorize(doc_ids)
        columns = [
            grouped_sums(group_ids, values, len(doc_ids)) for values in partial_sums
        ]
        return pa.table([doc_ids, *columns], ["doc_id", *_SUM_COLUMNS])

    replica_ranges = hot_cells.append_column(
        "first_lane", pa.array(replica_starts[:-1])
    )
    replica_addresses = sequence("first_lane", col("first_lane") + col("lanes") - 1)
    replicated_model = (
        model.filter((col("address") >= wave.start) & (col("address") < wave.stop))
        .join(
            broadcast(texts.sparkSession.createDataFrame(replica_ranges)),
            "address",
            "left",
        )
        .withColumn("address", explode(coalesce(replica_addresses, array("address"))))
        .select(*MESSAGE_COLUMNS)
    )
    scored = route.deliver(
        texts.mapInArrow(route_tokens, MESSAGE_SCHEMA),
        score_tokens,
        resident=replicated_model,
    )
    schema = ", ".join(f"{name} BIGINT" for name in ("doc_id", *_SUM_COLUMNS))
    return layout.shards.deliver(scored, sum_by_document, schema)


def score_documents(
    docs: DataFrame,
    trains: Column | bool = True,
    sampler: SamplerConfig = SamplerConfig(),
    cell_tokens: int = 400_000,
    waves: int = 2,
) -> DataFrame:
    """Fit the model on the documents matching the ``trains`` predicate, then score all documents.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is
    appended. The result has ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with
    add-0.5 smoothing), ``score`` (log10 probability under the bigram model) and ``perplexity``.

    Scoring runs in ``waves`` passes, each using a fraction of the scratch space. A null or empty
    text has only the end-of-text token. With no training data, every token is unknown and scores
    0. Rows are deduplicated by id, rows with a null id are dropped, and a null predicate counts as
    false. Other columns are read only by the predicate.
    """
    texts = deduplicate_by_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        coalesce(lit(trains), lit(False)).alias("trains"),
    )
    layout = _plan_cell_layout(texts, cell_tokens)
    cells = ScratchTable(_count_bigrams(texts, layout), "pairs")
    bigrams = cells.rows.drop("load", "once", "twice")
    discount_estimate = least(
        lit(0.95),
        greatest(
            lit(0.1), (F.sum("once") + 1) / (F.sum("once") + 2 * F.sum("twice") + 2)
        ),
    )
    discount = sampler.discount or cells.rows.select(discount_estimate).first()[0]
    process = WorkerCachedModel(
        docs.sparkSession, PitmanYor, discount, sampler.strength, sampler.exact
    )

    state = None
    for round_index in range(sampler.rounds + 1):
        round_config = (
            sampler if round_index == sampler.rounds else replace(sampler, samples=1)
        )
        state = _run_sampling_round(
            bigrams, state, layout, process, round_config, round_index
        )

    replica_counts = cells.rows.select(
        "address", floor(col("load") / cell_tokens).alias("lanes")
    )
    hot_cells = (
        replica_counts.filter(col("lanes") > 1)
        .orderBy(desc("lanes"))
        .limit(_MAX_HOT_CELLS)
        .toArrow()
    )
    model = bigrams.union(layout.cells.relayed(state.for_cells))
    wave_scores = [
        ScratchTable(
            _score_wave(texts, model, hot_cells, layout, process, state.totals, wave),
            "scores",
        ).rows
        for wave in layout.cells.waves(waves)
    ]
    cells.discard()
    state.answers.discard()
    return (
        reduce(DataFrame.union, wave_scores)
        .groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .join(texts.select("doc_id", col("trains").alias("trained")), "doc_id")
        .select(
            "doc_id",
            "trained",
            "n_tokens",
            "n_known",
            lit(state.totals.tokens).cast("long").alias("train_tokens"),
            (-col("base_cost") * _BASE_UNIT).alias("base_score"),
            (-col("cost") * _SCORE_UNIT).alias("score"),
            F.pow(10, col("cost") * _SCORE_UNIT / col("n_tokens")).alias("perplexity"),
        )
    )
