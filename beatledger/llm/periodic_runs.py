"""Find periodic word runs in text using online square detection (based on Kosolobov, 2014).

A *run* is a maximal span of words with a given minimal period, and a *square* is two consecutive
copies of that period. Words are processed one at a time. Each completed block of 2**k words that
starts at a multiple of 2**k gets a *catcher*, which matches the text's suffix against the words
from the block's start onward. It detects squares that begin with its block and have a period less
than twice the block size. Every run of three periods contains such a square.

Nested blocks with the same start share one match state, and a catcher whose match fails is inactive
until its block's first word occurs again. About log n catchers are live at a time, so n words take
O(n log n) steps in the worst case, and typical prose takes about one step per word.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from beatledger.llm.arrays import blocks
from beatledger.llm.corpus import select_texts

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "collapsed": pa.string(),
    }
)


class PeriodicRun(NamedTuple):
    start: int
    length: int
    period: int


def _period_limit(block_start: int) -> float:
    """Return twice the largest block size at ``block_start``. Other blocks cover longer periods."""
    return 2 * (block_start & -block_start) or inf


def _find_run_start(words: Sequence[Hashable], square_start: int, period: int) -> int:
    start = square_start
    while start and words[start - 1] == words[start - 1 + period]:
        start -= 1
    return start


def iter_periodic_runs(words: Iterable[Hashable]) -> Iterator[PeriodicRun]:
    """Yield every run of at least three periods, and some of two, as soon as each one ends."""
    seen: list[Hashable] = []
    # Catchers are identified by block start. Inactive ones are indexed by their block's first word;
    # active ones map to their match length. ``borders`` is each catcher's KMP failure function.
    inactive: dict[Hashable, list[int]] = {}
    active: dict[int, int] = {}
    borders: dict[int, dict[int, int]] = defaultdict(dict)
    # Start position of each run that extends to the current word, keyed by period.
    open_runs: dict[int, int] = {}

    for position, word in enumerate(words):
        seen.append(word)
        if open_runs:
            for period in [
                period for period in open_runs if seen[position - period] != word
            ]:
                start = open_runs.pop(period)
                yield PeriodicRun(start, position - start, period)
        if word in inactive:
            for block_start in inactive[word]:
                if position - block_start < _period_limit(block_start):
                    active[block_start] = 0
        inactive[word] = [position]
        if not active:
            continue

        candidates, active = active, {}
        for block_start, matched in candidates.items():
            while matched and seen[block_start + matched] != word:
                matched = borders[block_start].get(matched, 0)
            matched += seen[block_start + matched] == word
            period = position + 1 - block_start - matched
            if max(period, matched) >= _period_limit(block_start):
                borders.pop(block_start, None)
            elif not matched:
                inactive[seen[block_start]].append(block_start)
            else:
                active[block_start] = borders[block_start][period + matched] = matched
                # A square with the same period as an open run is already part of that run.
                if matched == period and period not in open_runs:
                    open_runs[period] = _find_run_start(seen, block_start, period)

    for period, start in open_runs.items():
        yield PeriodicRun(start, len(seen) - start, period)


def _collapse_runs(words: list[bytes], runs: Iterable[PeriodicRun]) -> bytes:
    output_words, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        output_words += words[cursor:start]
        cursor = max(cursor, end)
    return b" ".join(output_words + words[cursor:])


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: float = MIN_REPEATS
) -> DataFrame:
    """Return ``(doc_id, n_words, runs, collapsed)`` for every input row, without a shuffle.

    Words are split on ASCII whitespace, compared verbatim and indexed from 0. ``runs`` lists
    ``(start, length, period)``, sorted by start and then period, for all runs with at least
    ``min_words`` words and ``min_repeats`` periods. Runs may overlap or nest. ``collapsed`` is the
    text with everything after each run's first period removed, joined by single spaces.

    A null or empty text has no words and collapses to an empty string. Long texts are not
    truncated, rows are not deduplicated, and other columns are ignored.
    """
    if min_repeats < 3:
        raise ValueError("a run must repeat its period at least three times")

    def analyze_text(text: bytes) -> tuple[int, list[PeriodicRun], bytes]:
        words = text.split()
        runs = [
            run
            for run in iter_periodic_runs(words)
            if run.length >= max(min_words, min_repeats * run.period)
        ]
        runs.sort(key=lambda run: (run.start, run.period))
        return len(words), runs, _collapse_runs(words, runs)

    def analyze_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            results = map(analyze_text, block["text"].cast(pa.binary()).to_pylist())
            yield pa.record_batch(
                [block["doc_id"], *map(list, zip(*results))], _RESULT_SCHEMA
            )

    return select_texts(docs).mapInArrow(
        analyze_batches, from_arrow_schema(_RESULT_SCHEMA)
    )
