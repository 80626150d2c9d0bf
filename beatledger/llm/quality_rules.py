"""Reject documents that are too short, repetitive, or perplexity outliers for their language.

Perplexity comes from Kneser-Ney models cross-fitted on the corpus: each half scores the other.
Noisy or mislabeled text scores far above the typical perplexity of its language, and templated text
far below it, so each language has a band with a lower and an upper bound.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, percentile, when

from beatledger.llm import kneser_ney
from beatledger.llm.arrays import blocks, bytes_of, mix64, positions_in
from beatledger.llm.corpus import select_texts
from beatledger.llm.scratch import ScratchSpace, ScratchTable
from beatledger.llm.words import is_space

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Bounds lie IQR_MULTIPLIER interquartile ranges of log perplexity beyond the quartiles, and at least
# a factor of MIN_MARGIN, to avoid false rejections in languages with few or very uniform texts.
IQR_MULTIPLIER = 3.0
MIN_MARGIN = 2.0

# Characters that indicate markup or corrupted text.
SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3
# Round log10 perplexities to this many decimals to bound the histogram used for the quartiles.
_DIGITS = 3


def _factorize_segments(
    segments: pa.ListArray, mask: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and dictionary code of each segment selected by ``mask``."""
    codes = pc.dictionary_encode(segments.flatten()).indices.filter(mask)
    return pc.list_parent_indices(segments).filter(mask).to_numpy(), codes.to_numpy()


def _find_duplicate_records(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate records and, for each, the index of an earlier occurrence.

    Hashes only select candidates, which are then compared on all columns.
    """
    hashes = reduce(lambda acc, column: mix64(acc) + column, columns)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    candidates = np.flatnonzero(positions_in(duplicate_hashes, hashes) >= 0)
    candidates = candidates[np.lexsort([column[candidates] for column in columns])]
    is_duplicate = np.logical_and.reduce(
        [np.diff(column[candidates]) == 0 for column in columns]
    )
    return candidates[1:][is_duplicate], candidates[:-1][is_duplicate]


def _repeated_window_rows(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    n_windows = max(len(words) - _WINDOW_WORDS + 1, 0)
    starts = np.flatnonzero(rows[:n_windows] == rows[_WINDOW_WORDS - 1 :])
    windows = (words[shift:][starts] for shift in range(_WINDOW_WORDS))
    repeated_starts = starts[
        np.concatenate(_find_duplicate_records(rows[starts], *windows))
    ]
    is_repeated = np.zeros(len(words), bool)
    for shift in range(_WINDOW_WORDS):
        is_repeated[repeated_starts + shift] = True
    return rows[is_repeated]


def _compute_batch_metrics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = bytes_of(texts)

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    words = pc.ascii_split_whitespace(texts)
    lines = pc.split_pattern(texts, "\n")
    word_rows, words = _factorize_segments(
        words, pc.greater(pc.binary_length(words.flatten()), 0)
    )
    line_rows, lines = _factorize_segments(
        lines, pc.match_substring_regex(lines.flatten(), r"[^ \t-\r]")
    )
    return [
        count_per_text(word_rows),
        pc.utf8_length(texts).to_numpy() - count_bytes_per_text(is_space(data)),
        count_bytes_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        count_per_text(line_rows[_find_duplicate_records(line_rows, lines)[0]]),
        count_per_text(_repeated_window_rows(word_rows, words)),
    ]


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``METRIC_COLUMNS`` for every row, without a shuffle.

    Words are split on ASCII whitespace and compared without normalization. ``word_chars`` counts
    their code points. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once, including the first
    occurrence. All metrics are 0 for a null or empty text.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            metrics = _compute_batch_metrics(block["text"])
            yield pa.record_batch(
                [block["doc_id"], *metrics], ["doc_id", *METRIC_COLUMNS]
            )

    schema = ", ".join(f"{name} BIGINT" for name in ("doc_id", *METRIC_COLUMNS))
    return select_texts(docs).mapInArrow(process_batches, schema)


def compute_perplexity_bounds(
    scores_df: DataFrame, fence: float = IQR_MULTIPLIER, min_margin: float = MIN_MARGIN
) -> dict[str, tuple[float, float]]:
    """Compute lower and upper perplexity bounds for each ``lang`` from its quartiles.

    Perplexities are deduplicated first, so heavily duplicated documents cannot narrow a band.
    """
    log_perplexity = F.round(F.log10("perplexity"), _DIGITS)
    distinct_df = scores_df.select("lang", "perplexity").distinct()
    quartiles_df = distinct_df.groupBy("lang").agg(
        percentile(log_perplexity, [0.25, 0.75])
    )
    bands = {}
    for language, (q1, q3) in quartiles_df.take(kneser_ney.MAX_LANGUAGES):
        margin = max(fence * (q3 - q1), log10(min_margin))
        bands[language] = (10 ** (q1 - margin), 10 ** (q3 + margin))
    return bands


def evaluate_quality(
    docs: DataFrame,
    bands: Mapping[str, tuple[float, float]] | None = None,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    order: int = kneser_ney.ORDER,
    min_uses: int = kneser_ney.MIN_USES,
    partition_config: kneser_ney.PartitionConfig = kneser_ney.PartitionConfig(),
) -> DataFrame:
    """Return each document's ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and diagnostic columns.

    A text fails the base rules if it is ``too_short`` or ``repetitive``. The remaining texts
    determine the perplexity bounds, unless ``bands`` overrides them for their language, and can be
    rejected for ``low_perplexity`` or ``high_perplexity``; bounds are inclusive. ``reason`` is the
    first of these four that applies, or null. It is followed by ``lang``, ``perplexity``,
    ``band_low`` and ``band_high``.

    Null and empty texts are too short, and long texts are not truncated. Unlabeled texts are
    treated as a separate language. Rows are deduplicated by id; rows with a null id and other
    columns are ignored. Empty input produces no rows.
    """
    texts_df = kneser_ney.select_labelled_texts(docs)
    too_short = col("n_words") < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    with ScratchSpace() as scratch:
        model = kneser_ney.fit(
            texts_df, order, min_uses, partition_config, crossed=True
        )
        scores_df = scratch.adopt(model.score(texts_df))
        model.discard()
        # Force sort-merge joins: both sides grow with the corpus, even if their compressed files
        # look small enough to broadcast.
        metrics_df = (
            compute_text_metrics(texts_df)
            .withColumn("base_failed", too_short | repetitive)
            .join(texts_df.select("doc_id", "lang").hint("merge"), "doc_id")
            .join(scores_df.select("doc_id", "perplexity").hint("merge"), "doc_id")
        )
        metrics_df = ScratchTable(metrics_df, "quality").rows

    bounds = compute_perplexity_bounds(metrics_df.filter(~col("base_failed"))) | dict(
        bands or {}
    )
    band = map_from_arrays(
        lit(list(bounds)).cast("array<string>"),
        lit([list(map(float, pair)) for pair in bounds.values()]).cast(
            "array<array<double>>"
        ),
    )[col("lang")]
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("perplexity") < band[0], "low_perplexity")
        .when(col("perplexity") > band[1], "high_perplexity")
    )
    return metrics_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "lang",
        "perplexity",
        band[0].alias("band_low"),
        band[1].alias("band_high"),
    )
