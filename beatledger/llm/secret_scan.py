"""Detect credentials using fixed regex rules and formats learned from labelled examples.

A probabilistic automaton is trained for each kind of labelled credential, plus one for ordinary
words. Every long token is then scored by the likelihood ratio of the best credential format to
plain text. This detects keys in a known format even without context such as ``token =``.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    length,
    lit,
    log2,
    lower,
    min_by,
    pmod,
    regexp_extract,
    substring,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatledger.llm.arrays import blocks
from beatledger.llm.corpus import select_texts
from beatledger.llm.format_automata import ALPHABET, Automaton, learn_automaton

# For each kind, values of up to ``SHORT_CHARS`` characters form one format, learned from at most
# ``SAMPLE_SIZE`` samples. Each doubling in length is a separate format with half the sample size.
SAMPLE_SIZE = 1000
SHORT_CHARS = 256
MAX_KINDS = 256
# Minimum log odds (natural log) for a token to be reported.
THRESHOLD = 12.0

# Maps each kind to (regex whose capture group is the credential, minimum length of that group).
_BASE_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
_FALLBACK_CANDIDATE_RULE = (r"([A-Za-z0-9+/_-]{16,}={0,2})", 16)
_INFERRED_KIND = "inferred"
_KINDS = [*_BASE_RULES, _INFERRED_KIND]

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "base": pa.bool_(),
        "format": pa.string(),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class CredentialFormats(NamedTuple):
    credentials: Sequence[tuple[str, Automaton]]
    words: Automaton

    def score(self, token: str) -> tuple[float, str | None]:
        """Return the log odds that a token is a credential, and its best-fitting format.

        The plain-text baseline is a word or a number. A token that is far less likely under the
        format than under random characters gets a negative score, however unlike a word it is.
        """
        scores = [
            (model.log_likelihood(token), kind) for kind, model in self.credentials
        ]
        if not scores:
            return 0.0, None
        best_score, kind = max(scores)
        log_odds_vs_random = best_score + (len(token) + 1) * math.log(2 * len(ALPHABET))
        if log_odds_vs_random < 0:
            return log_odds_vs_random, kind
        if token.isdigit():
            return best_score + len(token) * math.log(10), kind
        return best_score - self.words.log_likelihood(token.lower()), kind


def _iter_matches(
    texts: pa.Array, pattern: str, min_length: int
) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` for each match, prefiltering the texts with Arrow's regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(has_match).tolist():
        for match in compiled.finditer(texts[row].as_py()):
            if len(match[1]) >= min_length:
                yield row, match


def label_credentials(docs: DataFrame) -> DataFrame:
    """Return ``(kind, value)`` rows for the credentials that the base rules match in a corpus."""
    schema = pa.schema({"kind": pa.string(), "value": pa.string()})

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for kind, rule in _BASE_RULES.items():
                values = sorted(
                    {match[1] for _, match in _iter_matches(block["text"], *rule)}
                )
                yield pa.record_batch([[kind] * len(values), values], schema)

    return (
        select_texts(docs)
        .select("text")
        .mapInArrow(label_batches, from_arrow_schema(schema))
    )


def _stratified_sample(
    labelled_df: DataFrame, size: int
) -> dict[tuple[str, int], list[str]]:
    """Stratify values by kind and length class, then sample one value per hash bucket."""
    length_class_col = ceil(log2(greatest(length("value") / SHORT_CHARS, lit(1))))
    valid_df = labelled_df.select(
        "kind", "value", length_class_col.alias("doublings")
    ).where(
        col("kind").isNotNull()
        & (col("doublings") < size.bit_length())
        & (col("value") != "")
        & (translate("value", ALPHABET, "") == "")
    )
    bucket = pmod(xxhash64("value"), floor(size / F.pow(2, "doublings")))
    sample_df = valid_df.groupBy("kind", "doublings", bucket).agg(
        min_by("value", xxhash64("value"))
    )
    examples: dict[tuple[str, int], list[str]] = {}
    for kind, length_class, _, value in sample_df.take(2 * size * MAX_KINDS + 1):
        examples.setdefault((kind, length_class), []).append(value)
    if len({kind for kind, _ in examples}) > MAX_KINDS:
        raise ValueError(f"credentials are labelled with more than {MAX_KINDS} kinds")
    return examples


def learn_formats(
    credentials: DataFrame, docs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> CredentialFormats:
    """Learn formats from labelled ``(kind, value)`` rows, and a word model from a corpus.

    Each format is trained on at most ``sample_size`` values and ``SHORT_CHARS * sample_size``
    characters. The same limits apply to the word model, which takes one word from the middle of
    each text. Labels are ignored if they are null, contain characters outside ``ALPHABET``, or are
    long enough to use up most of a sample on their own.
    """
    middle_snippet = substring("text", floor(length("text") / 2), SHORT_CHARS)
    words = select_texts(docs).select(
        lit("word").alias("kind"),
        lower(regexp_extract(middle_snippet, " ([A-Za-z_/-]{3,}) ", 1)).alias("value"),
    )
    examples = _stratified_sample(credentials, sample_size)
    return CredentialFormats(
        [
            (kind, learn_automaton(values))
            for (kind, _), values in sorted(examples.items())
        ],
        learn_automaton(_stratified_sample(words, sample_size).get(("word", 0), [])),
    )


def _scan_texts(
    texts: pa.Array, formats: CredentialFormats, threshold: float
) -> list[list[tuple]]:
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    seen = set()
    for kind, rule in _BASE_RULES.items():
        for row, match in _iter_matches(texts, *rule):
            score, best_format = formats.score(match[1])
            spans[row].append((kind, *match.span(), score, True, best_format))
            seen.add((row, match.span()))
    for row, match in _iter_matches(texts, *_FALLBACK_CANDIDATE_RULE):
        score, best_format = formats.score(match[1])
        if (
            best_format is not None
            and score >= threshold
            and (row, match.span()) not in seen
        ):
            spans[row].append(
                (_INFERRED_KIND, *match.span(), score, False, best_format)
            )
    return [
        sorted(row_spans, key=lambda span: (span[1], _KINDS.index(span[0])))
        for row_spans in spans
    ]


def scan_secrets(
    docs: DataFrame, formats: CredentialFormats, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array of ``(kind, start, end, score, base, format)``.

    The base kinds are ``assign`` (a whole assignment such as ``token = value``), ``access`` and
    ``hex``; they are reported regardless of score. Tokens detected only by a learned format have
    kind ``inferred``. Spans are sorted by start, then by kind in the order above. Offsets are
    zero-based code point positions with an exclusive end. Null or empty texts have no spans.
    Duplicate rows each produce an output row, and other columns are ignored.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            spans = _scan_texts(block["text"], formats, threshold)
            yield pa.record_batch([block["doc_id"], spans], _RESULT_SCHEMA)

    return select_texts(docs).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )
