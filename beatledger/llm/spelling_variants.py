"""Group the misspellings in a corpus under their canonical spellings.

Word pairs at edit distance 1 are found using asymmetric signatures (Qin et al., "Efficient Exact
Edit Similarity Query Processing with the Asymmetric Signature Scheme", 2011). The shorter word of a
pair produces two disjoint *chunks* of q letters, and the other its positional *q-grams*. One edit
changes at most one chunk and shifts the other by at most one position, so joining chunks to q-grams
within that shift misses no pair. Each candidate pair is then verified.

q is half the word length, which makes signatures as selective as possible for long words. Words
that share a hot chunk can only differ in the remaining letters (the ``rest`` column), so those are
recursively split into chunks and q-grams. This bounds the number of words each q-gram joins to.
"""

import string
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    levenshtein,
    lit,
    overlay,
    sequence,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from beatledger.llm.arrays import blocks
from beatledger.llm.corpus import select_texts
from beatledger.llm.scratch import ScratchSpace, ScratchTable
from beatledger.operators.relational import salted_join

MIN_LETTERS = 6
MIN_USES = 5
# A word must be at least this many times as frequent as a neighbour to be its preferred form.
DOMINANCE_RATIO = 5
# Maximum number of words that can share a chunk before it is treated as hot and split further.
HOT_SIGNATURE_THRESHOLD = 128

_PAIR_COLUMNS = ("word", "n", "other", "other_n")

# Code points that count as letters, and a Latin-1 translation table mapping all others to spaces.
_LETTERS = {*string.ascii_letters.encode(), *range(0xC0, 0x100)}
_LETTER_OR_SPACE = bytes(
    code if code in _LETTERS else ord(" ") for code in range(256)
).lower()


def normalize_letters(text: str) -> str:
    """Lowercase A-Z and replace each code point that is not a Latin-1 letter with a space."""
    return (
        text.encode("latin-1", "replace").translate(_LETTER_OR_SPACE).decode("latin-1")
    )


def count_words(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES
) -> DataFrame:
    """Return ``(word, n)`` for runs of Latin-1 letters that meet the minimum length and count.

    Only A-Z are lowercased. All rows are counted, including duplicates and rows without an id.
    Null texts contribute no words, and other columns are ignored.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = pa.array(
                [normalize_letters(text) for text in block["text"].to_pylist()]
            )
            words = pc.ascii_split_whitespace(texts).flatten()
            long_enough = pc.greater_equal(pc.utf8_length(words), max(min_letters, 1))
            yield pa.record_batch(
                words.filter(long_enough).value_counts().flatten(), ["word", "n"]
            )

    return (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_batches, "word STRING, n BIGINT")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_uses)
    )


def _qgram_length() -> Column:
    return shiftright("size", 1)


def _chunk_offset() -> Column:
    """Return the zero-based offset of chunk 0 (prefix) or 1 (suffix) within ``size`` letters."""
    return col("chunk") * (col("size") - _qgram_length())


def _extend_signature(df: DataFrame, offset: Column) -> DataFrame:
    """Remove the q letters at ``offset`` from ``rest`` and hash them into ``signature``."""
    qgram = substr("rest", offset + 1, _qgram_length())
    return df.select(
        "word",
        "n",
        xxhash64("signature", "size", "chunk", qgram).alias("signature"),
        (col("size") - _qgram_length()).alias("size"),
        overlay("rest", lit(""), offset + 1, _qgram_length()).alias("rest"),
    )


def _explode_chunks(df: DataFrame) -> DataFrame:
    return _extend_signature(
        df.withColumn("chunk", explode(lit([0, 1]))), _chunk_offset()
    )


def _explode_qgrams(df: DataFrame) -> DataFrame:
    """Generate the positional q-grams that could match each chunk of a ``size``-letter string.

    The position filter runs before the join, so q-grams that cannot match are never shuffled.
    """
    offsets = sequence(lit(0), F.length("rest") - _qgram_length())
    valid_offsets = F.filter(
        offsets, lambda offset: F.abs(offset - _chunk_offset()) <= 1
    )
    per_chunk = df.withColumn("chunk", explode(lit([0, 1])))
    return _extend_signature(
        per_chunk.withColumn("place", explode(valid_offsets)), col("place")
    )


def _verified(chunks: DataFrame, grams: DataFrame) -> DataFrame:
    """Join chunks to q-grams on signature and keep the pairs at edit distance exactly 1."""
    probes = grams.select(
        "signature", col("word").alias("other"), col("n").alias("other_n")
    )
    shorter_first = (F.length("word") < F.length("other")) | (
        col("word") < col("other")
    )
    return (
        salted_join(
            probes,
            chunks.select("signature", "word", "n"),
            "signature",
            spread_by="other",
        )
        .filter(shorter_first & (levenshtein("word", "other", 1) == 1))
        .select(*_PAIR_COLUMNS)
    )


def find_single_edit_pairs(
    words: DataFrame, crowd: int = HOT_SIGNATURE_THRESHOLD
) -> ScratchTable:
    """Return one ``(word, n, other, other_n)`` row per pair of words at edit distance 1.

    ``word`` is the shorter of the two, with ties broken lexicographically. ``crowd`` is the hot
    signature threshold, which affects the query plan but not the result. Words that share all but
    one letter are not split further, since they are all neighbours of each other.
    """
    initial = words.select(
        "word", "n", lit(0).alias("signature"), col("word").alias("rest")
    )
    length = F.length("word")
    chunk_side = initial.withColumn("size", length)
    gram_side = initial.withColumn("size", explode(array(length - 1, length)))
    pair_dfs = []
    with ScratchSpace() as scratch:
        while True:
            chunks, grams = _explode_chunks(chunk_side), _explode_qgrams(gram_side)
            signature_counts = (
                chunks.filter(col("size") > 1).groupBy("signature").count()
            )
            hot_keys = signature_counts.filter(col("count") > crowd).select("signature")
            hot_keys = scratch.keep(hot_keys, "crowded-chunks")
            if hot_keys.isEmpty():
                pair_dfs.append(_verified(chunks, grams))
                return ScratchTable(
                    reduce(DataFrame.union, pair_dfs).distinct(), "near-words"
                )
            cold_chunks = salted_join(
                chunks, hot_keys, "signature", spread_by="word", how="left_anti"
            )
            pair_dfs.append(_verified(cold_chunks, grams))
            chunk_side, gram_side = (
                scratch.keep(
                    salted_join(side, hot_keys, "signature", "word").distinct(), "rests"
                )
                for side in (chunks, grams)
            )


def _with_preferred_forms(
    words: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    symmetric_pairs = pairs.union(pairs.select("other", "other_n", "word", "n"))
    most_frequent = F.min(struct(-col("other_n"), "other", "other_n"))
    neighbours = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent.alias("commonest")
    )
    form = when(col("commonest.other_n") >= dominance * col("n"), col("commonest"))
    return words.join(neighbours, "word", "left").select(
        "word",
        form["other"].alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        form["other_n"].alias("form_n"),
    )


def _propagate_roots(forms: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Propagate each root to its descendants breadth-first along the ``form`` links.

    Counts shrink geometrically at each level, so few iterations are needed. The join key is a
    word's direct form, which only that form's neighbours share, so large trees do not cause skew.
    """
    frontier = forms.filter(col("form").isNull()).withColumn("root", col("word"))
    levels = [frontier]
    while not frontier.isEmpty():
        parents = frontier.select(col("word").alias("form"), "root")
        frontier = scratch.keep(forms.join(parents, "form"), "variants")
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def group_variants(
    docs: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_uses: int = MIN_USES,
    dominance: float = DOMINANCE_RATIO,
    crowd: int = HOT_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word from ``count_words``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbour, with ties broken by code point order, provided
    it is at least ``dominance`` times as frequent as the word; otherwise it is null. ``root`` is
    the end of the ``form`` chain, which may be the word itself. Words and texts are never
    truncated, and a corpus with no words produces no rows.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    with ScratchSpace() as scratch:
        words = scratch.keep(count_words(docs, min_letters, min_uses), "words")
        pairs = scratch.adopt(find_single_edit_pairs(words, crowd))
        forms = scratch.keep(_with_preferred_forms(words, pairs, dominance), "forms")
        result = _propagate_roots(forms, scratch).select(
            "word", "form", "root", "n", "n_near", "form_n"
        )
        return ScratchTable(result, "spelling-variants").rows
