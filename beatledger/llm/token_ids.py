"""Batch tokenization that encodes each distinct word only once."""

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatledger.llm.arrays import to_binary_array, bytes_of, lengths_to_offsets, ranges
from beatledger.llm.words import is_space

# Token ids are stored as little-endian uint32, the format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")
# Per-worker cache limit, in bytes of distinct words. Uncached words are re-encoded in each batch.
REMEMBERED_BYTES = 12 << 20

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's one,two.  Three \n\nfour.\nfive\t6 78 (nine)  ten . "


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordwiseEncoder:
    """Encoder that splits texts at safe token boundaries and caches each word's token ids.

    Texts are split before the last whitespace preceding a word, and between a letter and a comma or
    period. If splitting changes the encoding of a probe text, whole texts are encoded instead.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        special_tokens: Sequence[str],
    ):
        self._encode = encode
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)
        self._cutting = True
        probe = _PROBE_TEXT + "  ".join(special_tokens)
        self._cutting = self.encode(pa.array([probe]))[0].tolist() == encode([probe])[0]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        if self._cutting:
            prev_bytes, next_bytes = data[:-1], data[1:]
            is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
            is_split[:-2] = is_space(prev_bytes) & self._opens_word[next_bytes]
            # Don't split before a text's last byte: the next byte belongs to a different text.
            is_split[offsets - 1] = False
            is_split[1:-1] |= is_letter & (
                (next_bytes == ord(",")) | (next_bytes == ord("."))
            )
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each distinct word's start and token count within it."""
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._encode(new_words.cast(pa.string()).to_pylist())
        ends = len(self._ids) + np.cumsum(np.fromiter(map(len, new_ids), np.int64))
        ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(new_ids), ID_TYPE)]
        )
        offsets = np.concatenate([self._offsets, ends])
        if self._words.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._offsets = ids, offsets
        return ids, offsets[cache_idx], offsets[cache_idx + 1] - offsets[cache_idx]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = bytes_of(texts)
        splits = self._cuts(data, offsets)
        words = pc.dictionary_encode(to_binary_array(data, splits))
        ids, starts, counts = self._look_up(words.dictionary)
        word_idx = words.indices.to_numpy()
        starts = starts[word_idx]
        counts = counts[word_idx]
        return (
            ids[ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(splits, offsets)],
        )
