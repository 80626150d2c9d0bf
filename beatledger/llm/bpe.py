"""Byte-pair encoding (BPE) and decoding using the vocabulary of a tokenizer file.

Each word is stored as a doubly linked list of symbols. A priority queue yields the adjacent pair
with the lowest merge rank; entries invalidated by an earlier merge are skipped when popped.
Encoding a word of n symbols takes O(n log n) time. Decoding concatenates the token strings.

Normalization and pre-tokenization are delegated to the ``tokenizers`` package, since its Unicode
tables define what counts as a letter. It receives neither the vocabulary nor the merges.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from beatledger.llm.arrays import (
    to_binary_array,
    blocks,
    bytes_of,
    to_list_array,
    lengths_to_offsets,
)
from beatledger.llm.corpus import WorkerCachedModel, select_texts
from beatledger.llm.token_ids import ID_TYPE, WordwiseEncoder

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOMBSTONE = -1


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``{(left, right): (rank, merged)}`` merges in rank order, leftmost first on ties."""
    num_symbols = len(symbols)
    # A single sentinel node terminates both ends of the list, since index -1 also refers to it.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 2))
    heap = [
        (merge, pos)
        for pos in range(num_symbols - 1)
        if (merge := merges.get((symbols[pos], symbols[pos + 1])))
    ]
    heapify(heap)
    while heap:
        merge, pos = heappop(heap)
        removed_pos = next_pos[pos]
        if merges.get((symbols[pos], symbols[removed_pos])) is not merge:
            continue
        merged = symbols[pos] = merge[1]
        symbols[removed_pos] = _TOMBSTONE
        left, right = prev_pos[pos], next_pos[removed_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if merge := merges.get((symbols[left], merged)):
            heappush(heap, (merge, left))
        if merge := merges.get((merged, symbols[right])):
            heappush(heap, (merge, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _byte_level_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable ones map to their own code point."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(unprintable)
    }


def _parse(tokenizer_json: str) -> dict:
    """Parse a tokenizer file, rejecting unsupported features that would be encoded incorrectly."""
    config = json.loads(tokenizer_json)
    unsupported = [
        option for option in _UNSUPPORTED_OPTIONS if config["model"].get(option)
    ]
    if config["model"].get("type") != "BPE":
        unsupported.append("a model other than BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in config["added_tokens"]):
            unsupported.append(f"added tokens with {option}")
    if unsupported:
        raise ValueError(
            f"this tokenizer file is not supported: it uses {', '.join(unsupported)}"
        )
    return config


class BpeCodec:
    """BPE encoder and decoder built from a parsed tokenizer file."""

    def __init__(self, file: dict):
        model = file["model"]
        self._vocabulary = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._specials = {
            token["content"]: token["id"] for token in file["added_tokens"]
        }
        special_tokens = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        minimal_config = file | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._wordwise = WordwiseEncoder(
            lambda texts: list(map(self.encode_text, texts)), special_tokens
        )

        alphabet = _byte_level_alphabet() if file["decoder"] else {}
        self._separator = b"" if file["decoder"] else b" "
        id_to_bytes = {
            token_id: (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (vocab | self._specials).items()
        }
        # Unassigned ids map to null. One extra null entry covers all ids beyond the vocabulary.
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def _words(self, text: str) -> list[str]:
        if self._normaliser is not None:
            text = self._normaliser.normalize_str(text)
        if self._splitter is None:
            return [text]
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def encode_text(self, text: str) -> list[int]:
        """Encode a text, keeping special tokens whole and skipping out-of-vocabulary characters."""
        ids, vocab = [], self._vocabulary
        for part in self._special.split(text):
            if part in self._specials:
                ids.append(self._specials[part])
                continue
            for word in filter(None, self._words(part)):
                chars = [*word[:-1], word[-1] + self._word_end]
                symbols = [vocab[char] for char in chars if char in vocab]
                ids += merge_symbols(symbols, self._merges)
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_binary_array(*self._wordwise.encode(texts))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = bytes_of(packed_ids)
        tokens = self._strings.take(
            np.minimum(data.view(ID_TYPE), len(self._strings) - 1)
        )
        in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)
        token_lists = to_list_array(
            tokens.drop_null(),
            lengths_to_offsets(in_vocab)[offsets // ID_TYPE.itemsize],
        )
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode(
    docs: DataFrame, tokenizer_json: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``, with ids packed as little-endian uint32 values.

    ``with_decoded`` adds a ``decoded`` column with the output of ``decode``, computed in the same
    pass. No special tokens are added, and there is no truncation or padding. Null or empty text
    produces no ids. Duplicate rows each produce an output row, and other columns are ignored.
    """
    codec = WorkerCachedModel(docs.sparkSession, BpeCodec, _parse(tokenizer_json))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            columns = {
                "doc_id": block["doc_id"],
                "ids": codec.get().encode(block["text"]),
            }
            if with_decoded:
                columns["decoded"] = codec.get().decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id BIGINT, ids BINARY" + (", decoded STRING" if with_decoded else "")
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode the output of ``encode`` into ``(doc_id, decoded)`` rows.

    A byte-level vocabulary reconstructs the text; a tokenizer file without a decoder produces
    space-separated tokens. Special tokens are preserved, unknown ids are skipped, and null ids
    decode to an empty string.
    """
    codec = WorkerCachedModel(encoded_df.sparkSession, BpeCodec, _parse(tokenizer_json))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "ids"):
            decoded = codec.get().decode(block["ids"])
            yield pa.record_batch({"doc_id": block["doc_id"], "decoded": decoded})

    ids_df = encoded_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("ids", lit(b"")).alias("ids"),
    )
    return ids_df.mapInArrow(decode_batches, "doc_id BIGINT, decoded STRING")
