import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatledger.llm import bpe, queries, token_ids
from beatledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from beatledger.llm.token_ids import WordwiseEncoder, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_texts,
    write_documents,
)
from tests.support.frames import table

FRAGMENTS = [
    *" \n\t\xa0\u3000\x1c.,'sSAé1<Σ\u0301\u0338😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def codecs(request):
    tokenizer_json = read_tokenizer(request.param)
    return bpe.BpeCodec(json.loads(tokenizer_json)), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1))
def test_encode_and_decode_match_reference_tokenizer(codecs, texts):
    codec, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(packed, expected))
    assert codec.decode(encoded).to_pylist() == reference.decode_batch(expected, False)


@settings(deadline=None)
@given(ids=st.lists(st.one_of(st.integers(0, 300), st.integers(49_000, 51_000))))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(codecs, ids):
    codec, reference = codecs
    assert codec.decode(pa.array([packed(ids)])).to_pylist() == [
        reference.decode(ids, False)
    ]


def test_merge_breaks_rank_ties_left_to_right_and_skips_stale_entries():
    merges = {(1, 2): (0, 12), (0, 1): (1, 10), (0, 0): (2, 20), (0, 12): (3, 30)}
    assert bpe.merge_symbols([0, 0, 0], merges) == [20, 0]
    assert bpe.merge_symbols([0, 1, 2], merges) == [30]
    assert bpe.merge_symbols([], merges) == []


def test_wordwise_encoder_handles_full_cache_and_cross_word_tokens(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 200)
    byte_encoder = WordwiseEncoder(
        lambda texts: [list(text.encode()) for text in texts], []
    )
    whole_text_encoder = WordwiseEncoder(
        lambda texts: [[len(text)] for text in texts], []
    )
    for text in (generate_text(1, 3), generate_text(2, 500), generate_text(1, 50)):
        assert byte_encoder.encode(pa.array([text]))[0].tolist() == list(text.encode())
        assert whole_text_encoder.encode(pa.array([text]))[0].tolist() == [len(text)]


def test_round_trip_query_hashes_match_reference_tokenizer(
    spark, sample_data, tmp_path
):
    reference = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, "ab" * 100_000, *load_sample_texts(sample_data).values()]
    )
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        contents = packed(ids), reference.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert (
        table(queries.bpe_round_trip(spark, write_documents(tmp_path, texts)))
        == expected
    )


def test_byte_level_tokenizer_round_trips_every_row(spark):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    docs = documents(spark, assign_doc_ids(EDGE_CASE_TEXTS) | {None: "x"})
    docs = docs.union(docs).coalesce(1)
    decoded = bpe.decode(bpe.encode(docs, tokenizer_json), tokenizer_json)
    assert table(decoded) == table(docs.selectExpr("doc_id", "coalesce(text, '')"))


def test_rejects_unsupported_tokenizer_config(spark):
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, {}), json.dumps(config))
