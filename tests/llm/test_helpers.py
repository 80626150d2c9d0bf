"""Tests for the helpers shared by several operators."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm import corpus
from beatledger.llm.arrays import blocks
from beatledger.llm.parcels import pack, unpack
from beatledger.llm.scratch import ScratchTable
from beatledger.llm.words import fingerprint_words
from beatledger.operators.relational import salted_join
from tests.llm.corpora import tokenize_lowercase
from tests.support.frames import make_df, table

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), LONGS, LONGS), min_size=1))
def test_pack_unpack_round_trips_records_sorted_by_address(records):
    packed = pack(*np.array(records, np.int64).T)
    addresses = np.repeat(packed["address"], packed["records"]).tolist()
    assert list(zip(addresses, *unpack(packed).tolist())) == sorted(
        records, key=lambda r: r[0]
    )


@settings(deadline=None)
@given(st.lists(st.text("aAÉé\0\0\0\0\0\0 \t\r\x1c\xa0", max_size=40), min_size=1))
def test_fingerprints_are_equal_iff_words_are_equal(texts):
    fingerprints, counts = fingerprint_words(pa.array(["cut off", *texts]).slice(1))
    words = [word for text in texts for word in tokenize_lowercase(text)]
    assert counts.tolist() == [len(tokenize_lowercase(text)) for text in texts]
    assert (
        len(set(zip(words, fingerprints))) == len(set(words)) == len(set(fingerprints))
    )


def test_blocks_preserve_row_boundaries_and_order():
    batch = pa.record_batch({"text": ["aaa", "", "bb", "c" * 20, "d"]})
    block_texts = [
        block["text"].to_pylist()
        for block in blocks([batch, batch.slice(0, 0)], size=4)
    ]
    assert block_texts == [["aaa", "", "bb"], ["c" * 20], ["d"]]


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        ("x", 1, None),
        ("y", 1, "b"),
        ("z", 1, "b"),
        ("x", None, "c"),
        (None, 2, None),
    ]
    docs = make_df(
        spark, "whole STRING, doc_id BIGINT, text STRING", rows * 2 + [("w", 3, "d")]
    )
    assert table(corpus.deduplicate_by_id(docs)) == [
        (None, 2, None),
        ("w", 3, "d"),
        ("z", 1, "b"),
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert corpus.select_texts(docs).toArrow()["text"].to_pylist() == ["a\ufffdb"]


@pytest.mark.parametrize(
    ("bound", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_threshold(
    cluster, monkeypatch, capsys, bound, join
):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", bound)
    docs = cluster.range(4).toDF("doc_id")
    matched_df, unmatched_df = corpus.split_by_ids(docs, docs.filter("doc_id % 2 = 1"))
    assert (table(matched_df), table(unmatched_df)) == ([(1,), (3,)], [(0,), (2,)])
    unmatched_df.explain()
    assert join in capsys.readouterr().out


def test_salted_join_spreads_hot_key_across_partitions(cluster):
    skewed_df = cluster.range(4000).selectExpr(
        "id AS doc_id", "IF(id < 3990, 0, id) AS key"
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", spread_by="doc_id"
    )
    assert table(joined_df.groupBy("count").count()) == [(1, 10), (3990, 3990)]
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in table(partition_sizes)) < 2500


def test_scratch_table_discard_deletes_only_its_own_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    conf_before = spark.conf.getAll
    retained_table = ScratchTable(spark.range(2), "neighbours")
    ScratchTable(spark.range(3), "neighbours").discard()
    assert len(list(checkpoint_dir.glob("neighbours-*"))) == 1
    assert retained_table.rows.count() == 2
    assert conf_before.items() <= spark.conf.getAll.items()
