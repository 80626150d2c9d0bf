import hashlib
import re
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from beatledger.llm import exact_dedup
from beatledger.llm.exact_dedup import Snapshot, deduplicate_batch, deduplicate
from beatledger.llm.fuse_filter import build_filter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    with_duplicate_and_null_rows,
)
from tests.support.frames import table


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, count + 300_000)
    fuse_filter = build_filter(np.tile(keys[:count], 2))
    assert fuse_filter.may_contain(keys[:count]).all()
    assert fuse_filter.may_contain(keys[count:]).sum() < 20
    assert count < 100_000 or fuse_filter.slots.nbytes * 8 < 20 * count


def test_batched_deduplication_matches_reference_grouping(cluster):
    variants = ["a b", "a  b", "a\t\r\nb", "a\xa0b", " a b", "\n\na b", "A b"]
    long_text = generate_text(0, 100_000)
    duplicates = [generate_text(n % 40, 5) for n in range(100)] + ["hot"] * 100
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *variants,
            long_text,
            long_text + " ",
            long_text + "\n\n",
            *duplicates,
        ]
    )
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    expected = sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )
    assert (
        table(deduplicate(documents(cluster, texts), batches=3, keys_per_filter=8))
        == expected
    )


def test_ignores_duplicate_rows_and_null_ids(spark):
    docs = with_duplicate_and_null_rows(documents(spark, {1: "a", 2: "a"}))
    assert table(deduplicate(docs, batches=1).drop("digest")) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
    ]


def test_skips_snapshot_for_last_batch_and_keeps_only_result_on_disk(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    markers_before = set(checkpoint_dir.glob("*/_SUCCESS"))
    docs = documents(spark, {1: "a", 2: "b", 3: "a", 4: "c"})
    with patch.object(exact_dedup, "_freeze", wraps=exact_dedup._freeze) as freeze_spy:
        result_df = deduplicate(with_duplicate_and_null_rows(docs), batches=2)
    assert freeze_spy.call_count == 1
    (new_marker,) = set(checkpoint_dir.glob("*/_SUCCESS")) - markers_before
    assert new_marker.parent.name.startswith("copies-")
    assert table(result_df, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 1), (4, 4)]


def test_saved_snapshot_deduplicates_later_batch_and_handles_hash_collisions(
    spark, tmp_path
):
    _, snapshot = deduplicate_batch(documents(spark, {7: "old", 8: "forged"}))
    snapshot.write(str(tmp_path))
    # Simulate a hash collision by pairing a stored digest with a different text.
    loaded_snapshot = Snapshot.read(
        str(tmp_path), documents(spark, {7: "old", 8: "other bytes"})
    )
    batch_df = documents(spark, {1: "old", 2: "old", 3: "new", 4: "new", 5: "forged"})
    decisions_df, new_snapshot = deduplicate_batch(
        batch_df, [loaded_snapshot], keys_per_filter=1
    )
    assert table(decisions_df, "doc_id", "keep_id") == [
        (1, 7),
        (2, 7),
        (3, 3),
        (4, 3),
        (5, 5),
    ]
    assert table(new_snapshot.buckets, "doc_id") == [(3,), (5,)]
