import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, struct, when

from beatledger import workspace
from beatledger.errors import (
    ConcurrentModificationError,
    MissingInputError,
    NoSharedFolderError,
)
from beatledger.sinks import store as stores
from beatledger.sinks.csv_export import export_csv, read_export
from beatledger.sinks.json_document import (
    JsonArray,
    JsonMembers,
    document_values,
    read_document,
    write_document,
)
from beatledger.sinks.store import Store, save_table
from tests.support.documents import load_document, nest_by_path
from tests.support.frames import make_df, table
from tests.support.settings import CLUSTER_SETTINGS, spark_settings

# Synthetic names covering CSV and JSON escaping edge cases.
EDGE_CASE_NAMES = [
    "",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "Ñandú ₹",
    " pad ",
    "#1",
    "back\\",
    '""',
    "null",
]


def test_aborted_transaction_leaves_store_unchanged(spark, tmp_path):
    save_table(spark.range(1), "t", tmp_path)
    with pytest.raises(InterruptedError), Store(
        spark, tmp_path
    ).change() as transaction:
        transaction.replace("t", spark.range(5, 7))
        assert table(transaction.read("t")) == [(5,), (6,)]
        raise InterruptedError
    store = Store(spark, tmp_path)
    assert table(store.read("t")) == [(0,)]
    assert len(store.superseded()) == 1
    with pytest.raises(MissingInputError, match="no table named other"):
        store.read("other")


def test_replace_months_preserves_other_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.change() as transaction:
        transaction.append(
            "t", make_df(spark, "m STRING", [("April",), ("May",), ("June",)]), col("m")
        )
    april_paths = store.locations("t", ["April"])
    with store.change() as transaction:
        transaction.replace_months(
            "t", ["May", "June"], make_df(spark, "m STRING", [("May",)] * 2), col("m")
        )
    assert table(store.read("t")) == [("April",), ("May",), ("May",)]
    assert store.locations("t", ["April"]) == april_paths
    assert store.read("t", ["June"]).isEmpty()


def test_repeated_extend_compacts_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MERGED_AT_ONCE", 3)
    folder_counts = []
    for batch in range(11):
        with Store(spark, tmp_path).change() as transaction:
            transaction.extend(
                "t",
                spark.range(batch, batch + 1),
                when(col("id") == 5, "May").otherwise("April"),
            )
            folder_counts.append(len(transaction.locations("t", ["April"])))
    assert folder_counts == [1, 2, 1, 2, 3, 3, 2, 3, 4, 1, 2]
    store = Store(spark, tmp_path)
    assert table(store.read("t")) == [(batch,) for batch in range(11)]
    assert table(store.read("t", ["May"])) == [(5,)]


def test_concurrent_write_rejects_later_commit(spark, tmp_path):
    with pytest.raises(ConcurrentModificationError), Store(
        spark, tmp_path
    ).change() as stale_transaction:
        stale_transaction.replace("t", spark.range(1))
        save_table(spark.range(8, 9), "t", tmp_path)
    assert table(Store(spark, tmp_path).read("t")) == [(8,)]


def test_scratch_and_checkpoint_paths_use_configured_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert workspace.new_scratch_path(spark, "x").startswith(shared_folder)
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolderError):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_export_is_sorted_has_bom_and_round_trips(spark, tmp_path):
    rows = [
        (name, n, None if n % 2 else n, 12760030.0 + n / 4)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    worklist_df = make_df(
        spark, "shop STRING, rank_no BIGINT, days INT, net DOUBLE", rows[::-1]
    )
    export_csv(worklist_df.limit(1), tmp_path, "rank_no")
    with spark_settings(spark, CLUSTER_SETTINGS):
        files = sorted(
            Path(export_csv(worklist_df, tmp_path, "rank_no")).glob("part-*")
        )
    assert len(files) > 1
    records = []
    for file in files:
        assert file.read_bytes().startswith(b"\xef\xbb\xbfshop,rank_no,days,net\n")
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    assert [record[0] for record in records] == EDGE_CASE_NAMES
    assert [record[1:] for record in records[:2]] == [
        ["0", "0", "12760030"],
        ["1", "", "12760030.25"],
    ]
    assert table(read_export(spark, tmp_path, worklist_df.schema)) == table(worklist_df)


def test_empty_csv_export_includes_header(spark, tmp_path):
    (file,) = Path(export_csv(make_df(spark, "a INT, b INT", []), tmp_path, "a")).glob(
        "part-*"
    )
    assert file.read_bytes() == b"\xef\xbb\xbfa,b\n"


@pytest.mark.parametrize("part_records", [1, 4, 1000])
def test_document_part_files_concatenate_into_compact_json(
    spark, tmp_path, part_records
):
    names_df = make_df(spark, "n INT, name STRING", list(enumerate(EDGE_CASE_NAMES)))
    fragments = [
        JsonArray("a.b.names", names_df, "name", -col("n")),
        JsonMembers(
            "a",
            names_df.groupBy().count().withColumn("nothing", lit(None).cast("string")),
        ),
        JsonArray("a.none", names_df.limit(0), "n"),
        JsonArray("rows", names_df.filter("n < 2"), struct("*"), text="name"),
    ]
    expected = {
        "a": {
            "b": {"names": EDGE_CASE_NAMES[::-1]},
            "count": len(EDGE_CASE_NAMES),
            "nothing": None,
            "none": [],
        },
        "rows": [{"n": n, "name": EDGE_CASE_NAMES[n]} for n in range(2)],
    }
    path = tmp_path / "doc.json"
    with spark_settings(spark, CLUSTER_SETTINGS):
        values_df = document_values(fragments)
        write_document(values_df, str(path), part_records)
    compact_json = json.dumps(expected, separators=(",", ":"), ensure_ascii=False)
    assert "".join(read_document(spark, str(path))) == compact_json
    assert (
        load_document(path)
        == nest_by_path(values_df.filter("json IS NOT NULL"))
        == expected
    )
    assert len(list(path.glob("part-*"))) == -(-values_df.count() // part_records)
