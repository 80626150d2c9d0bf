"""Transactional store of Parquet tables in a single directory, with atomic multi-table commits.

A transaction writes to new data directories and then commits a small versioned manifest that lists
the directories of each table. Readers use the latest commit, so a failed job leaves the previous
snapshot intact, and a job can read a table while writing its next version. This module never
deletes data; ``Store.superseded`` lists what a retention policy may expire.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatledger.errors import ConcurrentModificationError, MissingInputError
from beatledger.filesystem import Folder
from beatledger.workspace import new_scratch_path

_COMMITS_DIR = "commits"
_DATA_DIR = "data"
_MONTH_COLUMN = "month"
_UNPARTITIONED = ""

# Compaction fan-in: the number of similarly sized directories that ``extend`` merges into one.
MERGED_AT_ONCE = 8


def _empty_state() -> dict:
    return {"tables": {}, "files": {}, "notes": {}}


class _Snapshot:
    """Read access to the tables, files and metadata of one version of a store."""

    def __init__(self, spark: SparkSession, folder: Folder, state: dict):
        self.spark = spark
        self.folder = folder
        self._state = state

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def notes(self) -> dict:
        """Small JSON metadata values committed with the tables, such as streaming progress."""
        return self._state["notes"]

    def months(self, table: str) -> list[str]:
        """Return a table's month partitions, or an empty list if it is unpartitioned."""
        return sorted(self._state["tables"][table]["parts"].keys() - {_UNPARTITIONED})

    def locations(self, table: str, months: Iterable[str] | None = None) -> list[str]:
        """Return a table's Parquet directories, optionally limited to the given months."""
        if table not in self:
            raise MissingInputError(f"{self.folder.path} holds no table named {table}")
        partitions = self._state["tables"][table]["parts"]
        selected = partitions if months is None else months
        return [
            self.folder / path
            for month in selected
            for path in partitions.get(month, [])
        ]

    def read(self, table: str, months: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given month partitions."""
        paths = self.locations(table, months)
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def file(self, name: str) -> str:
        """Return the path of a non-table output, such as a CSV export."""
        if name not in self._state["files"]:
            raise MissingInputError(f"{self.folder.path} holds no output named {name}")
        return self.folder / self._state["files"][name]


class Transaction(_Snapshot):
    """Pending changes to a store, visible only to this transaction until it commits.

    Different tables may be written from different threads.
    """

    def _new_path(self, name: str) -> str:
        return f"{_DATA_DIR}/{name}-{uuid.uuid4().hex}"

    def append(self, table: str, rows: DataFrame, month: Column | None = None) -> None:
        """Append rows to a table, partitioned by ``month`` if given."""
        path = self._new_path(table)
        if month is None:
            rows.write.parquet(self.folder / path)
            written_paths = {_UNPARTITIONED: path}
        else:
            with_month_df = rows.withColumn(_MONTH_COLUMN, month)
            with_month_df.write.partitionBy(_MONTH_COLUMN).parquet(self.folder / path)
            names = [
                name
                for name in self.folder.names_in(path)
                if name.startswith(f"{_MONTH_COLUMN}=")
            ]
            written_paths = {name.partition("=")[2]: f"{path}/{name}" for name in names}
        table_meta = {"schema": rows.schema.jsonValue(), "parts": {}}
        partitions = self._state["tables"].setdefault(table, table_meta)["parts"]
        for key, location in written_paths.items():
            partitions.setdefault(key, []).append(location)

    def extend(
        self,
        table: str,
        rows: DataFrame,
        month: Column | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch, with tiered compaction every ``MERGED_AT_ONCE`` batches per partition.

        Both the number of live directories and the write amplification grow logarithmically with
        the number of batches. ``fold`` optionally aggregates the rows being compacted.
        """
        previous_partitions = copy.deepcopy(
            self._state["tables"].get(table, {}).get("parts", {})
        )
        self.append(table, rows, month)
        table_meta = self._state["tables"][table]
        batch_counts = table_meta.setdefault("batches", {})
        for key, paths in table_meta["parts"].items():
            if paths == previous_partitions.get(key):
                continue
            count, num_to_merge = batch_counts.get(key, 0) + 1, 1
            batch_counts[key] = count
            while count % MERGED_AT_ONCE == 0:
                count, num_to_merge = (
                    count // MERGED_AT_ONCE,
                    num_to_merge + MERGED_AT_ONCE - 1,
                )
            if num_to_merge > 1:
                latest_paths = (self.folder / path for path in paths[-num_to_merge:])
                merged_df = self.spark.read.schema(rows.schema).parquet(*latest_paths)
                paths[-num_to_merge:] = [self._new_path(table)]
                (fold(merged_df) if fold else merged_df).write.parquet(
                    self.folder / paths[-1]
                )

    def replace(self, table: str, rows: DataFrame, month: Column | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._state["tables"].pop(table, None)
        self.append(table, rows, month)

    def replace_months(
        self, table: str, months: Iterable[str], rows: DataFrame, month: Column
    ) -> None:
        """Overwrite the given month partitions with ``rows``, keeping all other partitions."""
        if table in self:
            for key in months:
                self._state["tables"][table]["parts"].pop(key, None)
        self.append(table, rows, month)

    def replace_file(self, name: str) -> str:
        """Return a new path for an output file, which replaces the previous version on commit."""
        self._state["files"][name] = f"{self._new_path('file')}/{name}"
        return self.file(name)


class Store(_Snapshot):
    """A directory's latest committed snapshot when opened, updated only by its own commits."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        commits = [
            name for name in folder.names_in(_COMMITS_DIR) if name.endswith(".json")
        ]
        latest_state = (
            json.loads(folder.read_text(f"{_COMMITS_DIR}/{commits[-1]}"))
            if commits
            else None
        )
        self.version = int(commits[-1].removesuffix(".json")) if commits else 0
        super().__init__(spark, folder, latest_state or _empty_state())

    @contextmanager
    def change(self, from_scratch: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or is discarded if the block raises.

        With ``from_scratch``, anything the transaction does not write is dropped from the store.
        """
        state = _empty_state() if from_scratch else copy.deepcopy(self._state)
        yield Transaction(self.spark, self.folder, state)
        if state == self._state:
            return
        draft_path = f"{_COMMITS_DIR}/{uuid.uuid4().hex}.draft"
        self.folder.write_text(draft_path, json.dumps(state))
        if not self.folder.rename(
            draft_path, f"{_COMMITS_DIR}/{self.version + 1:012d}.json"
        ):
            raise ConcurrentModificationError(
                f"another job changed {self.folder.path}; run again"
            )
        self.version += 1
        self._state = state

    def current(self) -> dict[str, list[str]]:
        """Return the paths of each table and output file, for readers not using this library."""
        table_paths = {name: self.locations(name) for name in self._state["tables"]}
        return table_paths | {name: [self.file(name)] for name in self._state["files"]}

    def superseded(self) -> list[str]:
        """List unreferenced data directories, either replaced or orphaned by a failed job.

        Call only while no job is writing, since uncommitted directories are also unreferenced.
        """
        paths = list(self._state["files"].values())
        for table_meta in self._state["tables"].values():
            paths += [
                path for partition in table_meta["parts"].values() for path in partition
            ]
        referenced_dirs = {path.split("/")[1] for path in paths}
        names = self.folder.names_in(_DATA_DIR)
        return [
            self.folder / f"{_DATA_DIR}/{name}"
            for name in names
            if name not in referenced_dirs
        ]


def save_table(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write rows as table ``name`` in ``folder``, or a new scratch directory, and read it back."""
    store = Store(
        rows.sparkSession, folder or new_scratch_path(rows.sparkSession, name)
    )
    with store.change() as txn:
        txn.replace(name, rows)
    return store.read(name)
