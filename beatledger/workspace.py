"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from beatledger.errors import NoSharedFolderError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        current_dir = context.getCheckpointDir() or ""
        if (
            configured_dir
            and urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
        elif not current_dir:
            if context.master.partition("[")[0] != "local":
                raise NoSharedFolderError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="beatledger-"))
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate, truncating its lineage so consumers do not recompute it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write rows to Parquet in the shared folder and read them back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics.
    """
    folder = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows across the actions in a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist rows to executor disks, like shuffle output, for a ``with`` block.

    This preserves the partitioning, whereas a staged table is read back as new input splits.
    Lost partitions are recomputed.
    """
    try:
        # Populate the cache first; otherwise concurrent consumers would each compute the rows.
        rows.persist(StorageLevel.DISK_ONLY).count()
        yield rows
    finally:
        rows.unpersist()
