"""Inventory all input files before decoding and detect duplicates.

A refresh unions the order, productivity and product exports of all folders, so a file that was
saved again under another name or copied into a second area's folder is double-counted.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    nullif,
    sha2,
    struct,
    when,
)

from beatledger.operators.relational import salted_join
from beatledger.sinks.store import save_table
from beatledger.sources import drops
from beatledger.sources.csv_ranges import RANGE_ID
from beatledger.sources.landed import read_raw
from beatledger.sources.layouts import EXPORT_FILES
from beatledger.workspace import staged

log = logging.getLogger(__name__)

INVENTORY_TABLE = "export_inventory"


def _compute_checksums(files: DataFrame) -> DataFrame:
    """Return ``(file_path, dropped_at, size, sha256)``; CSVs split into ranges have no checksum."""
    size = length("file_bytes").cast("long")
    checksum = sha2("file_bytes", 256)
    if RANGE_ID not in files.columns:
        return files.select(
            "file_path", "dropped_at", size.alias("size"), checksum.alias("sha256")
        )
    metadata_columns = {
        "dropped_at": col("dropped_at"),
        "size": coalesce(f"{RANGE_ID}.file_size", size),
        "sha256": when(col(RANGE_ID).isNull(), checksum),
    }
    per_file = files.withColumns(metadata_columns).groupBy("file_path")
    return per_file.agg(*(F.max(name).alias(name) for name in metadata_columns))


def export_inventory(files: DataFrame, preferred: Sequence[str] = ()) -> DataFrame:
    """Return each file's folder, kind, size, checksum and first matching ``status``.

    ``stray`` means the file name matches no export kind, and ``passed_over`` means another version
    of the master was selected. A refresh reads all other files: an ``empty`` file, a ``copy`` of
    the file named in ``copy_of``, or an ``original``. Among identical files, the original is the
    earliest by ``dropped_at``, with ties broken by path. Contents are read once and never shuffled.
    """
    checksums = staged(_compute_checksums(files), "fingerprints")
    all_files = staged(
        checksums.join(drops.select_exports(checksums, preferred), "file_path"),
        "listed",
    )
    selected_files = all_files.filter(col("chosen") & (col("size") > 0))
    checksum_groups = selected_files.groupBy("sha256").agg(
        F.min(struct("dropped_at", "file_path")).alias("first"),
        count("*").alias("copies"),
    )
    duplicate_groups = checksum_groups.filter(col("copies") > 1)
    copy_of = when(col("chosen"), nullif(col("first.file_path"), col("file_path")))
    status = (
        when(col("kind").isNull(), "stray")
        .when(~col("chosen"), "passed_over")
        .when(col("size") == 0, "empty")
        .when(copy_of.isNotNull(), "copy")
        .otherwise("original")
    )
    return salted_join(
        all_files, duplicate_groups, "sha256", spread_by="file_path", how="left"
    ).select(
        "file_path",
        "folder",
        "kind",
        "dropped_at",
        "size",
        "sha256",
        status.alias("status"),
        copy_of.alias("copy_of"),
    )


def write_inventory(
    files: DataFrame, output: str | None = None, preferred: Sequence[str] = ()
) -> DataFrame:
    """Write the file inventory and log a warning if any files would be double-counted."""
    inventory = save_table(export_inventory(files, preferred), INVENTORY_TABLE, output)
    if duplicate_count := inventory.filter(col("status") == "copy").count():
        log.warning(
            "%d files repeat another byte for byte, and a refresh opens them all",
            duplicate_count,
        )
    return inventory


def run_export_inventory(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every input file, whether a refresh reads it, and any earlier file it duplicates."""
    return write_inventory(read_raw(spark, source, EXPORT_FILES), output)
