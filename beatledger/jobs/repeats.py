"""Detect duplicate rows in overlapping exports using all columns, even those outside the layout.

By default, visit lines are deduplicated on the nine columns of their layout. An export may have
extra columns, such as a batch number, that distinguish two valid lines. This job compares a digest
of all values keyed by header, so both lines are retained.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex

from beatledger.operators.relational import salted_join
from beatledger.sinks.store import Store
from beatledger.sources import drops
from beatledger.sources.landed import read_raw
from beatledger.sources.layouts import (
    EXPORT_FILES,
    ORDER_LINES,
    ORDERS_EXPORT,
    PERFORMANCE_EXPORT,
    ROW_DIGEST,
    VISIT_LINES,
)
from beatledger.workspace import new_scratch_path, staged

log = logging.getLogger(__name__)

DUPLICATES_TABLE = "repeated_rows"

_ROW_POSITION_COLUMNS = ("file_path", "src_row")


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Return rows whose digest matches an earlier row with the same ``folder`` and ``table_name``.

    Each duplicate includes the position of the first occurrence and the total number of ``copies``.
    """
    dedup_key = to_json(struct("folder", "table_name", ROW_DIGEST))
    keyed_rows = rows.select(
        *_ROW_POSITION_COLUMNS,
        "table_name",
        unhex(sha2(dedup_key, 256)).alias("content"),
    )
    groups = keyed_rows.groupBy("content").agg(
        F.min(struct(*_ROW_POSITION_COLUMNS)).alias("first"),
        F.count("*").alias("copies"),
    )
    return (
        salted_join(
            keyed_rows, groups.filter(col("copies") > 1), "content", spread_by="src_row"
        )
        .filter(struct(*_ROW_POSITION_COLUMNS) != col("first"))
        .select(
            *_ROW_POSITION_COLUMNS,
            "table_name",
            col("first.file_path").alias("first_path"),
            col("first.src_row").alias("first_row"),
            "copies",
        )
    )


def find_duplicate_export_rows(files: DataFrame, output: str) -> Store:
    """Write each folder's duplicate order and visit lines, and the deduplicated visit lines.

    An order can validly contain the same line twice, so duplicate order lines are only reported.
    """
    blocks = drops.decode_blocks_by_kind(files, ORDERS_EXPORT, PERFORMANCE_EXPORT)
    passthrough_columns = ["folder", "file_path"]
    orders = drops.extract_raw_table(
        blocks, ORDERS_EXPORT, passthrough_columns, with_digest=True
    )
    visit_lines = drops.extract_raw_visit_lines(blocks, passthrough_columns)
    rows = visit_lines.withColumn("table_name", lit(VISIT_LINES.table)).unionByName(
        orders.select(
            "folder",
            *_ROW_POSITION_COLUMNS,
            ROW_DIGEST,
            lit(ORDER_LINES.table).alias("table_name"),
        ),
        allowMissingColumns=True,
    )
    rows = staged(rows, "digested_rows", partition_by="table_name")
    is_order = col("table_name") == ORDER_LINES.table
    store = Store(files.sparkSession, output)
    with store.change(from_scratch=True) as txn:
        txn.replace(DUPLICATES_TABLE, repeated_rows(rows))
        deduplicated = rows.filter(~is_order).join(
            txn.read(DUPLICATES_TABLE), list(_ROW_POSITION_COLUMNS), "left_anti"
        )
        txn.replace(
            VISIT_LINES.table,
            deduplicated.select(*visit_lines.drop("file_path").columns),
        )
    if count := store.read(DUPLICATES_TABLE).filter(is_order).count():
        log.warning(
            "%d order lines repeat an earlier one in every column, and all count", count
        )
    return store


def run_repeated_export_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return order and visit lines that exactly duplicate an earlier row in the same folder."""
    files = read_raw(spark, source, EXPORT_FILES)
    return find_duplicate_export_rows(
        files, output or new_scratch_path(spark, "repeats")
    ).read(DUPLICATES_TABLE)
