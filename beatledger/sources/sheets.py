"""Decode input workbooks and CSV files in parallel into blocks of sheet rows.

A block holds ``file_path``, ``sheet_no``, ``sheet_name``, the sheet's first two rows as ``header``
and ``subheader``, and ``rows``, an array of ``(src_row, cells)``. Every block includes the headers,
so columns can be resolved by name without a join or shuffle. Each sheet produces at least one
block. An unreadable file produces exactly one, with the error message in ``problem``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatledger.functions.cells import unwrap_cell
from beatledger.sources import xlsx
from beatledger.sources.csv_ranges import RANGE_CHARS, parse_fields, parse_record_blocks
from beatledger.sources.layouts import ROW_DIGEST
from beatledger.workspace import staged

cloudpickle.register_pickle_by_value(xlsx)


def repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition files across all cores if the scan has fewer partitions than cores.

    Decoding the files is far more expensive than shuffling them.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= cores
        else files.repartition(cores, "file_path")
    )


def decode_provisional_blocks(files: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode ``.xlsx`` files into provisional blocks, which must be finalized with ``settled``."""
    return (
        files.where(col("file_path").endswith(".xlsx"))
        .select("file_path", "file_bytes")
        .mapInArrow(
            partial(xlsx.decode, with_rows=with_rows),
            from_arrow_schema(xlsx.BLOCK_SCHEMA),
        )
    )


def settled(blocks: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Stage provisional blocks and drop the data blocks of files that failed partway through.

    The small list of corrupt files is staged too, so Spark knows its size and can broadcast it
    instead of shuffling the blocks.
    """
    blocks = staged(blocks, "blocks", partition_by)
    corrupt = blocks.where(col("takes_back")).select(
        col("file_path").alias("damaged_path")
    )
    if not corrupt.isEmpty():
        is_retracted = (col("file_path") == col("damaged_path")) & col(
            "problem"
        ).isNull()
        blocks = blocks.join(
            staged(corrupt, "damaged_files"), is_retracted, "left_anti"
        )
    return blocks.drop("takes_back")


def decode_workbook_blocks(files: DataFrame) -> DataFrame:
    """Eagerly decode all sheets of the ``.xlsx`` files into blocks staged in the shared folder."""
    return settled(decode_provisional_blocks(files))


def decode_csv_blocks(files: DataFrame, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Decode ``.csv`` files into blocks, treating each as one sheet and unwrapping data cells."""

    def parse_row(text: Column, i: Column) -> Column:
        cells = transform(
            parse_fields(text), lambda cell: when(cell != "", unwrap_cell(cell))
        )
        return struct((col("start") + i).alias("src_row"), cells.alias("cells"))

    return parse_record_blocks(
        files.where(col("file_path").endswith(".csv")), range_chars
    ).select(
        "file_path",
        lit(1).alias("sheet_no"),
        lit(None).cast("string").alias("sheet_name"),
        parse_fields(col("top")).alias("header"),
        lit(None).cast("array<string>").alias("subheader"),
        transform("texts", parse_row).alias("rows"),
        "problem",
    )


def unreadable_files(blocks: DataFrame) -> DataFrame:
    """Return the path and error message of each file that could not be decoded."""
    return blocks.where(col("problem").isNotNull()).select("file_path", "problem")


def block_rows(blocks: DataFrame, columns: Sequence[str], after: int = 0) -> DataFrame:
    """Explode blocks into ``columns``, ``src_row`` and ``cells``, keeping ``src_row > after``."""
    # With plain ``inline``, Spark would evaluate the rows twice, first to filter out empty blocks.
    return blocks.select(*columns, inline_outer("rows")).where(col("src_row") > after)


def explode_sheet_rows(blocks: DataFrame) -> DataFrame:
    """Return every row of every sheet, including headers, with its file, sheet and row number."""
    return block_rows(blocks, ["file_path", "sheet_no", "sheet_name"])


def csv_cells(blocks: DataFrame) -> DataFrame:
    """Unpivot CSV blocks to one row per data record and header column.

    Missing fields are null and extra fields are ignored.
    """
    return (
        block_rows(blocks, ["file_path", "header"], after=1)
        .select(
            "file_path",
            "src_row",
            "cells",
            posexplode("header").alias("i", "header_name"),
        )
        .select(
            "file_path",
            "src_row",
            (col("i") + 1).alias("col_no"),
            "header_name",
            get("cells", col("i")).alias("cell"),
        )
    )


def find_header_position(header: str) -> Column:
    """Return the 1-based position of the first exact match for a header, or 0 if there is none."""
    return array_position("header", header).cast("int")


def _sort_columns_by_name() -> Column:
    """Return a block's columns as ``(name, nth, index)``, sorted consistently across files.

    Columns without a header get an empty name. ``nth`` numbers duplicate names from left to right.
    """

    def name_at(index: Column) -> Column:
        return coalesce(get("header", index), lit(""))

    def build_sort_key(index: Column) -> Column:
        occurrences = F.filter(
            sequence(lit(0), index), lambda i: name_at(i) == name_at(index)
        )
        name = name_at(index).alias("name")
        nth = size(occurrences).alias("nth")
        return struct(name, nth, index.alias("index"))

    num_columns = array_max(transform("rows", lambda row: size(row["cells"])))
    return sort_array(transform(sequence(lit(0), num_columns - 1), build_sort_key))


def _row_digest() -> Column:
    """Compute the SHA-256 of a row's non-null cells, keyed by column name.

    A missing column therefore hashes the same as an empty one.
    """

    def get_cell(column: Column) -> Column:
        return get("cells", column["index"])

    non_null = F.filter("by_name", lambda column: get_cell(column).isNotNull())
    cells = transform(
        non_null, lambda c: array(c["name"], c["nth"].cast("string"), get_cell(c))
    )
    return unhex(sha2(to_json(cells), 256)).alias(ROW_DIGEST)


def extract_columns(
    blocks: DataFrame,
    positions: Mapping[str, Column],
    keep_columns: Sequence[str],
    header_rows: int = 1,
    with_digest: bool = False,
) -> DataFrame:
    """Return data rows with one column per entry in ``positions``, resolved once per block.

    ``row_digest`` covers all cells in a row, selected or not, and is independent of column order.
    """
    resolved = blocks.withColumn("positions", array(*positions.values()))
    block_columns = [*keep_columns, "positions"]
    cells = [
        get("cells", col("positions")[i] - 1).alias(column)
        for i, column in enumerate(positions)
    ]
    if with_digest:
        resolved = resolved.withColumn("by_name", _sort_columns_by_name())
        block_columns = [*block_columns, "by_name"]
        cells = [*cells, _row_digest()]
    return block_rows(resolved, block_columns, after=header_rows).select(
        *keep_columns, "src_row", *cells
    )
