"""Discover and validate the exports in drop folders and read them as raw tables.

``files`` is a DataFrame of ``file_path`` (``folder/name``), ``dropped_at`` and ``file_bytes``. A
large CSV file scanned from a file system has null bytes in its main row; its content is split
across additional rows, each identified by a ``piece``.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
)

from beatledger.errors import MissingInputError
from beatledger.filesystem import Folder, list_scanned_files
from beatledger.functions.cells import (
    UNCATEGORISED,
    clean_text,
    number_or_zero,
    parse_number,
)
from beatledger.operators.relational import lookup
from beatledger.sources import layouts
from beatledger.sources.csv_ranges import RANGE_ID, lines_to_chunks
from beatledger.sources.sheets import (
    decode_csv_blocks,
    find_header_position,
    extract_columns,
    decode_provisional_blocks,
    settled,
    repartition_for_decoding,
)
from beatledger.workspace import staged

# Larger CSV files are read in byte ranges so that no task holds an entire file in memory.
MAX_UNSPLIT_CSV_BYTES = 16 << 20

# Maps each channel summary column to its source header.
SUMMARY_HEADERS = {"channel": "Shop Channel", "category": "Category", "net": "Value"}


def _folder() -> Column:
    """Return the parent directory of ``file_path``."""
    file_name = substring_index("file_path", "/", -1)
    return left("file_path", length("file_path") - length(file_name) - 1)


def detect_export_kind() -> Column:
    """Return the first export kind whose pattern matches the name in ``file_path``, or null."""
    file_name = substring_index("file_path", "/", -1)
    matches = []
    for kind in layouts.EXPORT_KINDS:
        name_regex = ".*".join(map(re.escape, kind.pattern.split("*")))
        matches.append(when(file_name.rlike(rf"(?s)\A{name_regex}\z"), kind.name))
    return coalesce(*matches)


def _trim_cells(cells: Column | str) -> Column:
    return transform(cells, lambda cell: clean_text(cell))


def _lookup_by_kind(
    values: dict[str, Column], otherwise: Column | None = None
) -> Column:
    for kind, value in values.items():
        otherwise = when(col("kind") == kind, value).otherwise(otherwise)
    return otherwise


def _one_row_per_file(files: DataFrame) -> DataFrame:
    return (
        files.filter(col(RANGE_ID).isNull()).drop(RANGE_ID)
        if RANGE_ID in files.columns
        else files
    )


def list_folders(files: DataFrame) -> DataFrame:
    """Return each distinct ``folder`` that contains a file."""
    return _one_row_per_file(files).select(_folder().alias("folder")).distinct()


def _normalize_uri(uri: str) -> Column:
    """Convert a percent-encoded file URI to the path format of the binary file reader."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A([^/]+):///", "$1:/")


def scan_files(
    spark: SparkSession,
    folder: str,
    recursive: bool = False,
    whole_csv_bytes: int = MAX_UNSPLIT_CSV_BYTES,
) -> DataFrame:
    """Scan a directory for workbooks and CSV files, including subdirectories if ``recursive``.

    Spark's readers silently skip empty files, so these are found by comparing with the file listing.
    """
    root = Folder(spark, folder)
    if not root.exists():
        raise MissingInputError(f"drop folder {folder} does not exist")
    scan_df = spark.read.format("binaryFile").load(
        root.path, pathGlobFilter="*.{xlsx,csv}", recursiveFileLookup=recursive
    )
    metadata_cols = [
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("dropped_at"),
    ]
    is_csv = col("path").endswith(".csv")
    within_limit = col("length") <= whole_csv_bytes
    manifest_df = list_scanned_files(scan_df).select(
        _normalize_uri("uri").alias("path")
    )
    unread_df = manifest_df.join(scan_df.drop("content"), "path", "left").filter(
        col("length").isNull() | is_csv & ~within_limit
    )
    placeholder_bytes = when(col("length").isNull(), b"").alias("file_bytes")
    unread_df = staged(
        unread_df.select(*metadata_cols, placeholder_bytes), "unread_files"
    )

    # Filters on ``_metadata`` are pushed down to the file listing, before any file is opened.
    is_large = col("_metadata.file_size") > whole_csv_bytes
    unsplit_df = scan_df.filter(
        ~(col("_metadata.file_name").endswith(".csv") & is_large)
    )
    files = unsplit_df.select(
        *metadata_cols, col("content").alias("file_bytes")
    ).unionByName(unread_df)
    if unread_df.filter(col("file_bytes").isNull()).isEmpty():
        return files
    lines_df = spark.read.text(
        root.path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=recursive
    )
    chunks_df = lines_to_chunks(lines_df.filter(is_large))
    chunks_df = chunks_df.withColumn("file_path", _normalize_uri("file_path"))
    return files.unionByName(chunks_df, allowMissingColumns=True)


def _matches_path(path: str) -> Column:
    """Check whether ``file_path`` equals ``path`` or ends with its path segments."""
    return concat(lit("/"), "file_path").endswith("/" + str(path).lstrip("/"))


def select_exports(files: DataFrame, preferred: Sequence[str] = ()) -> DataFrame:
    """Return each file's ``folder``, detected ``kind`` and whether a refresh reads it (``chosen``).

    If a master export has several versions, the first by name is selected unless ``preferred``
    lists the path or name of another.
    """
    files = _one_row_per_file(files)
    kinds_df = files.select(
        "file_path", _folder().alias("folder"), detect_export_kind().alias("kind")
    )
    for path in preferred:
        if kinds_df.filter(col("kind").isNotNull() & _matches_path(path)).isEmpty():
            raise MissingInputError(
                f"the preferred export {path} is not among the dropped files"
            )
    is_preferred = reduce(or_, map(_matches_path, preferred), lit(False))
    first_path = coalesce(
        F.min(when(is_preferred, col("file_path"))), F.min("file_path")
    )
    first_paths_df = kinds_df.groupBy("folder", "kind").agg(
        first_path.alias("first_path")
    )
    stacked_kinds = [kind.name for kind in layouts.EXPORT_KINDS if kind.stacked]
    is_selected = col("kind").isNotNull() & (
        col("kind").isin(stacked_kinds) | (col("file_path") == col("first_path"))
    )
    return lookup(kinds_df, first_paths_df, "folder", "kind").select(
        *kinds_df.columns, is_selected.alias("chosen")
    )


def _add_block_metadata(blocks_df: DataFrame) -> DataFrame:
    """Add metadata columns derived from each block's file name and headers.

    ``needed`` flags the sheet that an export kind is read from. ``layout`` distinguishes the
    product performance exports, which all share a file name pattern.
    """
    kinds = layouts.EXPORT_KINDS
    sheet_filters = {
        kind.name: col("sheet_name") == kind.sheet for kind in kinds if kind.sheet
    }
    trimmed_headers = {
        kind.name: _trim_cells("header") for kind in kinds if kind.padded_headers
    }
    header_cells = _trim_cells(concat("header", "subheader"))
    layout = when(col("problem").isNotNull(), "unreadable")
    for name, marker in layouts.PERFORMANCE_MARKERS.items():
        layout = layout.when(array_contains(header_cells, marker), name)
    is_performance = col("kind") == layouts.PERFORMANCE_EXPORT.name
    return (
        blocks_df.withColumn("folder", _folder())
        .withColumn("src_file", substring_index("file_path", "/", -1))
        .withColumn("kind", detect_export_kind())
        .withColumn(
            "needed",
            coalesce(_lookup_by_kind(sheet_filters, col("sheet_no") == 1), lit(False)),
        )
        .withColumn("layout", when(is_performance, layout.otherwise("unknown")))
        .withColumn("header", _lookup_by_kind(trimmed_headers, col("header")))
    )


def decode_blocks_by_kind(
    files: DataFrame, *kinds: layouts.ExportSpec, with_rows: bool = True
) -> DataFrame:
    """Eagerly decode all workbooks of the given kinds into blocks with metadata.

    Blocks are staged in the shared folder. If ``with_rows`` is false, each sheet is one empty block.
    """
    matching_df = repartition_for_decoding(_one_row_per_file(files)).filter(
        detect_export_kind().isin([kind.name for kind in kinds])
    )
    return _add_block_metadata(
        settled(decode_provisional_blocks(matching_df, with_rows))
    )


def decode_selected_files(
    files: DataFrame,
    kinds: Sequence[layouts.ExportSpec] = layouts.EXPORT_KINDS,
    with_rows: bool = True,
    preferred: Sequence[str] = (),
) -> DataFrame:
    """Eagerly decode the files selected for a refresh into blocks with metadata, partitioned by kind.

    No other file is decoded. The list of skipped files is small, and is materialized so that Spark
    knows its size and can exclude them without shuffling the contents of the remaining files.
    """
    kind_names = [kind.name for kind in kinds]
    exports_df = select_exports(files, preferred).filter(col("kind").isin(kind_names))
    unselected_df = exports_df.filter(~col("chosen")).select(
        col("file_path").alias("passed_path")
    )
    skipped_df = staged(unselected_df, "passed_over")
    # Unlike a join, a filter is applied before the contents of a manifest's files are fetched.
    skipped_subquery = skipped_df.filter(col("passed_path") == col("file_path").outer())

    def filter_selected(df: DataFrame) -> DataFrame:
        return df.filter(
            detect_export_kind().isin(kind_names) & ~skipped_subquery.exists()
        )

    workbooks_df = decode_provisional_blocks(
        filter_selected(repartition_for_decoding(_one_row_per_file(files))), with_rows
    )
    blocks_df = workbooks_df.unionByName(
        decode_csv_blocks(filter_selected(files)), allowMissingColumns=True
    )
    return settled(_add_block_metadata(blocks_df), partition_by="kind")


def classify_exports(blocks_df: DataFrame) -> DataFrame:
    """Return each product performance export's layout, detected from its first sheet's headers."""
    first_sheets_df = blocks_df.filter(
        col("layout").isNotNull() & (col("needed") | col("problem").isNotNull())
    )
    return first_sheets_df.select("file_path", "layout").distinct()


def check_export_headers(files: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Validate each folder's required exports, given the ``decode_selected_files`` of ``files``.

    A header is reported missing only if no file of that kind contains it.
    """
    required_headers = _lookup_by_kind(
        {
            kind.name: lit(sorted(kind.layout.required.values()))
            for kind in layouts.REQUIRED_KINDS
        }
    )
    kind_names = [kind.name for kind in layouts.REQUIRED_KINDS]
    per_file_df = (
        blocks_df.filter(col("kind").isin(kind_names))
        .groupBy("folder", "kind", "file_path")
        .agg(
            (count("problem") > 0).alias("unreadable"),
            bool_or("needed").alias("has_sheet"),
            F.max(
                when(col("needed"), array_intersect(required_headers, "header"))
            ).alias("found"),
        )
    )
    folders_df = list_folders(files)
    missing_headers = array_except(required_headers, flatten(collect_set("found")))
    status = (
        when(count("file_path") == 0, "no_file")
        .when(bool_or("unreadable"), "unreadable")
        .when(~bool_and("has_sheet"), "no_sheet")
        .when(size(missing_headers) > 0, "no_column")
        .otherwise("ok")
    )
    return (
        per_file_df.unionByName(
            folders_df.select("folder", explode(lit(kind_names)).alias("kind")),
            allowMissingColumns=True,
        )
        .groupBy("folder", "kind")
        .agg(
            count("file_path").alias("n_files"),
            status.alias("verdict"),
            missing_headers.alias("missing"),
        )
        .withColumn(
            "missing_headers",
            when(col("verdict") == "no_column", col("missing")).otherwise(array()),
        )
        .drop("missing")
    )


def find_file_errors(blocks_df: DataFrame, headers: Iterable[str]) -> DataFrame:
    """Return each file's error (``fault``) that prevents reading the given columns, or null."""
    found_headers = coalesce(F.max(when(col("needed"), col("header"))), array())
    missing_headers = array_except(lit(sorted(headers)), found_headers)
    error = (
        when(count("problem") > 0, "unreadable")
        .when(~bool_or("needed"), "no_sheet")
        .when(
            size(missing_headers) > 0,
            concat(lit("no_column ("), array_join(missing_headers, ", "), lit(")")),
        )
    )
    return blocks_df.groupBy("folder", "kind", "file_path").agg(error.alias("fault"))


def _extract_records(
    blocks_df: DataFrame, layout: layouts.Layout, keep: Sequence[str], with_digest: bool
) -> DataFrame:
    positions = {
        column: find_header_position(header)
        for column, header in layout.headers.items()
    }
    needed_df = blocks_df.filter(col("needed"))
    return extract_columns(
        needed_df, positions, [*keep, "src_file"], with_digest=with_digest
    )


def extract_raw_table(
    blocks_df: DataFrame,
    kind: layouts.ExportSpec,
    keep: Sequence[str] = (),
    with_digest: bool = False,
) -> DataFrame:
    """Extract the raw rows of a required export, unioning files by header name, not position."""
    return _extract_records(
        blocks_df.filter(col("kind") == kind.name), kind.layout, keep, with_digest
    )


def extract_raw_visit_lines(
    blocks_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract raw rows, with digests, from the product exports that contain visit lines."""
    return _extract_records(
        blocks_df.filter(col("layout") == "sku"), layouts.VISIT_LINES, keep, True
    )


def select_pivot_blocks(blocks_df: DataFrame) -> DataFrame:
    """Select the pivot blocks, with a flattened ``header`` giving the month of each UPC column.

    Each month label appears once above all of its measures, so it is forward-filled to the right.
    """

    def get_month_label(measure: Column, i: Column) -> Column:
        month_label = try_element_at(
            array_compact(F.slice("header", 1, i + 1)), lit(-1)
        )
        is_upc = (i >= len(layouts.PIVOT_KEYS)) & (measure == layouts.PIVOT_MEASURE)
        return when(is_upc, month_label)

    pivots_df = blocks_df.filter(col("needed") & (col("layout") == "upc"))
    return pivots_df.withColumn("header", transform("subheader", get_month_label))


def extract_raw_pivot(
    pivots_df: DataFrame, months: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Extract raw rows from the output of ``select_pivot_blocks``, with one column per month."""
    positions = {
        key: lit(position) for position, key in enumerate(layouts.PIVOT_KEYS, 1)
    }
    positions |= {
        layouts.pivot_column(month): find_header_position(month) for month in months
    }
    return extract_columns(pivots_df, positions, [*keep, "src_file"], header_rows=2)


def select_summary_blocks(blocks_df: DataFrame) -> DataFrame:
    """Select the channel summary blocks, with a trimmed ``header`` that skips any title row."""
    has_title = array_position(_trim_cells("header"), SUMMARY_HEADERS["channel"]) == 0
    header = when(has_title, col("subheader")).otherwise(col("header"))
    return (
        blocks_df.filter(col("needed") & (col("layout") == "summary"))
        .withColumn("header_row", when(has_title, 2).otherwise(1))
        .withColumn("header", _trim_cells(header))
    )


def extract_channel_summaries(blocks_df: DataFrame) -> DataFrame:
    """Extract and clean the rows of the channel summaries.

    ``stated`` is false where the value is blank or unparseable, in which case ``net`` defaults to 0.
    """
    positions = {
        column: find_header_position(header)
        for column, header in SUMMARY_HEADERS.items()
    }
    return (
        extract_columns(
            select_summary_blocks(blocks_df),
            positions,
            ["folder", "file_path", "header_row"],
        )
        .filter(col("src_row") > col("header_row"))
        .select(
            "folder",
            "file_path",
            clean_text("channel").alias("channel"),
            clean_text("category", UNCATEGORISED).alias("category"),
            number_or_zero("net").alias("net"),
            parse_number("net").isNotNull().alias("stated"),
        )
    )
