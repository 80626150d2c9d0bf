"""Jobs that validate export files, land them as tables, refresh reports and compare versions.

Each file is decoded once. With multiple drop folders (one per franchise area), the folder is an
additional grouping key, so the number of Spark jobs does not grow with the number of folders.
"""

import logging
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from beatledger.errors import MissingColumnError, MissingInputError, OutputExistsError
from beatledger.filesystem import Folder
from beatledger.functions.calendar import (
    MONTHS,
    REPORTING_MONTHS,
    months_include_year,
    name_of,
    validate_reporting_months,
)
from beatledger.functions.measures import total
from beatledger.functions.ordering import ROW_ORDER
from beatledger.jobs import loading
from beatledger.jobs.activity import headline_kpis, visit_rollup
from beatledger.jobs.loading import load_order_lines, load_upc
from beatledger.jobs.outlets import zero_sale_beats
from beatledger.jobs.reporting import Report, analyse, refresh_report
from beatledger.operators.relational import (
    outer_join_aggregates,
    cast_decimals_to_double,
    attach_scalars,
    lookup,
)
from beatledger.parallel import run_concurrently
from beatledger.sinks.store import Store, save_table
from beatledger.sources import drops, layouts, sheets
from beatledger.sources.landed import PARTITION_COLUMN, derive_partition_month, read_raw
from beatledger.workspace import materialize, new_scratch_path, staged

log = logging.getLogger(__name__)

ROWS_TABLE = "rows"
UNREADABLE_FILES_TABLE = "unreadable_files"
FILE_COUNTS_TABLE = "file_counts"

ACCEPTED_FOLDERS_TABLE = "accepted_folders"
REJECTED_FOLDERS_TABLE = "rejected_folders"
KPIS_FILE = "figures.json"
LANDED_DIR = "landed"

FOLDER_KPI_COLUMNS = (
    "users_field",
    "outlets",
    "beats_active",
    "tc",
    "pc",
    "conv",
    "net",
    "present_days",
    "sales_per_day",
    "outlets_visited",
    "coverage_pct",
    "beats_zero",
)

COMPARED_MONTHS = (("March", "April", "May"), ("July",))

# Key column and primary metric of each analysis that is compared across month lists.
_SECTION_KEY_AND_METRIC = {
    "monthly_trend": ("period_name", "spd"),
    "rep_scorecard": ("rep", "spd"),
    "zone_coverage": ("zone_name", "visited_pct"),
    "product_sales": ("product", "outlets"),
}

_FOLDER_KEYS = ("folder",)

_OUTLET_ATTRIBUTES = ("channel", "outlet_type", "region_name", "territory", "zone_name")

COMBINED_ORDER_COLUMNS = (
    "file_path",
    "src_row",
    "visit_id",
    "outlet_id",
    "period_name",
    "order_ts",
    "rep",
    "zone_name",
    "outlet_type",
    "product",
    "division",
    "qty",
    "net",
)


def run_select_exports(spark: SparkSession, source: str) -> DataFrame:
    """Return each input file's folder and kind, and whether a refresh would read it."""
    files = read_raw(spark, source, "export_files")
    return drops.select_exports(files)


def run_classify_exports(spark: SparkSession, source: str) -> DataFrame:
    """Classify product performance exports as pivots, visit lines or channel summaries."""
    files = read_raw(spark, source, "export_files")
    blocks = drops.decode_blocks_by_kind(
        files, layouts.PERFORMANCE_EXPORT, with_rows=False
    )
    return drops.classify_exports(blocks)


def run_check_export_headers(spark: SparkSession, source: str) -> DataFrame:
    """Check that each drop folder has the six required exports, with their sheets and columns."""
    files = read_raw(spark, source, "export_files")
    blocks = drops.decode_selected_files(files, layouts.REQUIRED_KINDS, with_rows=False)
    return drops.check_export_headers(files, blocks)


def export_error_message() -> Column:
    """Build the validation error message for a row of ``check_export_headers``."""
    missing = concat(lit(" ("), array_join("missing_headers", ", "), lit(")"))
    details = when(size("missing_headers") > 0, missing).otherwise("")
    return concat("kind", lit(": "), "verdict", details)


def land_workbooks(files: DataFrame, output: str) -> Store:
    """Write the sheet rows of all workbooks, plus a table of unreadable files."""
    blocks = sheets.decode_workbook_blocks(sheets.repartition_for_decoding(files))
    store = Store(files.sparkSession, output)
    with store.change(from_scratch=True) as txn:
        txn.replace(ROWS_TABLE, sheets.explode_sheet_rows(blocks))
        txn.replace(UNREADABLE_FILES_TABLE, sheets.unreadable_files(blocks))
    return store


def run_land_workbooks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return all non-empty workbook rows, with their file, sheet and row number."""
    files = read_raw(spark, source, "export_files")
    output = output or new_scratch_path(spark, "workbooks")
    return land_workbooks(files, output).read(ROWS_TABLE)


def land_csv_files(files: DataFrame, output: str) -> Store:
    """Write the cells of all CSV files, plus a table of empty or undecodable files."""
    blocks = sheets.decode_csv_blocks(files)
    store = Store(files.sparkSession, output)
    with store.change(from_scratch=True) as txn:
        txn.replace(ROWS_TABLE, sheets.csv_cells(blocks))
        txn.replace(UNREADABLE_FILES_TABLE, sheets.unreadable_files(blocks))
    return store


def run_read_armoured_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the cells of all CSV files, with the ``="..."`` wrapper stripped."""
    files = read_raw(spark, source, "export_files")
    output = output or new_scratch_path(spark, "csv_cells")
    return land_csv_files(files, output).read(ROWS_TABLE)


def union_order_workbooks(blocks: DataFrame) -> DataFrame:
    """Union the lines of all order workbooks into one cleaned table, even if schemas differ."""
    raw = drops.extract_raw_table(blocks, layouts.ORDERS_EXPORT, keep=["file_path"])
    return load_order_lines(raw, by=["file_path"]).select(*COMBINED_ORDER_COLUMNS)


def _count_rows_per_file(blocks: DataFrame) -> DataFrame:
    data_row_count = total(
        size(F.filter("rows", lambda row: row["src_row"] > 1)), where=col("needed")
    )
    return blocks.groupBy("file_path").agg(
        data_row_count.alias("row_count"), F.max("problem").alias("problem")
    )


def land_order_workbooks(files: DataFrame, output: str) -> Store:
    """Write the cleaned lines of all order workbooks, plus each file's row count or error."""
    blocks = drops.decode_blocks_by_kind(files, layouts.ORDERS_EXPORT)
    store = Store(files.sparkSession, output)
    with store.change(from_scratch=True) as txn:
        txn.replace(ROWS_TABLE, union_order_workbooks(blocks))
        txn.replace(FILE_COUNTS_TABLE, _count_rows_per_file(blocks))
    return store


def run_stack_order_workbooks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned lines of all order workbooks, matching columns by header."""
    files = read_raw(spark, source, "export_files")
    output = output or new_scratch_path(spark, "order_workbooks")
    return land_order_workbooks(files, output).read(ROWS_TABLE)


def unpivot_upc_workbooks(
    blocks: DataFrame, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Unpivot all pivot workbooks into one long table, keeping the months in each file's header."""
    pivots = drops.select_pivot_blocks(blocks).select(
        col("file_path").alias("src_file"),
        "header",
        "rows",
        array_compact("header").alias("months"),
    )
    raw = materialize(drops.extract_raw_pivot(pivots, months, keep=["months"]))
    return (
        load_upc(raw, months, by=["months"])
        .filter(array_contains("months", col("period_name")))
        .drop("months")
        .withColumnRenamed("src_file", "file_path")
    )


def run_unpivot_upc_workbooks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return all pivot workbooks as one table with a row per pivot row and month."""
    files = read_raw(spark, source, "export_files")
    blocks = drops.decode_blocks_by_kind(files, layouts.PERFORMANCE_EXPORT)
    return save_table(unpivot_upc_workbooks(blocks), "upc", output)


def _validate_required_exports(
    files: DataFrame, blocks: DataFrame, folder: str
) -> None:
    checks = drops.check_export_headers(files, blocks).select(
        "verdict", export_error_message().alias("fault")
    )
    results = checks.collect()
    failures = [row for row in results if row.verdict != "ok"]
    if not results:
        raise MissingInputError(f"{folder} holds no exports")
    if failures:
        only_missing_columns = all(row.verdict == "no_column" for row in failures)
        error_class = MissingColumnError if only_missing_columns else MissingInputError
        raise error_class(
            f"cannot use {folder}: {'; '.join(sorted(row.fault for row in failures))}"
        )


def _find_present_headers(
    blocks: DataFrame, expected_headers: Iterable[str]
) -> set[str]:
    """Return the expected headers that appear in at least one file."""
    present_headers = blocks.filter(col("needed")).select(
        explode(array_intersect("header", lit(list(expected_headers)))).alias("header")
    )
    return {row.header for row in present_headers.distinct().collect()}


def _drop_absent_columns(
    raw: DataFrame, layout: layouts.Layout, blocks: DataFrame
) -> DataFrame:
    present_headers = _find_present_headers(blocks, layout.headers.values())
    return raw.drop(
        *(
            column
            for column, header in layout.headers.items()
            if header not in present_headers
        )
    )


def _build_required_tables(blocks: DataFrame) -> dict[str, DataFrame]:
    return {
        kind.layout.table: _drop_absent_columns(
            drops.extract_raw_table(blocks, kind),
            kind.layout,
            blocks.filter(col("kind") == kind.name),
        )
        for kind in layouts.REQUIRED_KINDS
    }


def _build_optional_tables(blocks: DataFrame) -> dict[str, DataFrame]:
    blocks = blocks.filter(col("kind") == layouts.PERFORMANCE_EXPORT.name)
    layout_counts = dict(
        drops.classify_exports(blocks)
        .groupBy("layout")
        .agg(count("*").alias("n"))
        .collect()
    )
    if unusable_count := layout_counts.get("unreadable", 0) + layout_counts.get(
        "unknown", 0
    ):
        log.warning(
            "ignoring %d product exports that are unreadable or of no known layout",
            unusable_count,
        )
    tables = {}
    if "upc" in layout_counts:
        pivots = drops.select_pivot_blocks(blocks)
        present_months = _find_present_headers(pivots, MONTHS)
        tables[layouts.UPC_PIVOT] = drops.extract_raw_pivot(
            pivots, [m for m in MONTHS if m in present_months]
        )
    if "sku" in layout_counts:
        tables[layouts.VISIT_LINES.table] = _drop_absent_columns(
            drops.extract_raw_visit_lines(blocks),
            layouts.VISIT_LINES,
            blocks.filter(col("layout") == "sku"),
        )
    if "summary" in layout_counts:
        tables[layouts.CHANNEL_SUMMARY] = drops.extract_channel_summaries(blocks)
    return tables


def _write_landed_table(folder: Folder, table: str, rows: DataFrame) -> None:
    path = folder / f"{table}.parquet"
    # A partitioned write of an empty DataFrame produces no data files, so the schema would be lost.
    if table == layouts.ORDER_LINES.table and not rows.isEmpty():
        rows.withColumn(PARTITION_COLUMN, derive_partition_month()).write.parquet(
            path, partitionBy=PARTITION_COLUMN
        )
    else:
        rows.write.parquet(path)


def land_drop_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    optional_only: bool = False,
    missing: Sequence[str] = (),
    preferred: Sequence[str] = (),
) -> None:
    """Land a filesystem folder of exports as tables in ``output``, which must not exist yet.

    Unless ``optional_only`` is set, a missing required file, sheet or column raises
    ``MissingInputError`` or ``MissingColumnError``. Columns absent from every file are omitted, as
    are the tables of optional exports that were not supplied. Cells matching a string in
    ``missing``, such as ``NA``, are written as null. ``preferred`` lists master file versions to
    read instead of the first by name. Order lines are partitioned by month. The output folder
    becomes visible only after all writes complete.
    """
    target = Folder(spark, output)
    if target.exists():
        raise OutputExistsError(f"{output} exists already; land into a new folder")
    files = drops.scan_files(spark, folder)
    kinds = [layouts.PERFORMANCE_EXPORT] if optional_only else layouts.EXPORT_KINDS
    blocks = drops.decode_selected_files(files, kinds, preferred=preferred)
    tables = _build_optional_tables(blocks)
    if not optional_only:
        _validate_required_exports(files, blocks, folder)
        tables |= _build_required_tables(blocks)
    if missing:
        tables = {
            name: rows.replace(list(missing), None) for name, rows in tables.items()
        }
    with target.drafted() as staging_dir:
        run_concurrently(
            spark,
            (
                partial(_write_landed_table, staging_dir, *table)
                for table in tables.items()
            ),
        )


def rejected_folders(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return folders missing a required file, sheet or header, with all errors in ``reason``."""
    return (
        drops.check_export_headers(files, blocks)
        .filter(col("verdict") != "ok")
        .groupBy(*_FOLDER_KEYS)
        .agg(
            array_join(sort_array(collect_list(export_error_message())), "; ").alias(
                "reason"
            )
        )
    )


def compute_folder_kpis(
    blocks: DataFrame, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Compute the headline KPIs for each folder in ``blocks``."""
    order_lines = loading.load_order_lines(
        drops.extract_raw_table(blocks, layouts.ORDERS_EXPORT, _FOLDER_KEYS),
        _FOLDER_KEYS,
    )
    raw_productivity = drops.extract_raw_table(
        blocks, layouts.PRODUCTIVITY_EXPORT, _FOLDER_KEYS
    )
    is_reporting_month = col("period_name").isin(*validate_reporting_months(months))
    lines = loading.normalise_periods(order_lines, months).filter(is_reporting_month)
    kpis = headline_kpis(
        visit_rollup(lines, ["outlet_id"], _FOLDER_KEYS),
        loading.load_roster(
            drops.extract_raw_table(blocks, layouts.ROSTER_EXPORT, _FOLDER_KEYS),
            _FOLDER_KEYS,
        ),
        loading.load_outlets(
            drops.extract_raw_table(blocks, layouts.OUTLETS_EXPORT, _FOLDER_KEYS),
            _FOLDER_KEYS,
        ),
        loading.load_beats(
            drops.extract_raw_table(blocks, layouts.BEATS_EXPORT, _FOLDER_KEYS),
            _FOLDER_KEYS,
        ),
        loading.load_productivity(
            raw_productivity, _FOLDER_KEYS, months_include_year(months)
        ).filter(is_reporting_month),
        _FOLDER_KEYS,
    )
    coverage = loading.load_beat_coverage(
        drops.extract_raw_table(blocks, layouts.BEAT_COVERAGE_EXPORT, _FOLDER_KEYS),
        _FOLDER_KEYS,
    )
    is_summary = (
        (col("kind") == layouts.PERFORMANCE_EXPORT.name)
        & col("needed")
        & (col("layout") == "summary")
    )
    folders = blocks.groupBy(*_FOLDER_KEYS).agg(
        (count_if(is_summary) > 0).alias("summary_present")
    )
    metrics = outer_join_aggregates(
        _FOLDER_KEYS, folders, kpis, zero_sale_beats(coverage, _FOLDER_KEYS)
    )
    return metrics.select(*_FOLDER_KEYS, *FOLDER_KPI_COLUMNS, "summary_present").fillna(
        0
    )


def refresh_drop_folders(
    files: DataFrame, output: str, months: Sequence[str] = REPORTING_MONTHS
) -> Store:
    """Validate every folder and publish KPIs for the valid ones, overwriting earlier results.

    The store in ``output`` holds the rejected folders with their reasons, and the KPIs of the
    accepted folders both as a table and as one JSON record per folder.
    """
    blocks = drops.decode_selected_files(files)
    store = Store(files.sparkSession, output)
    with store.change(from_scratch=True) as txn:
        txn.replace(REJECTED_FOLDERS_TABLE, rejected_folders(files, blocks))
        valid_blocks = lookup(
            blocks, txn.read(REJECTED_FOLDERS_TABLE), *_FOLDER_KEYS, how="left_anti"
        )
        txn.replace(
            ACCEPTED_FOLDERS_TABLE,
            cast_decimals_to_double(compute_folder_kpis(valid_blocks, months)),
        )
        txn.read(ACCEPTED_FOLDERS_TABLE).write.json(txn.replace_file(KPIS_FILE))
    return store


def read_folder_outcomes(store: Store) -> DataFrame:
    """Return each folder of a refresh with an ``accepted`` flag; KPIs are null if rejected."""
    return (
        store.read(REJECTED_FOLDERS_TABLE)
        .select(*_FOLDER_KEYS, lit(False).alias("accepted"))
        .unionByName(
            store.read(ACCEPTED_FOLDERS_TABLE).withColumn("accepted", lit(True)),
            allowMissingColumns=True,
        )
    )


def run_refresh_drop_folders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish and return each drop folder's headline KPIs, computed directly from its files."""
    files = read_raw(spark, source, "export_files")
    output = output or new_scratch_path(spark, "drop_folders")
    store = refresh_drop_folders(files, output)
    return read_folder_outcomes(store)


def _build_raw_tables(blocks: DataFrame, months: Sequence[str]) -> dict[str, DataFrame]:
    optional_blocks = blocks.filter(col("kind") == layouts.PERFORMANCE_EXPORT.name)
    month_names = list(dict.fromkeys(map(name_of, months)))
    return {
        **{
            kind.layout.table: drops.extract_raw_table(blocks, kind, _FOLDER_KEYS)
            for kind in layouts.REQUIRED_KINDS
        },
        layouts.UPC_PIVOT: drops.extract_raw_pivot(
            drops.select_pivot_blocks(optional_blocks), month_names, _FOLDER_KEYS
        ),
        layouts.VISIT_LINES.table: drops.extract_raw_visit_lines(
            optional_blocks, _FOLDER_KEYS
        ),
    }


def land_drop_folders(
    files: DataFrame,
    output: str,
    months: Sequence[str] = REPORTING_MONTHS,
    preferred: Sequence[str] = (),
) -> Store:
    """Validate every folder and write the rows of the valid ones to the eight raw tables.

    Every table includes a ``folder`` column. The pivot has a column for each of ``months``, and the
    visit lines include ``row_digest``. Order lines for all periods are written, partitioned by
    month. The store also records the accepted folders, and the rejected folders with their reasons.
    It overwrites ``output`` and can be used as the source for a refresh or any single analysis.
    """
    blocks = drops.decode_selected_files(files, preferred=preferred)
    store = Store(files.sparkSession, output)
    with store.change(from_scratch=True) as txn:
        txn.replace(REJECTED_FOLDERS_TABLE, rejected_folders(files, blocks))
        valid_blocks = lookup(
            blocks, txn.read(REJECTED_FOLDERS_TABLE), *_FOLDER_KEYS, how="left_anti"
        )
        tables = _build_raw_tables(valid_blocks, months) | {
            ACCEPTED_FOLDERS_TABLE: valid_blocks.select(*_FOLDER_KEYS).distinct()
        }
        partition_exprs = {layouts.ORDER_LINES.table: derive_partition_month()}
        writes = (
            partial(txn.replace, name, rows, partition_exprs.get(name))
            for name, rows in tables.items()
        )
        run_concurrently(store.spark, writes)
    return store


def read_landed_rows(store: Store) -> DataFrame:
    """Union the eight ``land_drop_folders`` tables, with row values as an ordered ``cells`` array."""

    def read_as_cells(name: str) -> DataFrame:
        rows = store.read(name)
        cells = array(
            *rows.drop(*_FOLDER_KEYS, *ROW_ORDER, layouts.ROW_DIGEST).columns
        ).alias("cells")
        return rows.select(
            *_FOLDER_KEYS, lit(name).alias("table_name"), *ROW_ORDER, cells
        )

    return reduce(DataFrame.unionByName, map(read_as_cells, layouts.RAW_TABLES))


def run_land_drop_folder(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Land the selected files of all valid folders as the eight raw tables; return their rows."""
    files = read_raw(spark, source, "export_files")
    output = output or new_scratch_path(spark, "landed")
    return read_landed_rows(land_drop_folders(files, output))


def run_analyse_landed_months(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    month_lists: Sequence[Sequence[str]] = COMPARED_MONTHS,
) -> DataFrame:
    """Land the drop folders once, then run four analyses on the landed tables for each month list.

    Each result row is returned with its key, its net sales and its primary metric as ``figure``.
    """
    output = output or new_scratch_path(spark, "landed")
    land_drop_folders(read_raw(spark, source, "export_files"), output, MONTHS)

    def summarise_section(months: Sequence[str], section: str) -> DataFrame:
        key_column, metric_column = _SECTION_KEY_AND_METRIC[section]
        return analyse(spark, output, section, months).select(
            lit(",".join(months)).alias("month_list"),
            lit(section).alias("section_name"),
            col(key_column).alias("row_label"),
            "net",
            col(metric_column).cast("double").alias("figure"),
        )

    tasks = (
        partial(summarise_section, months, section)
        for months in month_lists
        for section in _SECTION_KEY_AND_METRIC
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, tasks))


def refresh_from_files(
    files: DataFrame,
    output: str,
    months: Sequence[str] = REPORTING_MONTHS,
    preferred: Sequence[str] = (),
    **options,
) -> tuple[Report, Store]:
    """Land all valid folders under ``output`` and publish one combined report there.

    Returns the report and the landed store. Matching IDs or names in different folders are treated
    as the same entity. If no folder is valid, the report's tables are empty. ``options``, such as
    ``date_formats``, are passed to ``refresh_report``.
    """
    landed = land_drop_folders(
        files, f"{output}/{LANDED_DIR}", validate_reporting_months(months), preferred
    )
    return (
        refresh_report(landed.spark, landed.folder.path, output, months, **options),
        landed,
    )


def run_refresh_from_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Sequence[str] = REPORTING_MONTHS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Publish one report over all valid folders and return its contents (empty if none is valid)."""
    files = read_raw(spark, source, "export_files")
    output = output or new_scratch_path(spark, "report")
    report, landed = refresh_from_files(
        files, output, months, date_formats=date_formats
    )
    folder_count = landed.read(ACCEPTED_FOLDERS_TABLE).select(
        count("*").alias("folders")
    )
    return attach_scalars(report.contents(), folder_count).filter(col("folders") > 0)


def diff_outlet_masters(files: DataFrame) -> DataFrame:
    """Compare each unselected version of a folder's outlet master with the selected version.

    Outlets are marked ``added``, ``removed`` or ``changed``, based on their first row in each file
    after cleaning. If either file is invalid, the pair yields a single ``unusable`` row.
    """
    kind = layouts.OUTLETS_EXPORT
    masters = drops.select_exports(files).filter(col("kind") == kind.name)
    selected = masters.filter(col("chosen")).select(
        "folder", col("file_path").alias("chosen_path")
    )
    pair_keys = ["file_path", "chosen_path"]
    # Stage the pairs so that Spark knows the table is small and decodes only these files.
    pairs = staged(
        masters.filter(~col("chosen")).join(selected, "folder").select(*pair_keys),
        "versions",
    )
    pair_files = pairs.select(
        *pair_keys, explode(array("file_path", "chosen_path")).alias("side")
    )
    files_to_compare = files.join(
        pair_files.select(col("side").alias("file_path")), "file_path", "left_semi"
    )
    blocks = drops.decode_blocks_by_kind(files_to_compare, kind)

    file_errors = drops.find_file_errors(blocks, kind.layout.required.values())
    invalid_files = file_errors.filter(col("fault").isNotNull()).select(
        col("file_path").alias("side")
    )
    invalid_pairs = (
        pair_files.join(invalid_files, "side", "left_semi")
        .select(*pair_keys)
        .distinct()
    )
    outlets = loading.load_outlets(
        drops.extract_raw_table(blocks, kind, ["file_path"]), ["file_path"]
    )
    outlets = outlets.filter(col("outlet_id").isNotNull()).select(
        col("file_path").alias("side"),
        "outlet_id",
        array(*_OUTLET_ATTRIBUTES).alias("details"),
    )
    changed_columns = F.filter(
        lit(list(_OUTLET_ATTRIBUTES)),
        lambda name, i: col("ours")[i] != col("theirs")[i],
    )
    change_kind = (
        when(col("theirs").isNull(), "added")
        .when(col("ours").isNull(), "removed")
        .otherwise("changed")
    )
    changes = (
        lookup(
            outlets,
            pair_files.join(invalid_pairs, pair_keys, "left_anti"),
            "side",
            how="inner",
        )
        .groupBy(*pair_keys, "outlet_id")
        .agg(
            F.max(when(col("side") == col("file_path"), col("details"))).alias("ours"),
            F.max(when(col("side") == col("chosen_path"), col("details"))).alias(
                "theirs"
            ),
        )
        .filter(~col("ours").eqNullSafe(col("theirs")))
        .select(
            *pair_keys,
            "outlet_id",
            change_kind.alias("change_kind"),
            changed_columns.alias("changed_columns"),
        )
    )
    return changes.union(
        invalid_pairs.select(*pair_keys, lit(""), lit("unusable"), array())
    )


def run_outlet_master_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the outlets that differ between each unselected outlet master and the selected one."""
    files = read_raw(spark, source, "export_files")
    return diff_outlet_masters(files)
