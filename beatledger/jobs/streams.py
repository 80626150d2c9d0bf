"""Structured Streaming jobs that incrementally update stored tables as exports arrive.

Exports can arrive arbitrarily late, so there is no watermark by which Spark could expire state.
State is therefore kept in the stored table rather than in an unbounded executor state store.
"""

import posixpath
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from beatledger.errors import MissingInputError
from beatledger.functions.calendar import REPORTING_MONTHS, year_month
from beatledger.functions.cells import parse_day_first
from beatledger.functions.measures import total
from beatledger.functions.ordering import ROW_ORDER
from beatledger.jobs import exports
from beatledger.jobs.ledger import post_lines
from beatledger.jobs.loading import clean_visit_lines, conform, load_order_lines
from beatledger.jobs.products import filter_product_lines
from beatledger.jobs.retention import MONTHLY_BANDS, Bands
from beatledger.jobs.updates import (
    METRICS_TABLE,
    collect_distinct_months,
    select_visit_inputs,
)
from beatledger.operators.key_ranges import KeyRanges
from beatledger.operators.relational import (
    outer_join_aggregates,
    cast_decimals_to_double,
    distinct_rows,
    lookup,
)
from beatledger.parallel import run_concurrently
from beatledger.sinks.store import Transaction, Store
from beatledger.sources import drops, layouts
from beatledger.sources.landed import LandedExports
from beatledger.sources.layouts import (
    EXPORT_FILES,
    ORDER_LINES,
    ORDERS_EXPORT,
    VISIT_LINES,
)
from beatledger.sources.sheets import unreadable_files
from beatledger.workspace import materialize, new_scratch_path, staged

BatchHandler = Callable[[Transaction, DataFrame], None]

# Approximate micro-batch size for processing a backlog, unless a file limit is given.
BYTES_PER_BATCH = 64 << 30

_LAST_BATCH_KEY = "last_batch"
_CHECKPOINT_DIR = "progress"

ORDER_LINES_TABLE = "order_lines"
INTAKE_LOG_TABLE = "intake_log"
UNREADABLE_FILES_TABLE = "unreadable_files"

# Maximum number of duplicate paths to broadcast per batch. Above it, Spark picks the join strategy.
MAX_BROADCAST_PATHS = 1_000_000

DAILY_SALES_TABLE = "daily_sales"
UNDATED_LINES_TABLE = "undated_lines"

_DAILY_SALES_KEYS = ("order_day", "zone_name", "category")

SHOPS_TABLE = "shops"
SEEN_LINES_TABLE = "seen_lines"

_AS_OF_KEY = "as_of"


def _build_schema_ddl(table: str, text_ids: bool) -> str:
    if table == layouts.EXPORT_FILES:
        return "file_path STRING, dropped_at TIMESTAMP_NTZ, file_bytes BINARY"
    layout = {spec.table: spec for spec in (layouts.ORDER_LINES, layouts.VISIT_LINES)}[
        table
    ]
    bigint_columns = () if text_ids else layouts.ID_COLUMNS
    fields = (
        f"{column} {'BIGINT' if column in bigint_columns else 'STRING'}"
        for column in layout.headers
    )
    return f"{', '.join(fields)}, src_file STRING, src_row BIGINT"


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    files_per_batch: int | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Read a landed table's existing and future Parquet files as a stream.

    Set ``text_ids`` for tables landed from workbooks, which store their ids as strings.
    """
    folder, name = posixpath.split(LandedExports(spark, source).path(table))
    reader = spark.readStream.schema(_build_schema_ddl(table, text_ids))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # A file stream needs a directory or a glob; as a glob, the name also matches a single file.
    return reader.parquet(f"{folder}/{{{name}}}", recursiveFileLookup=True)


def stream_to_store(
    stream: DataFrame, folder: str, handler: BatchHandler, every: str | None = None
) -> Store:
    """Apply all available data to the store in ``folder``, resuming from any existing checkpoint.

    If ``every`` is a trigger interval such as ``"5 minutes"``, run until the query is stopped.
    The batch id commits atomically with the batch's writes, so a replay after a restart is skipped.
    """
    store = Store(stream.sparkSession, folder)
    if _LAST_BATCH_KEY in store.notes and not store.folder.exists(_CHECKPOINT_DIR):
        raise MissingInputError(
            f"{folder} has lost its record of the files already read"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(_LAST_BATCH_KEY, -1):
            with store.change() as change:
                handler(change, batch)
                change.notes[_LAST_BATCH_KEY] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.option(
        "checkpointLocation", store.folder / _CHECKPOINT_DIR
    ).start().awaitTermination()
    if store.version == 0:
        # No data has arrived yet; create empty tables so that readers do not find them missing.
        with store.change() as change:
            handler(change, store.spark.createDataFrame([], stream.schema))
    return store


def _summarise_batch_paths(change: Transaction, files: DataFrame) -> DataFrame:
    """Return each path's earliest drop time, number of ``copies`` and already-``landed`` flag."""
    paths = files.groupBy("file_path").agg(
        F.min("dropped_at").alias("dropped_at"), F.count("*").alias("copies")
    )
    if INTAKE_LOG_TABLE not in change:
        return staged(paths.withColumn("landed", lit(False)), "arrivals")
    paths = staged(paths, "paths")
    ingested = change.read(INTAKE_LOG_TABLE).join(paths, "file_path", "left_semi")
    flagged = paths.join(
        ingested.select("file_path").distinct().withColumn("landed", lit(True)),
        "file_path",
        "left",
    )
    return staged(flagged.fillna(False), "arrivals")


def _deduplicate_new_files(files: DataFrame, path_summary: DataFrame) -> DataFrame:
    """Return one row per path that has not been ingested yet, keeping the earliest copy.

    File contents are shuffled only for paths that are duplicated within the batch.
    """
    duplicates = path_summary.filter(col("landed") | (col("copies") > 1))
    if not (count := duplicates.count()):
        return files
    excluded_paths = duplicates.select("file_path")
    new_duplicate_paths = duplicates.filter(~col("landed")).select("file_path")
    if count <= MAX_BROADCAST_PATHS:
        excluded_paths = broadcast(excluded_paths)
        new_duplicate_paths = broadcast(new_duplicate_paths)
    earliest_copies = (
        files.join(new_duplicate_paths, "file_path", "left_semi")
        .groupBy("file_path")
        .agg(
            F.min(struct("dropped_at", "file_bytes"))["file_bytes"].alias("file_bytes")
        )
    )
    return files.join(excluded_paths, "file_path", "left_anti").unionByName(
        earliest_copies, allowMissingColumns=True
    )


def _ingest_files(change: Transaction, files: DataFrame) -> None:
    path_summary = _summarise_batch_paths(change, files)
    blocks = drops.decode_blocks_by_kind(
        _deduplicate_new_files(files, path_summary), ORDERS_EXPORT
    )
    lines = exports.union_order_workbooks(blocks)
    unreadable = unreadable_files(blocks)
    file_totals = lines.groupBy("file_path").agg(
        F.count("*").alias("row_count"), F.sum("net").alias("net")
    )
    file_stats = outer_join_aggregates(
        ["file_path"], path_summary.filter(~col("landed")), file_totals, unreadable
    )
    log_entries = file_stats.fillna(0).select(
        "file_path",
        "dropped_at",
        col("problem").isNull().alias("readable"),
        "row_count",
        "net",
    )
    change.extend(ORDER_LINES_TABLE, lines)
    change.extend(UNREADABLE_FILES_TABLE, unreadable)
    change.extend(INTAKE_LOG_TABLE, log_entries)


def stream_export_intake(
    files: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append the lines of each order workbook in a stream of files to the store in ``folder``.

    Other files are ignored, and unreadable ones are quarantined with the reason. Each path is
    ingested exactly once, even if it is delivered again. Returns the intake log.
    """
    order_files = files.filter(drops.detect_export_kind() == ORDERS_EXPORT.name)
    return stream_to_store(order_files, folder, _ingest_files, every).read(
        INTAKE_LOG_TABLE
    )


def run_stream_export_intake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest each order workbook exactly once and return the intake log."""
    files = read_stream(spark, source, EXPORT_FILES)
    output = output or new_scratch_path(spark, "export_intake")
    return cast_decimals_to_double(stream_export_intake(files, output))


def stream_visit_conversion(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    months: Sequence[str] = REPORTING_MONTHS,
) -> DataFrame:
    """Apply a stream of raw order lines to the visit ledger in ``folder`` and return the metrics.

    A visit's lines may arrive out of order and across batches, changing its value, month or zone.
    Each batch writes only the affected visits.
    """
    visit_inputs = select_visit_inputs(load_order_lines(raw), "zone_name", months)
    return stream_to_store(
        visit_inputs, folder, partial(post_lines, months=months), every
    ).read(METRICS_TABLE)


def run_stream_visit_conversion(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the order lines into stored visits and return conversion per month and zone."""
    lines = read_stream(spark, source, ORDER_LINES.table)
    output = output or new_scratch_path(spark, "visit_conversion")
    return cast_decimals_to_double(stream_visit_conversion(lines, output))


def _aggregate_sales(rows: DataFrame, *keys: str) -> DataFrame:
    sum_aggs = [
        F.sum(column).cast("decimal(28,4)").alias(column) for column in ("qty", "net")
    ]
    return rows.groupBy(*keys).agg(F.sum("line_count").alias("line_count"), *sum_aggs)


def _merge_daily_totals(change: Transaction, days: DataFrame) -> None:
    affected_months = set()
    if DAILY_SALES_TABLE in change:
        affected_months = collect_distinct_months(days, year_month("order_day"))
        days = _aggregate_sales(
            change.read(DAILY_SALES_TABLE, affected_months).unionByName(days),
            *_DAILY_SALES_KEYS,
        )
    change.replace_months(
        DAILY_SALES_TABLE, affected_months, days, year_month("order_day")
    )


def _update_daily_sales(change: Transaction, lines: DataFrame) -> None:
    # ROW_ORDER is null for dated lines, so one aggregation sums them and keeps undated lines apart.
    aggregated = materialize(_aggregate_sales(lines, *_DAILY_SALES_KEYS, *ROW_ORDER))
    daily_totals = aggregated.filter(col("order_day").isNotNull()).drop(*ROW_ORDER)
    undated = aggregated.filter(col("order_day").isNull()).drop(
        "order_day", "line_count"
    )
    writes = [
        partial(_merge_daily_totals, change, daily_totals),
        partial(change.extend, UNDATED_LINES_TABLE, undated),
    ]
    run_concurrently(change.spark, writes)


def stream_daily_sales(
    raw: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Merge a stream of raw order lines into the daily sales table in ``folder`` and return it.

    A late-arriving line updates the totals for its order date. Product lines without a valid
    timestamp go to ``UNDATED_LINES_TABLE``.
    """
    position_columns = [
        when(col("order_ts").isNull(), col(column)).alias(column)
        for column in ROW_ORDER
    ]
    lines = filter_product_lines(load_order_lines(raw)).select(
        col("order_ts").cast("date").alias("order_day"),
        lit(1).cast("long").alias("line_count"),
        *position_columns,
        "zone_name",
        "category",
        "qty",
        "net",
    )
    return stream_to_store(lines, folder, _update_daily_sales, every).read(
        DAILY_SALES_TABLE
    )


def run_stream_daily_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the order lines into a table of sales per day, zone and category, and return it."""
    lines = read_stream(spark, source, ORDER_LINES.table)
    output = output or new_scratch_path(spark, "daily_sales")
    return cast_decimals_to_double(stream_daily_sales(lines, output))


def _visit_partition_month() -> Column:
    """Return the month partition for a raw visit line."""
    return coalesce(year_month(parse_day_first("visit_date")), lit("Undated"))


def _filter_unseen_rows(change: Transaction, batch: DataFrame) -> DataFrame:
    """Deduplicate raw rows within the batch and against all earlier batches.

    Duplicates share a date and a (possibly null) order number. The scan is therefore pruned to the
    batch's months and order numbers, and only stored lines matching on both are compared in full.
    """
    rows = materialize(distinct_rows(batch))
    if SEEN_LINES_TABLE not in change:
        return rows
    seen = change.read(
        SEEN_LINES_TABLE, collect_distinct_months(rows, _visit_partition_month())
    ).select(*VISIT_LINES.headers)
    null_id_rows = seen.filter(col("visit_id").isNull())
    candidates = KeyRanges.of(rows, "visit_id").within(seen).unionByName(null_id_rows)
    visit_keys = rows.select("visit_id", "visit_date").distinct()
    key_matches = lookup(candidates, visit_keys, *visit_keys.columns, how="left_semi")
    return materialize(lookup(rows, key_matches, *VISIT_LINES.headers, how="left_anti"))


def _find_new_visits(change: Transaction, lines: DataFrame) -> DataFrame:
    """Return the distinct ``(shop, visit_id)`` pairs that no earlier batch contained."""
    visits = (
        lines.filter(col("visit_id").isNotNull()).select("shop", "visit_id").distinct()
    )
    if SEEN_LINES_TABLE not in change:
        return visits
    seen_lines = clean_visit_lines(
        KeyRanges.of(lines, "visit_id").within(change.read(SEEN_LINES_TABLE))
    )
    return visits.join(
        seen_lines.select(*visits.columns).distinct(), visits.columns, "left_anti"
    )


def _merge_shop_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("shop").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        total("visits").alias("visits"),
        F.sum("net").cast("decimal(28,4)").alias("net"),
    )


def _update_shops(change: Transaction, batch: DataFrame) -> None:
    new_rows = _filter_unseen_rows(change, batch)
    lines = clean_visit_lines(new_rows)
    orders = lines.select(
        "shop",
        col("visit_date").alias("first_date"),
        col("visit_date").alias("last_date"),
        "net",
    )
    visits = _find_new_visits(change, lines).select(
        "shop", lit(1).cast("long").alias("visits")
    )
    shop_deltas = orders.unionByName(visits, allowMissingColumns=True)
    tasks = [
        lines.select(
            coalesce(F.max("visit_date").cast("string"), lit("")).alias("day")
        ).first,
        partial(
            change.extend,
            SHOPS_TABLE,
            _merge_shop_aggregates(shop_deltas),
            fold=_merge_shop_aggregates,
        ),
        partial(change.extend, SEEN_LINES_TABLE, new_rows, _visit_partition_month()),
    ]
    latest, _, _ = run_concurrently(change.spark, tasks)
    change.notes[_AS_OF_KEY] = max(change.notes.get(_AS_OF_KEY, ""), latest.day)


def read_shop_segments(store: Store, bands: Bands = MONTHLY_BANDS) -> DataFrame:
    """Return one row per shop with its recency segment, or no rows if there is no as-of date."""
    shops = _merge_shop_aggregates(store.read(SHOPS_TABLE))
    with_as_of = shops.withColumn(
        "as_of", lit(store.notes[_AS_OF_KEY]).try_cast("date")
    )
    return with_as_of.filter(col("as_of").isNotNull()).select(
        *shops.columns, bands.segment().alias("seg")
    )


def stream_shop_recency(
    raw: DataFrame, folder: str, every: str | None = None, bands: Bands = MONTHLY_BANDS
) -> DataFrame:
    """Aggregate a stream of raw visit lines into the shops table in ``folder`` and return it.

    Rows are deduplicated across all batches. Segments are relative to the latest date seen, so a
    shop can lapse without receiving any new rows.

    Each batch appends one partial aggregate per shop, and these are merged on read or compaction.
    Segments depend on the global latest date, so that date is stored once and segments are derived
    at read time. A batch therefore never updates shops that it has no rows for.
    """
    return read_shop_segments(
        stream_to_store(conform(raw, VISIT_LINES), folder, _update_shops, every), bands
    )


def run_stream_shop_recency(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the visit lines into a stored table of shops and their segments, and return it."""
    lines = read_stream(spark, source, VISIT_LINES.table)
    output = output or new_scratch_path(spark, "shop_recency")
    return cast_decimals_to_double(stream_shop_recency(lines, output))
