"""Reconcile the application's channel-by-category totals with each folder's order exports."""

import logging
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.jobs.exports import rejected_folders
from beatledger.jobs.loading import load_order_lines, load_outlets, normalise_periods
from beatledger.jobs.products import channel_category_sales, filter_product_lines
from beatledger.jobs.quality import NET_TOLERANCE
from beatledger.operators.relational import (
    outer_join_aggregates,
    cast_decimals_to_double,
    lookup,
)
from beatledger.parallel import run_concurrently
from beatledger.sources import drops, layouts
from beatledger.sources.landed import read_raw
from beatledger.workspace import staged

log = logging.getLogger(__name__)

_JOIN_KEYS = ("file_path", "channel", "category")

# Columns required to compute sales by channel and category.
_SALES_COLUMNS = (
    (layouts.ORDERS_EXPORT, ("period_name", "outlet_id", "product", "category", "net")),
    (layouts.OUTLETS_EXPORT, ("outlet_id", "channel")),
)


def _compute_folder_sales(blocks: DataFrame, months: Sequence[str]) -> DataFrame:
    keys = ["folder"]
    lines = normalise_periods(
        load_order_lines(
            drops.extract_raw_table(blocks, layouts.ORDERS_EXPORT, keys), keys
        ),
        months,
    )
    outlets = load_outlets(
        drops.extract_raw_table(blocks, layouts.OUTLETS_EXPORT, keys), keys
    )
    sales = channel_category_sales(
        filter_product_lines(lines.filter(col("period_name").isin(*months))),
        outlets,
        keys,
    )
    return sales.select(*keys, "channel", "category", col("net").alias("order_net"))


def _join_summaries_to_orders(
    summaries: DataFrame,
    valid_files: DataFrame,
    blocks: DataFrame,
    months: Sequence[str],
) -> DataFrame:
    """Full outer join valid summaries to their folders' order totals; a missing side is null."""
    valid_files = valid_files.select("folder", "file_path")
    summary_totals = (
        lookup(
            drops.extract_channel_summaries(summaries),
            valid_files,
            *valid_files.columns,
            how="left_semi",
        )
        .groupBy(*_JOIN_KEYS)
        .agg(F.sum("net").alias("summary_net"), bool_and("stated").alias("stated"))
    )
    order_totals = valid_files.join(
        _compute_folder_sales(blocks, months), "folder"
    ).drop("folder")
    return outer_join_aggregates(_JOIN_KEYS, summary_totals, order_totals)


def _read_summary_blocks(files: DataFrame) -> DataFrame:
    blocks = drops.decode_blocks_by_kind(files, layouts.PERFORMANCE_EXPORT)
    return blocks.filter(col("needed") & (col("layout") == "summary"))


def _get_latest_summaries(files: DataFrame, later_files: DataFrame | None) -> DataFrame:
    summaries = _read_summary_blocks(files)
    if later_files is None:
        return summaries
    later_summaries = _read_summary_blocks(later_files)
    replaced_paths = later_summaries.select("file_path").distinct()
    return lookup(summaries, replaced_paths, "file_path", how="left_anti").unionByName(
        later_summaries
    )


def reconcile_channel_summary(
    files: DataFrame,
    later_files: DataFrame | None = None,
    months: Sequence[str] = REPORTING_MONTHS,
    tolerance: float = NET_TOLERANCE,
) -> DataFrame:
    """Reconcile each summary, cell by cell, with totals computed from its folder's exports.

    A summary in ``later_files`` replaces one at the same path. Each cell's verdict is
    ``only_summary``, ``only_orders``, ``ok`` or ``differs``, and a missing side counts as 0 in
    ``diff``. A summary that lacks a column, or whose folder is rejected, gets one ``unusable`` row
    with its ``problem``. Discrepancies are logged and do not fail the job.
    """
    summaries, blocks = run_concurrently(
        files.sparkSession,
        [
            lambda: _get_latest_summaries(files, later_files),
            lambda: drops.decode_selected_files(files, layouts.REQUIRED_KINDS),
        ],
    )
    accepted_folders = drops.list_folders(files).join(
        rejected_folders(files, blocks), "folder", "left_anti"
    )
    file_status = drops.find_file_errors(
        drops.select_summary_blocks(summaries), drops.SUMMARY_HEADERS.values()
    )
    problem = when(col("fault").isNotNull(), "no_column").when(
        col("landed").isNull(), "not_landed"
    )
    file_status = lookup(
        file_status, accepted_folders.withColumn("landed", lit(True)), "folder"
    )
    file_status = staged(
        file_status.select("folder", "file_path", problem.alias("problem")),
        "summary_files",
    )
    cells = _join_summaries_to_orders(
        summaries, file_status.filter(col("problem").isNull()), blocks, months
    )

    is_usable = col("problem").isNull()
    diff = zeroifnull("summary_net") - zeroifnull("order_net")
    verdict = (
        when(~is_usable, "unusable")
        .when(col("order_net").isNull(), "only_summary")
        .when(col("summary_net").isNull(), "only_orders")
        .when(F.abs(diff) < Decimal(str(tolerance)), "ok")
        .otherwise("differs")
    )
    reconciled = (
        file_status.join(cells, "file_path", "left")
        .filter(~is_usable | col("channel").isNotNull())
        .fillna("", ["channel", "category"])
        .select(
            "folder",
            *_JOIN_KEYS,
            "summary_net",
            "order_net",
            when(is_usable, diff).alias("diff"),
            verdict.alias("verdict"),
            "problem",
        )
    )
    reconciled = staged(reconciled, "reconciled")
    discrepancies = reconciled.filter(col("verdict") != "ok")
    if verdict_counts := dict(discrepancies.groupBy("verdict").count().collect()):
        log.warning(
            "summary cells and files that the orders do not bear out: %s",
            verdict_counts,
        )
    return reconciled


def run_reconcile_channel_summary(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Reconcile all channel-by-category summaries, including late arrivals, with the orders."""
    files = read_raw(spark, source, layouts.EXPORT_FILES)
    later_files = read_raw(spark, source, layouts.SUMMARY_FILES)
    return cast_decimals_to_double(
        reconcile_channel_summary(files, later_files, months)
    )


def _find_sales_input_errors(blocks: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the ``problem`` for each folder whose sales inputs are missing or invalid."""
    file_errors = (
        drops.find_file_errors(
            blocks.filter(col("kind") == kind.name),
            [kind.layout.headers[name] for name in columns],
        )
        for kind, columns in _SALES_COLUMNS
    )
    kinds = [kind.name for kind, _ in _SALES_COLUMNS]
    error_messages = sort_array(collect_list(concat("kind", lit(": "), "fault")))
    return (
        reduce(DataFrame.unionByName, file_errors)
        .unionByName(
            folders.select("folder", explode(lit(kinds)).alias("kind")),
            allowMissingColumns=True,
        )
        .groupBy("folder", "kind")
        .agg(
            when(count("file_path") == 0, "no_file")
            .otherwise(F.min("fault"))
            .alias("fault")
        )
        .filter(col("fault").isNotNull())
        .groupBy("folder")
        .agg(array_join(error_messages, "; ").alias("problem"))
    )


def audit_summaries(
    files: DataFrame,
    summary_files: DataFrame | None = None,
    months: Sequence[str] = REPORTING_MONTHS,
    tolerance: float = NET_TOLERANCE,
) -> DataFrame:
    """Audit summaries in detail, including those in folders that a refresh would reject.

    Only a folder's order and outlet exports are required, but each file must be complete. Summaries
    are read from ``summary_files`` if given, otherwise from ``files``. A cell is ``ok`` only if
    both sides have a value and the values match. Otherwise it is ``not_in_summary``,
    ``junk_value``, ``no_orders`` or ``differs``.

    A file that cannot be checked gets one file-level row with its ``problem`` and a verdict of
    ``unusable_summary`` (also used for unreadable files that may be summaries) or
    ``unusable_orders``. A file with no cells on either side is ``empty``.
    """
    candidates = files if summary_files is None else summary_files
    summaries = drops.decode_blocks_by_kind(
        candidates, layouts.PERFORMANCE_EXPORT
    ).filter(col("problem").isNotNull() | col("needed") & (col("layout") == "summary"))
    blocks = drops.decode_selected_files(files, [kind for kind, _ in _SALES_COLUMNS])
    blocks_to_validate = drops.select_summary_blocks(summaries).unionByName(
        summaries.filter(col("problem").isNotNull()), allowMissingColumns=True
    )
    file_status = drops.find_file_errors(
        blocks_to_validate, drops.SUMMARY_HEADERS.values()
    )
    file_status = lookup(
        file_status,
        _find_sales_input_errors(blocks, file_status.select("folder")),
        "folder",
    )
    file_status = staged(file_status.drop("kind"), "summary_files")
    valid_files = file_status.filter(col("fault").isNull() & col("problem").isNull())
    verdict = (
        when(col("fault").isNotNull(), "unusable_summary")
        .when(col("problem").isNotNull(), "unusable_orders")
        .when(col("channel").isNull(), "empty")
        .when(col("summary_net").isNull(), "not_in_summary")
        .when(~col("stated"), "junk_value")
        .when(col("order_net").isNull(), "no_orders")
        .when(
            F.abs(col("summary_net") - col("order_net")) < Decimal(str(tolerance)), "ok"
        )
        .otherwise("differs")
    )
    return file_status.join(
        _join_summaries_to_orders(summaries, valid_files, blocks, months),
        "file_path",
        "left",
    ).select(
        "folder",
        *_JOIN_KEYS,
        "summary_net",
        "order_net",
        (col("summary_net") - col("order_net")).alias("diff"),
        verdict.alias("verdict"),
        coalesce("fault", "problem").alias("problem"),
    )


def run_reconcile_later_summaries(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Audit the summaries that arrived in the folders after the exports."""
    files = read_raw(spark, source, layouts.EXPORT_FILES)
    later_files = read_raw(spark, source, layouts.SUMMARY_FILES)
    return cast_decimals_to_double(audit_summaries(files, later_files, months))
