"""Incrementally update stored order lines, visits and monthly metrics from batches of exports.

Given the ``output`` of an earlier run, each job processes only the files that have arrived since.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from beatledger.errors import SettingsMismatchError
from beatledger.functions.calendar import (
    MONTHS,
    REPORTING_MONTHS,
    validate_reporting_months,
)
from beatledger.functions.ordering import ROW_ORDER, first_row_aggs
from beatledger.jobs.activity import conversion
from beatledger.jobs.loading import load_order_lines, normalise_periods
from beatledger.operators.key_ranges import KeyRanges
from beatledger.operators.relational import cast_decimals_to_double, lookup
from beatledger.operators.small_groups import reduce_groups
from beatledger.parallel import run_concurrently
from beatledger.sinks.store import Transaction, Store
from beatledger.sources.landed import read_raw
from beatledger.workspace import materialize, new_scratch_path, staged

APPLIED_FILES_TABLE = "applied_files"

LINES = "order_lines"

_VISIT_VERSION_KEYS = ("visit_id", "src_file")

VISITS_TABLE = "visits"
METRICS_TABLE = "figures"


def filter_unapplied_rows(change: Transaction, rows: DataFrame) -> DataFrame:
    """Return the rows from export files that have not been applied to the store yet."""
    if APPLIED_FILES_TABLE not in change:
        return rows
    return lookup(rows, change.read(APPLIED_FILES_TABLE), "src_file", how="left_anti")


def mark_applied(change: Transaction, rows: DataFrame) -> None:
    """Record the rows' source files in the same commit as their data, so none is applied twice."""
    change.extend(APPLIED_FILES_TABLE, rows.select("src_file").distinct())


def collect_distinct_months(rows: DataFrame, month: Column | str) -> set[str]:
    """Collect the distinct values of a month expression; the calendar bounds the result size."""
    return set(rows.agg(collect_set(month).alias("months")).first().months)


def _split_history_and_latest(lines: DataFrame) -> list[DataFrame]:
    """Split order lines into two batches: earlier exports, and the latest export by file name."""
    is_latest = col("src_file") == lines.agg(F.max("src_file")).first()[0]
    return [lines.filter(~is_latest), lines.filter(is_latest)]


def _partition_month() -> Column:
    """Return a line's month partition. Periods that are not month names share one partition."""
    return when(col("period_name").isin(*MONTHS), col("period_name")).otherwise("Other")


def _find_superseded_versions(change: Transaction, arrived: DataFrame) -> DataFrame:
    """Return the visit versions, stored or newly ``arrived``, that a later file supersedes.

    The result is small, and is staged so that Spark has size statistics for it and can drop the
    superseded lines without shuffling the rest.
    """
    versions = arrived.filter(col("visit_id").isNotNull()).select(
        *_VISIT_VERSION_KEYS, lit(None).cast("string").alias("stored_in")
    )
    if LINES in change:
        stored = KeyRanges.of(arrived, "visit_id").within(change.read(LINES))
        matched_lines = lookup(
            stored, versions.select("visit_id"), "visit_id", how="left_semi"
        )
        stored_versions = matched_lines.select(
            *_VISIT_VERSION_KEYS, _partition_month().alias("stored_in")
        ).distinct()
        versions = versions.unionByName(stored_versions)
    duplicate_visits = (
        versions.groupBy("visit_id")
        .agg(F.max("src_file").alias("latest_file"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    superseded = lookup(versions, duplicate_visits, "visit_id", how="inner").filter(
        col("src_file") < col("latest_file")
    )
    return staged(superseded.select(*_VISIT_VERSION_KEYS, "stored_in"), "superseded")


def _upsert(change: Transaction, fresh: DataFrame, arrived: DataFrame) -> None:
    superseded = _find_superseded_versions(change, arrived)
    lines, affected_months = fresh, set()
    if LINES in change:
        affected_months = collect_distinct_months(superseded, "stored_in")
        lines = fresh.unionByName(change.read(LINES, affected_months))
    current_lines = lookup(
        lines,
        superseded.select(*_VISIT_VERSION_KEYS),
        *_VISIT_VERSION_KEYS,
        how="left_anti",
    )
    change.replace_months(LINES, affected_months, current_lines, _partition_month())


def merge_order_exports(store: Store, order_lines: DataFrame) -> None:
    """Upsert the cleaned lines of complete export files into the stored order lines.

    Each visit keeps only the lines from its latest file by name; lines without an order number are
    always kept. New lines are appended, and a month partition is rewritten only if it loses lines.
    The merge is idempotent and does not depend on how files are batched or ordered.
    """
    with store.change() as change:
        new_lines = filter_unapplied_rows(change, order_lines)
        new_versions = staged(
            new_lines.select(*_VISIT_VERSION_KEYS).distinct(), "arrived"
        )
        writes = [
            partial(_upsert, change, new_lines, new_versions),
            partial(mark_applied, change, new_versions),
        ]
        run_concurrently(store.spark, writes)


def run_merge_order_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the order exports into a stored table that keeps only each visit's latest version."""
    order_lines = load_order_lines(read_raw(spark, source, "order_lines"))
    store = Store(spark, output or new_scratch_path(spark, "merged_orders"))
    columns = (
        "src_file",
        "src_row",
        "visit_id",
        "period_name",
        "product",
        "qty",
        "net",
    )
    for batch in _split_history_and_latest(order_lines.select(*columns)):
        merge_order_exports(store, batch)
    return store.read(LINES)


def select_visit_inputs(
    order_lines: DataFrame, by: str, months: Sequence[str]
) -> DataFrame:
    """Select the lines and columns needed to build stored visits with metrics grouped by ``by``."""
    lines = normalise_periods(order_lines, validate_reporting_months(months)).filter(
        col("period_name").isin(*months) & col("visit_id").isNotNull()
    )
    return lines.select("visit_id", *ROW_ORDER, "period_name", by, "net")


def merge_visit_rows(parts: DataFrame, by: str) -> DataFrame:
    """Aggregate to one row per visit, keeping its first line's position for later merges."""
    aggs = [
        *first_row_aggs(*ROW_ORDER, "period_name", by),
        F.sum("net").cast("decimal(28,4)").alias("net"),
        (F.sum("net") > 0).alias("productive"),
    ]
    return reduce_groups(
        parts, ["visit_id"], lambda df: df.groupBy("visit_id").agg(*aggs)
    )


def validate_settings(change: Transaction, settings: dict) -> None:
    """Record the settings on first use and raise if they change later.

    The stored visits exclude lines from other months, so they cannot be reused with new settings.
    """
    if change.notes.setdefault(VISITS_TABLE, settings) != settings:
        raise SettingsMismatchError(
            f"the stored visits are for {change.notes[VISITS_TABLE]}; start anew"
        )


def add_to_visits(
    change: Transaction, parts: DataFrame, by: str, months: Sequence[str]
) -> None:
    """Merge ``select_visit_inputs`` rows into the stored visits and recompute affected metrics.

    A new line can move an existing visit to another month, so a month is affected if a new line
    belongs to it or if it contains a visit that gets a new line. Other months are not rewritten.
    """
    validate_settings(change, {"by": by, "months": sorted(months)})
    visits = merge_visit_rows(parts, by)
    affected_months = None
    if VISITS_TABLE in change:
        incoming_visits = materialize(visits)
        candidates = KeyRanges.of(incoming_visits, "visit_id").within(
            change.read(VISITS_TABLE)
        )
        existing_visits = candidates.join(incoming_visits, "visit_id", "left_semi")
        affected_months = collect_distinct_months(
            incoming_visits.unionByName(existing_visits), "period_name"
        )
        visits = merge_visit_rows(
            change.read(VISITS_TABLE, affected_months).unionByName(incoming_visits), by
        )
    change.replace_months(
        VISITS_TABLE, affected_months or (), visits, col("period_name")
    )
    metrics = conversion(change.read(VISITS_TABLE, affected_months), "period_name", by)
    change.replace_months(
        METRICS_TABLE, affected_months or (), metrics, col("period_name")
    )


def apply_order_exports(
    store: Store, order_lines: DataFrame, months: Sequence[str] = REPORTING_MONTHS
) -> None:
    """Update the stored monthly rep metrics with the cleaned lines of complete export files.

    Files that were applied before are skipped, so the job can be rerun or given the whole history.
    """
    with store.change() as change:
        new_lines = filter_unapplied_rows(change, order_lines)
        update_visits = partial(
            add_to_visits,
            change,
            select_visit_inputs(new_lines, "rep", months),
            "rep",
            months,
        )
        run_concurrently(
            store.spark, [update_visits, partial(mark_applied, change, new_lines)]
        )


def run_incremental_month_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build monthly rep metrics from earlier order exports, then apply the latest incrementally."""
    order_lines = load_order_lines(read_raw(spark, source, "order_lines"))
    store = Store(spark, output or new_scratch_path(spark, "monthly_figures"))
    for batch in _split_history_and_latest(order_lines):
        apply_order_exports(store, batch)
    return cast_decimals_to_double(store.read(METRICS_TABLE).drop("conv"))
