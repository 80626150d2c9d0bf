"""Incrementally maintain visits and conversion metrics at a cost proportional to the batch size.

A late-arriving line can change an existing visit's value, its productive flag, and even its month
and zone. The ledger never re-aggregates a month to handle this. For each visit in a batch, it
writes a new *version*, subtracts the previous version's contribution from the metrics and adds the
new one. Amounts are decimals, so the metrics match a full recomputation after any number of updates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first, lit, max_by, row_number, struct

from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.functions.measures import pct, total
from beatledger.functions.ordering import first_row_aggs
from beatledger.jobs.loading import read_lines
from beatledger.jobs.updates import (
    METRICS_TABLE,
    VISITS_TABLE,
    merge_visit_rows,
    validate_settings,
)
from beatledger.operators.key_ranges import KeyRanges
from beatledger.operators.relational import cast_decimals_to_double
from beatledger.parallel import run_concurrently
from beatledger.sinks.store import Transaction, Store
from beatledger.workspace import staged

MOVEMENTS_TABLE = "movements"

_POSTINGS_KEY = "postings"
_GROUP_KEYS = ("period_name", "zone_name")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = max_by(struct(*versions.columns), "posting").alias("latest")
    return versions.groupBy("visit_id").agg(latest).select("latest.*")


def _sort_by_visit_id(versions: DataFrame) -> DataFrame:
    """Sort by ``visit_id`` so that visit lookups can skip unrelated Parquet pages."""
    return versions.orderBy("visit_id")


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_GROUP_KEYS).agg(
        F.sum("tc").alias("tc"),
        F.sum("pc").alias("pc"),
        F.sum("net").cast("decimal(38,4)").alias("net"),
    )


def _signed_contributions(visits: DataFrame, sign: int) -> DataFrame:
    """Return each visit's contribution to the metrics; a negative ``sign`` retracts it."""
    return visits.select(
        *_GROUP_KEYS,
        lit(sign).alias("tc"),
        (sign * col("productive").cast("int")).alias("pc"),
        (sign * col("net")).alias("net"),
    )


def _post_movements(
    change: Transaction, contributions: DataFrame, posting: int
) -> None:
    is_nonzero = (col("tc") != 0) | (col("pc") != 0) | (col("net") != 0)
    movements = staged(
        _sum_contributions(contributions).filter(is_nonzero), "movements"
    )
    change.extend(
        MOVEMENTS_TABLE, movements.withColumn("posting", lit(posting).cast("long"))
    )
    if METRICS_TABLE in change:
        movements = _sum_contributions(
            change.read(METRICS_TABLE).drop("conv").unionByName(movements)
        )
    metrics = movements.filter(col("tc") > 0).withColumn("conv", pct("pc", "tc"))
    change.replace(
        METRICS_TABLE, metrics.select(*_GROUP_KEYS, "tc", "pc", "conv", "net")
    )


def post_lines(change: Transaction, parts: DataFrame, months: Sequence[str]) -> None:
    """Post a batch of ``select_visit_inputs`` rows by zone, for any visits and in any order.

    Appends one row to ``VISITS_TABLE`` per visit in the batch and one row to ``MOVEMENTS_TABLE``
    per month and zone whose metrics change, both tagged with this batch's ``posting`` number.
    ``METRICS_TABLE`` holds the sum of all movements, with a row per month and zone that has a visit.
    """
    validate_settings(
        change, {"by": "zone_name", "months": sorted(months), "versioned": True}
    )
    posting = change.notes[_POSTINGS_KEY] = change.notes.get(_POSTINGS_KEY, 0) + 1
    visits = staged(merge_visit_rows(parts, "zone_name"), "arrived")
    previous_versions = visits.limit(0)
    if VISITS_TABLE in change:
        candidate_versions = KeyRanges.of(visits, "visit_id").within(
            change.read(VISITS_TABLE)
        )
        matched_versions = candidate_versions.join(visits, "visit_id", "left_semi")
        previous_versions = staged(
            _get_latest_versions(matched_versions).drop("posting"), "earlier_versions"
        )
        visits = staged(
            merge_visit_rows(previous_versions.unionByName(visits), "zone_name"),
            "new_versions",
        )
    new_versions = _sort_by_visit_id(
        visits.withColumn("posting", lit(posting).cast("long"))
    )
    contributions = _signed_contributions(visits, 1).unionByName(
        _signed_contributions(previous_versions, -1)
    )
    writes = [
        lambda: change.extend(
            VISITS_TABLE,
            new_versions,
            fold=lambda rows: _sort_by_visit_id(_get_latest_versions(rows)),
        ),
        lambda: _post_movements(change, contributions, posting),
    ]
    run_concurrently(change.spark, writes)


def read_current_visits(store: Store) -> DataFrame:
    """Return the latest version of each visit, with the ``posting`` that last updated it."""
    return _get_latest_versions(store.read(VISITS_TABLE))


def read_metrics_as_of(store: Store, posting: int) -> DataFrame:
    """Return visits, productive visits and sales per month and zone as of the given posting."""
    movements = store.read(MOVEMENTS_TABLE).filter(col("posting") <= posting)
    return _sum_contributions(movements).filter(col("tc") > 0)


def compute_export_movements(lines: DataFrame) -> DataFrame:
    """Compute each export file's metric deltas per month and zone, in file order.

    Equivalent to posting the files one at a time, but computed in a single pass. ``tc``, ``pc`` and
    ``net`` sum to the current metrics. ``amended`` counts the visits already seen in an earlier
    file, and ``amended_net`` is their portion of ``net``: sales that were restated after being
    reported. ``pc`` decreases when a later line cancels an order.
    """
    visits_per_file = (
        lines.filter(col("visit_id").isNotNull())
        .groupBy("visit_id", "src_file")
        .agg(*first_row_aggs(*_GROUP_KEYS), F.sum("net").alias("net"))
    )
    visit_window = Window.partitionBy("visit_id").orderBy("src_file")
    running_net = F.sum("net").over(visit_window)
    deltas = visits_per_file.select(
        "src_file",
        *(first(column).over(visit_window).alias(column) for column in _GROUP_KEYS),
        (row_number().over(visit_window) > 1).alias("known"),
        ((running_net > 0).cast("int") - (running_net > col("net")).cast("int")).alias(
            "pc"
        ),
        "net",
    )
    return deltas.groupBy("src_file", *_GROUP_KEYS).agg(
        count_if(~col("known")).alias("tc"),
        F.sum("pc").alias("pc"),
        F.sum("net").alias("net"),
        count_if("known").alias("amended"),
        total("net", where=col("known")).alias("amended_net"),
    )


def run_pull_movements(
    spark: SparkSession, source: str, months: Sequence[str] = REPORTING_MONTHS
) -> DataFrame:
    """Return each order export's deltas per month and zone, and how much restated earlier visits."""
    return cast_decimals_to_double(
        compute_export_movements(read_lines(spark, source, months))
    )
