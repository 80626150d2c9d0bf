"""Relational operators shared by the analyses. None requires a key's rows to fit in one task.

An *axis* is a small dimension table with one row per month, segment, zone, category, division or
outlet type. Its size depends on the structure of the business, not on the volume of the exports.
Unpartitioned windows are only used on axes and final top-n lists.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    count,
    explode,
    floor,
    inline,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from beatledger.functions.ordering import ROW_ORDER, first_row_aggs
from beatledger.workspace import materialize

FILL_BLOCK_ROWS = 20_000

_MIN_SLOTS = 16
_PARTITIONS_PER_SLOT = 8

# ``monotonically_increasing_id`` stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def build_spine(spark: SparkSession, column: str, labels: Iterable[str]) -> DataFrame:
    """Build a table of fixed labels, so that results can include labels that have no data."""
    return spark.range(0, 1, 1, 1).select(explode(lit(list(labels))).alias(column))


def outer_join_aggregates(keys: Sequence[str], *aggregates: DataFrame) -> DataFrame:
    """Full outer join aggregates that have one row per key; missing keys produce nulls.

    Joins any number of tables in a single shuffle, and also works with no keys.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    measures = [
        F.max(column).alias(column) for column in unioned.columns if column not in keys
    ]
    return unioned.groupBy(*keys).agg(*measures)


def attach_scalars(rows: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery."""
    subquery = scalars.select(struct("*")).scalar()
    return (
        rows.withColumn("_attached", subquery)
        .select("*", "_attached.*")
        .drop("_attached")
    )


def with_totals(rows: DataFrame, *totals: Column) -> DataFrame:
    """Add grand totals to every row of an aggregate, materializing it to avoid recomputation."""
    rows = materialize(rows)
    return attach_scalars(rows, rows.agg(*totals))


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a table with few rows per key, using null-safe equality.

    Spark broadcasts the table if it measures it as small. Otherwise it splits skewed partitions,
    but only when both sides come directly from a shuffle. An aggregate on the join key does not,
    because its partitioning is reused; the null-safe comparison forces a separate shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a table with one row per key, keeping tasks balanced even if one key dominates.

    Rows are salted by the ``spread_by`` column. Each table row is replicated only for the salts
    that occur with its key, so rare keys add no overhead and hot keys spread across all partitions.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def distinct_count_slot(rows: DataFrame, column: str) -> Column:
    """Return an extra grouping key, ``slot``, for distinct counts over low-cardinality keys.

    ``count_distinct`` shuffles the keys and all other measures once per value, whereas a set per
    key and slot shuffles them once for many values. Each value hashes to one slot, so ``sum_slots``
    gives exact counts. Slots keep the sets small, and their number scales with shuffle partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slots = max(_MIN_SLOTS, num_partitions // _PARTITIONS_PER_SLOT)
    return pmod(xxhash64(column), num_slots).alias("slot")


def sum_slots(per_slot: DataFrame, *keys: str) -> DataFrame:
    """Roll up an aggregate by ``keys`` and ``slot`` to just ``keys``, summing every measure."""
    measures = per_slot.drop(*keys, "slot").columns
    return per_slot.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def densify(rows: DataFrame, axis: DataFrame, rank_col: str) -> DataFrame:
    """Repeat each row for every entry of an axis whose ``rank_col`` runs from 1 without gaps."""
    exploded = (
        attach_scalars(rows, axis.agg(count("*").alias("_slots")))
        .withColumn(
            rank_col,
            explode(when(col("_slots") > 0, sequence(lit(1).cast("long"), "_slots"))),
        )
        .drop("_slots")
    )
    return exploded.join(axis, rank_col)


def rank_axis(
    axis: DataFrame, *order: Column | str, name: str = "rank_no"
) -> DataFrame:
    """Number the rows of an axis from 1. For a table that grows with the data, use ``rank_all``."""
    return axis.withColumn(name, row_number().over(Window.orderBy(*order)).cast("long"))


def top_n(
    rows: DataFrame, n: int, *order: Column | str, name: str = "rank_no"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return rank_axis(rows.orderBy(*order).limit(n), *order, name=name)


def rank_all(rows: DataFrame, *order: Column | str, name: str = "rank_no") -> DataFrame:
    """Number all rows from 1 using a distributed sort.

    A row's number is its position in its range partition plus the size of all preceding partitions.
    The sorted rows are checkpointed because the partition bounds come from sampling and must not
    change between counting and numbering.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    if sorted_rows.rdd.getNumPartitions() <= 1:
        return sorted_rows.withColumn(name, col("_id") + 1).drop("_id")
    with_partition_id = sorted_rows.withColumn("_range", shiftright("_id", _ROW_BITS))
    offsets = (
        with_partition_id.groupBy("_range")
        .agg(count("*").alias("_rows"))
        .select(
            "_range",
            (F.sum("_rows").over(Window.orderBy("_range")) - col("_rows")).alias(
                "_before"
            ),
        )
    )
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of data size.
    return (
        with_partition_id.join(broadcast(offsets), "_range")
        .withColumn(
            name, col("_before") + col("_id") - shiftleft("_range", _ROW_BITS) + 1
        )
        .drop("_id", "_range", "_before")
    )


def count_breakdowns(
    rows: DataFrame, labels: dict[str, str], totals: dict[str, Column]
) -> DataFrame:
    """Compute several frequency tables in one pass, as ``(breakdown, label, n)``.

    ``labels`` maps each breakdown to its label column; rows with a null label are excluded from it.
    The ``total`` breakdown has a row for each condition in ``totals``, even if no rows match.
    """
    label_exprs = [(name, col(column)) for name, column in labels.items()]
    label_exprs += [
        ("total", when(condition, label)) for label, condition in totals.items()
    ]
    structs = [
        struct(lit(name).alias("breakdown"), label.alias("label"))
        for name, label in label_exprs
    ]
    unpivoted = rows.select(inline(array(*structs)), lit(1).alias("n")).filter(
        col("label").isNotNull()
    )
    spine = build_spine(rows.sparkSession, "label", totals).withColumn(
        "breakdown", lit("total")
    )
    return (
        unpivoted.unionByName(spine, allowMissingColumns=True)
        .groupBy("breakdown", "label")
        .agg(count("n").alias("n"))
    )


def keep_first(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, keeping the first row in source order. Uses map-side aggregation."""
    value_columns = [column for column in rows.columns if column not in keys]
    return rows.groupBy(*keys).agg(*first_row_aggs(*value_columns))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in their position in the exports, keeping the first."""
    return keep_first(
        rows, *(column for column in rows.columns if column not in ROW_ORDER)
    )


def forward_fill(
    rows: DataFrame, columns: Sequence[str], block_rows: int = FILL_BLOCK_ROWS
) -> DataFrame:
    """Replace each null with the column's last preceding non-null value in the same file.

    Files are split into blocks of rows that are filled in parallel. The values carried into a block
    are computed from one summary row per block and prepended as a seed row with a null ``src_row``,
    so no task has to process a whole file.
    """
    with_block = rows.withColumn("_block", floor(col("src_row") / block_rows))
    last_non_null = [
        max_by(c, when(col(c).isNotNull(), col("src_row"))).alias(c) for c in columns
    ]
    prior_blocks = (
        Window.partitionBy("src_file")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        with_block.groupBy("src_file", "_block")
        .agg(*last_non_null)
        .withColumns({c: last(c, ignorenulls=True).over(prior_blocks) for c in columns})
    )
    fill_window = (
        Window.partitionBy("src_file", "_block")
        .orderBy(asc_nulls_first("src_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_block.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({c: last(c, ignorenulls=True).over(fill_window) for c in columns})
        .filter(col("src_row").isNotNull())
        .drop("_block")
    )


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal and decimal array columns to the doubles that downstream consumers expect."""
    target_types = {"decimal": "DOUBLE", "array<decimal": "ARRAY<DOUBLE>"}
    casts = {
        column: target_types.get(dtype.partition("(")[0])
        for column, dtype in rows.dtypes
    }
    return rows.withColumns(
        {c: col(c).cast(target) for c, target in casts.items() if target}
    )
