"""Skew-aware joins of facts to a lookup table that grows with the data.

A lookup table that is measured to be small is broadcast. Otherwise, fact rows are counted in a
fixed number of *slots* by join key hash. A slot with more than one task's share of the rows is
salted in proportion to its size, and only the lookup rows in that slot are replicated, once per
salt. This does not rely on adaptive query execution (AQE), which handles skew only in some plans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from beatledger.functions.measures import total
from beatledger.operators.relational import lookup, with_totals

BROADCAST_BYTES = 16 << 20

# Salts are hashed to tasks, so each covers only a fraction of a task's share. With these values,
# replication grows the lookup table by about 1/12 if every fact row is in a hot slot.
_SLOTS_PER_TASK = 64
_SALTS_PER_TASK = 4


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed size from each row's JSON length plus 8 bytes per column."""
    row_bytes = octet_length(to_json(struct("*"))).cast("long") + 8 * (
        len(table.columns) + 1
    )
    return table.agg(total(row_bytes)).first()[0]


def _find_hot_slots(rows: DataFrame, slot: Column, num_tasks: int) -> DataFrame:
    """Return ``(_slot, _lanes)``: each hot slot and its number of salts.

    A hot slot exceeds one task's share of the rows, so there are fewer than ``num_tasks`` of them.
    """
    slot_counts = with_totals(
        rows.groupBy(slot.alias("_slot")).count(), F.sum("count").alias("total")
    )
    load = col("count") / col("total") * num_tasks
    return slot_counts.filter(load > 1).select(
        "_slot", ceil(load * _SALTS_PER_TASK).alias("_lanes")
    )


def skew_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left-join rows to a table with few rows per key, using null-safe equality.

    Hot keys, including null, are salted by the ``spread_by`` column. ``table`` is read twice, so it
    should be materialized. ``counted`` can supply the same keys as ``rows`` from a cheaper plan; it
    only affects partitioning.
    """
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise ValueError(f"{', '.join(keys)} must have the same types on both sides")
    if _estimate_size_bytes(table) <= BROADCAST_BYTES:
        return lookup(rows, broadcast(table), *keys)
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = pmod(xxhash64(*keys), _SLOTS_PER_TASK * num_tasks)
    hot_slots = broadcast(
        _find_hot_slots(rows if counted is None else counted, slot, num_tasks)
    )
    num_salts = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_slots = df.withColumn("_slot", slot).join(hot_slots, "_slot", "left")
        return with_slots.withColumn("_lane", salt).drop("_slot", "_lanes")

    salted = add_salt(rows, pmod(xxhash64(spread_by), num_salts))
    replicated = add_salt(table, explode(sequence(lit(0).cast("long"), num_salts - 1)))
    return lookup(salted, replicated.hint("merge"), *keys, "_lane").drop("_lane")
