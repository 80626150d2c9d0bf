"""Aggregate many small groups with bounded task memory.

Spark runs a partial aggregation before the shuffle. When groups have only a few rows, as visits do,
this saves little and makes each task sort its entire input, about 20 times the size of its Parquet
split. Partial aggregates also compress far worse than raw rows, so this module shuffles first.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, when, xxhash64

from beatledger.functions.measures import total

# Target number of rows per task. Sorting this many order lines takes about 500 MB.
TASK_ROWS = 1_500_000

# Inputs that Spark estimates at or below this size fit in any task and are not sampled.
SMALL_BYTES = 8 << 20

_SAMPLES_PER_TASK = 1000

# A key is hot if it has more than this fraction of a task's rows.
_HOT_KEY_SHARE = 0.25


def _is_small(rows: DataFrame) -> bool:
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= SMALL_BYTES
    )


def _estimate_tasks_and_hot_keys(rows: DataFrame, key: Column) -> tuple[int, list[int]]:
    """Sample the key to estimate the task count for non-hot keys (in full waves) and hot keys."""
    fraction = min(_SAMPLES_PER_TASK / TASK_ROWS, 1.0)
    counts = (
        rows.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    load = col("count") / (fraction * TASK_ROWS)
    non_hot_load, hot_keys = counts.agg(
        total(load, where=load <= _HOT_KEY_SHARE),
        collect_list(when(load > _HOT_KEY_SHARE, col("key"))),
    ).first()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(non_hot_load / num_cores), 1), hot_keys


def reduce_groups(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(rows)``, which must group by ``keys`` or a superset of them.

    Large inputs take an extra pass over the keys. It only affects partitioning: the number of
    tasks, and which keys are too hot for one task, such as a placeholder order number. Hot keys
    use Spark's usual map-side partial aggregation.
    """
    if _is_small(rows):
        return aggregate(rows.repartition(*keys))
    key = xxhash64(*keys)
    num_tasks, hot_keys = _estimate_tasks_and_hot_keys(rows, key)
    if not hot_keys:
        return aggregate(rows.repartition(num_tasks, *keys))
    non_hot_rows = rows.filter(~key.isin(hot_keys)).repartition(num_tasks, *keys)
    return aggregate(non_hot_rows).unionByName(
        aggregate(rows.filter(key.isin(hot_keys)))
    )
