"""Key range pruning, for finding a batch's keys in a large table without a full scan."""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

MAX_RANGES = 16

# Keys are summarized in this many equal-width slots, which bounds the rows collected to the driver.
_NUM_SLOTS = 4096


@dataclass(frozen=True)
class KeyRanges:
    """A small set of ranges that covers all keys in a batch and excludes the widest gaps.

    Order numbers increase over time, so a batch has one range of new orders and possibly others for
    late-arriving lines. Filtering on the ranges lets Parquet statistics skip the history between
    them. Scattered or non-numeric keys only make the ranges wider.
    """

    key: str
    bounds: tuple[tuple[int | str, int | str], ...]

    @classmethod
    def of(cls, rows: DataFrame, key: str, max_ranges: int = MAX_RANGES) -> "KeyRanges":
        non_null = rows.filter(col(key).isNotNull())
        numeric_key = col(key).try_cast("long").cast("double")
        min_key, max_key = non_null.agg(F.min(numeric_key), F.max(numeric_key)).first()
        width = max(((max_key or 0) - (min_key or 0)) / _NUM_SLOTS, 1.0)
        slot = coalesce(floor((numeric_key - (min_key or 0)) / width), lit(-_NUM_SLOTS))
        slots = sorted(non_null.groupBy(slot).agg(F.min(key), F.max(key)).collect())
        widest_gaps = sorted(
            range(1, len(slots)), key=lambda i: slots[i - 1][0] - slots[i][0]
        )
        splits = [
            i
            for i in widest_gaps[: max_ranges - 1]
            if slots[i][0] - slots[i - 1][0] > 1
        ]
        groups = (slots[a:b] for a, b in pairwise(sorted({0, *splits, len(slots)})))
        return cls(
            key, tuple((min(s[1] for s in g), max(s[2] for s in g)) for g in groups)
        )

    def within(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the rows whose key falls in one of the ranges."""
        predicates = (col(self.key).between(*bounds) for bounds in self.bounds)
        return table.filter(reduce(or_, predicates, lit(False)))
