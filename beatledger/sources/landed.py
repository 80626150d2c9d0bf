"""Read landed exports: a directory with one raw Parquet table per export kind.

Order lines are by far the largest table and are partitioned by ``derive_partition_month``, so an
analysis of specific months can prune all other partitions.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from beatledger.errors import MissingColumnError, MissingInputError
from beatledger.filesystem import Folder
from beatledger.functions.calendar import (
    MONTHS,
    booked_month,
    months_include_year,
    name_of,
)
from beatledger.functions.cells import parse_time
from beatledger.functions.ordering import add_folder_prefix
from beatledger.sinks.store import Store

# Partition column for plain Parquet tables, and its value when the period is not a month name.
PARTITION_COLUMN = "filed_under"
DEFAULT_PARTITION = "Other"


def derive_partition_month() -> Column:
    """Derive the partition value of a raw order line: its booked month as ``yyyy-MM``.

    If the date is not in the standard format, fall back to the month name without a year, since a
    reader may be configured with a format that can resolve the year.
    """
    month_name = when(col("period_name").isin(*MONTHS), col("period_name"))
    booked = booked_month("period_name", parse_time("order_date"))
    return coalesce(
        when(length(booked) == len("yyyy-MM"), booked),
        month_name,
        lit(DEFAULT_PARTITION),
    )


def _partition_may_match(
    partition: str, months: Sequence[str], has_custom_date_formats: bool
) -> bool:
    if months_include_year(months):
        return (
            partition in months
            or has_custom_date_formats
            and partition in map(name_of, months)
        )
    return name_of(partition) in months


class LandedExports:
    """Provides access by name to the landed tables in a directory.

    Each table is either plain Parquet (a ``<name>.parquet`` file or directory) or managed by the
    directory's ``Store``. A managed table contains data from multiple drop folders, and its rows
    are ordered by folder, then by file.
    """

    def __init__(self, spark: SparkSession, source: str):
        self._spark = spark
        self._folder = Folder(spark, source)
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def _store(self) -> Store:
        return Store(self._spark, self._folder.path)

    def _is_plain(self, table: str) -> bool:
        return self._folder.exists(f"{table}.parquet")

    def _is_stored(self, table: str) -> bool:
        return not self._is_plain(table) and table in self._store

    def _stored(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        qualified_name = add_folder_prefix("folder", "src_file")
        return self._store.read(table, partitions).withColumn(
            "src_file", qualified_name
        )

    def __contains__(self, table: str) -> bool:
        return self._is_plain(table) or table in self._store

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            if self._is_stored(table):
                self._opened[table] = self._stored(table)
            else:
                self._opened[table] = self._spark.read.parquet(self.path(table)).drop(
                    PARTITION_COLUMN
                )
        return self._opened[table]

    def of_months(
        self, table: str, months: Sequence[str], has_custom_date_formats: bool = False
    ) -> DataFrame:
        """Read the partitions that may contain these months, or the whole table if unpartitioned.

        Set ``has_custom_date_formats`` if dates will also be parsed with non-standard formats.
        """
        if self._is_stored(table):
            partitions = self._store.months(table)
            selected = [
                month
                for month in partitions
                if _partition_may_match(month, months, has_custom_date_formats)
            ]
            return self._stored(table, selected if partitions else None)
        dir_names = self._folder.names_in(f"{table}.parquet", f"{PARTITION_COLUMN}=*")
        partitions = [name.partition("=")[2] for name in dir_names]
        if not partitions:
            return self[table]
        selected = [
            month
            for month in partitions
            if _partition_may_match(month, months, has_custom_date_formats)
        ]
        paths = (
            f"{self.path(table)}/{PARTITION_COLUMN}={month}"
            for month in selected or partitions[:1]
        )
        df = self._spark.read.parquet(*paths)
        return df if selected else df.limit(0)

    def path(self, table: str) -> str:
        """Return the path of a plain Parquet table; raise ``MissingInputError`` if it is missing."""
        if not self._is_plain(table):
            raise MissingInputError(
                f"required input {table} is missing from {self._folder.path}"
            )
        return self._folder / f"{table}.parquet"


def read_raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw landed table; raise ``MissingInputError`` if it is missing."""
    return LandedExports(spark, source)[table]


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any required columns that ``df`` lacks."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )
