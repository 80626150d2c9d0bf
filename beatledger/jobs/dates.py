"""Infer the date format of each export file, so that no pattern needs to be configured."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatledger.functions.cells import clean_text
from beatledger.functions.ordering import ROW_ORDER
from beatledger.functions.time_formats import parse_in_format
from beatledger.jobs.loading import (
    DATE_COLUMN_BY_TABLE,
    select_date_cells,
    infer_formats,
    warn_of_ambiguous_dates,
)
from beatledger.operators.hot_keys import skew_aware_lookup
from beatledger.sinks.store import Store
from beatledger.sources.landed import LandedExports
from beatledger.sources.layouts import VISIT_LINES
from beatledger.workspace import new_scratch_path

FORMATS_TABLE = "date_formats"
TIMES_TABLE = "row_times"


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def infer_date_formats(spark: SparkSession, source: str, output: str) -> Store:
    """Store each file's inferred date format and each row's timestamp (null if unparseable).

    Files that match two formats equally well are logged and parsed with the higher-priority one.
    The visit lines table is optional.
    """
    raw_exports = LandedExports(spark, source)
    table_names = [
        table
        for table in DATE_COLUMN_BY_TABLE
        if table != VISIT_LINES.table or table in raw_exports
    ]
    date_cells = _union_tables(
        {table: select_date_cells(raw_exports[table], table) for table in table_names}
    )
    store = Store(spark, output)
    with store.change(from_scratch=True) as txn:
        txn.replace(
            FORMATS_TABLE,
            _union_tables(
                {name: infer_formats(raw_exports[name], name) for name in table_names}
            ),
        )
        warn_of_ambiguous_dates(txn.read(FORMATS_TABLE))
        formats = txn.read(FORMATS_TABLE).select(
            "table_name", "src_file", "format_name"
        )
        cells_with_formats = skew_aware_lookup(
            date_cells, formats, ["table_name", "src_file"], "src_row"
        )
        timestamps = cells_with_formats.withColumn("text", clean_text("cell")).select(
            "table_name",
            *ROW_ORDER,
            parse_in_format("text", is_clean=True).alias("row_time")
        )
        txn.replace(TIMES_TABLE, timestamps)
    return store


def run_infer_date_formats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report each order, roster and visit line file's date format and whether it is ambiguous."""
    return infer_date_formats(
        spark, source, output or new_scratch_path(spark, "dates")
    ).read(FORMATS_TABLE)
