"""Helpers for building small DataFrames and collecting results as Python values."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatledger.jobs import sql
from beatledger.sources.layouts import EXPORT_FILES
from tests.support.exports import COLUMNS


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def evaluate(spark, expression, cells):
    """Evaluate an expression over the ``cell`` column for each input string, in order."""
    df = make_df(spark, "cell STRING", [(cell,) for cell in cells]).select(expression)
    return [row[0] for row in df.collect()]


def table(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_single_row(df):
    (row,) = df.collect()
    return row


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.13g}")
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def to_multiset(rows):
    """Return rows as a multiset, rounding floats to a precision that Spark and DuckDB agree on."""
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(query_name, source_dir):
    """Run a query's SQL in DuckDB over landed exports and return its column names and rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table_name in [*COLUMNS, EXPORT_FILES]:
            if (path := Path(source_dir, f"{table_name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table_name)
        result = connection.sql(sql.build_statement(query_name))
        return result.columns, result.fetchall()


def assert_matches_sql(df, query_name, source_dir):
    columns, expected = run_sql(query_name, source_dir)
    assert to_multiset(df.select(*columns).collect()) == to_multiset(expected)


def count_scanned_rows(df):
    """Return the file scan's row count before filtering. The plan must have no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def plan_before_first_shuffle(df):
    """Return the part of a single-input physical plan that runs in the scan stage."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange ")[2]
