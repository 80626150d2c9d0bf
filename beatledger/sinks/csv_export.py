"""Export report tables as spreadsheet-compatible CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when
from pyspark.sql.types import StructType

from beatledger.sinks.store import Store

EXPORT_NAME = "export.csv"
BYTE_ORDER_MARK = "\ufeff"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_cell(value: Column, dtype: str) -> Column:
    """Format doubles without scientific notation or trailing zeros; pass other types through."""
    if dtype != "double":
        return value
    formatted = call_function(
        "format_number", value.cast("decimal(38,10)"), lit("0.##########")
    )
    return when(F.abs(value) < 1e27, formatted).otherwise(value.cast("string"))


def export_csv(df: DataFrame, folder: str, *order: Column | str) -> str:
    """Write ``df`` as sorted CSV, overwriting the folder's previous export, and return its path.

    Part file names follow the sort order. Each file has a header and starts with a byte order
    mark so that spreadsheets detect UTF-8.
    """
    formatted_cols = [
        _format_cell(df[column], dtype).alias(
            BYTE_ORDER_MARK + column if index == 0 else column
        )
        for index, (column, dtype) in enumerate(df.dtypes)
    ]
    store = Store(df.sparkSession, folder)
    with store.change() as transaction:
        writer = (
            df.orderBy(*order).select(*formatted_cols).write.options(**_CSV_OPTIONS)
        )
        writer.csv(transaction.replace_file(EXPORT_NAME))
    return store.file(EXPORT_NAME)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the folder's current export.

    CSV cannot distinguish null strings from empty strings, so both are read as ''.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(Store(spark, folder).file(EXPORT_NAME)).fillna("")
