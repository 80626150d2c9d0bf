"""Aggregates that respect the source row order of the exports.

Shuffles do not preserve order, so every export row carries a sort key: file name, then row number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    min_by,
    struct,
    substring_index,
    when,
)

ROW_ORDER = ("src_file", "src_row")

# NUL cannot appear in a file or folder name and sorts before all other characters.
_FOLDER_SEPARATOR = "\0"


def visit_id_sort_key() -> Column:
    """Build a key that sorts ``visit_id`` numerically, even for long IDs stored as text."""
    numeric_id = col("visit_id").try_cast("long")
    padded_id = when(numeric_id.isNull(), lpad("visit_id", 64, "0"))
    return struct(coalesce(numeric_id, lit(2**63 - 1)), padded_id, "visit_id")


def add_folder_prefix(folder_col: str, file_name_col: str) -> Column:
    """Prefix a file name with its folder, so tables that union folders sort by folder first."""
    return concat(folder_col, lit(_FOLDER_SEPARATOR), file_name_col)


def strip_folder_prefix(file_name_col: str) -> Column:
    return substring_index(file_name_col, _FOLDER_SEPARATOR, -1)


def first_row_aggs(*columns: str) -> list[Column]:
    """Build aggregates that select columns from a group's first row, sharing a single buffer."""
    first_row = F.min(struct(*dict.fromkeys((*ROW_ORDER, *columns))))
    return [first_row[column].alias(column) for column in columns]


def last_row_aggs(*columns: str) -> list[Column]:
    """Build aggregates that select columns from a group's last row."""
    last_row = F.max(struct(*dict.fromkeys((*ROW_ORDER, *columns))))
    return [last_row[column].alias(column) for column in columns]


def first_non_null(column: str) -> Column:
    """Return a group's first non-null value in source row order."""
    return min_by(column, when(col(column).isNotNull(), struct(*ROW_ORDER))).alias(
        column
    )


def top_label_by(label_col: str, score_col: str) -> Column:
    """Return a group's highest-scoring non-null label, breaking ties by the smallest label."""
    return F.min(when(col(label_col).isNotNull(), struct(-col(score_col), label_col)))[
        label_col
    ]
