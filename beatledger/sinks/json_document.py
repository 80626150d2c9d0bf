"""Combine many tables into one compact, nested JSON document without collecting them to one node.

Rows are serialised on the executors, then ordered with the delimiters between tables in a
distributed sort. At any size, the document has two representations: a table of JSON values with
their paths, and a folder of bounded-size part files that concatenate to the full document.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
)

from beatledger.filesystem import Folder
from beatledger.operators.relational import rank_all
from beatledger.parallel import run_concurrently
from beatledger.workspace import materialize

RECORDS_PER_PART = 200_000

# AQE replans the query after each stage, so several small unions are faster than one wide union.
_FRAGMENTS_PER_PLAN = 8

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def _strip_brackets(json_col: Column | str) -> Column:
    """Remove the outer brackets or braces from a JSON string."""
    return regexp_extract(json_col, r"(?s)\A.(.*).\z", 1)


def collect_sorted(order: str, value: Column) -> Column:
    """Aggregate ``value`` into an array sorted by ``order``. Groups must be bounded in size."""
    return sort_array(collect_list(struct(order, value.alias("value"))))["value"]


@dataclass(frozen=True)
class JsonArray:
    """An array at a dotted ``path``, with one ``value`` per row, sorted by ``number``, ``text``."""

    path: str
    rows: DataFrame
    value: Column | str
    number: Column | int = 0
    text: str | None = None

    def fragments(self, index: int) -> DataFrame:
        return self.rows.select(
            lit(index).alias("piece"),
            lit(self.number).cast("double").alias("number"),
            (col(self.text) if self.text else lit("")).alias("text"),
            _strip_brackets(to_json(array(self.value), _KEEP_NULLS_OPTIONS)).alias(
                "json"
            ),
        )


@dataclass(frozen=True)
class JsonMembers:
    """Members of the object at a dotted ``path``, taken from the columns of a single row."""

    path: str
    rows: DataFrame

    def fragments(self, index: int) -> DataFrame:
        return self.rows.select(
            lit(index).alias("piece"),
            lit(0.0).alias("number"),
            lit("").alias("text"),
            to_json(struct("*"), _KEEP_NULLS_OPTIONS).alias("json"),
        )


def _iter_delimiters(fragments: Sequence[JsonArray | JsonMembers]) -> Iterator[str]:
    """Yield the delimiters and keys before each fragment, then the document's closing text."""
    open_keys: list[str] = []
    array_end, separator = "", "{"
    for fragment in fragments:
        object_keys = fragment.path.split(".")
        array_start = (
            f"{json.dumps(object_keys.pop())}:["
            if isinstance(fragment, JsonArray)
            else ""
        )
        common_depth = len(commonprefix([open_keys, object_keys]))
        object_starts = "".join(
            json.dumps(key) + ":{" for key in object_keys[common_depth:]
        )
        yield array_end + "}" * (
            len(open_keys) - common_depth
        ) + separator + object_starts + array_start
        open_keys = object_keys
        array_end = "]" if array_start else ""
        separator = ","
    yield array_end + "}" * (len(open_keys) + 1)


def document_values(fragments: Sequence[JsonArray | JsonMembers]) -> DataFrame:
    """Return the document as ``(place, path, position, json, fragment)``, with sort key ``place``.

    Each ``json`` value is valid JSON on its own. If ``position`` is null, it holds members of the
    object at ``path``, or an empty array marking the start of the array there; otherwise it is an
    element of that array. Concatenating the ``fragment`` column gives the full document. Rows with
    a null ``json`` hold only delimiters.

    Entries in ``fragments`` that belong to the same object must be adjacent.
    """
    spark = fragments[0].rows.sparkSession
    delimiters_df = spark.range(0, 1, 1, 1).select(
        posexplode(lit(list(_iter_delimiters(fragments)))).alias("piece", "mark")
    )

    def serialise_batch(start: int) -> DataFrame:
        batch = enumerate(fragments[start : start + _FRAGMENTS_PER_PLAN], start)
        return materialize(
            reduce(DataFrame.union, (fragment.fragments(i) for i, fragment in batch))
        )

    batch_starts = range(0, len(fragments), _FRAGMENTS_PER_PLAN)
    batch_dfs = run_concurrently(
        spark, (partial(serialise_batch, start) for start in batch_starts)
    )
    # Delimiter rows have a null number, so they sort before the records of their fragment.
    combined_df = reduce(DataFrame.union, batch_dfs).unionByName(
        delimiters_df, allowMissingColumns=True
    )
    ranked_df = rank_all(combined_df, "piece", "number", "text", "json", name="place")
    # One row per input fragment, so this is small enough to broadcast.
    offsets_df = broadcast(
        ranked_df.groupBy("piece").agg(F.min("place").alias("start"))
    )
    paths = [fragment.path for fragment in fragments]
    array_flags = [isinstance(fragment, JsonArray) for fragment in fragments]
    in_array = get(lit(array_flags), col("piece"))
    element = when(col("place") > col("start") + 1, concat(lit(","), "json")).otherwise(
        col("json")
    )
    return ranked_df.join(offsets_df, "piece").select(
        "place",
        get(lit(paths), col("piece")).alias("path"),
        when(in_array & col("mark").isNull(), col("place") - col("start") - 1).alias(
            "position"
        ),
        when(in_array, coalesce("json", lit("[]")))
        .otherwise(col("json"))
        .alias("json"),
        coalesce(
            "mark", when(in_array, element).otherwise(_strip_brackets("json"))
        ).alias("fragment"),
    )


def write_document(
    values_df: DataFrame, path: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Write ``document_values`` output to a new folder, as part files named in document order."""
    parts_df = values_df.groupBy(
        floor((col("place") - 1) / records_per_part).alias("part_no")
    ).agg(array_join(collect_sorted("place", col("fragment")), "").alias("text"))
    parts_df.orderBy("part_no").select("text").write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_document(spark: SparkSession, path: str) -> Iterator[str]:
    """Stream the text of a written document, one part file at a time."""
    folder = Folder(spark, path)
    for name in folder.names_in(""):
        if name.startswith("part-"):
            yield folder.read_text(name).removesuffix("\n")
