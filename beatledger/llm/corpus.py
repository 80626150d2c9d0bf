"""Helpers for reading documents and joining them efficiently, without skew, at any scale.

All operators handle edge cases consistently:

* Null text is treated as empty, and invalid UTF-8 does not fail a job. Texts of any length are
  processed without truncation.
* Operators read only the columns they need, so extra columns never cause name collisions.
* Empty input produces an empty result with the usual schema.
* Row-level operators (PII, secrets, language, repetition, tokenization) return a result for every
  row, and spelling variant counts include every row, regardless of its id. Cross-document
  operators first apply ``deduplicate_by_id``, which drops rows with a null id and keeps one row
  per id.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)

# Maximum number of ids to broadcast to avoid shuffling texts. Above it, both sides are shuffled.
BROADCAST_IDS = 1_000_000


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, coercing the text to valid, non-null UTF-8."""
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text)


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null id, preserving all columns.

    Among rows with the same id, the one with the greatest ``content`` value is kept, so non-null
    values take precedence over nulls. Only the ids are shuffled to detect duplicates.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_ids = (
        rows.select(key).groupBy(key).count().filter(col("count") > 1).select(key)
    )
    num_duplicate_ids = duplicate_ids.count()
    if not num_duplicate_ids:
        return rows
    if num_duplicate_ids <= BROADCAST_IDS:
        duplicate_ids = broadcast(duplicate_ids)
    duplicates = rows.join(duplicate_ids, key, "left_semi").select(
        struct("*").alias("whole")
    )
    sort_key = struct(f"whole.{content}", to_json("whole"))
    deduplicated = duplicates.groupBy(f"whole.{key}").agg(
        max_by("whole", sort_key).alias("whole")
    )
    return rows.limit(0).unionByName(
        rows.join(duplicate_ids, key, "left_anti").unionByName(
            deduplicated.select("whole.*")
        )
    )


def split_by_ids(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` is in ``listed`` and the rest, keeping the schema."""
    ids = listed.select("doc_id").alias("listed")
    if ids.count() <= BROADCAST_IDS:
        ids = broadcast(ids)
    join_condition = col("docs.doc_id") == col("listed.doc_id")
    docs = docs.alias("docs")
    return docs.join(ids, join_condition, "left_semi"), docs.join(
        ids, join_condition, "left_anti"
    )


def compute_bucket_count(rows: DataFrame, records: int, max_bucket_size: int) -> int:
    """Return enough buckets to cap each near ``max_bucket_size`` records and avoid idle tasks."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        -(-records // max_bucket_size), min(shuffle_partitions, records // 1024 + 1)
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the texts in bytes, including one terminator byte per text."""
    return texts.agg(F.sum(octet_length("text").cast("long") + 1)).first()[0] or 0


class WorkerCachedModel:
    """A model built lazily from broadcast plain data and cached once per Python worker."""

    def __init__(self, spark: SparkSession, build: Callable[..., Any], *arguments: Any):
        self._build = build
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._slot.value
        if "model" not in cache:
            cache["model"] = self._build(*cache["arguments"])
        return cache["model"]
