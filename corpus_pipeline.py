"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet``. Each stage processes the full output of the previous one.
Results are written to the shared folder and read back, so losing an executor only requires
recomputing part of one stage.

All stages except the last preserve their input columns, including extra ones. Every stage drops
rows with a null ID and deduplicates by ID, keeping the row with the maximum text value. Nulls in
other columns pass through, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from beatledger.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    personal_data,
)
from beatledger.llm.corpus import deduplicate_by_id, split_by_ids
from beatledger.llm.queries import BYTE_TOKENIZER
from beatledger.llm.scratch import ScratchTable
from beatledger.llm.token_ids import read_tokenizer
from beatledger.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    This removes noise, encoded data and unlabelled languages in any script. If no document is
    labelled, there are no reference samples, so every text that contains a letter is kept.
    """
    docs = deduplicate_by_id(docs)
    samples = language_id.build_language_samples(docs)
    if not samples:
        return docs.filter(col("text").rlike(language_id.LETTER_PATTERN))
    rejected = language_id.identify_languages(docs, samples).filter(~col("fits"))
    _, valid_docs = split_by_ids(
        docs, ScratchTable(rejected.select("doc_id"), "rejected").rows
    )
    return valid_docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest ID.

    Null and empty texts are treated as equal.
    """
    docs = deduplicate_by_id(docs)
    duplicates = exact_dedup.deduplicate(docs).filter(~col("kept"))
    _, unique_docs = split_by_ids(
        docs, ScratchTable(duplicates.select("doc_id"), "rejected").rows
    )
    return unique_docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of near-duplicates. Texts without words are all kept."""
    docs = deduplicate_by_id(docs)
    duplicates = jaccard_join.similar_groups(docs).filter(
        col("component_id") != col("doc_id")
    )
    _, unique_docs = split_by_ids(
        docs, ScratchTable(duplicates.select("doc_id"), "rejected").rows
    )
    return unique_docs


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholder tags, and recompute ``n_chars`` if present."""
    redacted = personal_data.redact_personal_data(
        deduplicate_by_id(docs), personal_data.CREDENTIAL_RECOGNIZERS
    )
    redacted = personal_data.redact_personal_data(redacted)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and position.

    Use ``packing.sequences`` to assemble the chunks into sequences. A null or empty text yields
    only the end token, and a long text is split into several chunks. Of the input columns, only
    the ID is retained.
    """
    chunks = packing.tokenize_and_chunk(docs, read_tokenizer(BYTE_TOKENIZER))
    packed = packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's documents, deleting each table once the next is written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_table = None
    for name, stage in STAGES:
        table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs, previous_table = table.rows, table
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed sequences")
    args = parser.parse_args()
    packing.sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
