"""Entry points that run each operator on a directory's ``documents`` or ``embeddings`` table.

Each returns a compact summary of the operator's result, with counts and digests in place of long
texts and token lists. Call the operator directly for the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    make_valid_utf8,
    sha2,
    size,
    transform,
)

from beatledger.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    substring_dedup,
    top_k,
)
from beatledger.llm.token_ids import ID_TYPE, read_tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Equivalent DuckDB queries for the operators that can be expressed in SQL.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(spaced) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
    FROM documents
)
WINDOW copies AS (PARTITION BY spaced)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def _in_fold(fold: int) -> Column:
    """Check whether a document is in ``fold``, one of five folds assigned by hashing its id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == fold, lit(False))


def _summarize_spans(spans_df: DataFrame, *kinds: str) -> DataFrame:
    """Return base span counts per kind, the base spans' digest, and all ``kind:start:end`` spans."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast(
            "long"
        )

    return spans_df.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(F.filter("spans", lambda s: s["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate email and IP addresses, card and phone numbers, and other PII in each text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return _summarize_spans(
        personal_data.find_personal_data(docs), "email", "ip", "card", "phone"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a language model trained on the corpus, holding out one of five folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores_df = language_model.score_documents(docs, trains=~_in_fold(1))
    metric_columns = scores_df.drop("doc_id", "trained").columns
    return scores_df.select(
        "doc_id", (~col("trained")).alias("held_out"), *metric_columns
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return removal counts and the remaining ``text``.

    A character split by a removal becomes U+FFFD in ``text``; the digest uses the exact bytes.
    ``passages`` lists repeats of over 50 words by word index, including those with too few bytes
    to be removed.
    """

    def sum_span_lengths(column_name: str) -> Column:
        return aggregate(
            column_name,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_bytes = sum_span_lengths("spans")
    return substring_dedup.remove_repeats(
        docs, passage_words=substring_dedup.PASSAGE_WORDS
    ).select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        "spans",
        sum_span_lengths("passages").alias("n_passage_words"),
        "passages",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in 2048-token sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chunks_df = packing.tokenize_and_chunk(docs, read_tokenizer(BYTE_TOKENIZER))
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each text, using formats learned from pattern-matched examples."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    formats = secret_scan.learn_formats(secret_scan.label_credentials(docs), docs)
    return _summarize_spans(
        secret_scan.scan_secrets(docs, formats), "assign", "access", "hex"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_join.similar_groups(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, training on the labels of four folds and holding out one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    samples = language_id.build_language_samples(docs.filter(~_in_fold(0)))
    return language_id.identify_languages(docs, samples).select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        "lang_pred",
        "score",
        "phrase_length",
        "fits",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count, with digests of the token ids and the decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = read_tokenizer(WORD_TOKENIZER)
    return bpe.encode(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        floor(length("ids") / ID_TYPE.itemsize).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained after deduplicating on whitespace-normalized text."""
    dedup_df = exact_dedup.deduplicate(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    return dedup_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each vector whose id is divisible by 100."""
    vectors_df = top_k.quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k.top_k(vectors_df.filter(col("vec_id") % 100 == 0), vectors_df)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the length, repetition and per-language perplexity rules."""
    return quality_rules.evaluate_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
