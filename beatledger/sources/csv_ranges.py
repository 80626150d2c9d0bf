"""Split CSV files of any size into numbered records, using multiple tasks per file.

Spark's CSV reader provides no record numbers, uses one header for all files, and cannot split a
file whose quoted fields contain line breaks. Each file is therefore split into line-aligned
*ranges*. A range starts either at a record boundary or inside a quoted field, so it is first parsed
speculatively for both cases, recording how many records start in it and whether it ends inside a
field. A prefix scan over these summaries then gives each range's actual start state and the number
of preceding records. Finally, the *fragments* of records that span ranges are reassembled.
"""

import codecs

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from beatledger.operators.relational import salted_join
from beatledger.sources.xlsx import BLOCK_ROWS
from beatledger.workspace import staged

# Range size: in characters for files loaded whole, and in lines for Spark's text reader.
# Kept small because Spark reads a staged table of ranges in batches of several thousand rows.
RANGE_CHARS = 1 << 14
RANGE_LINES = 128

# Sort key for the ranges of a file that is split across several rows; null for unsplit files.
RANGE_ID = "piece"

# CSV grammar. Only a quote that opens a field is special; an unclosed one extends to end of file.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'

_RANGE_KEYS = ["file_path", RANGE_ID]


def parse_fields(record: Column) -> Column:
    """Parse a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        quoted, rest = (
            regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        unquoted = concat(replace(quoted, lit('""'), lit('"')), rest)
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return transform(fields, unquote)


def make_range_id(offset: Column, part: Column, file_size: Column) -> Column:
    """Build a range's ``piece`` ID from its split's byte ``offset`` and its ``part`` number."""
    fields = {"offset": offset, "part": part, "file_size": file_size}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def lines_to_chunks(lines: DataFrame) -> DataFrame:
    """Group lines from Spark's text reader into ``(file_path, piece, file_bytes)`` chunks.

    The reader splits files by byte offset and strips the byte order mark and line feeds. A line
    feed is restored after every line, even a last line that had none; that extra byte is detected
    later from the file size.
    """
    numbered_df = lines.select(
        "value", "_metadata.*", monotonically_increasing_id().alias("line")
    )
    part = col("line") - col("line") % RANGE_LINES
    range_id = make_range_id(col("file_block_start"), part, col("file_size")).alias(
        RANGE_ID
    )
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    text = concat(array_join(sorted_lines, "\n"), lit("\n"))
    return numbered_df.groupBy("file_path", range_id).agg(
        text.cast("binary").alias("file_bytes")
    )


def _split_into_ranges(files: DataFrame, range_chars: int) -> DataFrame:
    """Split files into ``(file_path, piece, text, alone)``; ``text`` is null for invalid UTF-8."""
    if RANGE_ID in files.columns:
        chunks_df = files.filter(col(RANGE_ID).isNotNull()).select(
            *_RANGE_KEYS,
            try_validate_utf8(col("file_bytes").cast("string")).alias("text"),
            lit(False).alias("alone"),
        )
        # Drop nulls via explode: a filter would fetch the bytes again, and before file selection.
        non_null_bytes = explode(array_compact(array("file_bytes"))).alias("file_bytes")
        unsplit_df = files.filter(col(RANGE_ID).isNull()).select(
            "file_path", non_null_bytes
        )
        return _split_into_ranges(unsplit_df, range_chars).unionByName(chunks_df)
    has_bom = substring("file_bytes", 1, 3) == codecs.BOM_UTF8
    body = when(has_bom, substr("file_bytes", lit(4))).otherwise(col("file_bytes"))
    range_pattern = lit(rf"(?s).{{1,{range_chars}}}+[^\n]*+\n?")
    texts = regexp_extract_all(try_validate_utf8(body.cast("string")), range_pattern, 0)
    return (
        files.select("file_path", texts.alias("texts"))
        .withColumn("count", array_size("texts"))
        .select("file_path", "count", posexplode_outer("texts").alias("part", "text"))
        .select(
            "file_path",
            make_range_id(lit(0), col("part"), lit(None)).alias(RANGE_ID),
            when(col("count") == 0, "").otherwise(col("text")).alias("text"),
            coalesce(col("count") <= 1, lit(True)).alias("alone"),
        )
    )


def _split_records(starts_in_quotes: Column) -> Column:
    """Split ``text`` into records, prepending a quote if it starts inside a quoted field."""
    text = concat(when(starts_in_quotes, '"').otherwise(""), "text")
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), "")


def _ends_in_quoted_field(records: str) -> Column:
    """Check for an unclosed quoted field, the only case that captures a range's final line feed."""
    return coalesce(try_element_at(records, lit(-1)).endswith("\n"), lit(False))


def _file_error(undecodable: Column, records: Column) -> Column:
    return (
        when(undecodable, "not UTF-8 text")
        .when(records == 0, "empty file")
        .alias("problem")
    )


def _batch_records(records: str, first: Column) -> Column:
    """Batch records into ``(start, texts)`` rows numbered from ``first``; emit at least one row."""

    def make_block(offset: Column) -> Column:
        texts = F.slice(records, offset + 1, BLOCK_ROWS)
        return struct(
            (first + offset).cast("long").alias("start"), texts.alias("texts")
        )

    last_index = greatest(array_size(records) - 1, lit(0))
    return inline(transform(sequence(lit(0), last_index, lit(BLOCK_ROWS)), make_block))


def _compute_range_states(ranges_df: DataFrame) -> DataFrame:
    """Compute whether each range starts ``inside`` a field and how many records start ``before`` it.

    A range either resets the quote state to a fixed value, preserves it, or toggles it. The start
    state is therefore the state after the last reset, flipped once for each toggle since.
    """
    speculative_df = ranges_df.withColumns(
        {"fresh": _split_records(lit(False)), "open": _split_records(lit(True))}
    )
    summary_df = speculative_df.select(
        *_RANGE_KEYS,
        octet_length("text").alias("size"),
        array_size("fresh").alias("starts_if_fresh"),
        (array_size("open") - 1).alias("starts_if_open"),
        _ends_in_quoted_field("fresh").alias("opens"),
        _ends_in_quoted_field("open").alias("stays_open"),
    )
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy(RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    toggle_parity = (
        count_if(col("opens") & ~col("stays_open")).over(preceding_window) % 2 == 1
    )
    reset_state = when(col("opens") == col("stays_open"), col("opens") != col("turned"))
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_window), lit(False)
    )
    record_count = when(col("inside"), col("starts_if_open")).otherwise(
        col("starts_if_fresh")
    )
    size_diff = col(f"{RANGE_ID}.file_size") - F.sum("size").over(file_window)
    is_padded = size_diff.isin(-1, len(codecs.BOM_UTF8) - 1) & (
        F.max(RANGE_ID).over(file_window) == col(RANGE_ID)
    )
    return (
        summary_df.withColumn("turned", toggle_parity)
        .withColumn("inside", last_reset_state != col("turned"))
        .select(
            *_RANGE_KEYS,
            "inside",
            coalesce(F.sum(record_count).over(preceding_window), lit(0)).alias(
                "before"
            ),
            is_padded.alias("padded"),
            _file_error(
                bool_or(col("size").isNull()).over(file_window),
                F.sum(record_count).over(file_window),
            ),
        )
    )


def _split_at_record_boundaries(
    ranges_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    """Split ranges into ``whole`` records, numbered from ``first``, and boundary ``fragments``."""
    unpadded = left(
        "text", length("text") - coalesce(col("padded").cast("int"), lit(0))
    )
    count = array_size("records")
    head = col("inside").cast("int")
    tail = (_ends_in_quoted_field("records") & (count > head)).cast("int")

    def make_fragment(present: Column, record_number: Column, text: Column) -> Column:
        return when(
            present == 1, struct(record_number.alias("start"), text.alias("text"))
        )

    fragments = array(
        make_fragment(head, col("before"), substr(get("records", 0), lit(2))),
        make_fragment(tail, col("before") + count - head, get("records", count - 1)),
    )
    return (
        ranges_df.join(states_df.filter(col("problem").isNull()), _RANGE_KEYS)
        .withColumn("text", unpadded)
        .withColumn("records", _split_records(col("inside")))
        .select(
            *_RANGE_KEYS,
            (col("before") + 1).alias("first"),
            F.slice("records", head + 1, count - head - tail).alias("whole"),
            array_compact(fragments).alias("fragments"),
        )
    )


def _parse_large_files(ranges_df: DataFrame) -> DataFrame:
    states_df = staged(_compute_range_states(ranges_df), "csv_states")
    records_df = staged(
        _split_at_record_boundaries(ranges_df, states_df), "csv_records"
    )
    reassembled_text = array_join(
        sort_array(collect_list(struct(RANGE_ID, "text")))["text"], ""
    )
    reassembled_df = (
        records_df.select(*_RANGE_KEYS, inline("fragments"))
        .groupBy("file_path", "start")
        .agg(array(reassembled_text).alias("texts"))
    )

    def build_blocks(df: DataFrame) -> DataFrame:
        non_empty_df = df.filter(array_size("whole") > 0)
        return non_empty_df.select(
            "file_path", _batch_records("whole", col("first"))
        ).union(reassembled_df)

    first_blocks_df = build_blocks(records_df.filter(col("first") == 1)).filter(
        col("start") == 1
    )
    headers_df = first_blocks_df.select("file_path", get("texts", 0).alias("top"))
    errors_df = (
        states_df.filter(col("problem").isNotNull())
        .select("file_path", "problem")
        .distinct()
    )
    return salted_join(
        build_blocks(records_df), headers_df, "file_path", spread_by="start"
    ).unionByName(errors_df, allowMissingColumns=True)


def parse_record_blocks(files: DataFrame, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Parse CSV files into blocks of records: ``(file_path, top, problem, start, texts)``.

    ``top`` is the file's first record, and ``start`` is the 1-based record number of the first entry
    in ``texts``. Empty lines are skipped. A file with no records or invalid UTF-8 yields one row
    with ``problem`` set. The parsed records do not depend on the range boundaries.
    """
    ranges_df = staged(
        _split_into_ranges(files, range_chars).repartition(*_RANGE_KEYS),
        "csv_ranges",
        "alone",
    )
    small_files_df = ranges_df.filter(col("alone")).select(
        "file_path", _split_records(lit(False)).alias("all")
    )
    error = _file_error(col("all").isNull(), array_size("all"))
    blocks_df = small_files_df.select("*", get("all", 0).alias("top"), error).select(
        "file_path", "top", "problem", _batch_records("all", lit(1))
    )
    large_files_df = ranges_df.filter(~col("alone"))
    return (
        blocks_df
        if large_files_df.isEmpty()
        else blocks_df.unionByName(_parse_large_files(large_files_df))
    )
