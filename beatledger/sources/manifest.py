"""List and read millions of input files without holding a file index on the driver.

Spark's readers keep an index of all files in driver memory. Here the executors list the directory
tree breadth-first and write the result to a table, the *manifest*. File content is then a column
computed from the path, so Spark opens only the files that pass a job's filters, and none if the job
needs only file names. Retried tasks see the same manifest.
"""

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    timestamp_millis,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatledger.errors import MissingInputError
from beatledger.filesystem import Folder
from beatledger.functions.measures import total
from beatledger.operators.relational import build_spine
from beatledger.sources import file_access
from beatledger.sources.csv_ranges import RANGE_ID, RANGE_CHARS, make_range_id
from beatledger.sources.drops import MAX_UNSPLIT_CSV_BYTES
from beatledger.workspace import staged

cloudpickle.register_pickle_by_value(file_access)

FOLDERS_PER_TASK = 256
BYTES_PER_TASK = 32 << 20

# Estimated cost of opening a file, in bytes. Prevents packing too many small files into one task.
_OPEN_COST_BYTES = 1 << 16


def _repartition_by_workload(
    df: DataFrame, workload: int, per_task: int, *keys: str
) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(workload // per_task + 1, min(workload, parallelism)), *keys
    )


def walk(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list workbooks and CSV files as ``(file_path, dropped_at, size)``.

    Empty files are included. Each folder is listed by a single task, so files should be spread
    across many folders for parallelism.
    """
    root = Folder(spark, folder)
    if not root.exists():
        raise MissingInputError(f"drop folder {folder} does not exist")
    if root.address.partition(":")[0] not in file_access.SCHEMES:
        supported = ", ".join(file_access.SCHEMES)
        raise MissingInputError(
            f"the executors cannot walk {folder}; they can walk {supported}"
        )
    folders = build_spine(spark, "file_path", [root.address])
    num_folders = 1
    files_by_depth = []
    while num_folders:
        listing = _repartition_by_workload(
            folders, num_folders, FOLDERS_PER_TASK, "file_path"
        ).mapInArrow(
            file_access.list_folders, from_arrow_schema(file_access.ENTRY_SCHEMA)
        )
        entries = staged(listing, "manifest")
        files_by_depth.append(entries.where(~col("is_folder")))
        folders = entries.where(col("is_folder")).select("file_path")
        num_folders = folders.count()
    dropped_at = timestamp_millis("millis").cast("timestamp_ntz").alias("dropped_at")
    return reduce(DataFrame.union, files_by_depth).select(
        "file_path", dropped_at, "size"
    )


def _read_byte_ranges(
    large_files: DataFrame, total_bytes: int, range_bytes: int
) -> DataFrame:
    starts = sequence(lit(0).cast("long"), col("size") - 1, lit(range_bytes))
    ranges = large_files.select("file_path", "size", explode(starts).alias("start"))
    end = least("size", col("start") + range_bytes)
    read_udf = arrow_udf(file_access.read_lines, "array<binary>")
    lines = posexplode(read_udf("file_path", "size", "start", end, lit(RANGE_CHARS)))
    range_id = make_range_id(col("start"), col("part"), col("size")).alias(RANGE_ID)
    return (
        _repartition_by_workload(
            ranges, total_bytes, BYTES_PER_TASK, "file_path", "start"
        )
        .select("*", lines.alias("part", "file_bytes"))
        .select("file_path", range_id, "file_bytes")
    )


def fetch_files(
    manifest: DataFrame, whole_csv_bytes: int = MAX_UNSPLIT_CSV_BYTES
) -> DataFrame:
    """Read the files in a manifest, or any subset of one, in the format of ``drops.scan_files``.

    Tasks are balanced by shuffling paths, not file content. CSV files larger than
    ``whole_csv_bytes`` are read in byte ranges of that size. The job fails if a file's size has
    changed since it was listed, for example because it is still being uploaded.
    """
    is_large = col("file_path").endswith(".csv") & (col("size") > whole_csv_bytes)
    unsplit_bytes, large_bytes = manifest.agg(
        total(col("size") + _OPEN_COST_BYTES, where=~is_large),
        total("size", where=is_large),
    ).first()
    read_udf = arrow_udf(file_access.read_files, "binary")
    content = read_udf("file_path", when(~is_large, col("size"))).alias("file_bytes")
    files = _repartition_by_workload(
        manifest, unsplit_bytes, BYTES_PER_TASK, "file_path"
    )
    files = files.select("file_path", "dropped_at", content)
    if not large_bytes:
        return files
    ranges = _read_byte_ranges(
        manifest.where(is_large), large_bytes, max(whole_csv_bytes, 1)
    )
    return files.unionByName(ranges, allowMissingColumns=True)
