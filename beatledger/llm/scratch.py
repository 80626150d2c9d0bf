"""Intermediate tables materialized to the cluster's shared storage so they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatledger.llm.arrays import BLOCK_BYTES
from beatledger.workspace import new_scratch_path

_WRITE_CONF = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process one block at a time, so larger Arrow batches would only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES),
}


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class ScratchTable:
    """A DataFrame materialized to a new directory. ``rows`` reads it back with truncated lineage.

    ``settings`` overrides the Spark configuration for the duration of the write.
    """

    def __init__(
        self, rows: DataFrame, label: str, settings: Mapping[str, str] | None = None
    ):
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, label)
        with _override_conf(self._spark, {**_WRITE_CONF, **(settings or {})}):
            rows.write.parquet(self._folder, mode="errorifexists", compression="zstd")
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the table's directory. Call only after all downstream results are written."""
        sc = self._spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


class ScratchSpace:
    """Context manager that tracks a step's scratch tables and deletes them on exit.

    Any result that outlives the context must therefore be materialized as a separate table.
    """

    def __init__(self):
        self._tables: list[ScratchTable] = []

    def __enter__(self) -> "ScratchSpace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._tables:
            self._tables.pop().discard()

    def adopt(self, table: ScratchTable) -> DataFrame:
        self._tables.append(table)
        return table.rows

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame that is valid until the context exits."""
        return self.adopt(ScratchTable(rows, label))
