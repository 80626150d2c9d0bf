"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatledger.errors import OutputExistsError

_URIS_PER_TASK = 50_000


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file listed by a scan, including empty files it never opens.

    Spark lists large sets of folders on the executors and caches the result in its file index.
    That listing is parallelized into a DataFrame within the JVM, without passing through Python.
    """
    spark = scan_df.sparkSession
    jvm = spark.sparkContext._jvm
    sc = spark.sparkContext._jsc.sc()
    uris = (
        getattr(jvm, "scala.Predef").genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    )
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    num_partitions = uris.size() // _URIS_PER_TASK + 1
    uris_rdd = sc.parallelize(uris, num_partitions, string_encoder.clsTag())
    uris_ds = spark._jsparkSession.createDataset(uris_rdd, string_encoder)
    return DataFrame(uris_ds.toDF(), spark).toDF("uri")


class Folder:
    """A folder on local disk, HDFS or an object store. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._hadoop_path(str(path)).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def address(self) -> str:
        """The fully qualified path with its scheme, as reported by Spark's binary file reader."""
        return self._system.makeQualified(self._hadoop_path(self / "")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._hadoop_path(self / name))

    def names_in(self, name: str, pattern: str = "*") -> list[str]:
        """The sorted names in a subfolder that match a pattern; none if it does not exist."""
        if not self.exists(name):
            return []
        glob_filter = getattr(
            self._spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobFilter"
        )
        entries = self._system.listStatus(
            self._hadoop_path(self / name), glob_filter(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file. An existing file is never overwritten."""
        stream = self._system.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file unless the target exists, and return whether the rename succeeded."""
        if self.exists(new_name):
            return False
        return self._system.rename(
            *(self._hadoop_path(self / n) for n in (name, new_name))
        )

    @contextmanager
    def drafted(self) -> Iterator["Folder"]:
        """Yield a sibling staging folder and rename it to this path if the block succeeds."""
        staging = Folder(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        source = self._hadoop_path(staging.path)
        target = self._hadoop_path(self.path)
        self._system.mkdirs(source)
        yield staging
        if self.exists() or not self._system.rename(source, target):
            raise OutputExistsError(
                f"{self.path} exists already; the result is in {staging.path}"
            )
