"""Helpers for tables and checkpoints on storage shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ROOT_LOCK = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _ROOT_LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if root is None and sc.master.split("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="riskloom-"))
        return (root or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared storage root."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, for libraries that do not know Spark's default file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    get_shared_root(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the ``with`` block."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


@contextmanager
def mounted_scratch(spark: SparkSession, purpose: str) -> Iterator[str | None]:
    """Yield a scratch directory that tasks can open locally, deleted on exit, or None if shared storage is remote."""
    fs, scratch_dir = _get_filesystem_and_path(spark, new_temp_path(spark, purpose))
    if fs.getUri().getScheme() != "file":
        yield None
        return
    fs.mkdirs(scratch_dir)
    try:
        yield fs.makeQualified(scratch_dir).toUri().getPath()
    finally:
        fs.delete(scratch_dir, True)


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    table.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    written_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return written_df.select(table.columns) if partition_by else written_df


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the _SUCCESS marker of a completed write."""
    fs, marker = _get_filesystem_and_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Return the names of hidden files that Spark readers skip, excluding _SUCCESS, .DS_Store and checksum files."""
    fs, pattern = _get_filesystem_and_path(spark, f"{path}/[_.]*")
    names = (
        status.getPath().getName()
        for status in fs.globStatus(pattern) or ()
        if status.isFile()
    )
    return sorted(
        name
        for name in names
        if name not in ("_SUCCESS", ".DS_Store") and not name.endswith(".crc")
    )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, preserving its modification time."""
    (source_fs, source_path), (target_fs, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs, source_path, target_fs, target_path, False, hadoop_conf
    )
    target_fs.setTimes(
        target_path, source_fs.getFileStatus(source_path).getModificationTime(), -1
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a file and return its fully qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


class IterationCheckpoint:
    """A checkpoint of an iterative job's state, replaced at each iteration.

    Writing truncates the lineage. Each version is written to a new directory and deleted once the next
    one is complete, so a long run stores at most two copies.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._folder: str | None = None

    def replace(self, table: DataFrame) -> DataFrame:
        folder = new_temp_path(self._spark, self._purpose)
        written_df = write_table(table, folder)
        self.discard()
        self._folder = folder
        return written_df

    def discard(self) -> None:
        if self._folder is not None:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, self._folder)
            fs.delete(hadoop_path, True)
            self._folder = None


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
