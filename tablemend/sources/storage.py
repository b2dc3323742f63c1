"""Shared storage for intermediate results, and file utilities for any Hadoop file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write in chunks, because bytes are copied several times when passed to the JVM.
_WRITE_BYTES = 4 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that all executors can access and that survives executor loss.

    Uses the session's ``spark.checkpoint.dir``. If it is unset, only a local session falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tablemend-")
    if not f"{context.getCheckpointDir()}/".startswith(
        qualify_path(spark, folder).rstrip("/") + "/"
    ):
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tablemend/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and truncate its lineage, using a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a wide table as Parquet. Unlike a checkpoint, this allows column pruning on later reads."""
    return ScratchFolder(df.sparkSession, label).hold(df)


class ScratchFolder:
    """A unique path in the shared folder for temporary files that can be deleted after use."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._path = new_shared_path(spark, label)

    @property
    def path(self) -> str:
        return self._path

    def hold(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back. The files are deleted on application exit at the latest."""
        df.write.parquet(self._path)
        file_system, path = _get_filesystem_and_path(self._spark, self._path)
        file_system.deleteOnExit(path)
        return self._spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the folder and its contents."""
        file_system, path = _get_filesystem_and_path(self._spark, self._path)
        file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def build_glob(folder: str, pattern: str) -> str:
    """Build a glob for ``pattern`` under ``folder``, escaping special characters in the folder path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", folder) + "/" + pattern


def list_child_names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """List the names in ``folder`` that match a glob ``pattern``. A missing folder gives an empty result."""
    file_system, glob = _get_filesystem_and_path(spark, build_glob(folder, pattern))
    return (status.getPath().getName() for status in file_system.globStatus(glob) or ())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        for offset in range(0, len(content), _WRITE_BYTES):
            stream.write(content[offset : offset + _WRITE_BYTES])
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file."""
    return bytes(
        spark.read.format("binaryFile").load(location).select("content").first()[0]
    )


def write_document(spark: SparkSession, location: str, document: object) -> None:
    """Write a small JSON document, failing if the file already exists."""
    write_bytes(
        spark, location, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_document(spark: SparkSession, location: str) -> dict:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, location))


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
