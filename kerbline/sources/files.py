"""Manage small control files and scratch space on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.summaries import create_literal_df

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet options for large outputs; Spark's default codec compresses text and keys much less well.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}


class Folder:
    """A folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._at("")).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Yield the path and modification time, in milliseconds, of each non-hidden empty file."""
        prefix_length = len(self.absolute())
        statuses = self._files.listFiles(self._at(""), True)
        while statuses.hasNext():
            if (status := statuses.next()).getLen() == 0:
                path = status.getPath().toString()
                if (
                    "/_" not in path[prefix_length:]
                    and "/." not in path[prefix_length:]
                ):
                    yield path, status.getModificationTime()

    def claim(self, name: str) -> bool:
        """Atomically create a subfolder, returning true for only one of any concurrent callers.

        Renaming a folder is atomic even where creating a file is not. If the target already exists,
        the caller's folder is moved inside it, so the caller's token is not at the expected path.
        """
        token = f"_claim-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(f"{token}.draft/{token}"))
        self._files.mkdirs(self._at(name).getParent())
        self._files.rename(self._at(f"{token}.draft"), self._at(name))
        if not self.has(name):
            raise OSError(f"could not create {self.path}/{name}")
        return self.has(f"{name}/{token}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def new_temporary_folder(self, purpose: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{purpose}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` with Spark's ``binaryFile`` source, adding the empty files that it skips."""
    non_empty_files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    empty_file_rows = [
        {"path": path, "at": modified_ms}
        for path, modified_ms in Folder(spark, folder).empty_files()
    ]
    empty_files_df = create_literal_df(
        spark, empty_file_rows, "struct<path string, at bigint>"
    )
    return non_empty_files_df.union(
        empty_files_df.selectExpr("path", "timestamp_millis(at)", "0L", "X''")
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder that is accessible to all executors.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls back to
    a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="kerbline-")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    if output_dir is not None:
        return str(output_dir)
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary subfolder of the shared folder, deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).new_temporary_folder(purpose)


def materialise(rows: DataFrame, purpose: str = "step", **options: str) -> DataFrame:
    """Write rows to the shared folder, with any Parquet ``options``, and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{create_temporary_folder(spark, purpose)}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
