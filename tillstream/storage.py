"""Helpers for shared cluster storage and file operations that Spark's readers do not provide."""

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


class HadoopPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_mounted(self) -> bool:
        return self._files.getScheme() == "file"

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        statuses = self._files.globStatus(self._path)
        if statuses is None:
            return []
        # Fetch all paths as one string, since each JVM call is slow.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return joined_paths.split("\0") if joined_paths else []

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def data_file_sizes(self) -> Iterator[int]:
        """Lazily yield the size of each data file, skipping hidden files that Spark ignores."""
        if not self.exists():
            return
        statuses = self._files.listFiles(self._path, True)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status.getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def pin_text(self, text: str) -> None:
        """Write a small text file if it is missing, or raise if its existing content differs."""
        if not self.exists():
            self._write_text(text)
        elif (existing_text := self.read_text()) != text:
            raise ValueError(
                f"{self._path.toString()} was set up as {existing_text}, not as {text}"
            )

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write_text(self, text: str) -> None:
        """Write the file atomically by renaming a temporary file."""
        temp_path = self._path.suffix(f".{generate_unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"Could not write {self._path.toString()}")


def generate_unique_name() -> str:
    """Generate a file name that is unique across runs."""
    return uuid.uuid4().hex


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running locally."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return shared_dir.rstrip("/")


def generate_dir_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory, without creating it."""
    return f"{get_shared_dir(spark)}/tillstream/{prefix}-{generate_unique_name()}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path under the shared directory."""
    return output_dir or generate_dir_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as temporary Parquet files that are deleted when the application exits.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics, so that it broadcasts the result only if it is small.
    """
    spark = df.sparkSession
    path = generate_dir_path(spark, "scratch")
    df.write.parquet(path)
    HadoopPath(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)
