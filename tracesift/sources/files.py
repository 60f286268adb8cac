"""Lightweight metadata operations on any Hadoop-compatible file system. None of them deletes data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for the path `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # A table may have many partitions, so fetch the paths as one string to avoid a Py4J call per path.
        stat_to_paths, wrap_array = self._array_functions
        joined_paths = wrap_array(
            stat_to_paths(self._system.listStatus(self._path(directory)))
        ).mkString("/\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("/\0") if path
        )

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        self._move(source, target)

    def move_into(self, target_dir: str, sources: Sequence[str]) -> None:
        """Move files or directories into `target_dir`. Raise FileExistsError if any name already exists there."""
        if not sources:
            return
        self._system.mkdirs(self._path(target_dir))
        names = [source.rpartition("/")[2] for source in sources]
        if conflicts := set(names).intersection(self.names(target_dir)):
            raise FileExistsError(f"{target_dir}/{min(conflicts)}")
        for source, name in zip(sources, names):
            self._move(source, f"{target_dir}/{name}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @cached_property
    def _array_functions(self) -> tuple:
        file_util, predef = (
            getattr(self._jvm, name)
            for name in ("org.apache.hadoop.fs.FileUtil", "scala.Predef")
        )
        return file_util.stat2Paths, predef.genericWrapArray

    def _move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")
