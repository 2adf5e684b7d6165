"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = set("*?[]{}")


class Folder:
    """A directory on HDFS, an object store or the local disk. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        if _GLOB_CHARACTERS & set(path):
            raise ValueError(
                f"Spark would read {path!r} as a pattern, not as one folder"
            )
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, or an empty list if the directory does not exist."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file by writing to a temporary path and renaming it, so readers never see a partial file."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has made {target_path.toString()}")
