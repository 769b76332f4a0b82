"""File operations for publishing tables on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def locate(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._resolve(subdir))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = self.fresh_name(f"{name}.draft")
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_name, name)
        except FileExistsError:
            self.discard(temp_name)
            raise

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory. Raises `FileExistsError` if `dst` exists or the rename is rejected."""
        self._system.mkdirs(self._resolve(dst).getParent())
        if self.exists(dst) or not self._system.rename(
            self._resolve(src), self._resolve(dst)
        ):
            raise FileExistsError(self.locate(dst))

    def fresh_name(self, prefix: str) -> str:
        """Generate and track a unique name. Only tracked names can be passed to `discard`."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._made.add(name)
        return name

    def made(self, name: str) -> bool:
        """Return whether the name was generated by this instance's `fresh_name`."""
        return name in self._made

    def discard(self, name: str) -> None:
        """Recursively delete a path whose name was generated by this instance's `fresh_name`."""
        self._made.remove(name)
        self._system.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._to_path(self.locate(name))
