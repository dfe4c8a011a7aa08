"""Small-file I/O on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path that may be relative or lack a scheme."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, path: str, target: str) -> None:
        self.create_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(path), self._path(target)):
            raise OSError(f"Cannot move {path} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a directory that the caller created."""
        self._system.delete(self._path(folder), True)

    def create_temporary(self, folder: str) -> None:
        """Create a directory that is deleted on application exit. Raise if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.create_folder(folder)
        self._system.deleteOnExit(self._path(folder))

    def remove_temporary(self, folder: str) -> None:
        """Delete a directory now if `create_temporary` created it in this application; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path(folder)):
            self.remove(folder)
