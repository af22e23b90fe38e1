"""Folder listings and small control files on any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system's scheme if the path has none."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self) -> dict:
        """Read and parse a JSON control file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Create a JSON control file."""
        self.create(json.dumps(content).encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file by renaming a temporary file. The path must not already exist."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid4().hex}.draft"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Move the file or folder to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.path)


class TemporaryFolder(Location):
    """A new, randomly named folder that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/nightload-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
