"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path to a file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def url(self) -> str:
        """Return the fully qualified URL, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._system.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        statuses = self._system.globStatus((self / "*")._path)
        return [status.getPath().getName() for status in statuses or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder matching a glob, or None."""
        statuses = self._system.globStatus((self / pattern)._path)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._system.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a small JSON file, renaming a temp file into place to prevent partial reads."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        temp_path.move_to(self)


class UniqueFolder(SharedPath):
    """A folder with a UUID-based name, so it cannot contain another writer's files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-")
        self.make_folder()
        self._system.deleteOnExit(self._path)


class Journal:
    """An append-only log of numbered JSON files. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = SharedPath(spark, location)

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        file_name = self._folder.last_name("*.json")
        return (self._folder / file_name).read_json() if file_name else None

    def record(self, sequence_number: int, entry: dict[str, Any]) -> None:
        """Append an entry. Fails if another writer has already used the sequence number."""
        (self._folder / f"{sequence_number:010d}.json").create_json(entry)
