"""Read and write small control files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A local or remote directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def _entries(self, name: str) -> list[Any]:
        return (
            list(self._system.listStatus(self._locate(name))) if self.has(name) else []
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the non-hidden entries."""
        names = (entry.getPath().getName() for entry in self._entries(subfolder))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def sizes(self, subfolder: str = "") -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry."""
        named_entries = (
            (entry.getPath().getName(), entry) for entry in self._entries(subfolder)
        )
        return {
            name: entry.getLen()
            for name, entry in named_entries
            if not name.startswith(("_", "."))
        }

    def require_replaceable(self) -> None:
        """Raise if an overwrite would delete non-hidden entries other than Spark part files and partitions."""
        unexpected = [
            name
            for name in self.names()
            if not name.startswith("part-") and "=" not in name
        ]
        if unexpected:
            raise FileExistsError(
                f"{self.path} is not replaced, because it holds {unexpected[0]}"
            )

    def read_json(self, name: str) -> Any:
        """Return the parsed contents of a JSON file, or None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        parent, _, basename = name.rpartition("/")
        temp_path = self._locate(f"{parent}/_{basename}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(
                f"{self.path}/{name} exists already; is another writer at work?"
            )
