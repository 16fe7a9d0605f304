"""Metadata file I/O and file stream readers for any file system Spark is configured to use."""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, a file stream silently skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "100000000d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that processes each new file once, including restored or copied files with old timestamps."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )


def create_byte_limited_stream_reader(
    spark: SparkSession, bytes_per_batch: int
) -> DataStreamReader:
    """Like `create_file_stream_reader`, but limit batches by size, not file count. Each has at least one file."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._apache = spark._jvm.org.apache
        self._hadoop_path = self._apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of a folder including its subfolders."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def make(self, name: str = "") -> str:
        """Create a folder if it is missing, and return its path."""
        self._fs.mkdirs(self._hadoop_path(self / name))
        return self / name

    def set_time(self, name: str, seconds: int) -> None:
        """Set a file's modification time, in seconds since the Unix epoch."""
        self._fs.setTimes(self._hadoop_path(self / name), seconds * 1000, -1)

    def names(self, pattern: str) -> set[str]:
        """Return the names matching a glob. They must not contain commas, as the JVM listing is comma-separated."""
        matches = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.globStatus(self._hadoop_path(self / pattern))
        )
        qualified_path = self._fs.makeQualified(self._hadoop_path(self.path)).toString()
        listing = self._apache.commons.lang3.ArrayUtils.toString(matches)
        return set(re.findall(re.escape(qualified_path) + "/([^,}]+)", listing))

    def last_number(self, template: str) -> int:
        """Find the highest file number without listing the folder. Numbers must be contiguous from 1."""
        last, step = 0, 1
        while step:
            if self.exists(template.format(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        return last

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(self._apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. See `create`."""
        self.create(name, json.dumps(content).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self / name} was created by another writer")


class OwnedFolder(Folder):
    """A uniquely named folder created by the current run. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def delete_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.deleteOnExit(self._hadoop_path(self.make()))

    def delete(self, name: str = "") -> None:
        """Immediately delete the folder, or a path inside it."""
        self._fs.delete(self._hadoop_path(self / name), True)
        self._fs.cancelDeleteOnExit(self._hadoop_path(self / name))
