"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names passed to the methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a folder."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def count_files(self, name: str) -> int:
        """Count the files under a folder recursively, including markers such as ``_SUCCESS``. Returns 1 for a file."""
        return self._files.getContentSummary(self._entry(name)).getFileCount()

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_name = f"_pending/{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``FileExistsError`` if the destination exists."""
        destination = self._entry(new_name)
        self._files.mkdirs(destination.getParent())
        if not self.exists(new_name) and self._files.rename(
            self._entry(name), destination
        ):
            return
        if self.exists(new_name):
            raise FileExistsError(self.path_of(new_name))
        raise OSError(f"could not move {self.path_of(name)} to {new_name}")

    def reserve(self, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named subfolder. Only folders reserved this way can be deleted."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return OwnFolder(name, self.path_of(name), self._files, self._entry(name))

    def _entry(self, name: str):
        return self._to_path(self.path_of(name))


class OwnFolder:
    """A uniquely named folder that this process owns and can therefore safely delete."""

    def __init__(self, name: str, path: str, files, hadoop_path):
        self.name = name
        self.path = path
        self._files = files
        self._entry = hadoop_path

    def remove(self) -> None:
        """Delete the folder recursively, if it exists."""
        self._files.delete(self._entry, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self._files.mkdirs(self._entry)
        self._files.deleteOnExit(self._entry)
