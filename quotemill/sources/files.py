"""File system operations not provided by Spark's readers and writers."""

import re
import uuid
from urllib.parse import urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_FILE_SYSTEM_CACHE: dict[tuple[str, str], tuple[arrow_fs.FileSystem, str]] = {}


class Location:
    """A fully qualified path on any file system, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not str(path):
            raise ValueError("the path is empty")
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._spark = spark
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.url: str = self._path.toString()

    def child(self, name: str) -> "Location":
        return Location(self._spark, f"{self.url}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """The names of a folder's entries, or none if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the lexicographically last entry matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(
            Location(self._spark, f"{escape_glob(self.url)}/{pattern}")._path
        )
        return (
            self.child(matches[len(matches) - 1].getPath().getName())
            if matches
            else None
        )

    def beside(self, suffix: str) -> "Location":
        """Return a unique sibling path by appending ``suffix`` and a UUID."""
        return Location(self._spark, f"{self.url}.{suffix}-{uuid.uuid4().hex}")

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder without overwriting an existing target."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target.url} was created by another writer")

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Jobs only call this on paths they created in the same run."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_file = self.beside("draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path))


def resolve_file_system(url: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Location.url`` to an Arrow file system and path for use on executors."""
    scheme, host = urlsplit(url)[:2]
    path = url.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
    if (scheme, host) not in _FILE_SYSTEM_CACHE:
        _FILE_SYSTEM_CACHE[scheme, host] = arrow_fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        )
    file_system, root = _FILE_SYSTEM_CACHE[scheme, host]
    return file_system, root.rstrip("/") + path


def write_file_atomically(
    file_system: arrow_fs.FileSystem, path: str, content: bytes
) -> None:
    """Write a temporary file and rename it, so failed or retried tasks never leave a partial file at ``path``."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)
