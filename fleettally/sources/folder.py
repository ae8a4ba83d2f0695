"""Basic file operations for any file system that Spark can write to."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def __truediv__(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.location}/{name}"

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _fs(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._path(self.location).getFileSystem(hadoop_conf)

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local disk or mounted share (the ``file`` scheme)."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def name(self) -> str:
        """The final component of the folder's path."""
        return self.location.rpartition("/")[2]

    def exists(self) -> bool:
        """Check whether this location exists and is a directory."""
        return self._fs.isDirectory(self._path(self.location))

    def has(self, name: str) -> bool:
        """Check whether the named entry exists in this folder."""
        return self._fs.exists(self._path(self / name))

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified URI."""
        return Folder(
            self.spark, self._fs.makeQualified(self._path(self.location)).toString()
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(self.location))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in the folder or a subfolder; empty if it does not exist."""
        path = self._path(self / subfolder)
        if not self._fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in self._fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._path(self.location)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file unless it already exists."""
        if not self.has(name):
            temp_name = f".{uuid4().hex}"
            stream = self._fs.create(self._path(self / temp_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.move(temp_name, self, name)

    def touch(self, name: str, mtime_ms: int) -> None:
        """Set the modification time of a file."""
        self._fs.setTimes(self._path(self / name), mtime_ms, -1)

    def move(
        self, name: str, destination: "Folder", new_name: str | None = None
    ) -> None:
        """Move an entry to another folder on the same file system."""
        target = self._path(destination / (new_name or name))
        if not self._fs.rename(self._path(self / name), target):
            raise OSError(f"could not move {self / name} to {destination.location}")


class OwnFolder(Folder):
    """A uniquely named temporary folder that this object creates and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, Folder(spark, parent) / f"{prefix}-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path(self.location))

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.delete(self._path(self.location), True)
        self._fs.cancelDeleteOnExit(self._path(self.location))
