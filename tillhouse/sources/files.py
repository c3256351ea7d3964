"""Metadata operations on any file system that Spark supports. Never reads or writes table rows."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

from tillhouse.functions.times import EPOCH


def escape_glob(url: str) -> str:
    """Escape glob characters such as ``[`` and ``*`` so Spark readers treat the URL literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in url)


class FileStore:
    """Access to the files under a root folder, addressed by relative path.

    Deletion is restricted to folders created by this instance and their contents.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(root))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Use the raw local file system to avoid checksum files, which would also need renaming.
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._fs = self._fs.getRawFileSystem()
        self.root = self._fs.makeQualified(root_path).toString().rstrip("/")
        self._own_folders: set[str] = set()

    def url(self, path: str = "") -> str:
        return f"{self.root}/{path}" if path else self.root

    def literal_url(self, path: str = "") -> str:
        return escape_glob(self.url(path))

    def encoded_root(self) -> str:
        """Return the root URI, encoded as it appears in ``_metadata.file_path``."""
        return self._path("").toUri().toString()

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding marker and checksum files."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def walk(self, folder: str) -> Iterator[tuple[str, int, datetime]]:
        """Yield the relative path, size and UTC modification time of each file under ``folder``.

        Hidden files are included, except for checksum files.
        """
        pending = [("", self._path(folder))] if self.exists(folder) else []
        while pending:
            prefix, parent = pending.pop()
            for status in self._fs.listStatus(parent):
                name = (path := status.getPath()).getName()
                if status.isDirectory():
                    pending.append((f"{prefix}{name}/", path))
                elif not (name.startswith(".") and name.endswith(".crc")):
                    modified = EPOCH + timedelta(
                        milliseconds=status.getModificationTime()
                    )
                    yield prefix + name, status.getLen(), modified

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> None:
        """Create a file atomically. Fails if the path already exists."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file. Fails if the target already exists."""
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(source), target_path
        ):
            raise FileExistsError(self.url(target))

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def make_folder(self, path: str = "") -> None:
        self._fs.mkdirs(self._path(path))

    def new_folder_name(self, prefix: str) -> str:
        """Generate a unique path starting with ``prefix`` that ``discard`` is allowed to delete."""
        folder = prefix + uuid4().hex[:16]
        self._own_folders.add(folder)
        return folder

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a folder that is deleted when the application exits."""
        folder = self.new_folder_name(prefix)
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def is_own(self, path: str) -> bool:
        """Return whether ``path`` is a folder from ``new_folder_name`` or is inside one."""
        segments = path.split("/")
        ancestors = ("/".join(segments[: depth + 1]) for depth in range(len(segments)))
        return ".." not in segments and not self._own_folders.isdisjoint(ancestors)

    def discard(self, path: str) -> bool:
        """Delete a file or folder owned by this instance, and return whether it existed."""
        if not self.is_own(path):
            raise PermissionError(f"{self.url(path)} was not made in this run")
        self._fs.cancelDeleteOnExit(self._path(path))
        self._own_folders.discard(path)
        return self._fs.delete(self._path(path), True)

    def _path(self, path: str):
        return self._hadoop_path(self.url(path))
