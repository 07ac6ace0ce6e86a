"""Utilities for listing, renaming and small text file I/O on any file system that Spark can access."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from linkloom.errors import SettingsError

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def require_non_glob_path(path: str) -> None:
    if _GLOB_CHARACTER.search(path):
        raise SettingsError(f"Spark would take the path {path!r} for a glob")


class Storage:
    """Wrapper around the Hadoop FileSystem for a URI, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._fs = self._path(uri).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching a glob, or an empty list if the folder is missing."""
        return [status.getPath().getName() for status in self._matches(folder, pattern)]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        matches = self._matches(folder, pattern)
        return matches[-1].getPath().getName() if matches else None

    def folders_with(self, parent: str, file_name: str) -> list[str]:
        """List the immediate subfolders of ``parent`` that contain ``file_name``."""
        return [
            f"{parent}/{status.getPath().getParent().getName()}"
            for status in self._matches(parent, f"*/{file_name}")
        ]

    def visible_files(self, path: str) -> Iterator[str]:
        """Recursively yield non-hidden files as suffixes to append to ``path``, or "" if ``path`` is a file."""
        if self.is_file(path):
            yield ""
            return
        for name in self.names(path, "[!._]*"):
            yield from (
                f"/{name}{suffix}" for suffix in self.visible_files(f"{path}/{name}")
            )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without a URI scheme or percent-encoding."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def concatenate(self, sources: Sequence[str], target: str) -> None:
        """Concatenate the bytes of ``sources`` into a new file. Fails if ``target`` already exists."""
        output_stream = self._fs.create(self._path(target), False)
        try:
            for source in sources:
                with closing(self._fs.open(self._path(source))) as input_stream:
                    self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, 1 << 20
                    )
        finally:
            output_stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_parent(self, path: str) -> None:
        self._fs.mkdirs(self._fs.makeQualified(self._path(path)).getParent())

    def rename(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists, and return whether the rename succeeded."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        folder = OwnFolder(self, parent, f"{prefix}-{uuid4().hex}")
        self.make_folder(folder.path)
        return folder

    def folders_of_run(self, parent: str, run_token: str) -> list["OwnFolder"]:
        """List the folders created by any attempt of a run, identified by a prefix ending in ``run_token``."""
        return [
            OwnFolder(self, parent, name)
            for name in self.names(parent, f"*-{run_token}-{'[0-9a-f]' * 32}")
        ]

    def _matches(self, folder: str, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(
                self._path(_GLOB_CHARACTER.sub(r"\\\g<0>", folder), pattern)
            )
            or []
        )


class OwnFolder:
    """A uniquely named folder created by this run. Deletion is only supported for these folders."""

    def __init__(self, storage: Storage, parent: str, name: str):
        self.name = name
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._fs, self._hadoop_path = storage._fs, storage._path(self.path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.remove()
            raise

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
