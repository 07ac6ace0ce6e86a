"""Publish a table at a fixed path, where any reader of its file format can load it::

    Movies.csv/part-*.csv                       current data files
    Movies.csv/_manifest-00000002               manifest with the current schema
    _linkloom/Movies.csv/staged/v00000003-...   version being written
    _linkloom/Movies.csv/history/v00000001-...  previous contents of the path, retained until expired

Each version is fully written to a staging folder. Two renames then move the old version to history
and the new one into place. If a writer fails between them, the next writer completes the commit.
On object stores, renames are copies. Concurrent writers to one export are not supported.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.errors import NotFoundError, PublishError
from linkloom.runtime.files import OwnFolder, Storage, require_non_glob_path
from linkloom.sources.formats import FileFormat

_MANIFESTS = "_manifest-[0-9]*"


@dataclass(frozen=True)
class Version:
    """The manifest of an export version.

    ``n_writes`` counts the writes that contributed files to it; ``unique_key`` names a column with unique values.
    """

    number: int
    staged_as: str
    schema: dict
    n_writes: int = 1
    unique_key: str | None = None

    @property
    def file_name(self) -> str:
        return f"_manifest-{self.number:08d}"


class Export:
    """A table published directly at ``path``. An existing file or folder without a manifest counts as version 0.

    All attempts of a run share a ``run_id``, which lets a retry identify and clean up the run's
    partial writes. If it is omitted, each instance generates its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat,
        partition_by: Sequence[str] = (),
        run_id: str | None = None,
    ):
        require_non_glob_path(path)
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.partition_by = partition_by
        self.run_id = run_id or uuid4().hex
        self._storage = Storage(spark, path)
        parent, slash, name = self.path.rpartition("/")
        self._staged, self._history = (
            f"{parent}{slash}_linkloom/{name}/{subdir}"
            for subdir in ("staged", "history")
        )

    def current(self) -> Version | None:
        return self._manifest_in(self._home())

    def exists(self) -> bool:
        data_path = self._home()
        return (
            bool(self._manifest_in(data_path))
            or next(self._storage.visible_files(data_path), None) is not None
        )

    def is_plain(self) -> bool:
        """Return whether the path holds external files, written by another tool without a manifest."""
        return self.current() is None and self.exists()

    def read(self, expected_schema: StructType | None = None) -> DataFrame:
        """Read the current version with its stored schema. The DataFrame is valid until that version is replaced.

        External files have no stored schema; for JSON, ``expected_schema`` supplies the types of known fields.
        """
        data_path = self._home()
        if version := self._manifest_in(data_path):
            return self.file_format.read(
                self.spark, data_path, StructType.fromJson(version.schema)
            )
        if not self.exists():
            raise NotFoundError(f"nothing is published at {self.path}")
        return self.file_format.read_foreign(self.spark, [data_path], expected_schema)

    def publish(self, df: DataFrame, unique_key: str | None = None) -> None:
        """Overwrite the table. ``df`` may be derived from the version being replaced."""
        self.commit(self.prepare(df, unique_key))

    def append(self, df: DataFrame, unique_key: str | None = None) -> None:
        """Append rows without rewriting existing files. ``df`` must include all existing columns."""
        self.commit(self.prepare(df, unique_key, keep_earlier=True))

    def prepare(
        self, df: DataFrame, unique_key: str | None = None, keep_earlier: bool = False
    ) -> Version:
        """Stage the next version without committing it. The manifest is written last, as a completion marker."""
        self.recover()
        previous = self._manifest_in(self.path)
        if keep_earlier and previous:
            self._require_appendable(StructType.fromJson(previous.schema), df)
        elif keep_earlier and self.exists():
            raise PublishError(
                f"cannot append to the plain files at {self.path}; publish them as a version first"
            )
        version_number = previous.number + 1 if previous else 1
        n_writes = previous.n_writes + 1 if keep_earlier and previous else 1
        folder = self._storage.new_folder(
            self._staged, f"v{version_number:08d}-{self._run_token}"
        )
        version = Version(
            version_number,
            folder.name,
            df.schema.toNullable().jsonValue(),
            n_writes,
            unique_key,
        )
        self._fill(folder, df)
        self._storage.create_text(
            f"{folder.path}/{version.file_name}", json.dumps(asdict(version))
        )
        return version

    def commit(self, version: Version) -> None:
        """Move a staged version to the export path."""
        staged_path = f"{self._staged}/{version.staged_as}"
        previous = self._manifest_in(self.path)
        if (
            previous
            and previous.number >= version.number
            or not self._storage.exists(f"{staged_path}/{version.file_name}")
        ):
            raise PublishError(
                f"another writer has published version {version.number} of {self.path}"
            )
        if version.n_writes == 1:
            self._retire(version)
            self._move(staged_path, self.path)
            return
        for name in [
            *self._storage.visible_files(staged_path),
            f"/{version.file_name}",
        ]:
            self._move(staged_path + name, self.path + name)
        self._clear_own_staged()

    def recover(self) -> None:
        """Commit a fully staged version left by an interrupted writer, and delete this run's partial writes."""
        if version := self._awaiting_commit():
            self.commit(version)
        self._clear_own_staged()

    def stale_folders(self) -> list[str]:
        """List folders that are safe to expire: replaced versions, oldest first, then abandoned staging folders."""
        version = self._manifest_in(self.path)
        if version is None:
            return []
        abandoned = [
            name
            for name in self._storage.names(self._staged, "v*")
            if name < f"v{version.number + 1:08d}"
        ]
        replaced = self._storage.names(self._history, "v*")
        return [
            *(f"{self._history}/{name}" for name in replaced),
            *(f"{self._staged}/{name}" for name in abandoned),
        ]

    @property
    def _run_token(self) -> str:
        return hashlib.sha256(self.run_id.encode()).hexdigest()[:16]

    def _fill(self, folder: OwnFolder, df: DataFrame) -> None:
        with folder.removed_on_failure():
            self.file_format.write(df, folder.path, self.partition_by)

    def _retire(self, new_version: Version) -> None:
        if self._storage.exists(self.path):
            self._move(
                self.path,
                f"{self._history}/v{new_version.number - 1:08d}-{uuid4().hex}",
            )

    def _move(self, source: str, target: str) -> None:
        self._storage.make_parent(target)
        if not self._storage.rename(source, target):
            raise PublishError(f"could not move {source} to {target}")

    def _clear_own_staged(self) -> None:
        for folder in self._storage.folders_of_run(self._staged, self._run_token):
            folder.remove()

    def _home(self) -> str:
        """Return the export path, or the pending version's staging path if a commit is between its two renames."""
        if not self._storage.exists(self.path) and self._storage.exists(self._history):
            if version := self._awaiting_commit():
                return f"{self._staged}/{version.staged_as}"
        return self.path

    def _awaiting_commit(self) -> Version | None:
        for name in reversed(self._storage.names(self._staged, "v*")):
            if version := self._manifest_in(f"{self._staged}/{name}"):
                previous = self._manifest_in(self.path)
                return (
                    version
                    if (
                        version.number > previous.number
                        if previous
                        else version.n_writes == 1
                    )
                    else None
                )
        return None

    def _manifest_in(self, folder: str) -> Version | None:
        if name := self._storage.last_name(folder, _MANIFESTS):
            # The manifest may be truncated if its writer was killed mid-write.
            with suppress(json.JSONDecodeError):
                return Version(
                    **json.loads(self._storage.read_text(f"{folder}/{name}"))
                )
        return None

    def _require_appendable(self, stored_schema: StructType, df: DataFrame) -> None:
        """Validate that existing files can be read with the new schema: by position for flat formats, else by name."""
        stored_dtypes = [
            (field.name, field.dataType.simpleString()) for field in stored_schema
        ]
        if not (
            stored_dtypes == df.dtypes
            if self.file_format.is_flat
            else set(stored_dtypes) <= set(df.dtypes)
        ):
            raise PublishError(
                f"cannot append {df.dtypes} to {self.path}, which holds {stored_dtypes}"
            )
