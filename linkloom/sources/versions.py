"""Job-owned versioned tables with atomic commits and snapshot isolation for readers.

Every write goes to a new folder and becomes current when its small manifest is moved into place::

    cells/v00000001-3f.../part-*.parquet
    cells/v00000002-9a.../part-*.parquet
    cells/_versions/00000001.json
    cells/_versions/00000002.json    the current version: its folders and its schema

Data files are never renamed, and files from earlier runs are never deleted. A table has one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.errors import NotFoundError, PublishError
from linkloom.runtime.files import OwnFolder, Storage, require_non_glob_path
from linkloom.sources.formats import PARQUET, FileFormat

_VERSIONS_FOLDER = "_versions"
_PENDING_MANIFEST = "_pending.json"
_DATA_FOLDER_NAME = re.compile(r"v(\d{8})-[0-9a-f]{32}")


@dataclass(frozen=True)
class Version:
    """A version manifest: data ``folders`` with their sizes in bytes, oldest first, and writer-defined ``properties``."""

    number: int
    folders: dict[str, int]
    schema: dict
    properties: dict


class VersionedTable:
    """Read and commit versions of the table at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        require_non_glob_path(path)
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._partition_by = partition_by
        self._storage = Storage(spark, path)
        self._own_folders: dict[str, OwnFolder] = {}

    def current(self) -> Version | None:
        name = self._storage.last_name(f"{self.path}/{_VERSIONS_FOLDER}", "[0-9]*.json")
        return (
            Version(
                **json.loads(
                    self._storage.read_text(f"{self.path}/{_VERSIONS_FOLDER}/{name}")
                )
            )
            if name
            else None
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version (default: current). The DataFrame is unaffected by later commits."""
        version = version or self.current()
        if version is None:
            raise NotFoundError(f"nothing is published at {self.path}")
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.path}/{name}" for name in version.folders]
        # Spark's partition discovery handles one root path at a time.
        roots = paths if self._partition_by else [paths]
        return reduce(
            DataFrame.union,
            (self._format.read(self.spark, root, schema) for root in roots),
        )

    def commit(
        self,
        df: DataFrame,
        after: Version | None,
        kept: Iterable[str] = (),
        **properties,
    ) -> Version:
        """Commit ``df`` and the existing folders in ``kept`` as the version that follows ``after``.

        If a concurrent writer has already committed that version, delete the new files and raise ``PublishError``.
        """
        version_no = after.number + 1 if after else 1
        folder = self._storage.new_folder(self.path, f"v{version_no:08d}")
        pending_path = f"{folder.path}/{_PENDING_MANIFEST}"
        with folder.removed_on_failure():
            self._format.write(df, folder.path, self._partition_by)
            folder_sizes = {name: after.folders[name] for name in kept} | {
                folder.name: self._storage.size(folder.path)
            }
            version = Version(
                version_no, folder_sizes, df.schema.toNullable().jsonValue(), properties
            )
            self._storage.create_text(pending_path, json.dumps(asdict(version)))
            self._storage.make_folder(f"{self.path}/{_VERSIONS_FOLDER}")
        if not self._storage.rename(
            pending_path, f"{self.path}/{_VERSIONS_FOLDER}/{version_no:08d}.json"
        ):
            folder.remove()
            raise PublishError(
                f"another writer has published version {version_no} of {self.path}"
            )
        self._own_folders[folder.name] = folder
        return version

    def stale_folders(self) -> list[str]:
        """List folders that are superseded or orphaned by killed writers. Safe to expire once no reader uses them."""
        version = self.current()
        matches = (
            filter(
                None, map(_DATA_FOLDER_NAME.fullmatch, self._storage.names(self.path))
            )
            if version
            else []
        )
        return [
            f"{self.path}/{match[0]}"
            for match in matches
            if match[0] not in version.folders and int(match[1]) <= version.number
        ]

    def remove_own_superseded(self) -> None:
        """Delete folders written by this instance that the current version no longer references."""
        for name in self._own_folders.keys() - set(
            self.current().folders if self._own_folders else ()
        ):
            self._own_folders.pop(name).remove()
