"""Workbooks stored as a folder with one dataset per sheet title."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from linkloom.errors import NotFoundError
from linkloom.functions.names import path_segment
from linkloom.runtime.files import Storage
from linkloom.sources.destination import Destination
from linkloom.sources.exports import Export
from linkloom.sources.formats import PARQUET, FileFormat

WORKBOOK_FOLDER = "Workbook"


class Workbook:
    """The sheets in a destination's ``Workbook/`` folder, keyed by title.

    Parquet is the default because bridge tables have many rows of low-cardinality values; CSV is also supported.
    """

    def __init__(self, destination: Destination, file_format: FileFormat = PARQUET):
        self.destination = destination
        self._format = file_format

    def sheet(self, title: str) -> Export:
        """Return the ``Export`` for the sheet with this exact title, whether or not it exists yet."""
        return self.destination.export(
            f"{WORKBOOK_FOLDER}/{path_segment(title)}", self._format
        )

    def titles(self) -> list[str]:
        folder = f"{self.destination.root}/{WORKBOOK_FOLDER}"
        names = Storage(self.destination.spark, folder).names(folder)
        return [title for title in map(unquote, names) if self.sheet(title).exists()]

    def read(self, title: str) -> DataFrame:
        try:
            return self.sheet(title).read()
        except NotFoundError:
            raise NotFoundError(
                f"no sheet is titled {title!r}; the workbook has {self.titles()}"
            ) from None
