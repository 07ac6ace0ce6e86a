"""Transfer small, bounded metadata between the driver and Spark. Not used for record data."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.errors import SizeLimitError
from linkloom.runtime.splits import estimate_size_bytes

MAX_BROADCAST_BYTES = 64 << 20


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``SizeLimitError`` if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SizeLimitError(f"more than {max_rows:,} {description}")
    return rows


@dataclass(frozen=True)
class MetadataLimit:
    """A row limit for one kind of metadata, configurable through the Spark config key ``setting``.

    Exceeding the limit fails the job; results are never truncated.
    """

    setting: str
    default: int
    what: str

    def collect(self, df: DataFrame) -> list[Row]:
        max_rows = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        return collect_bounded(
            df, max_rows, f"{self.what}; raise {self.setting} to allow more"
        )


MAX_DECLARED_FIELDS = MetadataLimit(
    "spark.linkloom.maxDeclaredFields", 200_000, "fields in distinct table declarations"
)
MAX_COLUMNS = MetadataLimit(
    "spark.linkloom.maxColumns", 10_000, "different member names in one table"
)
MAX_FILES = MetadataLimit("spark.linkloom.maxFiles", 50_000, "earlier export files")
MAX_RUNS = MetadataLimit("spark.linkloom.maxRuns", 100_000, "runs")
MAX_LABELS = MetadataLimit("spark.linkloom.maxLabels", 1000, "different labels")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint unless ``df`` exceeds ``MAX_BROADCAST_BYTES``.

    Intended for ``create_local_df`` results, whose size is known but can grow large with a long history.
    """
    return broadcast(df) if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from Python tuples, using Arrow so that the plan needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
