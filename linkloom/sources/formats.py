"""File formats, configured so that tables round-trip through a write and a read."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, from_json, raise_error, struct, trim
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from linkloom.functions.cells import cell, filled, parsed_column
from linkloom.functions.names import column, quoted
from linkloom.functions.text import (
    JSON_OPTIONS,
    MICROSECOND_FORMATS,
    NESTED_TYPES,
    nested_to_json,
)


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options. Flat formats store nested columns as JSON strings."""

    name: str
    options: Mapping[str, object] = field(default_factory=dict)
    is_flat: bool = False

    def _as_text(self, schema: StructType) -> dict[str, DataType]:
        nested_types = (*NESTED_TYPES, VariantType) if self.is_flat else ()
        return {
            f.name: f.dataType for f in schema if isinstance(f.dataType, nested_types)
        }

    def write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to a folder as part files."""
        if json_cols := self._as_text(df.schema):
            df = df.withColumns(
                {name: nested_to_json(column(name)) for name in json_cols}
            )
        df.write.format(self.name).options(**self.options).mode("append").partitionBy(
            *partition_by
        ).save(folder)

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        """Read files using the schema they were written with, failing on malformed input."""
        json_cols = self._as_text(schema)
        file_schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in json_cols else f
                for f in schema
            ]
        )
        output_cols = [
            (
                from_json(column(name), json_cols[name], JSON_OPTIONS).alias(name)
                if name in json_cols
                else column(name)
            )
            for name in schema.names
        ]
        return spark.read.load(
            paths, self.name, file_schema, mode="FAILFAST", **self.options
        ).select(*output_cols)

    def read_foreign(
        self,
        spark: SparkSession,
        paths: list[str],
        expected_schema: StructType | None = None,
    ) -> DataFrame:
        """Read files written by another tool, with any line endings. CSV columns are strings named by the header."""
        options = {
            name: value for name, value in self.options.items() if name != "lineSep"
        }
        return spark.read.load(paths, self.name, mode="FAILFAST", **options)


class JsonLines(FileFormat):
    """The JSON Lines format.

    Tables with variant columns use the text source, because Spark's JSON source rounds high-precision numbers.
    """

    def write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        if not _has_variant_columns(df.schema):
            return super().write(df, folder, partition_by)
        payload = (
            struct("*").dropFields(*map(quoted, partition_by))
            if partition_by
            else struct("*")
        )
        lines = df.select(
            *map(column, partition_by), nested_to_json(payload).alias("__line")
        )
        lines.write.mode("append").partitionBy(*partition_by).text(folder)

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        if not _has_variant_columns(schema):
            return super().read(spark, paths, schema)
        partition_fields = [schema[name] for name in spark.read.text(paths).columns[1:]]
        lines = spark.read.schema(
            StructType([StructField("__line", StringType()), *partition_fields])
        ).text(paths)
        cells = coalesce("cells", raise_error("a line is not one complete JSON object"))
        output_cols = {f.name: filled(cell(f.name)).cast(f.dataType) for f in schema}
        output_cols |= {f.name: column(f.name) for f in partition_fields}
        parsed_df = lines.where(trim("__line") != "").withColumn(
            "cells", parsed_column("__line")
        )
        return parsed_df.withColumn("cells", cells).select(
            *(expr.alias(name) for name, expr in output_cols.items())
        )

    def read_foreign(
        self,
        spark: SparkSession,
        paths: list[str],
        expected_schema: StructType | None = None,
    ) -> DataFrame:
        """Read files written by another tool. Fields not in ``expected_schema`` use variant, not an inferred type."""
        types = {f.name: f.dataType for f in expected_schema or ()}
        names = super().read_foreign(spark, paths).columns or types
        return self.read(
            spark,
            paths,
            StructType([StructField(n, types.get(n, VariantType())) for n in names]),
        )


def _has_variant_columns(schema: StructType) -> bool:
    return any(isinstance(f.dataType, VariantType) for f in schema)


# Escape quotes by doubling them, preserve whitespace and embedded newlines, and write nulls as empty cells.
# Multiline CSV files are not splittable, so cap the number of rows per file.
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "escape": '"',
        "emptyValue": "",
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
        **MICROSECOND_FORMATS,
    },
    is_flat=True,
)
JSON_LINES = JsonLines("json", JSON_OPTIONS)
PARQUET = FileFormat("parquet")
