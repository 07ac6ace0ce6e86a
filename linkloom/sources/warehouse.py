"""Read and write warehouse tables in a Spark catalog namespace."""

import json
import logging
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from linkloom.errors import SettingsError
from linkloom.functions.names import column, disambiguate_names, quoted, warehouse_name
from linkloom.operators.merge import align_types, union_by_name
from linkloom.runtime.files import Storage
from linkloom.sources.formats import PARQUET

_LAYOUT_PROPERTY = "linkloom.layout"
_PENDING, _INSTALLED = "_pending", "_installed"


@dataclass(frozen=True)
class LoadResult:
    """Metrics for one load. ``action`` is created, replaced or appended; row counts come from the target table."""

    table: str
    action: str
    rows_loaded: int
    rows_total: int
    columns_added: int
    columns_total: int

    def __str__(self) -> str:
        return f"{self.table}: {self.action}; {self.rows_loaded} rows loaded, {self.rows_total} in all"


@dataclass(frozen=True)
class TableLayout:
    """Metadata stored in the table properties to keep successive loads and migrations consistent.

    ``columns`` maps source names to table columns, and ``defaults`` maps required columns to the values that fill
    their nulls. After a migration, ``run_no`` is the run the rows conform to, and ``field_ids`` maps its fields to columns.
    """

    columns: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    run_no: int | None = None
    field_ids: dict[str, str] = field(default_factory=dict)


class Warehouse:
    """A catalog namespace, created if missing. Table and column names are normalized to a-z, 0-9 and ``_``.

    Tables are external. An overwrite writes a new folder and then switches the table location to it, so a
    failed load leaves the table unchanged. An interrupted switch is completed on the next access.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        if not namespace or not namespace.strip():
            raise SettingsError("a warehouse namespace is required")
        self.spark = spark
        self.namespace = warehouse_name(namespace)
        create_sql = f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)}"
        if location:
            spark.sql(create_sql + " LOCATION {location}", location=location)
        else:
            spark.sql(create_sql)
        self._location = (
            location or spark.catalog.getDatabase(quoted(self.namespace)).locationUri
        )
        self._storage = Storage(spark, self._location)

    def identifier(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(warehouse_name(name))}"

    def exists(self, name: str) -> bool:
        self._install_pending(name)
        return self.spark.catalog.tableExists(self.identifier(name))

    def read(self, name: str) -> DataFrame:
        self._install_pending(name)
        return self.spark.table(self.identifier(name))

    def layout(self, name: str) -> TableLayout:
        return (
            self._stored_layout(name) if self.exists(name) else None
        ) or TableLayout()

    def overwrite(self, name: str, df: DataFrame) -> LoadResult:
        """Create the table, or replace its data and schema. Source names keep their existing column mappings.

        A managed table is renamed to ``<name>_replaced_<suffix>``, because dropping it would delete its data.
        """
        column_mapping = disambiguate_names(
            df.columns, warehouse_name, self.layout(name).columns
        )
        return self.rewrite(
            name, df.toDF(*column_mapping.values()), TableLayout(column_mapping)
        )

    def rewrite(self, name: str, df: DataFrame, layout: TableLayout) -> LoadResult:
        """Replace the table's data and layout in a single commit. ``df`` must already have the final column names."""
        existing_columns = self.read(name).columns if self.exists(name) else []
        folder = self._storage.new_folder(self._loads_of(name), "load")
        with folder.removed_on_failure():
            PARQUET.write(df, folder.path)
            manifest = {
                "schema": df.schema.toNullable().jsonValue(),
                "layout": asdict(layout),
            }
            self._storage.create_text(
                f"{folder.path}/{_PENDING}.new", json.dumps(manifest, default=str)
            )
        self._storage.rename(
            f"{folder.path}/{_PENDING}.new", f"{folder.path}/{_PENDING}"
        )
        rows_total = self.read(name).count()
        columns_added = len(set(df.columns) - set(existing_columns))
        action = "replaced" if existing_columns else "created"
        return _log_load(
            LoadResult(
                warehouse_name(name),
                action,
                rows_total,
                rows_total,
                columns_added,
                len(df.columns),
            )
        )

    def append(
        self, name: str, df: DataFrame, drift_to_text: bool = False
    ) -> LoadResult:
        """Append rows without deduplicating, creating the table or adding missing columns first.

        Nulls in required columns are filled with their defaults. Existing rows are only rewritten if a column
        needs type widening, or a cast to string when ``drift_to_text`` is set.
        """
        if not self.exists(name):
            return self.overwrite(name, df)
        target_df, layout = self.read(name), self.layout(name)
        rows_before = target_df.count()
        column_mapping = disambiguate_names(df.columns, warehouse_name, layout.columns)
        layout = replace(layout, columns=layout.columns | column_mapping)
        aligned_df, df = align_types(
            [target_df, df.toDF(*column_mapping.values())], drift_to_text
        )
        added_schema = df.drop(*target_df.columns).schema.toNullable()

        def fill_default(col_name: str) -> Column:
            default = lit(layout.defaults.get(col_name)).cast(
                aligned_df.schema[col_name].dataType
            )
            return (
                coalesce(column(col_name), default)
                if col_name in df.columns
                else default
            ).alias(col_name)

        df = df.select(
            *map(fill_default, target_df.columns), *map(column, added_schema.names)
        )
        if aligned_df.dtypes != target_df.dtypes:
            self.rewrite(name, union_by_name(aligned_df, df), layout)
        else:
            self.set_layout(name, layout)
            if added_schema.fields:
                self.spark.sql(
                    f"ALTER TABLE {self.identifier(name)} ADD COLUMNS ({added_schema.toDDL()})"
                )
            df.write.insertInto(self.identifier(name))
        rows_total = self.read(name).count()
        n_columns = len(df.columns)
        return _log_load(
            LoadResult(
                warehouse_name(name),
                "appended",
                rows_total - rows_before,
                rows_total,
                len(added_schema),
                n_columns,
            )
        )

    def set_layout(self, name: str, layout: TableLayout) -> None:
        # Hex-encode the layout; Spark would redact plain text containing a field name like "URL" or "Password".
        layout_hex = json.dumps(asdict(layout), default=str).encode().hex()
        self.spark.sql(
            f"ALTER TABLE {self.identifier(name)} SET TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{layout_hex}')"
        )

    def _loads_of(self, name: str) -> str:
        return f"{self._location}/{warehouse_name(name)}.loads"

    def _stored_layout(self, name: str) -> TableLayout | None:
        layout_hex = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier(name)}").collect()
        ).get(_LAYOUT_PROPERTY)
        return (
            TableLayout(**json.loads(bytes.fromhex(layout_hex))) if layout_hex else None
        )

    def _install_pending(self, name: str) -> None:
        """Switch the table location to any fully written load that is still pending, and mark it as installed."""
        for folder in self._storage.folders_with(self._loads_of(name), _PENDING):
            manifest = json.loads(self._storage.read_text(f"{folder}/{_PENDING}"))
            self._point_at(name, folder, StructType.fromJson(manifest["schema"]))
            self.set_layout(name, TableLayout(**manifest["layout"]))
            self._storage.rename(f"{folder}/{_PENDING}", f"{folder}/{_INSTALLED}")

    def _point_at(self, name: str, folder: str, schema: StructType) -> None:
        table = self.identifier(name)
        if self.spark.catalog.tableExists(table):
            metadata = {
                row[0]: row[1]
                for row in self.spark.sql(f"DESCRIBE EXTENDED {table}").collect()
            }
            has_same_schema = (
                self.spark.table(table).schema.simpleString() == schema.simpleString()
            )
            if metadata["Type"] != "EXTERNAL":
                self.spark.sql(
                    f"ALTER TABLE {table} RENAME TO {self.identifier(f'{name}_replaced_{uuid4().hex[:8]}')}"
                )
            elif (
                has_same_schema
                and metadata["Provider"] == PARQUET.name
                and "# Partition Information" not in metadata
            ):
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=folder
                )
                return
            else:
                self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, folder, PARQUET.name, schema)


def _log_load(result: LoadResult) -> LoadResult:
    logging.getLogger(__name__).info("%s", result)
    return result
