"""Model linked tables as a star schema: fact tables, one bridge per fact table, and scalar dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from linkloom.catalog import RECORD_ID, RECORD_KEY, TABLE_KEY, Catalog, Field, Table
from linkloom.functions.cells import (
    cell,
    cell_text,
    coerce_array,
    matches_kind,
    parse_list,
)
from linkloom.functions.dispatch import dispatch_by_table, read_by_format
from linkloom.functions.names import column
from linkloom.functions.readers import as_ids
from linkloom.operators.lists import explode_product, cartesian_product_size
from linkloom.operators.records import explode_declared_cells, deduplicate_records
from linkloom.runtime.metadata import create_local_df


def bridge_name(fact_name: str) -> str:
    return f"{fact_name} JOIN"


def get_bridge_fields(table: Table) -> list[Field]:
    return [field for field in table.fields if field.is_list or field is table.primary]


def select_bridge_columns(
    fact_df: DataFrame, table: Table, keys: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Select the fact columns needed for the bridge table: the primary field, list fields and keys."""
    return fact_df.select(
        *(column(field.name) for field in get_bridge_fields(table)), *map(column, keys)
    )


def build_dimension_table(df: DataFrame, table: Table) -> DataFrame:
    """Drop all list columns, including links, and keep every row."""
    return df.drop(*(field.name for field in table.lists))


def build_bridge_table(
    fact_df: DataFrame, table: Table, keys: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Explode each record into the Cartesian product of its list fields.

    Lists may be arrays or JSON strings, as stored in sheets. Any other string yields one blank element.
    """
    projected_df = select_bridge_columns(fact_df, table, keys)
    list_cols = [field.name for field in table.lists]
    parsed_cols = [
        (
            transform(parse_list(column(name)), cell_text).alias(name)
            if name in list_cols and dtype == "string"
            else column(name)
        )
        for name, dtype in projected_df.dtypes
    ]
    return explode_product(projected_df.select(*parsed_cols), list_cols, keys)


def build_list_bridges(snapshot: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the bridges of all list fields in long format: one row per ``element`` and ``element_position``.

    Unlike ``build_bridge_table``, this avoids a Cartesian product, covers the lists dropped from
    dimensions, and references records, users and files by id, so joins are unambiguous.
    """

    def read_elements(value: Column, field: Field) -> Column:
        return (
            as_ids(value, field) if field.is_list else lit(None).cast("array<string>")
        )

    elements = read_by_format(
        col("cell"), [field for _, field in catalog.fields()], read_elements
    )
    cells_df = explode_declared_cells(snapshot, catalog, lambda field: field.is_list)
    return cells_df.select(
        *RECORD_KEY,
        "field_name",
        posexplode(elements).alias("element_position", "element"),
    )


def forecast_bridge_sizes(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the exact bridge row count and the record with the largest fan-out, per run and declared table."""

    def build_size_expr(fields: Sequence[Field]) -> Column:
        return cartesian_product_size(
            [
                when(matches_kind(cell(f.name), f.kind), coerce_array(cell(f.name)))
                for f in fields
            ]
        )

    size_expr = dispatch_by_table(
        catalog.tables, lambda table: tuple(table.lists), build_size_expr
    )
    table_keys = ((table.run_no, table.id) for table in catalog.tables)
    tables_df = create_local_df(
        records.sparkSession, table_keys, "run_no bigint, table_id string"
    )
    totals_df = (
        deduplicate_records(records, size_expr.alias("size"))
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("n_records"),
            F.sum("size").alias("bridge_rows"),
            F.max("size").alias("largest_size"),
            min_by(RECORD_ID, struct(-col("size"), RECORD_ID)).alias(
                "largest_record_id"
            ),
        )
    )
    return tables_df.join(totals_df, TABLE_KEY, "left").fillna(
        0, ["n_records", "bridge_rows"]
    )


def audit_bridge(
    fact_df: DataFrame,
    bridge_df: DataFrame,
    list_cols: Sequence[str],
    key: str = RECORD_ID,
) -> DataFrame:
    """Return keys whose bridge row count differs from the Cartesian product size of their JSON-encoded lists."""
    arrays = [parse_list(column(name)) for name in list_cols if name in fact_df.columns]
    expected_df = fact_df.select(
        column(key),
        cartesian_product_size(arrays).alias("expected"),
        lit(0).alias("actual"),
    )
    actual_df = bridge_df.select(
        column(key), lit(0).alias("expected"), lit(1).alias("actual")
    )
    return (
        expected_df.unionByName(actual_df)
        .groupBy(column(key))
        .agg(
            F.sum("expected").alias("expected_rows"),
            F.sum("actual").alias("actual_rows"),
        )
        .where(col("expected_rows") != col("actual_rows"))
    )
