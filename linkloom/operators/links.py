"""Replace the record ids in link fields with the names of the linked records.

Links are resolved for a whole base with one join and one aggregation, regardless of the number of
runs, tables and link fields. ``resolve_column`` does the same for two ordinary DataFrames.
"""

from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from linkloom.catalog import RECORD_ID, RECORD_KEY, Catalog, Field
from linkloom.functions.aggregates import ordered_list
from linkloom.functions.cells import cell, text_list
from linkloom.functions.dispatch import dispatch_by_table
from linkloom.functions.names import column
from linkloom.functions.readers import CellReader, as_text
from linkloom.operators.records import deduplicate_records
from linkloom.operators.skew import lookup_join
from linkloom.runtime.scratch import stored

# The id comes first because sort comparisons are fastest on the leading column.
TARGET_KEY = ["target_id", "linked_table_id", "run_no"]


def with_links(
    records: DataFrame,
    catalog: Catalog,
    read_name: CellReader = as_text,
    read_ids: Callable[[Column], Column] = text_list,
) -> DataFrame:
    """Add each record's ``primary_field``, ``name`` and ``links``; all are null in undeclared tables.

    ``links`` has an entry ``(field_name, linked_table_id, ids)`` per declared link field.
    """

    def build_entries(links: Sequence[Field]) -> Column:
        entries = [
            struct(lit(link.name), lit(link.linked_table_id), read_ids(cell(link.name)))
            for link in links
        ]
        return array(*entries).cast(
            "array<struct<field_name:string,linked_table_id:string,ids:array<string>>>"
        )

    get_primary = attrgetter("primary")
    return records.withColumns(
        {
            "primary_field": dispatch_by_table(
                catalog.tables, get_primary, lambda field: lit(field.name)
            ),
            "name": dispatch_by_table(
                catalog.tables,
                get_primary,
                lambda field: read_name(cell(field.name), field),
            ),
            "links": dispatch_by_table(
                catalog.tables, lambda table: tuple(table.links), build_entries
            ),
        }
    )


def build_link_snapshot(
    records: DataFrame,
    catalog: Catalog,
    *columns: Column | str,
    read_name: CellReader = as_text
) -> DataFrame:
    """Materialize a deduplicated snapshot of names, links and ``columns``, so both link endpoints are parsed once."""
    return stored(
        deduplicate_records(
            with_links(records, catalog, read_name), "name", "links", *columns
        )
    )


def explode_link_cells(records: DataFrame) -> DataFrame:
    """Return one row per record and link field, with ``linked_table_id`` and the ``ids`` array."""
    return records.select(*RECORD_KEY, inline("links"))


def build_link_edges(records: DataFrame) -> DataFrame:
    """Explode link cells into one row per element, with its ``link_position`` and ``target_id``."""
    return explode_link_cells(records).select(
        *RECORD_KEY,
        "field_name",
        "linked_table_id",
        posexplode("ids").alias("link_position", "target_id")
    )


def as_targets(snapshot: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record key, aliased to ``TARGET_KEY`` for joining with edges, and ``columns``."""
    key_cols = [
        col(RECORD_ID).alias("target_id"),
        col("table_id").alias("linked_table_id"),
    ]
    return snapshot.select(*key_cols, "run_no", *columns)


def join_link_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``target_found`` and ``target_name`` to every edge. No edge is added or dropped."""
    target_names = as_targets(
        targets, lit(True).alias("target_found"), col("name").alias("target_name")
    )
    joined = lookup_join(
        edges, target_names, TARGET_KEY, spread_by=[RECORD_ID, "link_position"]
    )
    return joined.withColumn("target_found", isnotnull("target_found"))


def collect_resolved_links(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Collect target names into ``resolved`` for each record that has links; see ``get_linked_names``.

    A group never has more elements than its source row. The lookup join distributes them across
    partitions, so partial aggregation before the shuffle would only add overhead.
    """
    joined = join_link_targets(build_link_edges(records), targets).repartition(
        *RECORD_KEY
    )
    target_names = ordered_list(struct("field_name", "target_name"), "link_position")
    return joined.groupBy(*RECORD_KEY).agg(target_names.alias("resolved"))


def resolve_links(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``resolved`` to every record. Self-links are followed for one hop, like any other link."""
    return records.drop("links").join(
        collect_resolved_links(records, targets), RECORD_KEY, "left"
    )


def get_linked_names(field_name: str) -> Column:
    """Return a link field's target names, preserving order and duplicates; unknown ids and blank names are null."""
    entries = F.filter("resolved", lambda entry: entry["field_name"] == field_name)
    return coalesce(entries["target_name"], array())


def build_json_array(json_elements: Column) -> Column:
    """Concatenate JSON-encoded elements into one JSON array."""
    return concat(lit("["), array_join(json_elements, ",", "null"), lit("]"))


def replace_column(
    df: DataFrame,
    replacement: DataFrame,
    col_name: str,
    keys: Sequence[str] = (RECORD_ID,),
) -> DataFrame:
    """Replace a column with the one in ``replacement``, preserving column order. Unmatched rows are dropped."""
    base_df = df.drop(col_name)
    hash_cols = [
        field.name
        for field in base_df.schema
        if field.dataType.typeName() in ("string", "long", "integer")
    ]
    joined = lookup_join(
        base_df,
        replacement.select(*map(column, [*keys, col_name])),
        keys,
        [*keys, *hash_cols],
        "inner",
    )
    return joined.select(*map(column, df.columns))


def resolve_column(
    df: DataFrame,
    ids_col: str,
    target_df: DataFrame,
    name_col: str,
    key: str = RECORD_ID,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Replace the ids in the array column ``ids_col`` with ``name_col`` from the matching ``target_df`` rows.

    Both DataFrames must be unique by ``scope`` and ``key``. Ids match only within the same scope.
    """
    keys = [*scope, key]
    edges = df.select(
        *map(column, keys),
        posexplode_outer(column(ids_col)).alias("__position", "__id")
    )
    target_names = target_df.select(
        *map(column, scope), column(key).alias("__id"), column(name_col).alias("__name")
    )
    joined = lookup_join(
        edges, target_names, [*scope, "__id"], spread_by=[key, "__position"]
    )
    resolved = joined.groupBy(*map(column, keys)).agg(
        ordered_list("__name", "__position").alias(ids_col)
    )
    return df.drop(ids_col).join(resolved, keys).select(*map(column, df.columns))
