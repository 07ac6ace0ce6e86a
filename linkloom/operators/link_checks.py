"""Data quality checks for links, run before their ids are resolved to names."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from linkloom.catalog import (
    FIELD_KEY,
    RECORD_ID,
    RECORD_KEY,
    TABLE_KEY,
    Catalog,
    Field,
    Table,
)
from linkloom.functions.aggregates import ordered_list
from linkloom.functions.cells import cell, cell_json, select_cells, text_list
from linkloom.functions.dispatch import matches_kind_column
from linkloom.operators.links import (
    TARGET_KEY,
    as_targets,
    build_json_array,
    explode_link_cells,
    build_link_edges,
    build_link_snapshot,
    with_links,
)
from linkloom.operators.records import build_declared_fields_df, deduplicate_records
from linkloom.operators.skew import lookup_join
from linkloom.runtime.metadata import broadcast_if_small, create_local_df
from linkloom.runtime.scratch import stored


def check_link_integrity(snapshot: DataFrame, catalog: Catalog) -> DataFrame:
    """Count dangling, unnamed and duplicate links per run and declared link field."""
    n_ids = size("ids")
    cell_counts = (
        explode_link_cells(snapshot)
        .groupBy(*FIELD_KEY)
        .agg(
            count("*").alias("n_records"),
            count_if(n_ids == 0).alias("n_unlinked"),
            F.sum(n_ids).alias("n_links"),
            F.sum(n_ids - size(array_distinct("ids"))).alias("n_repeated"),
        )
    )
    # Pre-aggregate by target so that a hot key does not skew the join.
    target_counts = (
        build_link_edges(snapshot)
        .groupBy(*FIELD_KEY, "linked_table_id", "target_id")
        .count()
    )
    violations = (
        target_counts.join(
            as_targets(snapshot, isnull("name").alias("is_unnamed")), TARGET_KEY, "left"
        )
        .groupBy(*FIELD_KEY)
        .agg(
            F.sum(when(isnull("is_unnamed"), col("count"))).alias("n_dangling"),
            F.sum(when(col("is_unnamed"), col("count"))).alias("n_unnamed"),
        )
    )
    fields = build_declared_fields_df(
        snapshot.sparkSession, catalog, lambda field: field.is_link
    )
    count_cols = [
        "n_records",
        "n_unlinked",
        "n_links",
        "n_dangling",
        "n_unnamed",
        "n_repeated",
    ]
    report = fields.join(cell_counts, FIELD_KEY, "left").join(
        violations, FIELD_KEY, "left"
    )
    return report.select(*FIELD_KEY, *count_cols).fillna(0, count_cols)


def find_inverse_link_mismatches(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Find links in two-way fields that have no inverse, flagged as ``missing_target`` or ``missing_inverse``."""
    pairs = [
        (table, field, inverse)
        for table, field in catalog.fields(lambda field: field.is_link)
        if (target := catalog.target_of(table, field))
        and (inverse := target.field_by_id(field.inverse_field_id))
    ]
    paired_fields = {link_field for _, *fields in pairs for link_field in fields}
    snapshot = build_link_snapshot(
        records, catalog.narrowed(lambda _, field: field in paired_fields)
    )
    inverses = create_local_df(
        records.sparkSession,
        (
            (table.run_no, table.id, field.name, inverse.name)
            for table, field, inverse in pairs
        ),
        "run_no bigint, table_id string, field_name string, inverse_name string",
    )
    edges = explode_link_cells(snapshot).withColumn(
        "target_id", explode(array_distinct("ids"))
    )
    forward = edges.join(broadcast_if_small(inverses), FIELD_KEY)
    backward = as_targets(
        edges,
        col("field_name").alias("inverse_name"),
        col("target_id").alias(RECORD_ID),
    )
    # Joining on both endpoints of a link makes the join key unique on each side.
    unmatched = forward.join(backward, [*TARGET_KEY, "inverse_name", RECORD_ID], "anti")
    targets = as_targets(snapshot, lit("missing_inverse").alias("problem"))
    mismatches = lookup_join(
        unmatched, targets, TARGET_KEY, spread_by=[RECORD_ID], key_source=forward
    )
    return mismatches.fillna("missing_target", ["problem"]).select(
        *RECORD_KEY, "field_name", "target_id", "problem"
    )


def find_ambiguous_names(snapshot: DataFrame) -> DataFrame:
    """Find names shared by multiple records in a table, with their total incoming link count."""
    incoming = (
        build_link_edges(snapshot)
        .groupBy("run_no", "linked_table_id", "target_id")
        .count()
        .toDF(*RECORD_KEY, "n_links")
    )
    return (
        snapshot.where(isnotnull("name"))
        .join(incoming, RECORD_KEY, "left")
        .groupBy(*TABLE_KEY, col("name").alias("primary_text"))
        .agg(
            count("*").alias("n_records"),
            F.min(RECORD_ID).alias("first_record_id"),
            coalesce(F.sum("n_links"), lit(0)).alias("n_links"),
        )
        .where(col("n_records") > 1)
    )


class _LookupSpec(NamedTuple):
    """A lookup field, the link field it follows, and its source table and field."""

    run_no: int
    table_id: str
    field_name: str
    link_name: str | None
    linked_table_id: str | None
    source: str | None
    kind: str


def _resolve_lookup_spec(catalog: Catalog, table: Table, lookup: Field) -> _LookupSpec:
    link = table.field_by_id(lookup.lookup_link_id)
    target = link and catalog.target_of(table, link)
    source = target and target.field_by_id(lookup.lookup_source_id)
    lookup_path = (link and link.name, target and target.id, source and source.name)
    return _LookupSpec(
        table.run_no, table.id, lookup.name, *lookup_path, lookup.kind.value
    )


def find_stale_lookups(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Find lookup cells whose ``stored_list`` differs from the ``expected_list`` recomputed from their links."""
    specs = [
        _resolve_lookup_spec(catalog, table, field)
        for table, field in catalog.fields(lambda field: field.is_lookup)
    ]
    lookups = create_local_df(
        records.sparkSession,
        specs,
        "run_no bigint, table_id string, field_name string, "
        "link_name string, linked_table_id string, source string, kind string",
    )
    table_ids = {
        table_id for spec in specs for table_id in (spec.table_id, spec.linked_table_id)
    } - {None}
    field_names = {
        name
        for spec in specs
        for name in (spec.field_name, spec.link_name, spec.source)
    } - {None}
    snapshot = stored(
        deduplicate_records(
            records.where(col("table_id").isin(sorted(table_ids))),
            select_cells(field_names),
        )
    )

    lookup_records = snapshot.join(broadcast_if_small(lookups), TABLE_KEY)
    sources = lookups.select(
        "run_no", col("linked_table_id").alias("table_id"), "source"
    ).distinct()
    source_values = as_targets(
        snapshot.join(broadcast_if_small(sources), TABLE_KEY),
        "source",
        cell_json(cell(col("source"))).alias("value"),
    )
    lookup_key = [*RECORD_KEY, "field_name"]
    target_ids = posexplode_outer(text_list(cell(col("link_name")))).alias(
        "position", "target_id"
    )
    edges = lookup_records.select(*lookup_key, "linked_table_id", "source", target_ids)
    expected = (
        lookup_join(
            edges,
            source_values,
            [*TARGET_KEY, "source"],
            spread_by=[RECORD_ID, "position"],
        )
        .groupBy(*lookup_key)
        .agg(
            build_json_array(array_compact(ordered_list("value", "position"))).alias(
                "expected_list"
            )
        )
    )
    stored_cell = cell(col("field_name"))
    stored_list = when(
        matches_kind_column(stored_cell, col("kind")), cell_json(stored_cell)
    ).otherwise("[]")
    actual = lookup_records.select(*lookup_key, stored_list.alias("stored_list"))
    return actual.join(expected, lookup_key).where(
        col("stored_list") != col("expected_list")
    )


def find_hot_link_targets(
    records: DataFrame, catalog: Catalog, share: float = 0.01
) -> DataFrame:
    """Find the target ids that account for approximately ``share`` or more of each link field's links.

    Every id at or above ``share`` is reported, and none below half of it. Only one frequent-items
    sketch per field and task is shuffled, sized to keep its error under a quarter of ``share``.
    """
    top_k = int(2 / share)
    max_items_tracked = int(40 / share)
    sketch = call_function(
        "approx_top_k", col("target_id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        build_link_edges(with_links(records, catalog))
        .groupBy("table_id", "field_name")
        .agg(count("*").alias("n_links"), sketch.alias("top"))
        .select("*", inline("top").alias("target_id", "approx_count"))
        .where(col("approx_count") >= 0.75 * share * col("n_links"))
        .select("table_id", "field_name", "target_id", "n_links", "approx_count")
    )
