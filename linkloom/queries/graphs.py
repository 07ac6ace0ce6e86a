"""Multi-hop graph queries over the links in the latest run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from linkloom.catalog import RECORD_ID
from linkloom.functions.cells import cell, decimal_cell, text_list
from linkloom.operators import link_graph
from linkloom.operators.links import build_link_snapshot
from linkloom.plans import extract
from linkloom.queries.shared import load_film_base, create_temp_destination

MOVIES_BEING_FILMED = extract.RecordFilter("Movies", "Status", "Filming")


def self_link_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record's root, if it has one, and depth along self-links such as sequel, agent and parent."""
    film_base = load_film_base(spark, data_dir).last_run()
    self_linked = film_base.declared(
        lambda table: any(link.linked_table_id == table.id for link in table.links)
    )
    catalog = self_linked.catalog.narrowed(
        lambda table, field: field.linked_table_id == table.id
    )
    return link_graph.find_self_link_roots(
        build_link_snapshot(self_linked.records(), catalog)
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the movie count and budget for each studio, including all of its descendants."""
    film_base = load_film_base(spark, data_dir).last_run()
    studios_df = film_base.tables("Studios").snapshot(
        get(text_list(cell("Parent")), 0).alias("parent_id")
    )
    movies_df = film_base.tables("Movies").snapshot(
        get(text_list(cell("Studio")), 0).alias("member_id"),
        decimal_cell(cell("Budget"), 2).alias("total_budget"),
    )
    totals_df = link_graph.roll_up_hierarchy(studios_df, movies_df, ["total_budget"])
    return totals_df.withColumnsRenamed(
        {"n_members": "n_studios", "n_facts": "n_movies"}
    )


def linked_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph, which can be used to split a base."""
    film_base = load_film_base(spark, data_dir).last_run()
    components_df = link_graph.find_connected_components(
        build_link_snapshot(film_base.records(), film_base.catalog)
    )
    return components_df.where(col("table_id").isin(film_base.catalog.table_ids))


def export_link_closure(
    spark: SparkSession,
    data_dir: str,
    record_filter: extract.RecordFilter = MOVIES_BEING_FILMED,
) -> DataFrame:
    """Export the matching records and the transitive closure of their links, then list the exported records."""
    export = extract.export_link_closure(
        load_film_base(spark, data_dir), record_filter, create_temp_destination(spark)
    )
    return export.read().select("table_id", RECORD_ID, "hops")
