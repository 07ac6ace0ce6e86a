"""Queries that resolve links to names and validate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, flatten, struct

from linkloom.catalog import RECORD_ID, RECORD_KEY, Catalog
from linkloom.functions.cells import cell, cell_text
from linkloom.functions.readers import as_json
from linkloom.operators import display, link_checks, links
from linkloom.operators.links import (
    build_json_array,
    build_link_snapshot,
    get_linked_names,
)
from linkloom.queries.shared import load_film_base
from linkloom.sources.folder import DataFolder
from linkloom.sources.landing import Landing


def _filter_by_table(df: DataFrame, landing: Landing, table_name: str) -> DataFrame:
    return df.where(col("table_id") == landing.catalog.table(table_name).id)


def _restrict_catalog_links(landing: Landing, *link_fields: tuple[str, str]) -> Catalog:
    """Return the catalog with its links restricted to the given ``(table name, field name)`` pairs."""
    selected_fields = {
        (landing.catalog.table(table_name).id, field_name)
        for table_name, field_name in link_fields
    }
    return landing.catalog.narrowed(
        lambda table, field: (table.id, field.name) in selected_fields
    )


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's movies with the ids in every link field resolved to the linked records' names."""
    film_base = load_film_base(spark, data_dir)
    link_fields = {
        "studio": "Studio",
        "actors": "Actors",
        "directors": "Director(s)",
        "sequel_of": "Sequel Of",
        "premiere": "Premiere",
    }
    catalog = _restrict_catalog_links(
        film_base, *(("Movies", name) for name in link_fields.values())
    )
    snapshot_df = build_link_snapshot(
        film_base.records(),
        catalog,
        cell_text(cell("Title")).alias("title"),
        read_name=as_json,
    )
    name_columns = [
        build_json_array(get_linked_names(field)).alias(alias)
        for alias, field in link_fields.items()
    ]
    return links.resolve_links(
        _filter_by_table(snapshot_df, film_base, "Movies"), snapshot_df
    ).select("run_no", RECORD_ID, "title", *name_columns)


def link_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per link in the film base, with the target's id and name."""
    film_base = load_film_base(spark, data_dir)
    snapshot_df = build_link_snapshot(film_base.records(), film_base.catalog)
    edges_df = links.join_link_targets(links.build_link_edges(snapshot_df), snapshot_df)
    return edges_df.select(
        *RECORD_KEY,
        "field_name",
        "link_position",
        "target_id",
        "target_found",
        "target_name"
    )


def replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows with ``actors`` replaced by the names resolved from the latest run."""
    folder = DataFolder(spark, data_dir)
    film_base = folder.json_landing().last_run().tables("Movies", "People")
    snapshot_df = build_link_snapshot(
        film_base.records(),
        _restrict_catalog_links(film_base, ("Movies", "Actors")),
        read_name=as_json,
    )
    movies_df = links.resolve_links(
        _filter_by_table(snapshot_df, film_base, "Movies"), snapshot_df
    )
    warehouse_df = folder.table("warehouse_movies").select(
        "row_id", RECORD_ID, "title", "actors", "status"
    )
    return links.replace_column(
        warehouse_df,
        movies_df.withColumn("actors", build_json_array(get_linked_names("Actors"))),
        "actors",
    )


def resolve_two_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's screenings with their movie titles and those movies' studio names."""
    film_base = load_film_base(spark, data_dir).tables(
        "Screenings", "Movies", "Studios"
    )
    catalog = _restrict_catalog_links(
        film_base, ("Screenings", "Movie"), ("Movies", "Studio")
    )
    snapshot_df = build_link_snapshot(film_base.records(), catalog, read_name=as_json)
    # Resolve the second hop (movie to studio) once per movie and carry the result in its name column.
    movie_details = struct(
        col("name").alias("title"), get_linked_names("Studio").alias("studios")
    )
    movies_df = links.resolve_links(
        _filter_by_table(snapshot_df, film_base, "Movies"), snapshot_df
    ).withColumn("name", movie_details)
    linked_movies = get_linked_names("Movie")
    return links.resolve_links(
        _filter_by_table(snapshot_df, film_base, "Screenings"), movies_df
    ).select(
        "run_no",
        RECORD_ID,
        build_json_array(linked_movies["title"]).alias("movie_titles"),
        build_json_array(flatten(array_compact(linked_movies["studios"]))).alias(
            "studio_names"
        ),
    )


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling, unnamed and duplicate links per run and link field."""
    film_base = load_film_base(spark, data_dir)
    return link_checks.check_link_integrity(
        build_link_snapshot(film_base.records(), film_base.catalog), film_base.catalog
    )


def inverse_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bidirectional links that are present on only one side."""
    film_base = load_film_base(spark, data_dir)
    return link_checks.find_inverse_link_mismatches(
        film_base.records(), film_base.catalog
    )


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple records, which would be ambiguous join keys in a name-based bridge table."""
    film_base = load_film_base(spark, data_dir)
    return link_checks.find_ambiguous_names(
        build_link_snapshot(film_base.records(), film_base.catalog)
    )


def stale_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose ingested lookup value differs from the value derived from their links."""
    film_base = load_film_base(spark, data_dir)
    return link_checks.find_stale_lookups(film_base.records(), film_base.catalog)


def approx_hot_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records targeted by at least 1% of a field's links; renaming them would rewrite the most rows."""
    film_base = load_film_base(spark, data_dir)
    return link_checks.find_hot_link_targets(
        film_base.records(), film_base.catalog, share=0.01
    )


def relink_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the names in display-text link cells back to record ids where the match is unambiguous."""
    text_landing = DataFolder(spark, data_dir).text_landing()
    return display.relink_display_names(text_landing.records(), text_landing.catalog)
