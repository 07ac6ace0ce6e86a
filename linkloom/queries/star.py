"""Queries that model the film base as a star schema and report on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from linkloom.catalog import RECORD_ID, FieldKind
from linkloom.functions.cells import (
    cell,
    cell_text,
    decimal_cell,
    text_list,
    typed_cell,
)
from linkloom.functions.readers import CellReader, as_ids, as_text, as_typed
from linkloom.operators import embedded, rollups, star
from linkloom.operators.columns import normalize_headers
from linkloom.operators.merge import MergeMode, union_by_name
from linkloom.operators.records import build_multi_run_columns
from linkloom.plans import star_export
from linkloom.plans.adoption import import_sheets
from linkloom.queries.shared import (
    MOVIES_BRIDGE_SHEET,
    MOVIES_SHEET,
    load_film_base,
    select_and_rename,
    unpivot_tables,
    create_temp_destination,
    create_temp_warehouse,
)
from linkloom.sources.folder import DataFolder
from linkloom.sources.landing import Landing
from linkloom.sources.workbook import Workbook

_RUN_AND_RECORD = ["run_no", RECORD_ID]


def _flatten_snapshots(
    film_base: Landing, table_name: str, cell_reader: CellReader
) -> DataFrame:
    landing = film_base.tables(table_name)
    latest_table = film_base.catalog.table(table_name)
    # Cell text is independent of the declared type, so only the latest schema is needed to read it.
    table_versions = (
        [latest_table] if cell_reader is as_text else landing.catalog.tables
    )
    return landing.snapshot().select(
        *_RUN_AND_RECORD,
        *build_multi_run_columns(table_versions, latest_table.field_names, cell_reader),
    )


def dimension_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the people dimension for each run, excluding list fields."""
    film_base = load_film_base(spark, data_dir)
    people_df = star.build_dimension_table(
        _flatten_snapshots(film_base, "People", as_typed),
        film_base.catalog.table("People"),
    )
    return select_and_rename(
        people_df,
        *_RUN_AND_RECORD,
        person_name="Name",
        born="Born",
        country="Country",
        email="Email",
    )


def bridge_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, title and list fields of each run's movies, with cells read as text."""
    film_base = load_film_base(spark, data_dir)
    projected_df = star.select_bridge_columns(
        _flatten_snapshots(film_base, "Movies", as_text),
        film_base.catalog.table("Movies"),
        _RUN_AND_RECORD,
    )
    normalized_df = normalize_headers(
        projected_df.withColumnRenamed("Director(s)", "Directors")
    )
    return select_and_rename(
        normalized_df, *dict.fromkeys([*_RUN_AND_RECORD, *normalized_df.columns])
    )


def explode_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an id-based bridge table for each run from the Cartesian product of each movie's list fields."""
    film_base = load_film_base(spark, data_dir)
    return select_and_rename(
        star.build_bridge_table(
            _flatten_snapshots(film_base, "Movies", as_ids),
            film_base.catalog.table("Movies"),
            _RUN_AND_RECORD,
        ),
        *_RUN_AND_RECORD,
        title="Title",
        studio_id="Studio",
        actor_id="Actors",
        director_id="Director(s)",
        prequel_id="Sequel Of",
        premiere_id="Premiere",
        genre="Genres",
        owner_id="Owners",
        poster_id="Posters",
        studio_country="Studio Country",
    )


def bridge_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the bridge row count for each table if used as a fact table, without building the bridges."""
    film_base = load_film_base(spark, data_dir)
    return star.forecast_bridge_sizes(film_base.records(), film_base.catalog)


def bridge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose rows in the published bridge sheet do not match their fact row."""
    sheets = DataFolder(spark, data_dir).sheets()
    list_columns = [
        header
        for header in sheets.headers(MOVIES_BRIDGE_SHEET)
        if header not in ("Title", RECORD_ID)
    ]
    return star.audit_bridge(
        sheets.table(MOVIES_SHEET), sheets.sound(MOVIES_BRIDGE_SHEET), list_columns
    )


def list_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every table's list fields to one row per element, so bridge size is the sum of the list lengths."""
    film_base = load_film_base(spark, data_dir)
    return star.build_list_bridges(
        film_base.snapshot_of(lambda field: field.is_list), film_base.catalog
    )


def _publish_star(
    folder: DataFolder, fact_tables: Sequence[str], mode: MergeMode
) -> DataFrame:
    workbook = Workbook(create_temp_destination(folder.spark))
    import_sheets(
        folder.sheets(), workbook, leave_out=[*map(star.bridge_name, fact_tables)]
    )
    star_export.export_star(
        folder.json_landing().last_run(), workbook, fact_tables, mode
    )
    sheets = [((title,), workbook.read(title)) for title in workbook.titles()]
    cells_df = unpivot_tables(folder.spark, ["sheet_title"], sheets)
    return (
        cells_df.where(col("cell_text") != "")
        .groupBy(*cells_df.columns)
        .agg(count("*").alias("n_rows"))
    )


def export_star(
    spark: SparkSession, data_dir: str, fact_tables: Sequence[str] = ("Movies",)
) -> DataFrame:
    """Insert the latest run's new records into the workbook's star schema and count each sheet's cells per record."""
    return _publish_star(
        DataFolder(spark, data_dir), fact_tables, MergeMode.INSERT_ONLY
    )


def export_star_upsert(
    spark: SparkSession, data_dir: str, fact_tables: Sequence[str] = ("Movies",)
) -> DataFrame:
    """Upsert into the workbook's star schema, also updating existing records and their bridge rows."""
    return _publish_star(DataFolder(spark, data_dir), fact_tables, MergeMode.UPSERT)


def export_star_warehouse(
    spark: SparkSession,
    data_dir: str,
    fact_tables: Sequence[str] = ("Movies", "Screenings"),
) -> DataFrame:
    """Load the latest run into the warehouse as a typed star schema and count each table's columns, rows and keys."""
    warehouse = create_temp_warehouse(spark)

    def compute_table_stats(role: str, table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        return df.agg(
            lit(table_name).alias("table_name"),
            lit(role).alias("table_role"),
            lit(len(df.columns)).alias("n_columns"),
            count("*").alias("n_rows"),
            count_distinct(RECORD_ID).alias("n_keys"),
        )

    loads = star_export.export_star_warehouse(
        load_film_base(spark, data_dir), warehouse, fact_tables
    )
    return union_by_name(
        *(compute_table_stats(role, load.table) for role, load in loads)
    )


def star_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, distinct actors and budget by run, studio and genre, without double-counting movies."""
    film_base = load_film_base(spark, data_dir)
    movies_df = film_base.tables("Movies").snapshot(
        text_list(cell("Studio")).alias("studio_id"),
        text_list(cell("Genres")).alias("genre"),
        text_list(cell("Actors")).alias("actors"),
        decimal_cell(cell("Budget"), 2).alias("budget"),
    )
    studios_df = film_base.tables("Studios").snapshot(
        cell_text(cell("Name")).alias("studio_name")
    )
    totals_df = rollups.aggregate_by_list_elements(
        movies_df, ["studio_id", "genre"], "budget", "actors", scope=["run_no"]
    )
    enriched_df = totals_df.join(
        select_and_rename(studios_df, "run_no", "studio_name", studio_id=RECORD_ID),
        ["run_no", "studio_id"],
        "left",
    )
    return select_and_rename(
        enriched_df.fillna(0, ["total"]),
        "run_no",
        "studio_id",
        "genre",
        "studio_name",
        n_movies="n_facts",
        n_actors="n_members",
        total_budget="total",
    )


def backlink_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, release date range and box office of the movies linking to each person, per run."""
    film_base = load_film_base(spark, data_dir)
    movies_df = film_base.tables("Movies").snapshot(
        text_list(cell("Actors")).alias("actors"),
        text_list(cell("Director(s)")).alias("directors"),
        typed_cell(cell("Release Date"), FieldKind.DATE).alias("released"),
        decimal_cell(cell("Box Office"), 2).alias("box_office"),
    )
    totals_df = rollups.aggregate_backlinks(
        film_base.tables("People").records().select(*_RUN_AND_RECORD).distinct(),
        movies_df,
        count_by_link={"actors": "n_acted", "directors": "n_directed"},
        measures={
            "first_release": F.min("released"),
            "last_release": F.max("released"),
            "total_box_office": F.sum("box_office"),
        },
        count_as="n_movies",
        scope=["run_no"],
    )
    return totals_df.fillna(0, ["total_box_office"])


def attachment_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct attachments across all records and runs, as needed for a full backup."""
    film_base = load_film_base(spark, data_dir)
    return embedded.build_attachment_manifest(
        film_base.snapshot_of(embedded.holds_files), film_base.catalog
    )


def collaborator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension table of the users that appear in collaborator fields."""
    film_base = load_film_base(spark, data_dir)
    return embedded.build_collaborator_dimension(
        film_base.snapshot_of(embedded.holds_users), film_base.catalog
    )
