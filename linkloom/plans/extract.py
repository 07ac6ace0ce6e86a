"""Export selected records and all records they link to, directly or transitively."""

from dataclasses import dataclass

from pyspark.sql.functions import col

from linkloom.catalog import RECORD_ID
from linkloom.functions.cells import cell, cell_text
from linkloom.operators.link_graph import compute_link_closure
from linkloom.operators.links import build_link_snapshot
from linkloom.operators.records import with_cells
from linkloom.sources.destination import Destination
from linkloom.sources.exports import Export
from linkloom.sources.landing import Landing


@dataclass(frozen=True)
class RecordFilter:
    """Selects records in ``table_name`` where the text of ``field_name`` exactly matches ``text``."""

    table_name: str
    field_name: str
    text: str


def export_link_closure(
    landing: Landing, record_filter: RecordFilter, destination: Destination
) -> Export:
    """Publish a self-contained extract of the latest run to ``Extract`` as JSON Lines, partitioned by table.

    Every link that resolves in the snapshot also resolves within the extract.
    """
    landing = landing.last_run()
    table = landing.catalog.table(record_filter.table_name)
    matches_filter = (
        cell_text(cell(table.field(record_filter.field_name).name))
        == record_filter.text
    )
    is_selected = ((col("table_id") == table.id) & matches_filter).alias("is_selected")
    snapshot = build_link_snapshot(
        landing.records(), landing.catalog, is_selected, "fields_json"
    )
    closure_df = snapshot.join(
        compute_link_closure(snapshot, col("is_selected")), ["table_id", RECORD_ID]
    )
    export = destination.json_lines("Extract", "table_id")
    export.publish(
        with_cells(closure_df).select("table_id", RECORD_ID, "hops", "cells")
    )
    return export
