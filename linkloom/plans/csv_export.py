"""Export every table of one or more bases as CSV with a header row, merging into existing exports.

Each job processes all runs in the given landing, with the same result as applying them in order.
Pass ``landing.last_run()`` to export only the latest snapshot. The wrapper jobs forward their
``options`` to ``export_csv``.
"""

from collections.abc import Sequence

from linkloom.catalog import RECORD_ID
from linkloom.functions.display import DisplayFormatter
from linkloom.operators.columns import normalize_headers
from linkloom.operators.merge import MergeMode
from linkloom.plans.staging import RESOLVED_TEXT, TEXT, CellStyle, StagedRuns
from linkloom.plans.tables import TableReport, TableSync
from linkloom.runtime.scratch import ScratchDir
from linkloom.sources.destination import (
    BY_BASE,
    BY_ID,
    BY_NAME_AND_ID,
    Destination,
    require_valid_layout,
    get_table_path,
)
from linkloom.sources.landing import Landing


def parse_comma_separated(text: str) -> list[str]:
    return list(dict.fromkeys(item.strip() for item in text.split(",") if item.strip()))


def export_csv(
    landing: Landing,
    destination: Destination,
    style: CellStyle,
    layout: str = BY_ID,
    mode: MergeMode = MergeMode.INSERT_ONLY,
    key: str = RECORD_ID,
    only: Sequence[str] = (),
) -> list[TableReport]:
    """Export all declared tables, or those named in ``only``, with normalized headers.

    Tables with header collisions are rejected and reported. Malformed rows are quarantined.
    """
    require_valid_layout(layout)
    tables = (landing.tables(*only) if only else landing).catalog.tables
    required_ids = {table.id for table in tables} | {
        link.linked_table_id for table in tables for link in table.links
    }
    sync = TableSync(
        export_of=lambda table: destination.csv(get_table_path(layout, table)),
        shape=lambda df, _: normalize_headers(df),
        mode=mode,
        key=key,
    )
    with ScratchDir(landing.spark) as scratch:
        staged = StagedRuns(
            landing.declared(lambda table: table.id in required_ids),
            scratch,
            style,
            tables,
        )
        return sync.run(staged, tables, destination)


def export_resolved(
    landing: Landing, destination: Destination, **options
) -> list[TableReport]:
    """Upsert records with JSON cells as text and links resolved to JSON lists of names."""
    defaults = {"layout": BY_NAME_AND_ID, "mode": MergeMode.UPSERT}
    return export_csv(landing, destination, RESOLVED_TEXT, **(defaults | options))


def export_strings(
    landing: Landing, destination: Destination, **options
) -> list[TableReport]:
    """Insert new records verbatim from bases that landed as display text."""
    return export_csv(landing, destination, TEXT, **options)


def export_rendered(
    landing: Landing, destination: Destination, formatter: DisplayFormatter, **options
) -> list[TableReport]:
    """Insert new records, rendering JSON cells as display text and links as the linked records' names."""
    return export_csv(landing, destination, CellStyle.rendered(formatter), **options)


def export_bases(
    landing: Landing, destination: Destination, base_ids: str, **options
) -> list[TableReport]:
    """Run ``export_strings`` for the comma-separated ``base_ids``, writing each base under its own prefix."""
    return export_strings(
        landing.bases(parse_comma_separated(base_ids)),
        destination,
        **({"layout": BY_BASE} | options)
    )
