"""Entry point for the CSV exports of all configured bases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

from linkloom.catalog import RECORD_ID
from linkloom.errors import SettingsError
from linkloom.functions.names import header_name
from linkloom.operators.merge import MergeMode
from linkloom.plans.adoption import import_csv_files
from linkloom.plans.csv_export import (
    export_bases,
    export_resolved,
    parse_comma_separated,
)
from linkloom.plans.tables import TableReport
from linkloom.runtime.parallel import map_parallel
from linkloom.sources.destination import Destination, require_valid_layout
from linkloom.sources.landing import Landing
from linkloom.sources.legacy import TabularFiles


@dataclass(frozen=True)
class ExportSettings:
    """Configuration for a CSV export job.

    If ``merge_mode`` is unset, JSON bases are upserted and display-text bases are insert-only.
    ``layout`` is a path template that overrides the default for each kind of base.
    """

    base_ids: tuple[str, ...]
    destination: str
    merge_mode: MergeMode | None = None
    key_column: str = RECORD_ID
    layout: str | None = None
    run_id: str | None = None

    @classmethod
    def parse(cls, values: Mapping[str, str | None]) -> ExportSettings:
        """Parse settings from strings, with comma-separated ``base_ids``. Reject unknown or missing settings."""
        if unknown := sorted(set(values) - {field.name for field in fields(cls)}):
            raise SettingsError(f"unknown settings: {unknown}")
        provided = {
            name: value.strip()
            for name, value in values.items()
            if value and value.strip(", \t")
        }
        if missing := [
            name for name in ("base_ids", "destination") if name not in provided
        ]:
            raise SettingsError(f"missing settings: {missing}")
        mode = provided.get("merge_mode")
        key = provided.get("key_column", RECORD_ID)
        if mode not in (None, *MergeMode):
            raise SettingsError(
                f"unknown merge mode {mode!r}; choose from {[member.value for member in MergeMode]}"
            )
        if key != header_name(key):
            raise SettingsError(
                f"the key column must be a normalised header, such as {header_name(key)!r}"
            )
        if layout := provided.get("layout"):
            require_valid_layout(layout)
        base_ids = tuple(parse_comma_separated(provided["base_ids"]))
        return cls(
            base_ids,
            provided["destination"],
            mode and MergeMode(mode),
            key,
            layout,
            provided.get("run_id"),
        )


def export_from_settings(
    landing: Landing, settings: ExportSettings, legacy_files: TabularFiles | None = None
) -> list[TableReport]:
    """Export the latest run of each configured base, using the exporter for its cell format.

    The CSV files in ``legacy_files``, if given, are imported first. An unknown base fails before any write.
    """
    landing = landing.bases(settings.base_ids).newest_runs()
    destination = Destination(landing.spark, settings.destination, settings.run_id)
    if legacy_files:
        import_csv_files(legacy_files, destination, settings.base_ids)
    overrides = {
        "key": settings.key_column,
        "mode": settings.merge_mode,
        "layout": settings.layout,
    }
    options = {name: value for name, value in overrides.items() if value}

    def export(cell_format: str) -> list[TableReport]:
        bases = landing.declared(lambda table: table.cell_format == cell_format)
        if cell_format == "json":
            return export_resolved(bases, destination, **options)
        return export_bases(
            bases, destination, ",".join(bases.catalog.base_ids), **options
        )

    cell_formats = sorted({table.cell_format for table in landing.catalog.tables})
    return [
        report
        for reports in map_parallel(landing.spark, export, cell_formats)
        for report in reports
    ]
