"""Export linked records as tables, and keep those tables up to date."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkloom.catalog import RECORD_ID
from linkloom.errors import LinkloomError
from linkloom.functions.display import (
    DEFAULT_LOCALE,
    DEFAULT_TIME_ZONE,
    DisplayFormatter,
)
from linkloom.operators.merge import MergeMode
from linkloom.operators.star import bridge_name
from linkloom.plans import adoption
from linkloom.plans.consolidation import consolidate_bases
from linkloom.plans.csv_export import export_rendered, parse_comma_separated
from linkloom.plans.settings import ExportSettings, export_from_settings
from linkloom.plans.star_export import export_star
from linkloom.plans.tables import TableReport
from linkloom.plans.takeover import import_plain_files, find_exports
from linkloom.plans.warehouse_export import export_warehouse
from linkloom.queries.index import discover_queries
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.session import build_session
from linkloom.sources.destination import BY_ID, Destination
from linkloom.sources.envelopes import create_landing_from_files
from linkloom.sources.exports import Export
from linkloom.sources.folder import DataFolder
from linkloom.sources.formats import CSV, PARQUET
from linkloom.sources.landing import Landing
from linkloom.sources.schemas import load_catalog, read_schema_files
from linkloom.sources.versions import VersionedTable
from linkloom.sources.warehouse import Warehouse
from linkloom.sources.workbook import Workbook

SUCCESS, FAILURE, SOME_TABLES_REFUSED = 0, 2, 3
_SHEET_FORMATS = {"parquet": PARQUET, "csv": CSV}


def _load_latest_runs(spark: SparkSession, args: argparse.Namespace) -> Landing:
    base_ids = parse_comma_separated(args.bases)
    if not args.schemas:
        return DataFolder(spark, args.source).landing().bases(base_ids).newest_runs()
    catalog = load_catalog(read_schema_files(spark, args.schemas))
    filtered_catalog = catalog.newest().where(lambda table: table.base_id in base_ids)
    return create_landing_from_files(spark, args.source, filtered_catalog).bases(
        base_ids
    )


def _print_reports(reports: Sequence[TableReport]) -> int:
    for report in reports:
        print(report)
    return SOME_TABLES_REFUSED if any(report.refusal for report in reports) else SUCCESS


def _export_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the newest run as CSV: JSON bases with links as names, display-text bases verbatim."""
    required = {"base_ids": args.bases, "destination": args.destination}
    optional = {
        "merge_mode": args.mode,
        "key_column": args.key,
        "layout": args.layout,
        "run_id": args.run_id,
    }
    settings = ExportSettings.parse(required | optional)
    return _print_reports(
        export_from_settings(_load_latest_runs(spark, args), settings)
    )


def _export_rendered_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the newest run of JSON bases as display-text CSV."""
    formatter = DisplayFormatter.of(spark, args.locale, args.time_zone, args.decorated)
    landing = _load_latest_runs(spark, args)
    destination = Destination(spark, args.destination, args.run_id)
    reports = export_rendered(
        landing,
        destination,
        formatter,
        layout=args.layout or BY_ID,
        mode=args.mode,
        key=args.key,
    )
    return _print_reports(reports)


def _export_star_schema(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the newest run as a star schema in a workbook."""
    workbook = Workbook(
        Destination(spark, args.destination, args.run_id), _SHEET_FORMATS[args.format]
    )
    landing = _load_latest_runs(spark, args)
    fact_tables = parse_comma_separated(args.facts)
    return _print_reports(
        export_star(
            landing, workbook, fact_tables, args.mode, args.key, not args.no_lookups
        )
    )


def _load_warehouse(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive the newest run as JSON lines, and load each archive as a warehouse table."""
    landing = _load_latest_runs(spark, args)
    destination = Destination(spark, args.destination, args.run_id)
    warehouse = Warehouse(spark, args.namespace, args.location)
    reports, loads = export_warehouse(
        landing, destination, warehouse, args.mode, args.key
    )
    for load in loads:
        print(load)
    return _print_reports(reports)


def _import_legacy_exports(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take over the earlier exports that a data folder lists."""
    folder = DataFolder(spark, args.source)
    destination = Destination(spark, args.destination)
    bridge_names = [*map(bridge_name, parse_comma_separated(args.facts))]
    adoption.import_csv_files(folder.csv_files(), destination, folder.catalog.base_ids)
    adoption.import_sheets(
        folder.sheets(),
        Workbook(destination, _SHEET_FORMATS[args.format]),
        bridge_names,
    )
    adoption.import_archives(folder.archive_lines(), destination)
    return SUCCESS


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query; show the start of its result or save all of it."""
    result = discover_queries()[args.name](spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return SUCCESS


def _migrate_plain_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Turn the plain CSV and JSON files at a destination into exports, setting repeated and damaged lines aside."""
    destination = Destination(spark, args.destination)
    with ScratchDir(spark) as scratch:
        lines = import_plain_files(
            destination, find_exports(destination), scratch, args.key
        )
        for status, n_lines in sorted(lines.groupBy("line_status").count().collect()):
            print(f"{status}: {n_lines} lines")
    return SUCCESS


def _consolidate_tables(spark: SparkSession, args: argparse.Namespace) -> int:
    """Combine the same-named tables of the bases into one warehouse table each."""
    warehouse = Warehouse(spark, args.namespace, args.location)
    result = consolidate_bases(
        DataFolder(spark, args.source).landing(),
        warehouse,
        parse_comma_separated(args.bases),
    )
    for line in [*result.loads.values(), *result.problems()]:
        print(line)
    return SOME_TABLES_REFUSED if result.refused or result.unfetched else SUCCESS


def _list_stale_versions(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print a table's replaced and abandoned versions, which may be expired."""
    for table in (
        Export(spark, args.table, PARQUET),
        VersionedTable(spark, args.table),
    ):
        for path in table.stale_folders():
            print(path)
    return SUCCESS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    def add_export_command(
        name: str, handler, default_mode: MergeMode | None
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--source",
            required=True,
            help="a data folder, or with --schemas a folder of envelopes",
        )
        subparser.add_argument(
            "--schemas",
            help="the folder of schema files that goes with a folder of envelopes",
        )
        subparser.add_argument(
            "--bases", required=True, help="comma-separated base ids"
        )
        subparser.add_argument(
            "--destination", required=True, help="a folder or bucket URI"
        )
        subparser.add_argument(
            "--mode", choices=[mode.value for mode in MergeMode], default=default_mode
        )
        subparser.add_argument(
            "--key", default=RECORD_ID, help="the name of the exported id column"
        )
        subparser.add_argument(
            "--run-id",
            help="shared by all attempts at a run, so that a retry clears up after them",
        )
        return subparser

    csv = add_export_command("csv", _export_csv, None)
    rendered = add_export_command(
        "rendered", _export_rendered_csv, MergeMode.INSERT_ONLY
    )
    for subparser in (csv, rendered):
        subparser.add_argument(
            "--layout",
            help="a path template over {base_id}, {table_id} and {table_name}",
        )
    rendered.add_argument("--locale", default=DEFAULT_LOCALE)
    rendered.add_argument("--time-zone", default=DEFAULT_TIME_ZONE)
    rendered.add_argument(
        "--decorated",
        action="store_true",
        help="add currency and percent signs, and list quoting",
    )
    star = add_export_command("star", _export_star_schema, MergeMode.INSERT_ONLY)
    star.add_argument(
        "--no-lookups",
        action="store_true",
        help="leave lookup fields out of the bridges",
    )
    warehouse = add_export_command("warehouse", _load_warehouse, MergeMode.INSERT_ONLY)

    adopt = add_command("adopt", _import_legacy_exports)
    adopt.add_argument("--source", required=True, help="a data folder")
    adopt.add_argument("--destination", required=True, help="a folder or bucket URI")
    for subparser in (star, adopt):
        subparser.add_argument(
            "--facts", required=True, help="comma-separated names of the fact tables"
        )
        subparser.add_argument(
            "--format",
            choices=list(_SHEET_FORMATS),
            default="parquet",
            help="of the workbook's sheets",
        )

    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--source", required=True, help="a data folder")
    query.add_argument("--output", help="a new folder for the result, as Parquet")

    take_over = add_command("take-over", _migrate_plain_files)
    take_over.add_argument(
        "--destination", required=True, help="a folder or bucket URI"
    )
    take_over.add_argument(
        "--key", default=RECORD_ID, help="the name of the files' id column"
    )
    consolidate = add_command("consolidate", _consolidate_tables)
    consolidate.add_argument("--source", required=True, help="a data folder")
    consolidate.add_argument("--bases", required=True, help="comma-separated base ids")
    for subparser in (warehouse, consolidate):
        subparser.add_argument("--namespace", required=True)
        subparser.add_argument(
            "--location",
            help="where the tables' files go, if not the catalog's default",
        )
    add_command("stale", _list_stale_versions).add_argument(
        "table", help="the path of an export or of a stream's table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        return args.action(build_session(), args)
    except LinkloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return FAILURE
