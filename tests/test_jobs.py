"""Test export jobs on a small synthetic library dataset: initial loads, incremental loads and reruns."""

import csv
import io
import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import count, raise_error, when

from linkloom import cli
from linkloom.catalog import Field, Table
from linkloom.errors import NameCollisionError, NotFoundError, SettingsError
from linkloom.functions.aggregates import ordered_list
from linkloom.operators.columns import melt
from linkloom.operators.merge import MergeMode
from linkloom.operators.records import build_multi_run_columns
from linkloom.plans.adoption import (
    import_archives,
    import_csv_files,
    merge_renamed_exports,
)
from linkloom.plans.consolidation import consolidate_bases
from linkloom.plans.csv_export import export_resolved
from linkloom.plans.extract import RecordFilter, export_link_closure
from linkloom.plans.purge import make_export_purge_target, purge_deleted_records
from linkloom.plans.settings import ExportSettings, export_from_settings
from linkloom.plans.star_export import export_star, export_star_warehouse
from linkloom.plans.sync import SyncResult
from linkloom.plans.warehouse_export import export_warehouse
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.session import session_settings
from linkloom.sources import plain
from linkloom.sources.folder import DataFolder
from linkloom.sources.formats import CSV, PARQUET
from linkloom.sources.workbook import Workbook
from tests.model.legacy import renamed_export_merge
from tests.support import AUTHORS, BOOKS, assert_rows_equal, create_df, create_landing

LATER_BOOKS = replace(BOOKS, run_no=2)
LATER_AUTHORS = replace(AUTHORS, run_no=2)


@pytest.fixture
def library(spark):
    return create_landing(
        spark,
        [BOOKS, AUTHORS, LATER_BOOKS, LATER_AUTHORS],
        (BOOKS, "b1", '{"Name": "cut'),
        (
            BOOKS,
            "b1",
            {
                "Name": "Tides",
                "Page Count": 90,
                "Author(s)": ["a2", "a1", "gone"],
                "Tags": ["x", "y"],
            },
        ),
        (BOOKS, "b2", {"Name": "Dunes"}),
        (AUTHORS, "a1", {"Author": "Ada"}),
        (AUTHORS, "a2", {"Author": "Bo", "Born": "1950-01-02"}),
        (LATER_BOOKS, "b1", {"Name": "Tides II"}),
        (LATER_BOOKS, "b3", {"Name": "Reefs", "Author(s)": ["a1", "a1"]}),
        (LATER_AUTHORS, "a1", {"Author": "Ada L."}),
    )


def test_resolved_export_handles_initial_load_incremental_load_and_rerun(
    library, destination
):
    reports = [
        export_resolved(library.runs(run_no), destination, key="id")[0]
        for run_no in (1, 2, 2)
    ]
    assert [report.result for report in reports] == [
        SyncResult("created", 2, 2, 0, 2),
        SyncResult("merged", 2, 1, 1, 3),
        SyncResult("merged", 2, 0, 0, 3),
    ]
    books_df = destination.csv("Tables/Books/books.csv").read()
    assert books_df.columns == ["name", "page_count", "author(s)", "tags", "id"]
    assert_rows_equal(
        books_df,
        [
            ("Tides II", "90", "[]", '["x","y"]', "b1"),
            ("Dunes", None, "[]", None, "b2"),
            ("Reefs", None, '["Ada L.","Ada L."]', None, "b3"),
        ],
    )
    assert_rows_equal(
        destination.quarantined("json_records").select("record_id", "fields_json"),
        [("b1", '{"Name": "cut')],
    )


def test_header_collision_rejects_only_the_affected_table(spark, destination):
    colliding_table = replace(
        BOOKS,
        fields=(Field("Name", "singleLineText"), Field("Record ID", "singleLineText")),
    )
    rejected, exported = export_resolved(
        create_landing(spark, [colliding_table, AUTHORS], (colliding_table, "b1", {})),
        destination,
    )
    assert "'Record ID', 'record_id'" in rejected.refusal
    assert not rejected.export.exists()
    [empty_file] = Path(exported.export.path).glob("part-*")
    assert empty_file.read_text() == "author,born,record_id\n"


@pytest.mark.parametrize("file_format", [PARQUET, CSV], ids=["parquet", "csv"])
def test_bridge_table_retains_all_rows_across_runs(library, destination, file_format):
    workbook = Workbook(destination, file_format)
    for run_no in (1, 2, 2):
        export_star(library.runs(run_no), workbook, ["Books"])
    assert workbook.titles() == ["Authors", "Books", "Books JOIN"]
    assert_rows_equal(
        workbook.read("Authors"), [("Ada", None, "a1"), ("Bo", "1950-01-02", "a2")]
    )
    tides_rows = [
        ("Tides", author, tag, "b1") for author in ("Bo", "Ada", None) for tag in "xy"
    ]
    assert_rows_equal(
        workbook.read("Books JOIN"),
        [
            *tides_rows,
            ("Dunes", None, None, "b2"),
            *[("Reefs", "Ada L.", None, "b3")] * 2,
        ],
    )


def test_lookups_can_be_excluded_from_bridge_table(spark, destination):
    books = replace(
        BOOKS,
        fields=(
            BOOKS.primary,
            BOOKS.field("Tags"),
            Field("Lands", "multipleLookupValues"),
        ),
    )
    landing = create_landing(
        spark,
        [books],
        (books, "b1", {"Name": "Tides", "Tags": ["x"], "Lands": ["here", "there"]}),
    )
    export_star(
        landing, workbook := Workbook(destination), ["Books"], bridge_lookups=False
    )
    assert "Lands" in workbook.read("Books").columns
    assert_rows_equal(workbook.read("Books JOIN"), [("Tides", "x", "b1")])


def test_star_export_rejects_unknown_fact_tables_and_bridge_name_collisions(
    spark, library, destination
):
    with pytest.raises(NotFoundError):
        export_star(library, Workbook(destination), ["Films"])
    with pytest.raises(NameCollisionError):
        export_star(
            create_landing(spark, [BOOKS, replace(AUTHORS, name="Books JOIN")]),
            Workbook(destination),
            ["Books"],
        )
    assert not Path(destination.root).exists()


def test_warehouse_star_schema_is_typed_and_overwritten_on_reload(library, warehouse):
    export_star_warehouse(library, warehouse, ["Books"])
    loads = export_star_warehouse(library, warehouse, ["Books"])
    assert [(role, load.action, load.rows_total) for role, load in loads] == [
        ("fact", "replaced", 2),
        ("bridge", "replaced", 3),
        ("dimension", "replaced", 1),
    ]
    assert [dtype for _, dtype in warehouse.read("Books").dtypes][:3] == [
        "string",
        "bigint",
        "array<string>",
    ]
    assert_rows_equal(
        warehouse.read("Books JOIN").select("author_s_"),
        [[None], ["Ada L."], ["Ada L."]],
    )


@pytest.mark.parametrize(
    ("mode", "name"), [(MergeMode.INSERT_ONLY, "Tides"), (MergeMode.UPSERT, "Tides II")]
)
def test_warehouse_reload_from_archive_is_idempotent(
    library, destination, warehouse, mode, name
):
    loads = [
        export_warehouse(library.runs(run_no), destination, warehouse, mode, "id")[1][0]
        for run_no in (1, 2, 2)
    ]
    assert [(load.action, load.rows_loaded) for load in loads] == [
        ("created", 2),
        ("replaced", 3),
        ("replaced", 3),
    ]
    books_df = warehouse.read("Books").select("id", "name", "page_count")
    assert_rows_equal(
        books_df, [("b1", name, 90), ("b2", "Dunes", None), ("b3", "Reefs", None)]
    )


def test_warehouse_export_merges_into_plain_archive_with_custom_key(
    library, destination, warehouse
):
    archive = Path(destination.root, "JSON/Books.json")
    archive.parent.mkdir(parents=True)
    archive.write_text(
        '{"Name":"Old","Page Count":80.0,"Shelf":7,"uid":"b1"}\n{"Page Count":"n/a","uid":"b0"}\n'
    )
    export_warehouse(library.runs(1), destination, warehouse, key="uid")
    books_df = warehouse.read("Books").select("uid", "name", "page_count", "shelf")
    assert_rows_equal(
        books_df,
        [
            ("b0", None, "n/a", None),
            ("b1", "Old", "80", 7),
            ("b2", "Dunes", None, None),
        ],
    )


@pytest.mark.parametrize("is_ingested", [False, True])
@pytest.mark.parametrize(
    ("mode", "name"), [(MergeMode.INSERT_ONLY, "Old"), (MergeMode.UPSERT, "Tides")]
)
def test_archive_field_names_are_case_sensitive(
    spark, destination, warehouse, mode, name, is_ingested
):
    line = '{"record_id":"b1","Name":"Old","name":"small","tags":["kept"]}'
    if is_ingested:
        lines_df = create_df(
            spark,
            "line_id bigint, file_path string, line_text string",
            (1, "JSON/Books.json", line),
        )
        import_archives(lines_df, destination)
    else:
        write_text_file(destination, "JSON/Books.json", line + "\n")
    books = replace(BOOKS, fields=(*BOOKS.fields, Field("NAME", "singleLineText")))
    records = (books, "b1", {"Name": "Tides"}), (
        books,
        "b2",
        {"NAME": "Big", "Tags": ["x"]},
    )
    [report], [load] = export_warehouse(
        create_landing(spark, [books], *records), destination, warehouse, mode
    )

    archived = [
        json.loads(line)
        for file in Path(report.export.path).glob("part-*")
        for line in file.open()
    ]
    assert {
        row.pop("record_id"): {field: value for field, value in row.items() if value}
        for row in archived
    } == {
        "b1": {"Name": name, "name": "small", "tags": ["kept"]},
        "b2": {"NAME": "Big", "Tags": ["x"]},
    }
    loaded_df = (
        melt(warehouse.read(load.table))
        .where("column_name != 'record_id'")
        .drop("column_name")
    )
    assert_rows_equal(
        loaded_df,
        [
            ("b1", name),
            ("b1", "small"),
            ("b1", '["kept"]'),
            ("b2", "Big"),
            ("b2", '["x"]'),
        ],
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize(
    "change",
    [
        {"base_ids": " , "},
        {"destination": None},
        {"merge_mode": "replace"},
        {"bucket": "x"},
        {"key_column": "My Id"},
        {"layout": "{table}.csv"},
        {"layout": "{base_id}.csv"},
    ],
)
def test_missing_and_unknown_settings_are_rejected(change):
    with pytest.raises(SettingsError):
        ExportSettings.parse({"base_ids": "library", "destination": "out"} | change)


def test_unknown_base_fails_before_any_write(library, destination):
    with pytest.raises(NotFoundError, match="museum"):
        export_from_settings(
            library,
            ExportSettings.parse(
                {"base_ids": "library, museum", "destination": destination.root}
            ),
        )
    assert not Path(destination.root).exists()


def test_link_closure_export_includes_cells_and_is_partitioned_by_table(
    library, destination
):
    export = export_link_closure(
        library, RecordFilter("Books", "Name", "Reefs"), destination
    )
    [file] = Path(export.path).glob("table_id=authors/part-*")
    assert json.loads(file.read_text()) == {
        "record_id": "a1",
        "hops": 1,
        "cells": {"Author": "Ada L."},
    }


def test_csv_import_is_idempotent_and_quarantines_invalid_lines(
    spark, awkward, destination
):
    for _ in range(2):
        import_csv_files(
            DataFolder(spark, awkward.path).csv_files(), destination, ["north"]
        )
    path = "Bases/north/Tables/Gear.csv"
    assert destination.csv(path).current().number == 1
    valid_ids = {line.line_id for line in awkward.sound[path]}
    invalid_lines = [
        [row.line_text]
        for row in awkward.rows("csv_lines")
        if row.file_path == path and row.line_id not in valid_ids
    ]
    assert_rows_equal(
        destination.quarantined("csv_lines").select("line_text"), invalid_lines
    )


def test_renamed_exports_are_merged_and_published_by_table_id(
    spark, awkward, destination
):
    merge_renamed_exports(DataFolder(spark, awkward.path).csv_files(), destination)
    expected = [row[1:4] for row in renamed_export_merge(awkward) if row[0] == "stu"]
    assert_rows_equal(melt(destination.csv("Tables/stu.csv").read()), expected)


def test_cli_exports_envelope_files(destination, tmp_path, capsys):
    files = {
        "schemas/base_id=library/run_no=1/cell_format=json/schema.json": json.dumps(
            {
                "tables": [
                    {
                        "id": "007",
                        "name": "Books",
                        "fields": [{"name": "Name", "type": "singleLineText"}],
                    }
                ]
            },
            indent=2,
        ),
        "records/run_no=1/table_id=007/page-1.json": '{"id":"b1","fields":{"Name":"first"}}\n{"id":"b2","fie\n',
        "records/run_no=1/table_id=007/page-2.json": '{"id":"b1","createdTime":"now","fields":{"Name":"later"}}\n'
        * 9,
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    options = [
        "--source",
        f"{tmp_path}/records",
        "--schemas",
        f"{tmp_path}/schemas",
        "--destination",
        destination.root,
    ]
    assert cli.main(["csv", "--bases", "library", *options]) == cli.SUCCESS
    assert "Books: created" in capsys.readouterr().out
    assert_rows_equal(destination.csv("Tables/Books/007.csv").read(), [("first", "b1")])
    assert destination.quarantined("json_records").count() == 1
    assert cli.main(["csv", "--bases", "museum", *options]) == cli.FAILURE
    assert cli.main(["rendered", "--bases", "", *options]) == cli.FAILURE


def test_cli_runs_every_job_on_data_folder(awkward, destination, tmp_path, capsys):
    def run_cli(command, *options, source=awkward.path):
        return cli.main(
            [command, "--source", source, "--destination", destination.root, *options]
        )

    assert run_cli("adopt", "--facts", "Movies") == cli.SUCCESS
    assert (
        run_cli("csv", "--bases", "south", "--layout", "{table_id}.csv")
        == cli.SOME_TABLES_REFUSED
    )
    assert (
        run_cli("rendered", "--bases", "film", "--layout", "{base_id}/{table_name}.csv")
        == cli.SUCCESS
    )
    assert (
        destination.csv("south-gear.csv").exists()
        and destination.csv("film/Movies.csv").exists()
    )
    assert run_cli("star", "--bases", "film", "--facts", "Movies") == cli.SUCCESS
    assert (
        run_cli(
            "warehouse",
            "--bases",
            "film",
            "--namespace",
            tmp_path.name,
            "--mode",
            "upsert",
        )
        == cli.SUCCESS
    )
    assert (
        run_cli("csv", "--bases", "film", source=str(tmp_path / "nowhere"))
        == cli.FAILURE
    )
    assert capsys.readouterr().out.count("Movies: merged") == 2
    archive = destination.json_lines("JSON/Movies.json")
    assert cli.main(["stale", archive.path]) == cli.SUCCESS
    assert capsys.readouterr().out.splitlines() == archive.stale_folders() != []


def write_text_file(destination, path, text):
    file = Path(destination.root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())


def test_jobs_merge_into_plain_files_with_duplicate_keys_and_malformed_lines(
    library, destination, warehouse
):
    # The malformed lines are synthetic test data.
    lines = [
        "name,record_id",
        '"Two\r\nlines",b0',
        "Again,b0",
        "Too,long,b8",
        "Keyless,",
        '"Cut,b9',
        "Last,b7",
        "",
    ]
    write_text_file(destination, "Tables/Books/books.csv", "\r\n".join(lines))
    write_text_file(
        destination,
        "JSON/Books.json",
        '{"record_id":"b0","Name":"First"}\n{"record_id":"b0"}\n{"rec\n',
    )
    export_resolved(library.runs(1), destination)
    export_warehouse(library.runs(1), destination, warehouse)
    incoming_rows = [("b1", "Tides"), ("b2", "Dunes")]
    books_df = destination.csv("Tables/Books/books.csv").read()
    assert_rows_equal(
        books_df.select("record_id", "name"),
        [("b0", "Two\r\nlines"), ("b7", "Last"), *incoming_rows],
    )
    assert_rows_equal(
        warehouse.read("Books").select("record_id", "name"),
        [("b0", "First"), *incoming_rows],
    )
    malformed = [("unsound", text) for text in [*lines[3:6], '{"rec']]
    duplicates = [("repeated", "Again,b0"), ("repeated", '{"record_id":"b0"}')]
    assert_rows_equal(
        destination.quarantined("plain_lines").select("line_status", "line_text"),
        malformed + duplicates,
    )


def test_multiline_csv_file_is_read_across_input_splits(spark, destination, capsys):
    rows = [(f"r{i}", 'a "b",\n' * (i % 7 * 20) or None) for i in range(200)]
    csv.writer(buffer := io.StringIO(), lineterminator="\n").writerows(
        [("record_id", "note"), *rows]
    )
    write_text_file(destination, "t.csv", buffer.getvalue())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert cli.main(["take-over", "--destination", destination.root]) == cli.SUCCESS
    assert cli.main(["take-over", "--destination", destination.root]) == cli.SUCCESS
    assert capsys.readouterr().out == "kept: 200 lines\n"
    assert_rows_equal(destination.csv("t.csv").read(), rows)


def test_lines_after_unclosed_quote_are_numbered_without_being_collected(
    spark, destination, monkeypatch
):
    def bounded_ordered_list(value, order):
        return when(count("*") <= 2, ordered_list(value, order)).otherwise(
            raise_error("too many lines at once")
        )

    monkeypatch.setattr(plain, "ordered_list", bounded_ordered_list)
    # The truncated line is synthetic test data.
    valid_records = ["record_id,note", *(f'a{i},"two\nlines"' for i in range(300))]
    malformed_tail = ['cut,"off', *(f'b{i},"whole"' for i in range(1000))]
    files = {
        "sound.csv": valid_records,
        "early.csv": valid_records[:1] + malformed_tail,
        "late.csv": valid_records + malformed_tail,
    }
    for name, records in files.items():
        write_text_file(destination, name, "\n".join(records))
    with ScratchDir(spark) as scratch, session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "3000"}
    ):
        lines_df = plain.read_numbered_lines(
            [f"{destination.root}/{name}" for name in files], scratch, is_csv=True
        )
        expected = [
            (source, *line)
            for source, records in enumerate(files.values())
            for line in enumerate(records)
        ]
        assert_rows_equal(lines_df.select("source", "line_no", "line_text"), expected)


def test_large_numbers_keep_full_precision_in_archive_and_warehouse(
    spark, destination, warehouse, caplog
):
    numbers = {"b1": "9007199254740993e0", "b2": "1e40", "b3": "1234567890" * 4}
    landing = create_landing(
        spark,
        [BOOKS],
        *((BOOKS, id_, f'{{"Page Count":{n}}}') for id_, n in numbers.items()),
    )
    for _ in range(2):
        [report], _ = export_warehouse(
            landing, destination, warehouse, MergeMode.UPSERT
        )
    expected = {
        record_id: int(Decimal(number)) for record_id, number in numbers.items()
    }
    records = [
        json.loads(line)
        for file in Path(report.export.path).glob("part-*")
        for line in file.open()
    ]
    assert {record["record_id"]: record["Page Count"] for record in records} == expected
    assert_rows_equal(
        warehouse.read("Books").select("record_id", "page_count"),
        [(id_, str(n)) for id_, n in expected.items()],
    )
    assert "'Page Count' becomes text" in caplog.text


def test_base_missing_from_last_run_uses_its_latest_available_run(spark, destination):
    other_base_table = replace(LATER_AUTHORS, base_id="museum")
    landing = create_landing(
        spark, [BOOKS, other_base_table], (BOOKS, "b1", {"Name": "Tides"})
    )
    settings = ExportSettings.parse(
        {"base_ids": "library", "destination": destination.root}
    )
    [report] = export_from_settings(landing, settings)
    assert report.result.rows_total == 1
    assert "from run 1, as library missed the last run" in str(report)


def test_consolidation_tracks_source_base_and_reports_issues(spark, warehouse):
    north = Table(
        "north", 1, "n", "Gear", (Field("Name", "url"), Field("Source Base", "url"))
    )
    south = Table("south", 2, "s", "Gear", (Field("name", "url"),))
    colliding_table = Table("south", 2, "c", "Notes", (Field("Record ID", "url"),))
    records = (north, "r1", {"Name": "", "Source Base": "shed"}), (
        south,
        "r1",
        {"name": "Tent"},
    )
    landing = create_landing(spark, [north, south, colliding_table], *records)
    result = consolidate_bases(landing, warehouse, ["north", "south", "west"])
    assert (result.lagging, result.unfetched, list(result.refused)) == (
        {"north": 1},
        ["west"],
        [colliding_table],
    )
    assert_rows_equal(
        warehouse.read("Gear"),
        [("", "shed", "r1", "north", 1), ("Tent", None, "r1", "south", 2)],
    )


def test_purge_skips_malformed_records_and_empty_source_tables(spark, destination):
    tables = [BOOKS, AUTHORS, LATER_BOOKS, LATER_AUTHORS]
    landing = create_landing(
        spark,
        tables,
        (BOOKS, "gone", {}),
        (LATER_BOOKS, "kept", {}),
        (LATER_BOOKS, "damaged", "{"),
    )
    targets = [
        make_export_purge_target(
            "library", table_id, destination.csv(f"{table_id}.csv")
        )
        for table_id in ("books", "authors")
    ]
    for target in targets:
        target.replace(
            create_df(
                spark,
                "record_id string",
                ["gone"],
                ["gone"],
                ["kept"],
                ["kept"],
                ["damaged"],
            )
        )
    assert [purge_deleted_records(landing, targets) for _ in range(2)] == [
        [2, 0],
        [0, 0],
    ]
    assert_rows_equal(targets[0].read(), [["kept"], ["kept"], ["damaged"]])
    assert [
        destination.csv(f"{target.table_id}.csv").current().number for target in targets
    ] == [2, 1]


def test_archive_purge_preserves_fields_differing_only_in_case(spark, destination):
    lines = [
        (n, "JSON/Books.json", f'{{"record_id":"b{n}","Name":"big","name":"small"}}')
        for n in (1, 2)
    ]
    import_archives(
        create_df(spark, "line_id bigint, file_path string, line_text string", *lines),
        destination,
    )
    archive = destination.json_lines("JSON/Books.json")
    landing = create_landing(spark, [BOOKS], (BOOKS, "b1", {}))
    assert purge_deleted_records(
        landing, [make_export_purge_target(BOOKS.base_id, BOOKS.id, archive)]
    ) == [1]
    remaining_records = [
        json.loads(line)
        for file in Path(archive.path).glob("part-*")
        for line in file.open()
    ]
    assert remaining_records == [{"record_id": "b1", "Name": "big", "name": "small"}]


def test_cells_are_validated_against_their_own_run_schema(spark):
    first, second = (
        Table("base", run, "t", "T", (Field("Code", field_type),))
        for run, field_type in ((1, "number"), (2, "url"))
    )
    records = [
        (table, f"{table.run_no}:{value}", {"Code": value})
        for table in (first, second)
        for value in (7, "x")
    ]
    typed_df = (
        create_landing(spark, [first, second], *records)
        .records()
        .select("record_id", *build_multi_run_columns([first, second], ["Code"]))
    )
    assert_rows_equal(
        typed_df, [("1:7", "7"), ("1:x", None), ("2:7", None), ("2:x", "x")]
    )
