"""Test publishing, syncing and recovering a single export."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from linkloom.errors import (
    InvalidMergeKeyError,
    NotFoundError,
    PublishError,
    SettingsError,
    SizeLimitError,
)
from linkloom.operators.merge import MergeMode
from linkloom.plans import drill
from linkloom.plans.drill import sync_with_injected_failures
from linkloom.plans.sync import SyncResult, sync_table
from linkloom.runtime.metadata import collect_bounded
from linkloom.runtime.parallel import map_parallel
from linkloom.runtime.scratch import (
    ScratchDir,
    scratch_scope,
    get_shared_folder,
    stored,
)
from linkloom.sources.destination import format_layout_path
from linkloom.sources.exports import Export
from linkloom.sources.formats import CSV
from linkloom.sources.schemas import load_catalog, parse_schemas
from linkloom.sources.workbook import Workbook
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, "record_id string, note string", *rows)


def list_part_files(export):
    return sorted(Path(export.path).glob("part-*"))


def get_staging_dir(export):
    return Path(export.path).parent / "_linkloom" / Path(export.path).name / "staged"


def test_csv_export_writes_standard_csv_with_header(spark, destination):
    export = destination.csv("t.csv")
    export.publish(
        create_df(
            spark,
            "`a.b` string, none string, tags array<string>",
            (' x,"y"\\\r\n', None, ["é", None]),
        )
    )
    records = [
        row
        for file in list_part_files(export)
        for row in csv.DictReader(file.open(newline=""))
    ]
    assert records == [{"a.b": ' x,"y"\\\r\n', "none": "", "tags": '["é",null]'}]


def test_json_lines_preserve_nesting_and_explicit_nulls(spark, destination):
    export = destination.json_lines("t.json")
    export.publish(
        create_df(
            spark,
            "none string, owners array<struct<id:string,name:string>>",
            (None, [("u", None)]),
        )
    )
    records = [
        json.loads(line)
        for file in list_part_files(export)
        for line in file.read_text().splitlines()
    ]
    assert records == [{"none": None, "owners": [{"id": "u", "name": None}]}]


def test_reading_export_path_returns_only_current_version(spark, destination, notes):
    export = destination.csv("t.csv")
    export.publish(notes(("a", "old")))
    export.publish(notes(("b", "new")))
    export.publish(export.read())
    assert_rows_equal(export.read(), [("b", "new")])
    assert_rows_equal(
        spark.read.csv(export.path, header=True, recursiveFileLookup=True),
        [("b", "new")],
    )
    oldest_dir, _ = export.stale_folders()
    assert_rows_equal(spark.read.csv(oldest_dir, header=True), [("a", "old")])


def test_export_lookup_requires_exact_path(destination, notes):
    destination.csv("Tables/t.csv.bak").publish(notes(("a", "x")))
    assert not destination.csv("Tables/t.csv").exists()
    with pytest.raises(NotFoundError):
        destination.csv("Tables/t.csv").read()


def test_failed_write_raises_and_rolls_back(destination, notes):
    export = destination.csv("t.csv")
    sync_table(export, notes(("a", "x")), MergeMode.UPSERT)
    failing_df = (
        notes(("b", "y"), ("c", "boom"))
        .repartition(2)
        .where(assert_true(col("note") != "boom").isNull())
    )
    with pytest.raises(Exception, match="boom"):
        sync_table(export, failing_df, MergeMode.UPSERT, known_unique=True)
    assert_rows_equal(export.read(), [("a", "x")])
    assert not list(get_staging_dir(export).iterdir())


def test_prepared_version_is_committed_on_restart(destination, notes):
    destination.csv("t.csv").prepare(notes(("a", "x")))
    restarted = destination.csv("t.csv")
    assert not restarted.exists()
    assert sync_table(restarted, notes(("b", "y")), MergeMode.UPSERT) == SyncResult(
        "merged", 1, 1, 0, 2
    )
    assert not list(get_staging_dir(restarted).iterdir())


@pytest.mark.parametrize("manifest", [None, '{"number": 2, "fol'])
@pytest.mark.parametrize(
    ("mode", "n_stale"), [(MergeMode.UPSERT, 2), (MergeMode.INSERT_ONLY, 1)]
)
def test_partial_write_from_another_run_is_not_read_or_deleted(
    destination, notes, manifest, mode, n_stale
):
    export = destination.csv("t.csv")
    export.publish(notes(("a", "x")))
    # Simulate a partial write left by another run.
    orphaned_dir = get_staging_dir(export) / f"v00000002-{'0' * 16}-{'0' * 32}"
    orphaned_dir.mkdir()
    (orphaned_dir / "part-0.csv").write_text('record_id,note\nz,"cut')
    if manifest:
        (orphaned_dir / "_manifest-00000002").write_text(manifest)
    restarted = destination.csv("t.csv")
    assert sync_table(restarted, notes(("b", "y")), mode).action == "merged"
    assert_rows_equal(restarted.read(), [("a", "x"), ("b", "y")])
    assert (orphaned_dir / "part-0.csv").exists()
    assert len(restarted.stale_folders()) == n_stale
    assert str(orphaned_dir) in restarted.stale_folders()


@pytest.mark.parametrize("mode", MergeMode)
def test_sync_interrupted_twice_leaves_no_duplicates_or_partial_files(
    destination, notes, mode
):
    export = destination.csv("t.csv")
    sync_table(export, notes(("a", "x")), mode)
    new_rows = [(f"r{i}", "y") for i in range(20)]
    sync_with_injected_failures(export, notes(*new_rows), mode)
    assert_rows_equal(export.read(), [("a", "x"), *new_rows])
    assert export.current().number == 3
    assert not [
        *get_staging_dir(export).iterdir(),
        *Path(destination.root).rglob("_temporary"),
    ]


def test_restarted_run_cleans_up_its_own_partial_write(spark, destination, notes):
    path = f"{destination.root}/t.csv"
    failing_export = drill._FailDuringWrite(spark, path, CSV, run_id="monday")
    with pytest.raises(drill._InjectedFailure):
        failing_export.publish(notes(("a", "x")))
    assert (
        list(get_staging_dir(failing_export).glob("*/part-*"))
        and not failing_export.exists()
    )
    assert (
        sync_table(
            Export(spark, path, CSV, run_id="monday"), notes(("b", "y")), "upsert"
        ).action
        == "created"
    )
    assert not list(get_staging_dir(failing_export).iterdir())


def test_export_interrupted_between_renames_remains_readable(spark, destination, notes):
    export = destination.csv("t.csv")
    export.publish(notes(("a", "x")))
    with pytest.raises(drill._InjectedFailure):
        sync_table(
            drill._FailDuringReplace(spark, export.path, CSV),
            notes(("b", "y")),
            "upsert",
        )
    assert not Path(export.path).exists()
    assert_rows_equal(export.read(), [("a", "x"), ("b", "y")])
    assert sync_table(export, notes(("c", "z")), "upsert") == SyncResult(
        "merged", 1, 1, 0, 3
    )


def test_version_cannot_be_committed_twice(destination, notes):
    export = destination.csv("t.csv")
    version = export.prepare(notes(("a", "x")))
    export.commit(version)
    with pytest.raises(PublishError):
        export.commit(version)


def test_append_requires_compatible_schema(spark, destination, notes):
    export = destination.parquet("t")
    export.append(notes(("a", "x")))
    export.append(notes(("a", "y")).withColumn("more", lit(1)))
    assert_rows_equal(export.read(), [("a", "x", None), ("a", "y", 1)])
    with pytest.raises(PublishError):
        export.append(create_df(spark, "record_id int", [1]))


@pytest.mark.parametrize("name", ["t.csv", "t.csv/part-0.csv"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_existing_plain_files_are_merged_as_strings_and_kept_in_history(
    spark, destination, notes, name, line_end
):
    plain_file = Path(destination.root, name)
    content = line_end.join(["code,record_id", "007,a", "NA,b", '"x\ry\n",c', ""])
    plain_file.parent.mkdir(parents=True)
    plain_file.write_bytes(content.encode())
    sync_table(destination.csv("t.csv"), notes(("a", "x")), MergeMode.UPSERT)
    assert_rows_equal(
        destination.csv("t.csv").read(),
        [("007", "a", "x"), ("NA", "b", None), ("x\ry\n", "c", None)],
    )
    assert (
        spark.read.csv(f"{destination.root}/t.csv", header=True)
        .where("note = 'x'")
        .count()
        == 1
    )
    [stale_path] = destination.csv("t.csv").stale_folders()
    assert (
        Path(stale_path + name.removeprefix("t.csv")).read_bytes() == content.encode()
    )


@pytest.mark.parametrize("bad_rows", [[("a", "x"), ("a", "y")], [(None, "x")]])
def test_sync_rejects_duplicate_or_null_keys_in_source_or_target(
    destination, notes, bad_rows
):
    export = destination.json_lines("t.json")
    with pytest.raises(InvalidMergeKeyError, match="incoming"):
        sync_table(export, notes(*bad_rows), MergeMode.UPSERT)
    assert not export.exists()
    export.publish(notes(*bad_rows))
    with pytest.raises(InvalidMergeKeyError, match="t.json"):
        sync_table(export, notes(("b", "y")), MergeMode.UPSERT)


def test_missing_merge_key_error_names_the_column(destination, notes):
    export = destination.csv("t.csv")
    sync_table(export, notes(("a", "x")), MergeMode.UPSERT)
    with pytest.raises(InvalidMergeKeyError, match="no key column 'id'"):
        sync_table(
            export, notes(("a", "x")).toDF("id", "note"), MergeMode.UPSERT, key="id"
        )


def test_empty_string_upsert_overwrites_value_and_is_idempotent(destination, notes):
    export = destination.csv("t.csv")
    results = [
        sync_table(export, notes(("a", note)), MergeMode.UPSERT)
        for note in ("x", "", "")
    ]
    assert [result.rows_updated for result in results] == [0, 1, 0]
    assert_rows_equal(export.read(), [("a", None)])


def test_sync_supports_key_only_table(spark, destination):
    export = destination.csv("t.csv")
    for record_id in "aab":
        sync_table(
            export, create_df(spark, "record_id string", [record_id]), MergeMode.UPSERT
        )
    assert_rows_equal(export.read(), [["a"], ["b"]])


def test_insert_only_appends_new_rows_and_rewrites_when_column_is_added(
    spark, destination, notes
):
    export = destination.csv("t.csv")
    sync_table(export, notes(("a", "x"), ("b", "y")), MergeMode.INSERT_ONLY)
    initial_files = set(list_part_files(export))
    keys_only_df = create_df(spark, "record_id string", ["b"], ["c"])
    assert sync_table(export, keys_only_df, MergeMode.INSERT_ONLY) == SyncResult(
        "merged", 2, 1, 0, 3
    )
    assert initial_files < set(list_part_files(export))
    extra_column_df = notes(("c", "z"), ("d", "w")).withColumn("more", lit(1))
    assert sync_table(export, extra_column_df, MergeMode.INSERT_ONLY) == SyncResult(
        "merged", 2, 1, 0, 4
    )
    assert initial_files.isdisjoint(list_part_files(export))
    assert_rows_equal(
        export.read(),
        [("a", "x", None), ("b", "y", None), ("c", None, None), ("d", "w", 1)],
    )


def test_sheets_are_found_by_exact_title(destination, notes):
    workbook = Workbook(destination)
    for title in ("Movies JOIN", "Q&A / Talks"):
        workbook.sheet(title).publish(notes(("a", title)))
    assert_rows_equal(workbook.read("Q&A / Talks"), [("a", "Q&A / Talks")])
    with pytest.raises(NotFoundError, match="'Movies'.*'Movies JOIN', 'Q&A / Talks'"):
        workbook.read("Movies")


def test_invalid_layouts_are_rejected(destination):
    with pytest.raises(SettingsError):
        format_layout_path("{table}.csv", "base", "id", "name")
    with pytest.raises(SettingsError):
        destination.csv(format_layout_path("../{table_id}.csv", "base", "id", "name"))


def test_scratch_dir_uses_shared_folder_and_deletes_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "other").mkdir()
    with ScratchDir(session) as scratch:
        assert all(
            str(tmp_path) in file
            for file in scratch.store(session.range(3)).inputFiles()
        )
    with scratch_scope():
        assert map_parallel(
            session, lambda size: stored(session.range(size)).count(), [1, 2]
        ) == [1, 2]
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "things")


def test_identical_schemas_across_runs_count_once_toward_field_limit(spark):
    session = spark.newSession()
    fields = [{"name": f"f{i}", "type": "url"} for i in range(2000)]
    schema_json = json.dumps({"tables": [{"id": "t", "name": "T", "fields": fields}]})
    columns = {
        "base_id": lit("base"),
        "cell_format": lit("json"),
        "schema_json": lit(schema_json),
    }
    schemas_df = parse_schemas(session.range(120).toDF("run_no").withColumns(columns))
    catalog = load_catalog(schemas_df)
    assert [(table.run_no, len(table.fields)) for table in catalog.tables] == [
        (run, 2000) for run in range(120)
    ]
    session.conf.set("spark.linkloom.maxDeclaredFields", 1999)
    with pytest.raises(SizeLimitError, match="spark.linkloom.maxDeclaredFields"):
        load_catalog(schemas_df)
