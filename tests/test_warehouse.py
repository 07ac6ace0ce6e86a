from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, raise_error

from linkloom.catalog import Field, Table
from linkloom.errors import NameCollisionError, SettingsError, TypeDriftError
from linkloom.operators.columns import nested_columns_to_json
from linkloom.plans.migration import load_with_schema_evolution, migrate_table
from linkloom.sources.warehouse import LoadResult, Warehouse
from tests.support import assert_rows_equal, create_df, create_landing


def test_warehouse_rejects_blank_namespace(spark):
    with pytest.raises(SettingsError):
        Warehouse(spark, " ")


def test_append_adds_columns_and_keeps_duplicate_keys(spark, warehouse):
    warehouse.append("My Table", create_df(spark, "id string, `Old Ref` int", ("a", 1)))
    result = warehouse.append(
        "My Table",
        create_df(spark, "`Avg. Score` array<double>, id string", ([0.5], "a")),
    )
    assert result == LoadResult("my_table", "appended", 1, 2, 1, 3)
    assert warehouse.read("My Table").columns == ["id", "old_ref", "avg__score"]
    assert_rows_equal(
        nested_columns_to_json(warehouse.read("My Table")),
        [("a", 1, None), ("a", None, "[0.5]")],
    )


def test_append_widens_numeric_types_and_casts_to_string_only_with_drift_to_text(
    spark, warehouse
):
    warehouse.append("t", create_df(spark, "n bigint", [1]))
    warehouse.append("t", create_df(spark, "n double", [0.5]))
    with pytest.raises(TypeDriftError):
        warehouse.append("t", create_df(spark, "n string", ["007"]))
    warehouse.append("t", create_df(spark, "n string", ["007"]), drift_to_text=True)
    assert_rows_equal(warehouse.read("t"), [["1"], ["0.5"], ["007"]])


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    warehouse.overwrite("t", spark.range(2))
    with pytest.raises(Exception, match="boom"):
        warehouse.overwrite("t", spark.range(2).where(raise_error("boom").isNull()))
    with pytest.raises(NameCollisionError):
        warehouse.overwrite("t", create_df(spark, "a int, a int"))
    assert_rows_equal(warehouse.read("t"), [[0], [1]])


def test_overwrite_keeps_backup_of_managed_table(spark, warehouse):
    spark.range(1).write.saveAsTable(warehouse.identifier("t"))
    assert (
        warehouse.overwrite("t", warehouse.read("t").union(spark.range(5, 6))).action
        == "replaced"
    )
    assert_rows_equal(warehouse.read("t"), [[0], [5]])
    [backup_name] = [
        table.name
        for table in spark.catalog.listTables(warehouse.namespace)
        if "replaced" in table.name
    ]
    assert_rows_equal(warehouse.read(backup_name), [[0]])


def test_colliding_names_map_to_distinct_columns_consistently_across_loads(
    spark, warehouse
):
    warehouse.append(
        "t", create_df(spark, "Title string, `名前` string", ("upper", "name"))
    )
    warehouse.append(
        "t",
        create_df(spark, "a string, b string", ("lower", "upper")).toDF(
            "title", "Title"
        ),
    )
    result = warehouse.append(
        "t", create_df(spark, "title string, `住所` string", ("lower", "address"))
    )
    assert (result.columns_added, result.columns_total) == (1, 4)
    columns = [
        warehouse.layout("t").columns[name]
        for name in ("Title", "title", "名前", "住所")
    ]
    expected = [
        ("upper", None, "name", None),
        ("upper", "lower", None, None),
        (None, "lower", None, "address"),
    ]
    assert_rows_equal(warehouse.read("t").select(columns), expected)


def test_failure_between_drop_and_create_loses_no_rows(spark, warehouse, monkeypatch):
    warehouse.overwrite("t", spark.range(100))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(spark.catalog, "createTable", lambda *_: 1 / 0)
        warehouse.overwrite("t", warehouse.read("t").withColumn("more", lit(1)))
    assert warehouse.append("t", spark.range(1)) == LoadResult(
        "t", "appended", 1, 101, 0, 2
    )


def test_overwrite_replaces_external_table_in_another_format_and_preserves_its_files(
    spark, warehouse, tmp_path
):
    spark.range(1).write.saveAsTable(
        warehouse.identifier("t"), "json", path=str(tmp_path / "theirs")
    )
    warehouse.overwrite("t", spark.range(2))
    assert_rows_equal(warehouse.read("t"), [[0], [1]])
    assert list((tmp_path / "theirs").glob("part-*"))


def declared(run_no, **fields):
    return Table(
        "base",
        run_no,
        "t",
        "T",
        tuple(
            Field(name, field_type, field_id)
            for field_id, (name, field_type) in fields.items()
        ),
    )


def test_migration_swaps_column_names_and_preserves_dropped_field_on_name_reuse(
    spark, warehouse
):
    before = declared(1, f1=("A", "url"), f2=("B", "url"), f3=("C", "url"))
    after = declared(2, f1=("B", "url"), f2=("A", "url"), f4=("C", "url"))
    warehouse.overwrite(
        "t", create_df(spark, "a string, b string, c string", ("one", "two", "three"))
    )
    migrate_table(warehouse, "t", before, after)
    assert warehouse.read("t").first().asDict() == {
        "b": "one",
        "a": "two",
        "c_until_run_1": "three",
        "c": None,
    }
    assert migrate_table(warehouse, "t", after, replace(after, run_no=3)) == []


def test_migration_casts_types_and_backfills_required_fields_without_data_loss(
    spark, warehouse
):
    before = declared(
        1, f1=("Code", "url"), f2=("Tag", "singleSelect"), f3=("Size", "number")
    )
    after = declared(
        2, f1=("Code", "autoNumber"), f2=("Tags", "multipleSelects"), f3=("Size", "url")
    )
    warehouse.overwrite(
        "t",
        create_df(
            spark,
            "code string, tag string, size double",
            ("7", "x", 3.0),
            ("007", None, None),
        ),
    )
    steps = migrate_table(warehouse, "t", before, after, required={"Size": "unknown"})
    assert [(step.column_name, step.action, step.n_cells) for step in steps] == [
        ("tags", "renamed", 1),
        ("code", "retyped", 1),
        ("code_until_run_1", "set_aside", 1),
        ("tags", "retyped", 1),
        ("tags_until_run_1", "set_aside", 0),
        ("size", "retyped", 1),
        ("size", "required", 1),
    ]
    warehouse.append(
        "t",
        create_df(spark, "Code bigint, Tags array<string>, Size string", (8, [], "XL")),
    )
    migrated_df = nested_columns_to_json(
        warehouse.read("t").select("code", "code_until_run_1", "tags", "size")
    )
    assert_rows_equal(
        migrated_df,
        [
            (7, None, '["x"]', "3"),
            (None, "007", None, "unknown"),
            (8, None, "[]", "XL"),
        ],
    )


def test_load_with_schema_evolution_is_idempotent_and_defaults_apply_to_later_appends(
    spark, warehouse
):
    table_v1 = declared(
        1, f1=("Tagline", "url"), f2=("Code", "autoNumber"), f3=("Status", "url")
    )
    table_v2 = declared(
        2, f1=("Slogan", "url"), f2=("Code", "url"), f3=("Status", "url")
    )
    records = (table_v1, "a", {"Tagline": "x", "Code": 7}), (
        table_v2,
        "b",
        {"Slogan": "y", "Code": "007", "Status": "Done"},
    )
    landing = create_landing(spark, [table_v1, table_v2], *records)
    warehouse.overwrite("t", create_df(spark, "record_id string"))
    assert load_with_schema_evolution(
        landing, warehouse, "t", table_v1, required={"Status": "Idea"}
    )
    columns = warehouse.read("t").columns
    assert (
        load_with_schema_evolution(
            landing, warehouse, "t", table_v1, required={"Status": "Idea"}
        )
        == []
    )
    warehouse.append(
        "t", create_df(spark, "record_id string, Status string", ("c", None))
    )
    warehouse.append("t", create_df(spark, "record_id string", ["d"]))
    assert (
        warehouse.read("t").columns
        == columns
        == ["record_id", "slogan", "code", "status", "run_no"]
    )
    appended_rows = [(record_id, None, None, "Idea", None) for record_id in "cd"]
    assert_rows_equal(
        warehouse.read("t"),
        [("a", "x", "7", "Idea", 1), ("b", "y", "007", "Done", 2), *appended_rows],
    )
