"""Tests for link operators on standalone DataFrames and on a full base."""

from dataclasses import replace

import pytest

from linkloom.catalog import Field
from linkloom.functions.readers import as_json
from linkloom.operators.columns import nested_columns_to_json
from linkloom.operators.links import (
    build_json_array,
    build_link_snapshot,
    get_linked_names,
    replace_column,
    resolve_column,
    resolve_links,
)
from linkloom.operators.star import build_bridge_table, forecast_bridge_sizes
from linkloom.plans.staging import RESOLVED_TYPED, StagedRuns
from linkloom.runtime.scratch import ScratchDir
from tests.support import (
    AUTHORS,
    BOOKS,
    assert_rows_equal,
    create_df,
    create_landing,
    get_physical_plan,
)


@pytest.fixture(params=["spark", "harsh_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_resolve_column_preserves_order_duplicates_and_nulls(session):
    links = {
        "b1": ["a2", "a1", "a2"],
        "b2": ["gone", "A1", "nameless", None],
        "b3": [],
        "b4": None,
    }
    books_df = create_df(
        session, "record_id string, `Author(s).` array<string>", *links.items()
    )
    authors_df = create_df(
        session,
        "Author string, record_id string",
        (None, "nameless"),
        ("Ada", "a1"),
        ("Bo", "a2"),
    )
    resolved_df = resolve_column(
        books_df.repartition(3), "Author(s).", authors_df, "Author"
    )
    expected = [
        ("b1", '["Bo","Ada","Bo"]'),
        ("b2", "[null,null,null,null]"),
        ("b3", "[]"),
        ("b4", "[]"),
    ]
    assert_rows_equal(nested_columns_to_json(resolved_df), expected)


def test_self_links_resolve_one_hop_within_scope_and_preserve_name_type(session):
    rows = [(1, ["b"], "a", 10), (1, ["a", "b"], "b", 20), (2, ["b"], "a", 30)]
    parts_df = create_df(
        session, "run int, next array<string>, id string, number int", *rows
    )
    resolved_df = resolve_column(
        parts_df, "next", parts_df, "number", key="id", scope=["run"]
    )
    assert_rows_equal(
        nested_columns_to_json(resolved_df),
        [(1, "[20]", "a", 10), (1, "[10,20]", "b", 20), (2, "[null]", "a", 30)],
    )


def test_replace_column_preserves_position_and_drops_unmatched_rows(session):
    df = create_df(
        session,
        "note string, record_id string, n int",
        ("x", "a", 1),
        ("y", "a", 2),
        ("z", "b", 3),
    )
    replacement_df = create_df(
        session, "record_id string, note int", ("a", None), ("c", 7)
    )
    assert_rows_equal(
        replace_column(df, replacement_df, "note"), [(None, "a", 1), (None, "a", 2)]
    )


def test_linked_names_keep_numeric_type_and_forecast_matches_bridge_size(spark):
    numbered_authors = replace(AUTHORS, fields=(Field("No.", "autoNumber"),))
    book = {"Name": "Tides", "Author(s)": ["a1", "gone"], "Tags": ["x", "y", "x"]}
    landing = create_landing(
        spark,
        [BOOKS, numbered_authors],
        (BOOKS, "b1", book),
        (BOOKS, "b2", {}),
        (numbered_authors, "a1", {"No.": 7}),
    )
    with ScratchDir(spark) as scratch:
        books_df = StagedRuns(landing, scratch, RESOLVED_TYPED).table(BOOKS)
        assert_rows_equal(
            nested_columns_to_json(books_df.select("Author(s)")), [["[7,null]"], ["[]"]]
        )
        assert build_bridge_table(books_df, BOOKS).count() == 7
    forecast_df = forecast_bridge_sizes(landing.records(), landing.catalog)
    assert_rows_equal(
        forecast_df, [(1, "books", 2, 7, 6, "b1"), (1, "authors", 1, 1, 1, "a1")]
    )


def test_shuffle_count_is_independent_of_link_field_count(harsh_spark):
    def count_shuffles(n_links):
        link_fields = [
            Field(f"Link {n}", "multipleRecordLinks", linked_table_id="books")
            for n in range(n_links)
        ]
        table = replace(BOOKS, fields=(BOOKS.primary, *link_fields))
        landing = create_landing(
            harsh_spark, [table], (table, "b1", {"Name": "Tides", "Link 0": ["b1"]})
        )
        snapshot_df = build_link_snapshot(
            landing.records(), landing.catalog, read_name=as_json
        )
        resolved_df = resolve_links(snapshot_df, snapshot_df).select(
            *(build_json_array(get_linked_names(field.name)) for field in link_fields)
        )
        plan = get_physical_plan(resolved_df)
        assert_rows_equal(resolved_df, [['["Tides"]'] + ["[]"] * (n_links - 1)])
        return plan.count("Exchange")

    assert count_shuffles(1) == count_shuffles(12) == 4
