import json
from collections import Counter

from linkloom.catalog import Catalog, Field, Table
from linkloom.runtime.metadata import create_local_df
from linkloom.sources.landing import Landing

AUTHORS = Table(
    "library",
    1,
    "authors",
    "Authors",
    (Field("Author", "singleLineText"), Field("Born", "date")),
)
BOOKS = Table(
    "library",
    1,
    "books",
    "Books",
    (
        Field("Name", "singleLineText"),
        Field("Page Count", "number", precision=0),
        Field("Author(s)", "multipleRecordLinks", linked_table_id="authors"),
        Field("Tags", "multipleSelects"),
    ),
)


def create_df(spark, ddl, *rows):
    return create_local_df(spark, rows, ddl)


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts = Counter(
        map(tuple, actual if isinstance(actual, list) else actual.collect())
    )
    expected_counts = Counter(map(tuple, expected))
    assert {
        "unexpected": actual_counts - expected_counts,
        "missing": expected_counts - actual_counts,
    } == {"unexpected": {}, "missing": {}}


def evaluate(spark, column_fn, texts):
    """Apply ``column_fn`` to a string column built from ``texts`` and return the results in input order."""
    df = create_df(spark, "position int, text string", *enumerate(texts))
    return [
        row[1] for row in sorted(df.select("position", column_fn(df.text)).collect())
    ]


def create_landing(spark, tables, *records):
    """Build a Landing from ordered ``(table, record_id, cells)`` tuples; ``cells`` may be a dict or raw text."""
    rows = [
        (
            line_id,
            table.run_no,
            table.id,
            record_id,
            json.dumps(cells) if isinstance(cells, dict) else cells,
        )
        for line_id, (table, record_id, cells) in enumerate(records)
    ]
    ddl = "line_id bigint, run_no bigint, table_id string, record_id string, fields_json string"
    return Landing(
        create_df(spark, ddl, *rows),
        Catalog(tuple(tables), tuple(sorted({table.run_no for table in tables}))),
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
