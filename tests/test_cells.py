"""Tests for column functions on individual values. All malformed inputs are synthetic."""

import csv
import io
import json
import zlib
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    parse_json,
    repeat,
    struct,
    to_json,
    variant_get,
)

from linkloom.catalog import FieldKind
from linkloom.errors import NameCollisionError, TypeDriftError
from linkloom.functions.cells import (
    cell,
    cell_text,
    compact_json,
    matches_kind,
    json_kind,
    parse_cells,
    typed_cell,
)
from linkloom.functions.literals import list_literal_to_json
from linkloom.functions.names import header_name, path_segment, warehouse_name
from linkloom.functions.text import format_plain_number, split_quoted
from linkloom.operators.columns import normalize_headers
from linkloom.operators.inference import infer_table
from linkloom.operators.records import filter_parseable_rows
from tests.model.values import compact, parse
from tests.support import assert_rows_equal, evaluate, create_df

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats(1e-9, 1e15)
    | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("abcé\"'\\ "), inner, max_size=3),
    max_leaves=6,
)


@few_large_examples
@given(st.lists(json_values, min_size=10, max_size=30))
def test_compact_json_is_independent_of_input_formatting(spark, values):
    texts = [
        json.dumps({"z": 1, "a": value}, indent=indent)
        for value in values
        for indent in (None, 2)
    ]
    assert evaluate(spark, lambda text: to_json(parse_cells(text)), texts) == [
        compact(parse(text)) for text in texts
    ]


def test_parse_cells_requires_single_valid_json_object(spark):
    texts = [
        None,
        "",
        "[]",
        "null",
        '"{}"',
        '{"a":1',
        '{"a":1}}',
        '{"a":1},5]',
        '{"a":1},0]}',
        "{}{}",
        "{},{}",
        "{} x",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01e2}',
    ]
    assert evaluate(spark, lambda text: parse_cells(text).isNull(), texts) == [
        True
    ] * len(texts)


def test_parse_cells_expands_scientific_notation_outside_strings(spark):
    text = ' {"a": [1e3, -1.5E-7], "b": "2e5, \\" 3e1]"}\n'
    assert evaluate(spark, lambda text: to_json(parse_cells(text)), [text]) == [
        '{"a":[1000,-0.00000015],"b":"2e5, \\" 3e1]"}'
    ]


@pytest.mark.parametrize(
    ("kind", "good", "value", "mistyped"),
    [
        (FieldKind.TEXT, '""', "", ["7", "[]"]),
        (FieldKind.INTEGER, "1999.0", 1999, ['"1998"', "2001.5", "true"]),
        (FieldKind.NUMBER, "0.1", 0.1, ['"0.1"', '{"specialValue":"NaN"}']),
        (FieldKind.FLAG, "false", False, ['"true"', "1"]),
        (
            FieldKind.DATE,
            '"2024-02-29"',
            date(2024, 2, 29),
            ['"2023-02-29"', '"2024-2-9"', '"2024-02-29T00:00:00Z"'],
        ),
        (
            FieldKind.INSTANT,
            '"2024-03-10T02:30:00.5Z"',
            datetime(2024, 3, 10, 2, 30, 0, 500000),
            ['"2024-03-10T02:30:00"'],
        ),
        (FieldKind.TEXT_LIST, "[]", [], ['"a"', "[1]", '["a",null]', '"[]"']),
        (
            FieldKind.USER_LIST,
            '[{"id":"u"}]',
            [(None, "u", None)],
            ['["u"]', '{"id":"u"}', "[null]"],
        ),
        (FieldKind.ANY, '{"b":1,"a":2}', '{"a":2,"b":1}', []),
    ],
)
def test_typed_cell_accepts_only_declared_type(
    harsh_spark, kind, good, value, mistyped
):
    def cast_and_validate(text):
        return struct(
            typed_cell(parse_json(text), kind), matches_kind(parse_json(text), kind)
        )

    invalid = [*mistyped, "null", None]
    assert evaluate(harsh_spark, cast_and_validate, [good, *invalid]) == [
        (value, True),
        *[(None, False)] * len(invalid),
    ]


def test_cell_lookup_matches_exact_field_names(spark):
    names = [
        "a",
        "A",
        "a.b",
        "a[0]",
        "Step Free?",
        "$",
        'say "x"',
        "it's",
        "\"'",
        "",
        "back\\",
        "two\nlines",
        " a",
    ]
    df = create_df(
        spark, "fields_json string", [json.dumps({name: name for name in names})]
    )
    assert_rows_equal(
        filter_parseable_rows(df).select(*(cell_text(cell(name)) for name in names)),
        [names],
    )


def test_doubles_are_written_without_exponent_or_trailing_zeros(spark):
    texts = [
        "1999",
        "12345678.5",
        "0.00000015",
        "1000000000000000000000",
        "-0.1",
        "NaN",
        "Infinity",
        None,
    ]
    assert (
        evaluate(spark, lambda text: format_plain_number(text.cast("double")), texts)
        == texts
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text(',"\\ \r\né😀a'), min_size=2, max_size=5),
        min_size=10,
        max_size=30,
    )
)
def test_split_quoted_round_trips_csv_rows(spark, rows):
    def to_csv_line(cells):
        csv.writer(buffer := io.StringIO()).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(spark, lambda text: split_quoted(text, ","), map(to_csv_line, rows))
        == rows
    )


@few_large_examples
@given(st.lists(st.lists(json_values, max_size=3), min_size=10, max_size=20))
def test_list_literal_to_json_preserves_values(spark, lists):
    assert evaluate(spark, list_literal_to_json, map(repr, lists)) == [
        *map(compact, lists)
    ]


def test_list_literal_to_json_handles_nan_and_malformed_input(spark):
    cases = {
        "[nan]": "[]",
        "[nan, 'nan']": '[null,"nan"]',
        "Drama": None,
        "['cut": None,
        "[1] 2": None,
        "'[]'": None,
    }
    assert evaluate(spark, list_literal_to_json, cases) == list(cases.values())


def test_long_strings_are_not_truncated(spark):
    text = "a\"\\,' 1e5]" * 30_000
    assert evaluate(
        spark,
        lambda line: split_quoted(line, ","),
        ['"' + text.replace('"', '""') + '",'],
    ) == [[text, ""]]
    assert evaluate(spark, list_literal_to_json, [repr([text])]) == [compact([text])]


def test_name_normalization_and_path_escaping():
    assert header_name("Spare  Field (É)") == "spare__field_(é)"
    assert warehouse_name("Avg. Score (É)") == "avg__score____"
    assert path_segment("Q&A / 100% [*]") == "Q&A %2F 100%25 %5B%2A%5D"
    assert (path_segment(".."), path_segment("_hidden")) == ("%2E.", "%5Fhidden")


def test_normalize_headers_raises_with_colliding_names(spark):
    with pytest.raises(NameCollisionError) as exc_info:
        normalize_headers(create_df(spark, "`A.b` int, `Due Date` int, due_date int"))
    assert exc_info.value.collisions == {"due_date": ["Due Date", "due_date"]}


def test_infer_table_preserves_all_values(spark):
    texts = [
        '{"whole":1999.0,"exact":0.1234567890123456789,"mixed":7,"code":"007",'
        '"tags":["a"],"deep":[{"a":1}],"none":null}',
        '{"whole":2,"exact":100,"mixed":"x","flag":true,"tags":[],"deep":[{"b":"c"}]}',
    ]
    inferred_df = infer_table(
        filter_parseable_rows(create_df(spark, "fields_json string", *zip(texts)))
    )
    assert dict(inferred_df.dtypes) == {
        "code": "string",
        "deep": "variant",
        "exact": "decimal(38,19)",
        "flag": "boolean",
        "mixed": "string",
        "none": "string",
        "tags": "array<string>",
        "whole": "bigint",
    }
    json_rows = [row[0] for row in inferred_df.select(to_json(struct("*"))).collect()]
    first_record = {
        name: value for name, value in parse(texts[0]).items() if name != "none"
    }
    assert [*map(parse, json_rows)] == [first_record | {"mixed": "7"}, parse(texts[1])]


def test_parse_cells_preserves_numeric_precision(spark):
    numbers = [
        "9007199254740993e0",
        "1e40",
        "1234567890" * 4,
        "-1.50E-45",
        "0e5",
        "12.5e-1",
        "1." + "0" * 50,
        "9" * 38,
    ]
    texts = [f'{{"a":{number},"b":[{number},"x"]}}' for number in numbers]

    def get_representations(text):
        number_cell = variant_get(parse_cells(text), "$.a", "variant")
        typed_values = typed_cell(number_cell, FieldKind.NUMBER), typed_cell(
            number_cell, FieldKind.TEXT
        )
        return struct(
            compact_json(parse_cells(text)),
            cell_text(number_cell),
            json_kind(number_cell),
            *typed_values,
        )

    expected = [
        (compact(cells), compact(cells["a"]), "number", float(cells["a"]), None)
        for cells in map(parse, texts)
    ]
    assert evaluate(spark, get_representations, texts) == expected


def test_oversized_record_raises_instead_of_being_dropped(spark):
    def parse_oversized_record(suffix):
        text = concat(
            lit('{"a":"'),
            repeat(lit("x"), (col("id") + 21_000_000).cast("int")),
            lit(suffix),
        )
        return filter_parseable_rows(spark.range(1).select(text.alias("fields_json")))

    assert parse_oversized_record("").count() == 0
    with pytest.raises(Exception, match="too large"):
        parse_oversized_record('"}').count()


def test_infer_table_disambiguates_keys_differing_only_in_case(spark):
    inferred_df = infer_table(
        filter_parseable_rows(
            create_df(spark, "fields_json string", ['{"Title":"a","title":"b"}'])
        )
    )
    assert inferred_df.first().asDict() == {
        f"Title_{zlib.crc32(b'Title'):08x}": "a",
        "title": "b",
    }


def test_infer_table_raises_on_mixed_types_when_coercion_is_disabled(spark):
    records_df = filter_parseable_rows(
        create_df(spark, "fields_json string", ['{"code":7}'], ['{"code":"7"}'])
    )
    with pytest.raises(TypeDriftError, match="code"):
        infer_table(records_df, mixed_to_text=False)
