import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import parse_json

from linkloom.catalog import Field
from linkloom.errors import SettingsError
from linkloom.functions.cells import parse_cell
from linkloom.functions.display import DisplayFormatter
from linkloom.functions.text import split_quoted
from linkloom.queries import exports
from linkloom.sources.folder import SCHEMAS
from linkloom.sources.schemas import load_catalog, parse_schemas
from tests.model.data import group_by_key
from tests.model.exports import export_rendered
from tests.model.values import round_to_scale, filled
from tests.support import evaluate, create_df

CURRENCY_FIELD = Field("Fee", "currency", precision=2, symbol="€")
PERCENT_FIELD = Field("Wear", "percent", precision=1)
DATE_FIELD = Field("Bought", "date")
INSTANT = Field("Starts", "dateTime")


def shown(spark, formatter, field, *values):
    return evaluate(
        spark,
        lambda text: formatter.show(parse_json(text), field),
        map(json.dumps, values),
    )


def test_timestamps_follow_daylight_saving_and_dates_never_shift(harsh_spark):
    formatter = DisplayFormatter.of(harsh_spark)
    timestamps = [
        "2024-01-01T00:00:07Z",
        "2024-03-10T06:59:59.9Z",
        "2024-03-10T07:00:00Z",
    ]
    assert shown(harsh_spark, formatter, INSTANT, *timestamps) == [
        "31/12/2023 19:00",
        "10/3/2024 01:59",
        "10/3/2024 03:00",
    ]
    assert shown(harsh_spark, formatter, DATE_FIELD, "2024-01-01") == ["1/1/2024"]


def test_session_time_zone_has_no_effect(harsh_spark):
    session_dst_gap_timestamp = "2024-03-10T02:30:00Z"
    formatter = DisplayFormatter.of(harsh_spark, time_zone="UTC")
    assert shown(harsh_spark, formatter, INSTANT, session_dst_gap_timestamp) == [
        "10/3/2024 02:30"
    ]


def test_decimals_are_rounded_half_away_from_zero(spark):
    assert shown(
        spark, DisplayFormatter.of(spark), CURRENCY_FIELD, 2.675, -1.005, 12345678, "5"
    ) == ["2.68", "-1.01", "12345678.00", None]


@pytest.mark.parametrize(
    ("locale", "zone", "money", "share", "instant"),
    [
        ("en-ie", "America/New_York", "-€1,234,567.50", "35.5%", "5/1/2024 18:15"),
        (
            "en-US",
            "America/Los_Angeles",
            "-€1,234,567.50",
            "35.5%",
            "1/5/2024 3:15\u202fPM",
        ),
        ("de-DE", "Europe/Berlin", "-1.234.567,50\xa0€", "35,5\xa0%", "6.1.2024 00:15"),
        (
            "fr-CA",
            "America/Toronto",
            "-1\xa0234\xa0567,50\xa0€",
            "35,5\xa0%",
            "2024-01-05 18 h 15",
        ),
        ("hi-IN", "Asia/Kolkata", "-€12,34,567.50", "35.5%", "6/1/2024 4:45 am"),
        ("tr", "Europe/Istanbul", "-€1.234.567,50", "%35,5", "06.01.2024 02:15"),
        ("ko", "Europe/Paris", "-€1,234,567.50", "35.5%", "2024. 1. 6. 오전 12:15"),
    ],
)
def test_decorated_cells_are_localized_and_round_trip(
    spark, locale, zone, money, share, instant
):
    formatter = DisplayFormatter.of(spark, locale, zone, decorated=True)
    cases = [
        (CURRENCY_FIELD, -1234567.5, money, -1234567.5),
        (PERCENT_FIELD, 0.355, share, 0.355),
        (INSTANT, "2024-01-05T23:15:00Z", instant, datetime(2024, 1, 5, 23, 15)),
    ]
    for field, value, text, parsed in cases:
        assert shown(spark, formatter, field, value) == [text]
        assert evaluate(
            spark, lambda column, field=field: formatter.parse(column, field), [text]
        ) == [parsed]


@pytest.mark.parametrize(
    "as_type",
    ["number", "autoNumber", "currency", "percent", "checkbox", "date", "dateTime"],
)
def test_decorated_formatting_round_trips_source_text(spark, sample, as_type):
    [(name, field_schema), *_] = [
        item
        for table in sample.shown
        for item in table.fields.items()
        if item[1]["type"] == as_type
    ]
    field = Field(name, as_type, **field_schema.get("options", {}))
    formatter = DisplayFormatter.of(spark, decorated=True)
    texts = sorted(
        {row.cells[name] for row in sample.text_records if row.cells.get(name)}
    )
    parsed = filled(
        dict(
            zip(
                texts,
                evaluate(spark, lambda text: formatter.parse(text, field), texts),
                strict=True,
            )
        )
    )
    to_cell = {"date": date.isoformat, "dateTime": lambda ts: f"{ts.isoformat()}Z"}.get(
        as_type, lambda value: value
    )
    assert parsed
    assert shown(spark, formatter, field, *map(to_cell, parsed.values())) == list(
        parsed
    )


def test_ambiguous_times_parse_to_earlier_instant_and_nonexistent_times_to_null(spark):
    formatter = DisplayFormatter.of(spark)
    timestamps = evaluate(
        spark,
        lambda text: formatter.parse(text, INSTANT),
        ["3/11/2024 01:30", "10/3/2024 02:30"],
    )
    assert timestamps == [datetime(2024, 11, 3, 5, 30), None]
    dates = evaluate(
        spark,
        lambda text: formatter.parse(text, DATE_FIELD),
        ["29/2/2024", "31/2/2024"],
    )
    assert dates == [date(2024, 2, 29), None]


def test_computed_fields_and_lookups_use_declared_result_type(spark):
    options = {
        "result": {"type": "currency", "options": {"precision": 1, "symbol": "$"}}
    }
    fields = [
        {"name": as_type, "type": as_type, "options": options}
        for as_type in ("formula", "multipleLookupValues")
    ]
    schema_json = json.dumps(
        {
            "tables": [
                {
                    "id": "t",
                    "name": "T",
                    "fields": [*fields, {"name": "x", "type": "button"}],
                }
            ]
        }
    )
    schemas_df = create_df(
        spark, SCHEMAS["base_schemas"], ("base", 1, "json", schema_json)
    )
    formula, lookup, unknown = load_catalog(parse_schemas(schemas_df)).table("T").fields
    formatter = DisplayFormatter.of(spark, decorated=True)
    assert shown(spark, formatter, formula, 1234, {"error": "#ERROR"}) == [
        "$1,234.0",
        None,
    ]
    assert shown(spark, formatter, lookup, [1.50, 2], 3) == ["$1.5, $2.0", None]
    assert shown(spark, formatter, unknown, {"url": "u", "label": "Go"}) == [
        '{"label":"Go","url":"u"}'
    ]


def test_decorated_lists_round_trip(spark):
    elements = ["plain", "a, b", 'say "hi"', " edge"]
    texts = shown(
        spark,
        DisplayFormatter.of(spark, decorated=True),
        Field("Tags", "multipleSelects"),
        elements,
    )
    assert texts == ['plain, "a, b", "say ""hi""", " edge"']
    assert evaluate(spark, lambda text: split_quoted(text, ", "), texts) == [elements]


@pytest.mark.parametrize(
    "settings",
    [{"locale": "qq"}, {"locale": "not a tag"}, {"time_zone": "Mars/Olympus"}],
)
def test_invalid_locale_or_time_zone_is_rejected(spark, settings):
    with pytest.raises(SettingsError):
        DisplayFormatter.of(spark, **settings)


def test_decorated_and_plain_exports_differ_only_in_formatting(spark, sample):
    def strip_formatting(rows):
        return {
            tuple(row[:3]): row[3].translate(str.maketrans("", "", '€,"'))
            for row in rows
        }

    by_locale = group_by_key(
        (row.locale, row[2:])
        for row in exports.export_strings_any_locale(spark, sample.path).collect()
    )
    assert strip_formatting(by_locale["en-ie"]) == strip_formatting(
        export_rendered(sample)
    )
    assert (
        strip_formatting(by_locale["en-ie"]).keys()
        == strip_formatting(by_locale["de-DE"]).keys()
    )
    irish, german = (
        {row[1]: row[3] for row in by_locale[tag] if row[2] == "budget"}
        for tag in ("en-ie", "de-DE")
    )
    assert german == {
        id_: text.translate(str.maketrans(",.", ".,", "€")) + "\xa0€"
        for id_, text in irish.items()
    }
    assert all("€" in text for text in irish.values())


@pytest.mark.parametrize(
    ("result_type", "elements", "expected"),
    [
        ("dateTime", '["2024-01-05T23:15:00Z","soon"]', "6.1.2024 00:15, soon"),
        ("currency", "[1234.5]", '"1.234,50\xa0€"'),
        ("checkbox", "[true,false]", "checked"),
    ],
)
def test_lookup_values_are_formatted_by_result_type(
    spark, result_type, elements, expected
):
    formatter = DisplayFormatter.of(spark, "de-DE", "Europe/Berlin", decorated=True)
    field = Field("", "multipleLookupValues", result_type=result_type)
    assert evaluate(
        spark, lambda text: formatter.show(parse_cell(text), field), [elements]
    ) == [expected]


@pytest.mark.parametrize("decimals", [0, 2])
def test_arbitrary_precision_numbers_are_rounded_exactly(spark, decimals):
    numbers = ["9007199254740993e0", "1e40", "1234567890" * 4, "-" + "9" * 38]
    if decimals:
        numbers += [
            "9" * 40 + ".995",
            "-1" + "0" * 40 + ".005",
            "-1e-50",
            "0.125" + "0" * 40 + "1",
        ]
    formatter = DisplayFormatter.of(spark)
    field = Field("", "number", precision=decimals)
    texts = evaluate(
        spark, lambda text: formatter.show(parse_cell(text), field), numbers
    )
    assert texts == [
        format(round_to_scale(Decimal(number), decimals), "f") for number in numbers
    ]
