"""Format cells as display text, and parse display text back into typed values.

Results are independent of the session time zone: all instants are ``timestamp_ntz`` values in UTC.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    convert_timezone,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    transform,
    translate,
    try_make_timestamp_ntz,
    when,
)

from linkloom.catalog import Field, FieldKind
from linkloom.errors import SettingsError
from linkloom.functions.cells import (
    cell_text,
    coerce_array,
    decimal_cell,
    matches_kind,
    typed_cell,
)
from linkloom.functions.control import let
from linkloom.functions.locales import (
    CURRENCY_SIGN,
    Affixes,
    Locale,
    PatternPart,
    load_locale,
    parse_date_pattern,
)
from linkloom.functions.numbers import to_plain_decimal, round_decimal_text
from linkloom.functions.text import empty_as_null, quote_if_needed

# The record store's default display settings.
DEFAULT_LOCALE = "en-ie"
DEFAULT_TIME_ZONE = "America/New_York"
DEFAULT_CURRENCY = "€"
CHECKED = "checked"
LIST_SEPARATOR = ", "

_DISPLAY_KEY_BY_KIND = {FieldKind.USER_LIST: "name", FieldKind.FILE_LIST: "filename"}
_HOUR_LETTERS = "HkhK"
_DAY_PERIOD_LETTERS = "abB"


@dataclass(frozen=True)
class DisplayFormatter:
    """Formats and parses cells for a given locale and time zone.

    By default, numbers have no symbols and lists are unquoted. ``decorated`` matches the record store's
    formatting: it adds percent signs, adds a symbol and digit grouping to currency values, formats
    lookup values by their result type, and quotes ambiguous list elements.
    """

    locale: Locale
    time_zone: str
    decorated: bool = False

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        locale: str = DEFAULT_LOCALE,
        time_zone: str = DEFAULT_TIME_ZONE,
        decorated: bool = False,
    ) -> DisplayFormatter:
        if not spark._jvm.java.time.ZoneId.getAvailableZoneIds().contains(time_zone):
            raise SettingsError(f"unknown time zone {time_zone!r}")
        return cls(load_locale(spark, locale), time_zone, decorated)

    def show(self, value: Column, field: Field) -> Column:
        """Format a JSON cell as display text; null if it is blank, mistyped, false or renders as an empty string."""
        if field.kind.is_numeric:
            return when(
                matches_kind(value, field.kind), self._show_number(value, field)
            )
        if self.decorated and field.element:
            formatted = transform(
                coerce_array(value),
                lambda element: self._show_element(element, field.element),
            )
            return when(matches_kind(value, field.kind), self.join(formatted))
        typed = typed_cell(value, field.kind)
        match field.kind:
            case FieldKind.FLAG:
                return when(typed, CHECKED)
            case FieldKind.DATE:
                return self._show_moment(typed, self.locale.date_pattern)
            case FieldKind.INSTANT:
                return self._show_moment(
                    self._to_local(typed), self.locale.date_time_pattern
                )
            case FieldKind.TEXT_LIST | FieldKind.ANY_LIST:
                return self.join(typed)
            case FieldKind.USER_LIST | FieldKind.FILE_LIST:
                return self.join(typed[_DISPLAY_KEY_BY_KIND[field.kind]])
            case _:
                return empty_as_null(typed)

    def join(self, texts: Column) -> Column:
        """Join an array into a comma-separated string, skipping null elements."""
        elements = transform(texts, quote_if_needed) if self.decorated else texts
        return empty_as_null(array_join(elements, LIST_SEPARATOR))

    def parse(self, text: Column, field: Field) -> Column:
        """Parse decorated display text into a double, boolean, date or UTC timestamp; null on a format mismatch.

        An ambiguous local time (DST overlap) resolves to the earlier instant; a nonexistent one (DST gap) is invalid.
        """
        match field.kind:
            case FieldKind.INTEGER | FieldKind.NUMBER:
                return self._parse_number(text, field)
            case FieldKind.FLAG:
                return when(text == CHECKED, True)
            case FieldKind.DATE:
                return self._parse_moment(text, self.locale.date_pattern).cast("date")
            case FieldKind.INSTANT:
                return let(
                    self._parse_moment(text, self.locale.date_time_pattern),
                    self._to_utc_if_real,
                )
            case _:
                raise ValueError(f"{field.type} cells are text already")

    def _to_local(self, utc_ts: Column) -> Column:
        return convert_timezone(lit("UTC"), lit(self.time_zone), utc_ts)

    def _to_utc_if_real(self, local_ts: Column) -> Column:
        utc_ts = convert_timezone(lit(self.time_zone), lit("UTC"), local_ts)
        return when(self._to_local(utc_ts) == local_ts, utc_ts)

    def _affixes(self, field: Field) -> Affixes:
        if field.value_type == "currency":
            symbol = DEFAULT_CURRENCY if field.symbol is None else field.symbol
            return Affixes(
                *(
                    affix.replace(CURRENCY_SIGN, symbol)
                    for affix in self.locale.currency
                )
            )
        return (
            self.locale.percent if field.value_type == "percent" else self.locale.number
        )

    def _show_number(self, value: Column, field: Field) -> Column:
        shift = 2 if self.decorated and field.value_type == "percent" else 0
        # String-based rounding is the slow path, used for percentages and values that overflow a decimal.
        text = to_plain_decimal(cell_text(value), shift) if shift else cell_text(value)
        rounded = let(
            text, lambda decimal_text: round_decimal_text(decimal_text, field.decimals)
        )
        number = (
            rounded
            if shift
            else coalesce(
                decimal_cell(value, field.decimals).try_cast("string"), rounded
            )
        )
        if not self.decorated:
            return replace(number, lit("."), lit(self.locale.decimal_mark))
        return let(number, lambda decimal_text: self._decorate(decimal_text, field))

    def _show_element(self, value: Column, field: Field) -> Column:
        return when(matches_kind(value, field.kind), self.show(value, field)).otherwise(
            cell_text(value)
        )

    def _decorate(self, decimal_text: Column, field: Field) -> Column:
        group_size, last_group_size = self.locale.group_sizes
        integer_part = regexp_extract(decimal_text, r"\d+", 0)
        if field.value_type == "currency":
            integer_part = regexp_replace(
                integer_part,
                rf"\B(?=(\d{{{group_size}}})*\d{{{last_group_size}}}\z)",
                self.locale.group_mark,
            )
        digits = [integer_part]
        if field.decimals:
            digits += [
                lit(self.locale.decimal_mark),
                substring_index(decimal_text, ".", -1),
            ]
        prefix, suffix, negative_prefix, negative_suffix = map(
            lit, self._affixes(field)
        )
        negative = concat(negative_prefix, *digits, negative_suffix)
        return when(decimal_text.startswith("-"), negative).otherwise(
            concat(prefix, *digits, suffix)
        )

    def _parse_number(self, text: Column, field: Field) -> Column:
        group_size, last_group_size = self.locale.group_sizes
        group_sep = re.escape(self.locale.group_mark)
        decimal_sep = re.escape(self.locale.decimal_mark)
        grouped_regex = rf"\d{{1,{group_size}}}(?:{group_sep}\d{{{group_size}}})*{group_sep}\d{{{last_group_size}}}"
        number_regex = rf"((?:{grouped_regex}|\d+)(?:{decimal_sep}\d+)?)"
        prefix, suffix, negative_prefix, negative_suffix = map(
            re.escape, self._affixes(field)
        )
        positive = empty_as_null(
            regexp_extract(text, rf"\A{prefix}{number_regex}{suffix}\z", 1)
        )
        negative = empty_as_null(
            regexp_extract(
                text, rf"\A{negative_prefix}{number_regex}{negative_suffix}\z", 1
            )
        )
        signed = coalesce(positive, concat(lit("-"), negative))
        decimal_text = translate(
            signed, self.locale.decimal_mark + self.locale.group_mark, "."
        )
        # Scale with an exponent so that 12.3% parses to exactly the double nearest to 0.123.
        return concat(
            decimal_text, lit("e-2" if field.value_type == "percent" else "")
        ).try_cast("double")

    def _show_moment(self, value: Column, pattern: str) -> Column:
        return let(
            value,
            lambda ts: concat(
                *(self._show_part(ts, part) for part in parse_date_pattern(pattern))
            ),
        )

    def _show_part(self, ts: Column, part: PatternPart) -> Column:
        if part.is_literal:
            return lit(part.text)
        match part.text[0]:
            case "y":
                return lpad(F.year(ts).cast("string"), 4, "0")
            case "M" | "L":
                number = F.month(ts)
            case "d":
                number = F.day(ts)
            case "H" | "k":
                number = F.hour(ts)
            case "h":
                number = (F.hour(ts) + 11) % 12 + 1
            case "K":
                number = F.hour(ts) % 12
            case "m":
                number = F.minute(ts)
            case letter if letter in _DAY_PERIOD_LETTERS:
                return when(F.hour(ts) < 12, self.locale.day_periods[0]).otherwise(
                    self.locale.day_periods[1]
                )
            case _:
                return lit("")
        return (
            lpad(number.cast("string"), 2, "0")
            if len(part.text) == 2
            else number.cast("string")
        )

    def _parse_moment(self, text: Column, pattern: str) -> Column:
        regex, group_letters = "", []
        for part in parse_date_pattern(pattern):
            letter = part.text[0]
            if part.is_literal:
                regex += re.escape(part.text)
            elif letter in _DAY_PERIOD_LETTERS:
                regex += f"({'|'.join(map(re.escape, self.locale.day_periods))})"
                group_letters.append("a")
            elif letter in "yMLdm" + _HOUR_LETTERS:
                regex += (
                    r"(\d{4})"
                    if letter == "y"
                    else r"(\d\d)" if len(part.text) == 2 else r"(\d\d?)"
                )
                group_letters.append(
                    "H" if letter in _HOUR_LETTERS else letter.replace("L", "M")
                )

        def extract_part(letter: str) -> Column:
            if letter not in group_letters:
                return lit("0")
            return regexp_extract(
                text, rf"\A{regex}\z", group_letters.index(letter) + 1
            )

        year, month, day, hour, minute = (
            extract_part(letter).try_cast("int") for letter in "yMdHm"
        )
        if "a" in group_letters:
            hour = when(hour <= 12, hour % 12) + when(
                extract_part("a") == self.locale.day_periods[1], 12
            ).otherwise(0)
        return try_make_timestamp_ntz(
            nullif(year, lit(0)), month, day, hour, minute, lit(0)
        )
