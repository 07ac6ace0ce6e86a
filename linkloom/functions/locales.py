"""Locale-specific number, date and time formats from the Unicode CLDR data bundled with Spark."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from linkloom.errors import SettingsError

CURRENCY_SIGN = "¤"


class Affixes(NamedTuple):
    """Prefixes and suffixes for formatting positive and negative numbers."""

    prefix: str
    suffix: str
    negative_prefix: str
    negative_suffix: str


class PatternPart(NamedTuple):
    """A date pattern token: a field specifier such as ``dd``, or literal text."""

    text: str
    is_literal: bool


@dataclass(frozen=True)
class Locale:
    date_pattern: str
    time_pattern: str
    day_periods: tuple[str, str]
    decimal_mark: str
    group_mark: str
    group_sizes: tuple[int, int]
    number: Affixes
    currency: Affixes
    percent: Affixes

    @property
    def date_time_pattern(self) -> str:
        return f"{self.date_pattern} {self.time_pattern}"


def parse_date_pattern(pattern: str) -> list[PatternPart]:
    matches = re.finditer(r"'[^']*'|([a-zA-Z])\1*|[^a-zA-Z']+", pattern)
    return [
        PatternPart(match[0].strip("'") or "'", match[1] is None) for match in matches
    ]


def load_locale(spark: SparkSession, tag: str) -> Locale:
    """Load the formats for a language tag such as ``en-ie``, using the Gregorian calendar and ASCII digits."""
    icu = spark._jvm.com.ibm.icu
    if not re.fullmatch("[A-Za-z]{2,3}(-[A-Za-z0-9]{2,8})*", tag):
        raise SettingsError(f"{tag!r} is no language tag")
    locale = icu.util.ULocale.forLanguageTag(f"{tag}-u-ca-gregory-nu-latn")
    symbols = icu.text.DecimalFormatSymbols(locale)
    # ICU silently falls back to the system locale when it has no data for a language.
    if (
        symbols.getLocale(icu.util.ULocale.VALID_LOCALE).getLanguage()
        != locale.getLanguage()
    ):
        raise SettingsError(f"unknown locale {tag!r}")
    pattern_generator = icu.text.DateTimePatternGenerator.getInstance(locale)
    number_format = icu.text.NumberFormat.getInstance(locale)
    currency_format = icu.text.NumberFormat.getCurrencyInstance(locale)
    symbols.setCurrencySymbol(CURRENCY_SIGN)
    currency_format.setDecimalFormatSymbols(symbols)

    def get_affixes(fmt) -> Affixes:
        return Affixes(
            fmt.getPositivePrefix(),
            fmt.getPositiveSuffix(),
            fmt.getNegativePrefix(),
            fmt.getNegativeSuffix(),
        )

    periods = icu.text.DateFormatSymbols(locale).getAmPmStrings()
    primary_group_size = number_format.getGroupingSize() or 3
    return Locale(
        date_pattern=pattern_generator.getBestPattern("yMd"),
        time_pattern=pattern_generator.getBestPattern("jm"),
        day_periods=(periods[0], periods[1]),
        decimal_mark=symbols.getDecimalSeparatorString(),
        group_mark=symbols.getGroupingSeparatorString(),
        group_sizes=(
            number_format.getSecondaryGroupingSize() or primary_group_size,
            primary_group_size,
        ),
        number=get_affixes(number_format),
        currency=get_affixes(currency_format),
        percent=get_affixes(icu.text.NumberFormat.getPercentInstance(locale)),
    )
