"""Arbitrary-precision numbers represented as decimal strings.

A variant stores up to 38 digits exactly and rounds anything wider to a double. To preserve precision,
these *wide* numbers are stored as prefixed strings and restored whenever cells are converted to text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    substring,
    transform,
    translate,
    when,
)

from linkloom.functions.control import let

MAX_DECIMAL_DIGITS = 38

# U+FDD0 is a noncharacter, which Unicode reserves for a program's internal use.
WIDE_NUMBER_PREFIX = "\ufdd0number:"

_NUMBER_PARTS = r"(-?)(\d+)\.?(\d*)(?:[eE]([-+]?\d+))?"
_PRECISION_RISK_PATTERN = rf"\d(?:[eE][-+]?\d+\s*[,}}\]]|[\d.]{{{MAX_DECIMAL_DIGITS}}})"
_JSON_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+|.'
_JSON_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?\z"
_HUGE_EXPONENT = r"[eE][-+]?0*+\d{5}"
_WIDE_NUMBER_PATTERN = rf"[eE]|\A-?(?:0\.)?+(?:\d\.?){{{MAX_DECIMAL_DIGITS + 1}}}"


def to_plain_decimal(number: Column, shift: int = 0) -> Column:
    """Scale a numeric string exactly by ``10 ** shift`` and format it without an exponent or redundant zeros.

    Numbers whose exponent has five or more digits are left unchanged, as expanding them could exhaust memory.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS, group) for group in (1, 2, 3, 4)
    )
    total_shift = coalesce(exponent.try_cast("int"), lit(0)) + shift
    zeros = repeat(lit("0"), F.abs(total_shift))
    digits = concat(zeros, integer_part, fraction, zeros)
    point_pos = F.abs(total_shift) + length(integer_part) + total_shift
    expanded = concat(sign, overlay(digits, lit("."), point_pos + 1, 0))
    trimmed = regexp_replace(rtrim(expanded, lit("0")), r"(?<![\d.])0+(?=\d)|\.\z", "")
    return when(number.rlike(_HUGE_EXPONENT), number).otherwise(trimmed)


def round_decimal_text(number: Column, decimals: int) -> Column:
    """Round a plain decimal string to exactly ``decimals`` places, half away from zero.

    Returns null for numbers whose exponent is too large for ``to_plain_decimal`` to expand.
    """
    sign, integer_part, fraction = (
        regexp_extract(number, _NUMBER_PARTS, group) for group in (1, 2, 3)
    )

    def increment(digits: Column) -> Column:
        prefix = rtrim(digits, lit("9"))
        incremented_digit = translate(
            substring(prefix, -1, 1), "012345678", "123456789"
        )
        return rpad(
            overlay(prefix, incremented_digit, length(prefix)), length(digits), "0"
        )

    truncated = concat(lit("0"), integer_part, rpad(fraction, decimals, "0"))
    rounds_up = substring(fraction, decimals + 1, 1) >= "5"
    digits = let(
        truncated, lambda value: when(rounds_up, increment(value)).otherwise(value)
    )
    rounded = regexp_replace(
        digits, rf"\A0?(\d+)(\d{{{decimals}}})\z", "$1.$2" if decimals else "$1"
    )
    return when(
        ~number.rlike(_HUGE_EXPONENT),
        regexp_replace(concat(sign, rounded), r"-(?=[0.]+\z)", ""),
    )


def preserve_number_precision(json_text: Column) -> Column:
    """Rewrite a JSON object or array so its numbers parse without precision loss. Most inputs are unchanged."""

    def mark_if_wide(number: Column) -> Column:
        return when(
            number.rlike(_WIDE_NUMBER_PATTERN),
            concat(lit(f'"{WIDE_NUMBER_PREFIX}'), number, lit('"')),
        ).otherwise(number)

    def rewrite_token(token: Column) -> Column:
        return when(
            token.rlike(_JSON_NUMBER), let(to_plain_decimal(token), mark_if_wide)
        ).otherwise(token)

    tokens = transform(
        regexp_extract_all(json_text, lit(_JSON_TOKEN), 0), rewrite_token
    )
    return when(
        json_text.rlike(_PRECISION_RISK_PATTERN), array_join(tokens, "")
    ).otherwise(json_text)


def unmarked(text: Column) -> Column:
    """Restore prefixed wide numbers to numeric literals in a variant's text or JSON representation."""
    return regexp_replace(text, f'"?+{WIDE_NUMBER_PREFIX}([^"]+)"?', "$1")
