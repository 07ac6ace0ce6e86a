"""Convert Python list literals in script-generated CSV cells to JSON using Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    format_string,
    length,
    lit,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from linkloom.functions.cells import compact_json, parse_list
from linkloom.functions.control import let, switch

# Unquoted Python tokens and their JSON equivalents.
_PYTHON_TO_JSON_LITERALS = {
    "nan": "null",
    "None": "null",
    "True": "true",
    "False": "false",
}
_EMPTY_LINKS_LITERAL = "[nan]"

_TOKEN_PATTERN = (
    r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[A-Za-z]++|[^'"A-Za-z]++|."""
)
_STRING_FRAGMENT_PATTERN = r'(?s)\\x\p{XDigit}{2}|\\u\p{XDigit}{4}|\\U00(?:0\p{XDigit}|10)\p{XDigit}{4}|\\.|[^\\"\x00-\x1f]++|.'


def _fragment_to_json(piece: Column) -> Column:
    """Convert one escape sequence or run of unescaped characters to its JSON representation."""
    code_point = conv(substring(piece, 3, 8), 16, 10).cast("int")
    non_bmp_char = when(code_point > 0xFFFF, format_string("%c", code_point))
    return (
        when(piece == r"\'", lit("'"))
        .when(
            piece.rlike(r"\A\\[xU]."),
            non_bmp_char.otherwise(format_string(r"\u%04x", code_point)),
        )
        .when(piece.rlike(r'\A["\x00-\x1f]'), format_string(r"\u%04x", F.ascii(piece)))
        .otherwise(piece)
    )


def _token_to_json(token: Column) -> Column:
    unquoted = token.substr(lit(2), length(token) - 2)
    fragments = transform(
        regexp_extract_all(unquoted, lit(_STRING_FRAGMENT_PATTERN), 0),
        _fragment_to_json,
    )
    json_string = concat(lit('"'), array_join(fragments, ""), lit('"'))
    case_expr = switch(
        token,
        {
            py_token: lit(json_token)
            for py_token, json_token in _PYTHON_TO_JSON_LITERALS.items()
        },
    )
    return case_expr.when(token.rlike("""(?s)\\A['"]."""), json_string).otherwise(token)


def list_literal_to_json(literal: Column) -> Column:
    """Convert a Python list literal to JSON; null if the input is not a list literal.

    For example, ``['Ka', "O'Vo", nan]`` becomes ``["Ka","O'Vo",null]``.
    Records without links were written as ``[nan]``, so that exact value becomes ``[]``.
    """
    json_text = array_join(
        transform(regexp_extract_all(literal, lit(_TOKEN_PATTERN), 0), _token_to_json),
        "",
    )
    normalized_json = let(json_text, lambda text: compact_json(parse_list(text)))
    return when(literal == _EMPTY_LINKS_LITERAL, lit("[]")).otherwise(normalized_json)
