"""Strict, typed access to semi-structured JSON using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once

_END_SENTINEL = "\ufdd0end of document"
_NUMBER_MARKER = "\ufdd1"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Maps the first three letters of a variant's Spark type name to its JSON type.
_JSON_TYPE_MAP_SQL = """
    map('VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'BIG', 'integer', 'DEC', 'real',
        'DOU', 'real', 'ARR', 'array', 'OBJ', 'object')
"""
JSON_NUMBER_TYPES = ("integer", "real")

# Spark's parser rejects strings with more characters than this, so longer input may be valid yet fail to parse.
MAX_JSON_SIZE = 20_000_000


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, or return null unless the entire string is valid JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array followed by a sentinel, which must be parsed as the second element.
    """

    def unwrap_if_fully_parsed(wrapped: Column) -> Column:
        reached_end = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return F.when(reached_end, F.try_variant_get(wrapped, "$[0]", "variant"))

    return evaluate_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
        unwrap_if_fully_parsed,
    )


def parse_failure_reason(text: Column) -> Column:
    """Classify a `parse_json_strict` failure as ``too_large`` (the JSON may still be valid) or ``bad_json``."""
    return F.when(F.octet_length(text) > MAX_JSON_SIZE, "too_large").otherwise(
        "bad_json"
    )


def top_level_type(text: Column, document: Column) -> Column:
    """Classify JSON text as ``array``, ``object`` or ``scalar``; null if its parsed ``document`` is null."""
    first_char = F.left(F.btrim(text, F.lit(" \t\r\n")), F.lit(1))
    type_name = (
        F.when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("scalar")
    )
    return F.when(document.isNotNull(), type_name)


def json_type(value: Column) -> Column:
    """Return ``null``, ``boolean``, ``string``, ``integer``, ``real``, ``array`` or ``object``; SQL null if missing."""
    return F.try_element_at(
        F.expr(_JSON_TYPE_MAP_SQL), F.substring(F.schema_of_variant(value), 1, 3)
    )


def cast_variant(value: Column, schema: str) -> Column:
    """Cast a variant to the given schema. Values that cannot be cast become null."""
    return F.try_variant_get(value, "$", schema)


def variant_to_text(value: Column) -> Column:
    """Return the content of a JSON string, or the JSON text of any other non-null value."""
    return cast_variant(value, "string")


def string_value(value: Column) -> Column:
    """Return the content of a JSON string; null for any other type."""
    return F.when(json_type(value) == "string", variant_to_text(value))


def integer_value(value: Column) -> Column:
    """Return a JSON integer as a bigint; null for any other type, including numeric strings."""
    return F.when(json_type(value) == "integer", cast_variant(value, "bigint"))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double; null for any other type."""
    return F.when(
        json_type(value).isin(*JSON_NUMBER_TYPES), cast_variant(value, "double")
    )


def get_slot(document: Column, slot: int, data_type: str = "variant") -> Column:
    """Return the array element at index ``slot`` or the object field with that key; null if missing."""
    array_element = F.try_variant_get(document, f"$[{slot}]", data_type)
    return F.coalesce(
        array_element, F.try_variant_get(document, f"$['{slot}']", data_type)
    )


def is_truthy(value: Column) -> Column:
    """Return false for a missing value, null, the empty string, numeric zero and false; otherwise true."""
    text = variant_to_text(value)
    has_falsy_text = text.isin("false", "0", "0.0", "-0.0")
    return F.coalesce(
        F.when(has_falsy_text, json_type(value) == "string"), text != "", F.lit(False)
    )


def protect_numbers(json_text: Column) -> Column:
    """Encode each number in valid JSON as a marker-prefixed string so that parsing preserves its formatting."""
    return F.regexp_replace(json_text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(value_text: Column) -> Column:
    """Undo `protect_numbers` in the text of a number, array or object."""
    return F.regexp_replace(value_text, f'"?{_NUMBER_MARKER}([0-9.eE+-]++)"?', "$1")
