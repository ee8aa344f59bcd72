"""Strict JSON parsing built on Spark's JSON parser."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_END_SENTINEL = "playledger:end"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_TOKEN = f'"({_STRING_BODY})"'
# A noncharacter, which Unicode reserves for a program's internal use.
_NUMBER_MARKER = "\ufdd0"
_INTEGER = "-?[1-9][0-9]{0,17}+|0"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_NEXT_NON_INTEGER = rf'\G((?:[^"0-9-]++|"{_STRING_BODY}"|(?:{_INTEGER})(?![.eE0-9]))*+)({_NUMBER})(?=\s*+[,}}\]])'


def protect_numbers(text: Column) -> Column:
    """Quote and mark every number except plain integers, since Spark would otherwise parse it as a double.

    Only numbers in value position are rewritten, so the output is valid JSON if and only if the input is.
    """
    return F.regexp_replace(
        text, _NEXT_NON_INTEGER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def restore_numbers_sql(col_name: str) -> str:
    """Build SQL that restores the original number literals in values extracted from ``protect_numbers`` output."""
    marked_pattern = f'"?{_NUMBER_MARKER}({_NUMBER}){_NUMBER_MARKER}"?'
    return f"IF(contains(`{col_name}`, '{_NUMBER_MARKER}'), regexp_replace(`{col_name}`, r'{marked_pattern}', '$1'), `{col_name}`)"


def json_path_value_sql(col_name: str, path: Sequence[str | int]) -> str:
    """Build SQL that extracts the JSON value at a path of keys and indexes. Duplicate keys use the last value.

    Each path segment parses the previous segment's result. Strings are temporarily prefixed with 's' so that
    a string containing JSON is not mistaken for an object.
    """
    value_sql = f"regexp_replace(`{col_name}`, r'{_STRING_TOKEN}', '\"s$1\"')"
    for segment in path:
        if isinstance(segment, int):
            value_sql = f"get(from_json({value_sql}, 'array<string>'), {segment})"
        else:
            field = "`s" + segment.replace("`", "``") + "`"
            value_sql = (
                f"from_json({value_sql}, {sql_string(f'{field} string')}).{field}"
            )
    unprefixed_sql = f"regexp_replace(found, r'\"s({_STRING_BODY})\"', '\"$1\"')"
    return f"transform(array({value_sql}), found -> IF(startswith(found, 's'), substr(found, 2), {unprefixed_sql}))[0]"


def sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_envelope(text: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse JSON text once into an envelope struct for ``unwrap_envelope``.

    Spark stops reading after the first JSON value, so it would silently drop the second half of
    ``{"a":1}{"a":2}``. The text is therefore parsed as the first element of an array whose second
    element is a sentinel, which the parser reaches only if the text is exactly one value. The sentinel
    contains the text's hash, so the input cannot spoof it. Field values go through ``protect_numbers``.
    """
    sentinel = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":'), F.xxhash64(text).cast("string"), F.lit("}")
    )
    payload = protect_numbers(text) if fields else text
    wrapped = F.concat(F.lit('{"items":['), payload, F.lit(","), sentinel, F.lit("]}"))
    item_schema = StructType(
        [
            StructField(key, data_type)
            for key, data_type in {**fields, _END_SENTINEL: LongType()}.items()
        ]
    )
    schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("corrupt", StringType()),
        ]
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def unwrap_envelope(envelope: Column, text: Column) -> Column:
    """Return the envelope's parsed fields, or null unless the text is exactly one valid JSON object."""
    items = envelope["items"]
    sentinel_matches = F.get(items, 1)[_END_SENTINEL] == F.xxhash64(text)
    return F.when(envelope["corrupt"].isNull() & sentinel_matches, F.get(items, 0))


def member_types(text: Column) -> Column:
    """Return an object's top-level ``keys`` in order, including duplicates, and their values' Spark ``types``.

    A variant cannot hold a nested object with duplicate keys. These rare records fall back to a string
    map, with each string prefixed by 's' to distinguish the string "7" from the number 7.
    """

    def extract_variant_types(members: Column) -> Column:
        types = F.transform(
            F.map_values(members),
            lambda value: F.nvl(F.schema_of_variant(value), F.lit("VOID")),
        )
        return F.when(
            members.isNotNull(),
            F.struct(F.map_keys(members).alias("keys"), types.alias("types")),
        )

    def infer_fallback_type(value: Column) -> Column:
        null_or_string_type = F.when(value.isNull(), "VOID").when(
            value.startswith("s"), "STRING"
        )
        return null_or_string_type.when(value.rlike(r"^[tf\[{]"), "VARIANT").otherwise(
            "DOUBLE"
        )

    prefixed_map = F.from_json(
        F.regexp_replace(text, _STRING_TOKEN, '"s$1"'), "map<string,string>"
    )
    fallback = F.struct(
        F.transform(
            F.map_keys(prefixed_map), lambda key: F.substr(key, F.lit(2))
        ).alias("keys"),
        F.transform(F.map_values(prefixed_map), infer_fallback_type).alias("types"),
    )
    return F.coalesce(
        F.transform(
            F.array(F.from_json(text, "map<string,variant>")), extract_variant_types
        )[0],
        fallback,
    )
