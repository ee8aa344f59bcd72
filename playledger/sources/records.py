"""Parse raw JSON records into typed staging rows and flag invalid records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from playledger.functions.json_text import (
    parse_envelope,
    protect_numbers,
    restore_numbers_sql,
    unwrap_envelope,
    sql_string,
    json_path_value_sql,
)
from playledger.functions.numeric import decimal_sql, whole_number_sql
from playledger.functions.text import is_blank, truncate_bytes
from playledger.functions.times import from_epoch_millis
from playledger.operators.constraints import REJECTION, Rule, first_rejection
from playledger.schemas import TEXT_BYTES
from playledger.sources.layouts import EVENT_LAYOUT, SONG_LAYOUT, Layout

LOCATION_COLUMNS = ["file_path", "line_number"]

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

_TYPE_DESCRIPTIONS = {
    "int": "a whole number of 32 bits",
    "timestamp_ntz": "whole epoch milliseconds within the years 1 to 9999",
}


def lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``line_number`` and ``text`` for each non-blank log line."""
    return lines_df.selectExpr(*LOCATION_COLUMNS, "line_text AS text").filter(
        ~is_blank(F.col("text"))
    )


def files_to_records(files_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``line_number`` (always 1) and ``text`` for each non-blank single-record file."""
    return files_df.selectExpr(
        "file_path", "1L AS line_number", "file_text AS text"
    ).filter(~is_blank(F.col("text")))


def parse_events(lines_df: DataFrame, layout: Layout = EVENT_LAYOUT) -> DataFrame:
    """Parse event log lines into staging rows. See ``parse``."""
    return parse(lines_to_records(lines_df), layout)


def parse_songs(files_df: DataFrame, layout: Layout = SONG_LAYOUT) -> DataFrame:
    """Parse single-record song catalogue files into staging rows. See ``parse``."""
    return parse(files_to_records(files_df), layout)


def parse(records_df: DataFrame, layout: Layout, *, cut_text: bool = True) -> DataFrame:
    """Parse each record into its source location, typed staging columns and ``rejection`` (null if accepted).

    A record is rejected unless it is exactly one standard JSON object whose values fit their column
    types. Numeric strings are accepted. String columns never cause a rejection: ``cut_text`` truncates
    them to the column width, and non-string values are kept as JSON text with their original number
    formatting. For duplicate keys, the last value is used.
    """
    column_types = {name: layout.table.columns[name] for name in layout.paths}
    numeric_types = {
        name: data_type
        for name, data_type in column_types.items()
        if data_type != "string"
    }
    raw_df = (
        _extract_top_level_values(records_df, layout)
        if layout.flat_keys
        else _extract_nested_values(records_df, layout)
    )
    raw_df = raw_df.selectExpr(
        *LOCATION_COLUMNS,
        "text",
        "broken",
        *(f"{restore_numbers_sql(name)} AS `{name}`" for name in column_types),
    )
    typed_df = raw_df.withColumns(
        {
            f"typed_{name}": _convert(name, data_type, layout.whole_decimals)
            for name, data_type in numeric_types.items()
        }
    )

    rules = [
        Rule(
            "broken",
            "not_an_object",
            "Not exactly one JSON object",
            "broken IS NULL",
            on_record=True,
        )
    ]
    for name, data_type in numeric_types.items():
        expected = _TYPE_DESCRIPTIONS.get(data_type, f"a number that fits {data_type}")
        rules.append(
            Rule(
                name,
                "bad_value",
                f"Not {expected}",
                f"`{name}` IS NULL OR typed_{name} IS NOT NULL",
            )
        )
    value_exprs = {name: F.col(f"typed_{name}") for name in numeric_types}
    if cut_text:
        value_exprs |= {
            name: truncate_bytes(name, TEXT_BYTES)
            for name in column_types
            if name not in numeric_types
        }
    rejection = _pushdown_barrier(first_rejection(rules, record="text"))
    return typed_df.withColumns({**value_exprs, REJECTION: rejection}).select(
        *LOCATION_COLUMNS, *column_types, REJECTION
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the rejection column."""
    return parsed_df.filter(F.isnull(REJECTION)).drop(REJECTION)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return parsed_df.filter(F.isnotnull(REJECTION))


def with_json_object(
    records_df: DataFrame, fields: Mapping[str, DataType]
) -> DataFrame:
    """Add an ``object`` struct of the given top-level fields, null unless the text is exactly one standard JSON object."""
    text = F.col("text")
    envelope_df = records_df.withColumn(
        "envelope", _pushdown_barrier(parse_envelope(text, fields))
    )
    return envelope_df.select(
        *records_df.columns, unwrap_envelope(F.col("envelope"), text).alias("object")
    )


def _extract_top_level_values(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Extract columns as strings in one parse, with numbers still protected. ``broken`` holds malformed records."""
    escaped_keys = {
        name: key.replace("`", "``") for name, key in layout.flat_keys.items()
    }
    value_exprs = (f"object.`{key}` AS `{name}`" for name, key in escaped_keys.items())
    objects_df = with_json_object(
        records_df, dict.fromkeys(layout.flat_keys.values(), StringType())
    )
    return objects_df.selectExpr(
        *LOCATION_COLUMNS,
        "text",
        "IF(object IS NULL, text, NULL) AS broken",
        *value_exprs,
    )


def _extract_nested_values(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Like ``_extract_top_level_values`` for any path: parse once to validate, then into a variant for lookups."""
    protected_df = with_json_object(records_df, {}).withColumn(
        "protected", _pushdown_barrier(protect_numbers(F.col("text")))
    )
    variant_df = protected_df.withColumn(
        "document", _pushdown_barrier(F.try_parse_json("protected"))
    )
    value_exprs = (
        F.expr(f"{_column_value_sql(layout, name)} AS `{name}`")
        for name in layout.paths
    )
    return variant_df.select(
        *LOCATION_COLUMNS,
        "text",
        _pushdown_barrier(F.expr("IF(object IS NULL, text, NULL)")).alias("broken"),
        *value_exprs,
    )


def _column_value_sql(layout: Layout, name: str) -> str:
    """Build the SQL that extracts a column's value, using the parsed variant when that is lossless.

    A variant cannot hold duplicate keys and sorts object keys. Those rare cases fall back to the JSON text.
    """
    variant_sql = (
        f"try_variant_get(document, {sql_string(layout.paths[name])}, 'string')"
    )
    needs_fallback = f"document IS NULL OR left({variant_sql}, 1) IN ('[', '{{')"
    return f"IF({needs_fallback}, {json_path_value_sql('protected', layout.steps(name))}, {variant_sql})"


def _convert(name: str, data_type: str, whole_decimals: bool) -> Column:
    if data_type == "timestamp_ntz":
        millis = F.expr(whole_number_sql(name, "bigint"))
        return F.when(
            millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
            from_epoch_millis(millis),
        )
    if data_type == "int":
        return F.expr(whole_number_sql(name, data_type))
    if whole_decimals:
        return F.expr(decimal_sql(name, "decimal(18,0)")).try_cast(data_type)
    return F.expr(decimal_sql(name, data_type))


def _pushdown_barrier(column: Column) -> Column:
    """Wrap a column in an always-true condition that keeps its projection separate in the query plan.

    The condition is nondeterministic, which stops predicate pushdown from duplicating the parse in each
    term of a downstream filter. Its lambda stops whole-stage codegen from fusing the projections into
    one method that is too large for the JVM to compile.
    """
    return F.when(
        F.expr("exists(array(spark_partition_id()), task -> task >= 0)"), column
    )
