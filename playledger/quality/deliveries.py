"""Detect silent data loss when loading raw JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.json_text import member_types
from playledger.functions.text import truncate_bytes
from playledger.schemas import TEXT_BYTES
from playledger.sources import records
from playledger.sources.layouts import Layout


def truncated_values(raw_records: DataFrame, layout: Layout) -> DataFrame:
    """Find string values in accepted records that a load would truncate, with byte lengths before and after."""
    string_columns = [
        name for name in layout.paths if layout.table.columns[name] == "string"
    ]
    long_records = raw_records.filter(F.octet_length("text") > TEXT_BYTES)
    untruncated = records.filter_accepted(
        records.parse(long_records, layout, cut_text=False)
    )
    any_exceeds_limit = " OR ".join(
        f"octet_length(`{name}`) > {TEXT_BYTES}" for name in string_columns
    )
    values = untruncated.filter(any_exceeds_limit).unpivot(
        ["file_path", "line_number"], string_columns, "column_name", "value"
    )
    return values.filter(F.octet_length("value") > TEXT_BYTES).select(
        "file_path",
        "line_number",
        "column_name",
        F.octet_length("value").cast("bigint").alias("n_bytes"),
        F.octet_length(truncate_bytes("value", TEXT_BYTES)).alias("kept_bytes"),
    )


def key_usage(raw_records: DataFrame, layout: Layout) -> DataFrame:
    """Profile each top-level key in well-formed records: counts by JSON type, and whether the layout loads it.

    If a record has duplicate keys, the last value is used. There are few distinct record schemas, so
    records are aggregated by schema before the keys are exploded.
    """
    json_objects = records.with_json_object(raw_records, {}).filter(
        "object IS NOT NULL"
    )
    schema_counts = json_objects.groupBy(
        member_types(F.col("text")).alias("shape")
    ).agg(F.count("*").alias("n"))
    fields = schema_counts.selectExpr(
        "n", "shape.*", "posexplode(shape.keys) AS (place, json_key)"
    ).filter("place = size(keys) - array_position(reverse(keys), json_key)")
    type_category = F.expr(
        """CASE WHEN types[place] = 'VOID' THEN 'nulls' WHEN types[place] = 'STRING' THEN 'strings'
                WHEN types[place] RLIKE '^(BIGINT|DECIMAL|DOUBLE)' THEN 'numbers' ELSE 'other' END"""
    )
    categories = ("nulls", "strings", "numbers", "other")
    count_exprs = (
        F.expr(f"sum(IF(kind = '{name}', n, 0)) AS n_{name}") for name in categories
    )
    usage = (
        fields.withColumn("kind", type_category)
        .groupBy("json_key")
        .agg(F.sum("n").alias("n_records"), *count_exprs)
    )
    return usage.withColumn("is_loaded", F.col("json_key").isin(layout.top_level_keys))
